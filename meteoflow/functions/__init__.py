"""Column expressions shared by the operators: calendar keys, exact sums,
great-circle distance, kernel weights and repeatable sampling."""
