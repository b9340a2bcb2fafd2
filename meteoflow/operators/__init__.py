"""DataFrame-in, DataFrame-out operators. Nothing here collects data to the
driver; every function only extends the logical plan."""
