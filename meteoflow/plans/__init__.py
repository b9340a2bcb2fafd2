"""Ready jobs over a folder of stored tables. Every job takes a session and the
folder and returns a lazy DataFrame; jobs with a documented saved form also
write it when given an output path."""
