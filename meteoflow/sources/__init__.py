"""Sources and sinks: the stored Parquet tables, delivered text lines and
the semicolon text layout of the original files."""
