"""End-to-end jobs.  Each takes ``(spark, tables_dir)``, reads the named input
tables from ``tables_dir`` and returns its result as a DataFrame."""
