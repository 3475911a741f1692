"""Ready-to-run jobs. Each takes ``(spark, tables_dir)``, reads the raw tables of that
folder with their declared schemas, and returns the job's result as a lazy DataFrame."""
