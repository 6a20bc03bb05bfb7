"""End-to-end jobs, one function of (spark, tables_dir) per report."""
