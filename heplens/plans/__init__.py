"""Jobs: each reads the raw tables from a data folder and returns its result.

Every job is a function of ``(spark, data_dir)``.  Jobs with a DuckDB
reference query carry it as a module-level ``*_SQL`` constant beside the
job; the tests run that SQL over the same Parquet files and compare.
"""
