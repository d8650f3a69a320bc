"""Jobs: functions of (spark, tables_dir, **parameters) that read tables and return a result.

``tables_dir`` is a folder holding one Parquet table per name (series_records, dump_lines,
blocks, prepared_samples, datasets).  Where a job's result can be stated in SQL, the module
holds that statement as a ``*_SQL`` constant beside the job; it runs on DuckDB over the same
tables and serves as an independent check of the Spark plan.
"""


def sql_nan(x: str) -> str:
    """DuckDB test for NaN that does not rely on Parquet statistics (which omit NaN)."""
    return f"({x}::VARCHAR ILIKE '%nan')"


def sql_inf(x: str) -> str:
    """DuckDB test for an infinity that does not rely on Parquet statistics."""
    return f"({x}::VARCHAR ILIKE '%inf')"
