"""Fixed-schema readers of the tables in a folder (one Parquet file or folder per table)."""

from pyspark.sql import DataFrame, SparkSession

from kubecast.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema, so no file is sampled to infer one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def series_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_records")


def soak_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "soak_records")


def limit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "limit_records")


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocks")


def prepared_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prepared_samples")


def datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "datasets")


def stream_path(tables_dir: str, name: str) -> str:
    """A path a streaming file source accepts for a table stored as one file or as a folder.

    The streaming source lists a directory or a glob; a one-character class turns the table's
    own name into a glob that matches exactly that file or folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a table's files with its fixed schema (streams never infer one)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
