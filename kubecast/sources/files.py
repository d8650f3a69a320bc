"""File connectors: series JSON, block metadata folders, and stored sample tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kubecast.schema import PREPARED_SAMPLES, RECORD_COLUMNS
from kubecast.sources import dumps

# Block metadata: only the time range and the compaction level are read.
BLOCK_META_SCHEMA = T.StructType([
    T.StructField("ulid", T.StringType()),
    T.StructField("minTime", T.LongType()),
    T.StructField("maxTime", T.LongType()),
    T.StructField("compaction", T.StructType([T.StructField("level", T.IntegerType())])),
])


def read_series_dump(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Raw series dump files (banner lines, then one JSON object per line) -> (records, rejects).

    Lines are read as text and parsed with one fixed schema, so a quoted 'NaN' or '+Inf'
    never nulls a whole array and no file is sampled to infer a schema.  ``file_name`` is the
    file's own name.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.url_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    good, bad = dumps.parse_dump_lines(text)
    return good.select(*RECORD_COLUMNS), bad.drop("line_no")


# Flattened series JSON as exported per block: labels as top-level fields, values as text so
# that special values ("NaN", "Infinity", "+Inf") are cast one by one.
FLAT_JSON_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS if c not in ("timestamps", "values")]
    + [T.StructField("timestamps", T.ArrayType(T.LongType())), T.StructField("values", T.ArrayType(T.StringType()))]
)


def read_series_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Flattened series records written as JSON lines (as ``ingest_blocks`` exports them).

    Every value is read as text and cast, so one special value never nulls its array.
    """
    raw = spark.read.schema(FLAT_JSON_SCHEMA).json(path)
    values = F.transform("values", lambda v: v.try_cast("double"))
    return raw.select(*RECORD_COLUMNS[:-1], values.alias("values"))


def read_block_meta(spark: SparkSession, root: str) -> DataFrame:
    """The block catalog from ``<root>/<block>/meta.json`` files (multi-line JSON objects).

    block_id is the folder name; folders whose metadata lacks times (an editor checkpoint, a
    block being deleted) keep NULL times, as the catalog table does, and are skipped by the
    block selection.
    """
    meta = spark.read.schema(BLOCK_META_SCHEMA).option("multiLine", True).json(f"{root.rstrip('/')}/*/meta.json")
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return meta.select(
        F.url_decode(folder).alias("block_id"),
        F.col("minTime").alias("min_time"),
        F.col("maxTime").alias("max_time"),
        F.col("compaction.level").alias("compaction_level"),
    )


def read_samples(spark: SparkSession, path: str, times: str = "seconds") -> DataFrame:
    """A stored sample table (dataset_id, date_col, values, container), in one folder or partitioned.

    ``times`` says what the table holds: 'seconds' reads date_col as it is; 'milliseconds' takes
    it from ts_ms, which tables written by this library hold as well; 'nanoseconds' is for tables
    written by pandas, with date_col as a long since the epoch.
    """
    if times == "seconds":
        return spark.read.schema(PREPARED_SAMPLES).parquet(path).select(*PREPARED_SAMPLES.names)
    column = {"milliseconds": "ts_ms", "nanoseconds": "date_col"}[times]
    raw = spark.read.schema(f"dataset_id long, {column} long, values double, container string").parquet(path)
    micros = F.col(column) * 1000 if times == "milliseconds" else F.floor(F.col(column) / 1000)
    time = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return raw.select("dataset_id", time.alias("date_col"), "values", "container")


def write_samples(samples: DataFrame, path: str, partition_by=("metric",), compression: str = "snappy",
                  whole: bool = False) -> None:
    """Write a sample table as Parquet, replacing only the partitions it writes, or the ``whole`` table."""
    (samples.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .option("compression", compression).partitionBy(*partition_by).parquet(path))
