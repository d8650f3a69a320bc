"""Column names and fixed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The twelve label columns that together identify one series (NULL equals NULL).
LABEL_COLUMNS = [
    "metric___name__",
    "metric_namespace",
    "metric_pod",
    "metric_container",
    "metric_name",
    "metric_image",
    "metric_id",
    "metric_endpoint",
    "metric_instance",
    "metric_job",
    "metric_node",
    "metric_service",
]

# Label names inside a raw dump record's "metric" object, in the order of LABEL_COLUMNS.
LABEL_KEYS = [c[len("metric_"):] for c in LABEL_COLUMNS]

RECORD_COLUMNS = ["file_name", *LABEL_COLUMNS, "timestamps", "values"]

# Labels shared by every series of one workload; dropped when inspecting duplicates.
COMMON_LABELS = [
    "metric_container",
    "metric_endpoint",
    "metric_id",
    "metric_image",
    "metric_instance",
    "metric_job",
    "metric_name",
    "metric_namespace",
    "metric_node",
    "metric_service",
]

SERIES_RECORDS = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LABEL_COLUMNS]
    + [
        T.StructField("timestamps", T.ArrayType(T.LongType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

# What the cluster-state exporter reports of containers' resource limits.
LIMIT_RECORDS = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in [
            "file_name", "metric___name__", "metric_namespace", "metric_pod", "metric_container", "metric_uid", "metric_node",
            "metric_resource", "metric_unit", "metric_instance", "metric_job",
        ]
    ]
    + SERIES_RECORDS.fields[-2:]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("block_id", T.StringType()),
        T.StructField("min_time", T.LongType()),
        T.StructField("max_time", T.LongType()),
        T.StructField("compaction_level", T.IntegerType()),
    ]
)

PREPARED_SAMPLES = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("date_col", T.TimestampNTZType()),
        T.StructField("values", T.DoubleType()),
        T.StructField("container", T.StringType()),
    ]
)

DATASETS = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("pod_prefix", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "series_records": SERIES_RECORDS,
    "soak_records": SERIES_RECORDS,
    "limit_records": LIMIT_RECORDS,
    "dump_lines": DUMP_LINES,
    "blocks": BLOCKS,
    "prepared_samples": PREPARED_SAMPLES,
    "datasets": DATASETS,
}
