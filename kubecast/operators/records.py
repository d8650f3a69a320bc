"""Filters and projections of series records (one row per series per dump file).

Every filter keeps rows unchanged and in the same form; repeated rows stay repeated and rows
with unequal or empty arrays pass like any other.  They are plain predicates, so Catalyst
pushes them into the Parquet scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kubecast.functions.labels import level_predicate
from kubecast.schema import COMMON_LABELS

CORE_COLUMNS = [
    "timestamps",
    "metric___name__",
    "values",
    "metric_pod",
    "metric_container",
    "metric_name",
    "metric_image",
    "metric_id",
    "metric_namespace",
]


def select_core_columns(records: DataFrame) -> DataFrame:
    """Keep the two sample arrays and the metric, pod, container, name, image, id, namespace labels."""
    return records.select(*CORE_COLUMNS)


def filter_namespace(records: DataFrame, namespace: str) -> DataFrame:
    """Rows of one namespace; NULL namespaces never match."""
    return records.filter(F.col("metric_namespace") == F.lit(namespace))


def filter_workload(records: DataFrame, prefix: str) -> DataFrame:
    """Rows whose pod name starts with a workload prefix (plain, case-sensitive text)."""
    return records.filter(F.col("metric_pod").startswith(prefix))


def filter_pod(records: DataFrame, pod: str | None = None) -> DataFrame:
    """Optional extra pod-prefix narrowing; NULL or '' keeps every row."""
    if not pod:
        return records
    return records.filter(F.col("metric_pod").startswith(pod))


def filter_metric(records: DataFrame, metric: str | None = None) -> DataFrame:
    """Rows of one metric; NULL or '' keeps every row."""
    if not metric:
        return records
    return records.filter(F.col("metric___name__") == F.lit(metric))


def filter_level(records: DataFrame, level: str, container: str | None = None) -> DataFrame:
    """Rows of one container level: app, support, upperlimit, app+support or all."""
    if level == "all":
        return records
    return records.filter(level_predicate(level, container))


def level_app(records: DataFrame, container: str) -> DataFrame:
    """The application container's rows."""
    return filter_level(records, "app", container)


def level_upperlimit(records: DataFrame) -> DataFrame:
    """Whole-pod rows: neither container nor image label (node cgroups included)."""
    return filter_level(records, "upperlimit")


def level_support(records: DataFrame) -> DataFrame:
    """Pod sandbox rows: an image but no container label."""
    return filter_level(records, "support")


def level_app_support(records: DataFrame) -> DataFrame:
    """Rows with a container name label: the input of the application-plus-sandbox baseline."""
    return filter_level(records, "app+support")


def drop_common_labels(records: DataFrame, columns=tuple(COMMON_LABELS)) -> DataFrame:
    """Drop the labels a workload's series share, keeping metric, pod and the sample arrays."""
    return records.drop(*columns)


def series_at_second(records: DataFrame, second_ms: int) -> DataFrame:
    """Rows holding at least one timestamp inside the second starting at ``second_ms``."""
    lo, hi = F.lit(second_ms), F.lit(second_ms + 1000)
    return records.filter(F.exists("timestamps", lambda x: (x >= lo) & (x < hi)))


def null_counts(records: DataFrame) -> DataFrame:
    """One row: for every column its NULL count, plus the row count (one partial aggregate)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in records.columns]
    return records.agg(*aggs, F.count(F.lit(1)).alias("__rows"))


def null_profile(records: DataFrame) -> DataFrame:
    """One row per column: column, nulls (an empty array is not NULL), rows."""
    counts = null_counts(records)
    pairs = ", ".join(f"'{c}', `{c}`" for c in records.columns)
    return counts.selectExpr(
        f"stack({len(records.columns)}, {pairs}) as (column, nulls)", "__rows as rows"
    )


def drop_null_columns(records: DataFrame) -> DataFrame:
    """Drop the columns that are NULL in every row.

    The null profile is one row of bounded size, fetched to decide the projection.  With no
    rows at all the schema is kept.
    """
    row = null_counts(records).first()
    total = row["__rows"]
    if total == 0:
        return records
    empty = [c for c in records.columns if row[c] == total]
    return records.drop(*empty)
