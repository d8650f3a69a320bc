"""Jobs over series records: filters, projections, profiles and dump parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.functions.labels import short_label as short_label_col
from kubecast.functions.times import format_ms_array
from kubecast.operators import explore, records as rec, samples as smp
from kubecast.schema import RECORD_COLUMNS
from kubecast.plans import sql_inf, sql_nan
from kubecast.session import job_dir
from kubecast.sources import dumps, tables

DEFAULT_NAMESPACE = "corenet"
DEFAULT_WORKLOAD = "ngc-amf"
DEFAULT_CONTAINER = "amf"
DEFAULT_METRIC = "container_cpu_usage_seconds_total"
DEFAULT_POD = "ngc-amf-7b9c"

_ALL = ", ".join(f'"{c}"' for c in RECORD_COLUMNS)
_LABELS = ", ".join(f'"{c}"' for c in RECORD_COLUMNS[1:-2])


def select_core_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two sample arrays and the metric, pod, container, name, image, id and namespace labels."""
    return rec.select_core_columns(tables.series_records(spark, tables_dir))


SELECT_CORE_COLUMNS_SQL = """
SELECT timestamps, metric___name__, "values", metric_pod, metric_container, metric_name,
       metric_image, metric_id, metric_namespace
FROM series_records
"""


def filter_namespace(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Series records of one namespace."""
    return rec.filter_namespace(tables.series_records(spark, tables_dir), namespace)


FILTER_NAMESPACE_SQL = f"SELECT {_ALL} FROM series_records WHERE metric_namespace = 'corenet'"


def filter_workload(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_WORKLOAD) -> DataFrame:
    """Series records whose pod name starts with a workload prefix."""
    return rec.filter_workload(tables.series_records(spark, tables_dir), prefix)


FILTER_WORKLOAD_SQL = f"SELECT {_ALL} FROM series_records WHERE starts_with(metric_pod, 'ngc-amf')"


def filter_pod(spark: SparkSession, tables_dir: str, pod: str | None = DEFAULT_POD) -> DataFrame:
    """Optional pod-prefix narrowing of series records."""
    return rec.filter_pod(tables.series_records(spark, tables_dir), pod)


FILTER_POD_SQL = f"SELECT {_ALL} FROM series_records WHERE starts_with(metric_pod, 'ngc-amf-7b9c')"


def filter_metric(spark: SparkSession, tables_dir: str, metric: str | None = DEFAULT_METRIC) -> DataFrame:
    """Series records of one metric; an empty or absent metric keeps all."""
    return rec.filter_metric(tables.series_records(spark, tables_dir), metric)


FILTER_METRIC_SQL = f"SELECT {_ALL} FROM series_records WHERE metric___name__ = 'container_cpu_usage_seconds_total'"


def level_app(spark: SparkSession, tables_dir: str, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """Series records of the application container level."""
    return rec.level_app(tables.series_records(spark, tables_dir), container)


LEVEL_APP_SQL = f"SELECT {_ALL} FROM series_records WHERE metric_container = 'amf'"


def level_upperlimit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records of the whole-pod level (neither container nor image)."""
    return rec.level_upperlimit(tables.series_records(spark, tables_dir))


LEVEL_UPPERLIMIT_SQL = f"SELECT {_ALL} FROM series_records WHERE metric_container IS NULL AND metric_image IS NULL"


def level_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records of the pod sandbox level (an image but no container)."""
    return rec.level_support(tables.series_records(spark, tables_dir))


LEVEL_SUPPORT_SQL = f"SELECT {_ALL} FROM series_records WHERE metric_container IS NULL AND metric_image IS NOT NULL"


def level_app_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records with a container name label."""
    return rec.level_app_support(tables.series_records(spark, tables_dir))


LEVEL_APP_SUPPORT_SQL = f"SELECT {_ALL} FROM series_records WHERE metric_name IS NOT NULL"


def drop_common_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records without the labels a workload shares: file, metric, pod and the arrays."""
    return rec.drop_common_labels(tables.series_records(spark, tables_dir))


DROP_COMMON_LABELS_SQL = 'SELECT file_name, metric___name__, metric_pod, timestamps, "values" FROM series_records'


def drop_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records without the columns that are NULL in every row."""
    return rec.drop_null_columns(tables.series_records(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every column of the series records: NULL count and row count."""
    return rec.null_profile(tables.series_records(spark, tables_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS \"rows\" FROM series_records"
    for c in RECORD_COLUMNS
)


def series_at_timestamp(spark: SparkSession, tables_dir: str, second_ms: int | None = None) -> DataFrame:
    """Series records holding a sample in a given second (default: the busiest second)."""
    records = tables.series_records(spark, tables_dir)
    if second_ms is None:
        stamps = records.select(F.explode("timestamps").alias("ts_ms"))
        stamps = stamps.select(F.floor(F.col("ts_ms") / 1000).alias("s"))
        row = (stamps.groupBy("s").agg(F.count(F.lit(1)).alias("c"))
               .orderBy(F.col("c").desc(), F.col("s").asc()).first())
        if row is None:
            return records.limit(0)
        second_ms = int(row["s"]) * 1000
    return rec.series_at_second(records, second_ms)


SERIES_AT_TIMESTAMP_SQL = f"""
WITH s AS (
  SELECT floor(t / 1000) AS sec, count(*) AS c FROM (SELECT unnest(timestamps) AS t FROM series_records)
  GROUP BY 1 ORDER BY c DESC, sec ASC LIMIT 1
)
SELECT {_ALL} FROM series_records r
WHERE EXISTS (SELECT 1 FROM s WHERE list_has_any(list_transform(r.timestamps, lambda x: floor(x / 1000)), [s.sec]))
"""


def explode_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample of equal-length records, labels repeated; ragged records are counted.

    The count of rejected records is published as the observed metric ``ragged_records`` of
    the query (visible to query listeners), computed in the same pass as the samples.
    """
    records = tables.series_records(spark, tables_dir)
    return smp.explode_samples(smp.observe_ragged(records, "ragged_records"))


def ragged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records rejected for unequal array lengths, with both lengths, for data-quality review."""
    records = tables.series_records(spark, tables_dir)
    return smp.ragged(records).select(
        "file_name", *RECORD_COLUMNS[1:-2], F.size("timestamps").alias("n_timestamps"),
        F.size("values").alias("n_values"))


RAGGED_RECORDS_SQL = f"""
SELECT file_name, {_LABELS}, len(timestamps) AS n_timestamps, len("values") AS n_values
FROM series_records WHERE len(timestamps) <> len("values")
"""


EXPLODE_SAMPLES_SQL = f"""
SELECT file_name, {_LABELS}, ts_ms, epoch_ms((ts_ms // 1000) * 1000) AS ts, value
FROM (SELECT *, unnest(timestamps) AS ts_ms, unnest("values") AS value
      FROM series_records WHERE len(timestamps) = len("values"))
"""


def format_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series records plus date_col: every timestamp as whole-second UTC text."""
    records = tables.series_records(spark, tables_dir)
    return records.withColumn("date_col", format_ms_array("timestamps"))


FORMAT_TIMES_SQL = f"""
SELECT {_ALL}, list_transform(timestamps, lambda x: strftime(epoch_ms((x // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS date_col
FROM series_records
"""


def short_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label for every distinct container name."""
    names = tables.series_records(spark, tables_dir).select("metric_name").distinct()
    return names.select("metric_name", short_label_col("metric_name").alias("short"))


SHORT_LABEL_SQL = """
SELECT metric_name,
       CASE WHEN metric_name IS NULL THEN 'None'
            WHEN length(metric_name) > 7 THEN substr(metric_name, 1, 7) || '..'
            ELSE metric_name END AS short
FROM (SELECT DISTINCT metric_name FROM series_records)
"""


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pods report each metric."""
    return explore.distinct_labels(tables.series_records(spark, tables_dir))


DISTINCT_LABELS_SQL = "SELECT DISTINCT metric___name__, metric_pod FROM series_records"


def profile_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scan profiling every metric: records, pods, samples, bad samples, ragged, range, mean."""
    return explore.profile_metrics(tables.series_records(spark, tables_dir))


PROFILE_METRICS_SQL = f"""
WITH r AS (SELECT * FROM series_records),
s AS (
  SELECT metric___name__, unnest("values") AS v FROM r WHERE len(timestamps) = len("values")
),
sa AS (
  SELECT metric___name__, count(*) AS samples,
         count(*) FILTER (WHERE {sql_nan('v')} OR {sql_inf('v')}) AS bad_samples,
         min(v) FILTER (WHERE NOT {sql_nan('v')} AND NOT {sql_inf('v')}) AS "min",
         max(v) FILTER (WHERE NOT {sql_nan('v')} AND NOT {sql_inf('v')}) AS "max",
         avg(v) FILTER (WHERE NOT {sql_nan('v')} AND NOT {sql_inf('v')}) AS mean
  FROM s GROUP BY 1
),
ra AS (
  SELECT metric___name__, count(*) AS records, count(DISTINCT metric_pod) AS pods,
         count(*) FILTER (WHERE len(timestamps) <> len("values")) AS ragged
  FROM r GROUP BY 1
)
SELECT ra.metric___name__, records, pods, coalesce(samples, 0) AS samples,
       coalesce(bad_samples, 0) AS bad_samples, ragged, "min", "max", mean
FROM ra LEFT JOIN sa USING (metric___name__)
"""


def dataset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest start and latest end of the dump files, read from their names."""
    return explore.dataset_extent(tables.series_records(spark, tables_dir))


DATASET_EXTENT_SQL = r"""
WITH n AS (
  SELECT DISTINCT file_name FROM series_records
  WHERE regexp_full_match(file_name, '\d{8} \d{6}-\d{8} \d{6}\.json')
), p AS (
  SELECT try_strptime(substr(file_name, 1, 15), '%Y%m%d %H%M%S') AS s,
         try_strptime(substr(file_name, 17, 15), '%Y%m%d %H%M%S') AS e FROM n
)
SELECT min(s) AS first_ts, max(e) AS last_ts, count(*) AS files FROM p WHERE s IS NOT NULL AND e IS NOT NULL
"""


def flatten_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which label names occur in raw dump records, with the column each becomes."""
    return dumps.label_names(tables.dump_lines(spark, tables_dir))


FLATTEN_LABELS_SQL = """
WITH c AS (
  SELECT path, line_no, line FROM dump_lines
  WHERE starts_with(ltrim(line), '{') AND json_valid(line) AND json_type(line, '$.metric') = 'OBJECT'
), k AS (SELECT path, line_no, unnest(json_keys(line, '$.metric')) AS label FROM c)
SELECT label, 'metric_' || label AS "column", count(DISTINCT (path, line_no)) AS lines FROM k GROUP BY label
"""


def ingest_dump_files(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parse raw dump text into flattened series records; failed lines go to a quarantine.

    The rejected candidate lines (path, file_name, line_no, reason, line) are written as
    Parquet to ``quarantine_dir``, by default a fresh folder under the checkpoint folder.
    """
    good, bad = dumps.parse_dump_lines(tables.dump_lines(spark, tables_dir))
    bad.write.mode("append").parquet(quarantine_dir or job_dir(spark, "quarantine", fresh=True))
    return good


def union_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded series records plus freshly parsed dump lines, aligned by name, duplicates kept."""
    decoded = tables.series_records(spark, tables_dir)
    fresh = dumps.parse_dump_records(tables.dump_lines(spark, tables_dir))
    return decoded.unionByName(fresh.select(*RECORD_COLUMNS), allowMissingColumns=True)
