"""Jobs over samples exploded from series records: features, baselines, duplicates, sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.operators import explore, records as rec, samples as smp, series
from kubecast.plans.records import DEFAULT_CONTAINER, DEFAULT_METRIC, DEFAULT_NAMESPACE, DEFAULT_WORKLOAD
from kubecast.schema import LABEL_COLUMNS
from kubecast.plans import sql_inf, sql_nan
from kubecast.session import job_dir
from kubecast.sources import tables

_LABELS = ", ".join(LABEL_COLUMNS)

# Samples of equal-length records, as DuckDB SQL shared by the statements below.
_SAMPLES_CTE = f"""
samples AS (
  SELECT file_name, {_LABELS}, ts_ms, epoch_ms((ts_ms // 1000) * 1000) AS ts, value
  FROM (SELECT *, unnest(timestamps) AS ts_ms, unnest("values") AS value
        FROM series_records WHERE len(timestamps) = len("values"))
)"""


def _samples(spark, tables_dir, records_filter=None) -> DataFrame:
    records = tables.series_records(spark, tables_dir)
    if records_filter is not None:
        records = records_filter(records)
    return smp.explode_samples(records)


def support_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric, namespace and pod: the earliest non-NaN sandbox sample value."""
    return smp.record_baselines(rec.level_support(tables.series_records(spark, tables_dir)))


SUPPORT_BASELINE_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT metric___name__, metric_namespace, metric_pod,
       min(ts_ms) AS first_ms, arg_min(value, struct_pack(ts_ms := ts_ms, value := value)) AS baseline
FROM samples
WHERE metric_container IS NULL AND metric_image IS NOT NULL AND NOT {sql_nan('value')}
GROUP BY ALL
"""


def add_support_baseline(spark: SparkSession, tables_dir: str, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """Application-container samples with the pod's sandbox baseline added to each value."""
    records = tables.series_records(spark, tables_dir).filter(
        (F.col("metric_container") == F.lit(container)) | (F.col("metric_container").isNull() & F.col("metric_image").isNotNull())
    )
    return smp.add_support_baseline(records, container)


ADD_SUPPORT_BASELINE_SQL = f"""
WITH {_SAMPLES_CTE},
base AS (
  SELECT metric___name__, metric_namespace, metric_pod,
         arg_min(value, struct_pack(ts_ms := ts_ms, value := value)) AS baseline
  FROM samples WHERE metric_container IS NULL AND metric_image IS NOT NULL AND NOT {sql_nan('value')}
  GROUP BY ALL
)
SELECT {", ".join("s." + c for c in LABEL_COLUMNS)}, s.ts_ms, s.value + coalesce(b.baseline, 0) AS value
FROM samples s LEFT JOIN base b
  ON s.metric___name__ IS NOT DISTINCT FROM b.metric___name__
 AND s.metric_namespace IS NOT DISTINCT FROM b.metric_namespace
 AND s.metric_pod IS NOT DISTINCT FROM b.metric_pod
WHERE s.metric_container = 'amf' AND s.metric_name IS NOT NULL
"""


def cpu_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU-time counters passed on unchanged in seconds."""
    f = lambda r: r.filter(F.col("metric___name__").isin(*smp.CPU_SECONDS_METRICS))
    return smp.cpu_seconds(_samples(spark, tables_dir, f))


CPU_SECONDS_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT {_LABELS}, ts_ms, value AS seconds FROM samples
WHERE metric___name__ IN ('container_cpu_usage_seconds_total', 'container_cpu_user_seconds_total',
                          'container_cpu_system_seconds_total')
"""


def memory_mib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory gauges converted from bytes to mebibytes."""
    f = lambda r: r.filter(F.col("metric___name__").isin(*smp.MEMORY_METRICS))
    return smp.memory_mib(_samples(spark, tables_dir, f))


MEMORY_MIB_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT {_LABELS}, ts_ms, value / 1048576.0 AS mib FROM samples
WHERE metric___name__ IN ('container_memory_usage_bytes', 'container_memory_working_set_bytes')
"""


def memory_levels(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE,
                  prefix: str = DEFAULT_WORKLOAD, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """Memory use in MiB of a workload's pods, labelled app, support or upperlimit."""
    def f(r):
        r = rec.filter_metric(r, "container_memory_usage_bytes")
        return rec.filter_workload(rec.filter_namespace(r, namespace), prefix)
    return smp.memory_levels(_samples(spark, tables_dir, f), container)


MEMORY_LEVELS_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT metric_pod, metric_name, metric_id,
       CASE WHEN metric_container = 'amf' THEN 'app'
            WHEN metric_container IS NULL AND metric_image IS NOT NULL THEN 'support'
            WHEN metric_container IS NULL AND metric_image IS NULL THEN 'upperlimit' END AS level,
       ts_ms, value / 1048576.0 AS mib
FROM samples
WHERE metric___name__ = 'container_memory_usage_bytes' AND metric_namespace = 'corenet'
  AND starts_with(metric_pod, 'ngc-amf')
  AND (metric_container = 'amf' OR metric_container IS NULL)
"""


def container_utilization_report(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE,
                                 prefix: str = DEFAULT_WORKLOAD, container: str = DEFAULT_CONTAINER,
                                 metric: str = DEFAULT_METRIC) -> DataFrame:
    """CPU utilization over time of every application container of a workload, per series."""
    r = tables.series_records(spark, tables_dir)
    r = rec.filter_metric(rec.filter_namespace(r, namespace), metric)
    return series.container_utilization(rec.level_app(rec.filter_workload(r, prefix), container))


CONTAINER_UTILIZATION_REPORT_SQL = f"""
WITH {_SAMPLES_CTE},
k AS (
  SELECT * FROM samples
  WHERE metric_namespace = 'corenet' AND starts_with(metric_pod, 'ngc-amf')
    AND metric_container = 'amf' AND metric___name__ = 'container_cpu_usage_seconds_total'
), w AS (
  SELECT *, lag(value) OVER s AS pv, lag(ts_ms) OVER s AS pt FROM k
  WINDOW s AS (PARTITION BY {_LABELS} ORDER BY ts_ms, value)
)
SELECT {_LABELS}, ts_ms, ts, value,
  CASE WHEN pt IS NULL OR {sql_nan('value')} OR {sql_nan('pv')} OR ts_ms = pt THEN 0.0
       ELSE (value - pv) / ((ts_ms - pt) / 1000.0) * 100 END AS utilization
FROM w
"""


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each counter series went backwards (container restarts)."""
    return series.counter_resets(tables.series_records(spark, tables_dir))


COUNTER_RESETS_SQL = f"""
WITH {_SAMPLES_CTE},
k AS (SELECT * FROM samples WHERE ends_with(metric___name__, '_total') AND NOT {sql_nan('value')}),
w AS (
  SELECT *, lag(value) OVER (PARTITION BY {_LABELS} ORDER BY ts_ms, value) AS pv FROM k
)
SELECT {_LABELS}, count(*) AS samples, count(*) FILTER (WHERE value < pv) AS resets
FROM w GROUP BY ALL
"""


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct series: records, samples, ragged, files, first and last sample time."""
    return series.series_catalog(tables.series_records(spark, tables_dir))


SERIES_CATALOG_SQL = f"""
SELECT {_LABELS}, count(*) AS records,
  coalesce(sum(len(timestamps)) FILTER (WHERE len(timestamps) = len("values")), 0) AS samples,
  count(*) FILTER (WHERE len(timestamps) <> len("values")) AS ragged,
  count(DISTINCT file_name) AS files,
  min(list_min(timestamps)) AS first_ms, max(list_max(timestamps)) AS last_ms
FROM series_records GROUP BY ALL
"""


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct series per metric and namespace."""
    return series.approx_series_count(tables.series_records(spark, tables_dir))


def approx_sample_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of every metric's finite samples."""
    return series.approx_sample_quantiles(_samples(spark, tables_dir))


def find_duplicates(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    """Seconds with more than one sample across all series, and how many extra samples each holds."""
    return explore.find_duplicates(_samples(spark, tables_dir, lambda r: rec.filter_metric(r, metric)))


FIND_DUPLICATES_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT ts, count(*) AS "count", count(*) - 1 AS extra FROM samples GROUP BY ts HAVING count(*) > 1
"""


def values_by_timestamp(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    """All sample values recorded in each second, sorted."""
    return explore.values_by_timestamp(_samples(spark, tables_dir, lambda r: rec.filter_metric(r, metric)))


VALUES_BY_TIMESTAMP_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT ts, count(*) AS n, list_sort(list(value)) AS vals FROM samples GROUP BY ts
"""


def pick_duplicate(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """One duplicated second drawn at random, weighted by its extra samples."""
    return explore.pick_duplicate(explore.find_duplicates(_samples(spark, tables_dir)), seed)


def inspect_duplicate(spark: SparkSession, tables_dir: str, second_ms: int | None = None) -> DataFrame:
    """For one duplicated second (default: the busiest), the samples involved."""
    samples = _samples(spark, tables_dir)
    if second_ms is None:
        second_ms = explore.busiest_second(samples)
    if second_ms is None:
        return samples.select("metric___name__", "metric_pod", "ts_ms", "value").limit(0)
    inside = (F.col("ts_ms") >= F.lit(second_ms)) & (F.col("ts_ms") < F.lit(second_ms + 1000))
    picked = samples.filter(inside)
    return rec.drop_common_labels(picked).select("metric___name__", "metric_pod", "ts_ms", "value")


INSPECT_DUPLICATE_SQL = f"""
WITH {_SAMPLES_CTE},
c AS (SELECT ts, count(*) AS n FROM samples GROUP BY ts HAVING count(*) > 1 ORDER BY n DESC, ts ASC LIMIT 1)
SELECT metric___name__, metric_pod, ts_ms, value FROM samples WHERE ts IN (SELECT ts FROM c)
"""



def series_gaps(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Missed scrapes per series: steps longer than ``factor`` times the series' median step."""
    return series.scrape_gaps(tables.series_records(spark, tables_dir), factor)


SERIES_GAPS_SQL = f"""
WITH {_SAMPLES_CTE},
t AS (SELECT DISTINCT {_LABELS}, ts_ms FROM samples),
s AS (SELECT *, lag(ts_ms) OVER (PARTITION BY {_LABELS} ORDER BY ts_ms) AS prev FROM t),
st AS (SELECT *, ts_ms - prev AS step FROM s WHERE prev IS NOT NULL),
m AS (
  SELECT {_LABELS}, list_sort(list(step))[(count(*) + 1) // 2] AS interval_ms FROM st GROUP BY ALL
)
SELECT {", ".join("st." + c for c in LABEL_COLUMNS)}, m.interval_ms, st.prev AS gap_start_ms, st.ts_ms AS gap_end_ms,
       greatest(floor(st.step / m.interval_ms) - 1, 0)::BIGINT AS missing
FROM st JOIN m ON {" AND ".join(f"st.{c} IS NOT DISTINCT FROM m.{c}" for c in LABEL_COLUMNS)}
WHERE st.step > 2.0 * m.interval_ms
"""


def sandbox_share(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE,
                  prefix: str = DEFAULT_WORKLOAD, metric: str = "container_memory_usage_bytes") -> DataFrame:
    """A workload's pod sandbox as a share of its whole pod, per metric, pod and minute."""
    def f(r):
        r = rec.filter_metric(rec.filter_namespace(r, namespace), metric)
        return rec.filter_workload(r, prefix).filter(F.col("metric_container").isNull())
    return smp.sandbox_share(_samples(spark, tables_dir, f))


SANDBOX_SHARE_SQL = f"""
WITH {_SAMPLES_CTE},
d AS (
  SELECT metric___name__, metric_namespace, metric_pod, date_trunc('minute', ts) AS minute, value,
         CASE WHEN metric_image IS NOT NULL THEN 'support' ELSE 'pod' END AS level
  FROM samples
  WHERE metric_namespace = 'corenet' AND starts_with(metric_pod, 'ngc-amf')
    AND metric___name__ = 'container_memory_usage_bytes' AND metric_container IS NULL
    AND NOT {sql_nan('value')}
), m AS (
  SELECT metric___name__, metric_namespace, metric_pod, minute,
         avg(value) FILTER (WHERE level = 'support') AS support_avg,
         avg(value) FILTER (WHERE level = 'pod') AS pod_avg
  FROM d GROUP BY ALL
)
SELECT *, CASE WHEN pod_avg <> 0 THEN support_avg / pod_avg END AS share FROM m
"""


def chart_by_cgroup(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC, prefix: str = DEFAULT_WORKLOAD,
                    label: str = "metric_id") -> DataFrame:
    """The data behind a metric's line chart with one line per cgroup id, or per full name with 'metric_name'.

    Shortened labels would merge lines of different containers.
    """
    r = rec.filter_workload(rec.filter_metric(tables.series_records(spark, tables_dir), metric), prefix)
    return explore.chart_lines(r, label)


CHART_BY_CGROUP_SQL = """
SELECT metric_id AS line, count(*) AS n,
       list({'date_col': epoch_ms((ts_ms // 1000) * 1000), 'values': value}
            ORDER BY ts_ms // 1000, value NULLS FIRST) AS points
FROM (SELECT metric_id, unnest(timestamps) AS ts_ms, unnest("values") AS value FROM series_records
      WHERE len(timestamps) = len("values") AND metric___name__ = 'container_cpu_usage_seconds_total'
        AND starts_with(metric_pod, 'ngc-amf'))
WHERE metric_id IS NOT NULL GROUP BY metric_id
"""


def rollup_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every series downsampled to hours and stored, so that long histories stay small.

    The table is written to ``<out_dir>/hourly``.
    """
    out = out_dir or job_dir(spark, "rollup", fresh=True)
    hourly = series.rollup_hourly(tables.series_records(spark, tables_dir))
    hourly.write.mode("overwrite").parquet(f"{out}/hourly")
    return spark.read.schema(hourly.schema).parquet(f"{out}/hourly")


_LABELS = ", ".join(LABEL_COLUMNS)
ROLLUP_HOURLY_SQL = f"""
WITH s AS (
  SELECT {_LABELS}, ts_ms, max(value) AS value
  FROM (SELECT {_LABELS}, unnest(timestamps) AS ts_ms, unnest("values") AS value FROM series_records
        WHERE len(timestamps) = len("values"))
  WHERE isfinite(value) GROUP BY ALL
), d AS (SELECT *, lag(value) OVER (PARTITION BY {_LABELS} ORDER BY ts_ms) AS before FROM s)
SELECT {_LABELS}, epoch_ms((ts_ms // 3600000) * 3600000) AS hour, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts_ms) AS last_value,
       CASE WHEN metric___name__ LIKE '%\\_total' ESCAPE '\\' THEN
         sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM d GROUP BY {_LABELS}, hour
"""


def restart_windows(spark: SparkSession, tables_dir: str, counter: str = DEFAULT_METRIC, minutes: float = 5) -> DataFrame:
    """What every metric of a soak-test container showed in the minutes around each of its restarts."""
    return series.restart_windows(tables.soak_records(spark, tables_dir), counter, minutes)


_OTHERS = ", ".join(c for c in LABEL_COLUMNS if c != "metric___name__")
RESTART_WINDOWS_SQL = f"""
WITH s AS (
  SELECT DISTINCT {_LABELS}, ts_ms, value
  FROM (SELECT {_LABELS}, unnest(timestamps) AS ts_ms, unnest("values") AS value FROM soak_records
        WHERE len(timestamps) = len("values"))
), k AS (SELECT *, to_json([{_OTHERS}]) AS container FROM s),
c AS (
  SELECT container, ts_ms, value, lag(value) OVER (PARTITION BY container ORDER BY ts_ms, value) AS before
  FROM k WHERE metric___name__ = 'container_cpu_usage_seconds_total' AND isfinite(value)
)
SELECT {", ".join(f"k.{c}" for c in LABEL_COLUMNS)}, r.ts_ms AS restart_ms, k.ts_ms, (k.ts_ms - r.ts_ms) / 1000.0 AS offset_s, k.value
FROM k JOIN (SELECT * FROM c WHERE value < before) r ON k.container = r.container AND abs(k.ts_ms - r.ts_ms) <= 300000
"""
