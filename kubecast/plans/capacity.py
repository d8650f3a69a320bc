"""Capacity jobs: memory against limits, and the demand of whole workloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.functions.labels import short_label
from kubecast.functions.numeric import mib
from kubecast.functions.times import ms_to_timestamp, timestamp_to_ms
from kubecast.models import additive, materialize, store
from kubecast.operators import capacity
from kubecast.operators.capacity import CONTAINER
from kubecast.schema import LABEL_COLUMNS
from kubecast.session import job_dir
from kubecast.sources import tables
from kubecast.sources.files import write_samples


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.series_records(spark, tables_dir).unionByName(tables.soak_records(spark, tables_dir))


def limit_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest memory working set of every container against its memory limit."""
    return capacity.limit_headroom(_all_records(spark, tables_dir), tables.limit_records(spark, tables_dir))


_SAMPLES = """
SELECT {columns}, unnest(timestamps) AS ts_ms, unnest("values") AS value FROM {table} WHERE len(timestamps) = len("values")
"""
_CONTAINER = ", ".join(CONTAINER)
LIMIT_HEADROOM_SQL = f"""
WITH used AS (
  SELECT * FROM ({_SAMPLES.format(columns="metric___name__, " + _CONTAINER, table="series_records")}
                 UNION ALL {_SAMPLES.format(columns="metric___name__, " + _CONTAINER, table="soak_records")})
  WHERE metric___name__ = 'container_memory_working_set_bytes' AND isfinite(value)
    AND metric_namespace IS NOT NULL AND metric_pod IS NOT NULL AND metric_container IS NOT NULL
), peak AS (
  SELECT {_CONTAINER}, max(value) AS peak, min(ts_ms) FILTER (WHERE value = top) AS peak_ms
  FROM (SELECT *, max(value) OVER (PARTITION BY {_CONTAINER}) AS top FROM used) GROUP BY {_CONTAINER}
), limits AS (
  SELECT {_CONTAINER}, min(value) AS bytes
  FROM (SELECT *, max(ts_ms) OVER (PARTITION BY {_CONTAINER}) AS latest
        FROM ({_SAMPLES.format(columns="metric___name__, metric_resource, " + _CONTAINER, table="limit_records")})
        WHERE metric___name__ = 'kube_pod_container_resource_limits' AND metric_resource = 'memory' AND isfinite(value))
  WHERE ts_ms = latest GROUP BY {_CONTAINER}
)
SELECT {", ".join("p." + c for c in CONTAINER)}, peak / 1048576 AS peak_mib, peak_ms, bytes / 1048576 AS limit_mib,
       CASE WHEN bytes <> 0 THEN peak / bytes END AS used
FROM peak p LEFT JOIN limits l ON {" AND ".join(f"p.{c} = l.{c}" for c in CONTAINER)}
"""


def forecast_limit_breach(spark: SparkSession, tables_dir: str, hours: int = 24, step_s: int = 60,
                          out_dir: str | None = None) -> DataFrame:
    """When each container's memory is forecast to reach its limit within the next ``hours``.

    The additive model is fitted on all of a container's memory and looked at every ``step_s``
    seconds; memory that never changed is forecast to stay as it is.  ``breach_ms`` is NULL if the
    forecast stays below the limit or no model can be fitted.  The forecasts and the models are
    written under ``out_dir``.
    """
    out = out_dir or job_dir(spark, "limit_forecasts", fresh=True)
    limits = capacity.memory_limits(tables.limit_records(spark, tables_dir))
    memory = capacity.container_memory(_all_records(spark, tables_dir)).join(limits, CONTAINER)
    memory = materialize(memory.withColumn("dataset_id", F.xxhash64(*CONTAINER)))
    last = memory.groupBy("dataset_id", *CONTAINER, "limit_bytes").agg(
        F.max(F.struct("ts_ms", "value")).alias("last"), (F.min("value") == F.max("value")).alias("constant"))
    rows = memory.select("dataset_id", F.col("ts_ms").alias("pos"), ms_to_timestamp("ts_ms").alias("date_col"),
                         F.col("value").alias("values"), F.lit("train").alias("split"))
    store.write_models(store.to_stored(additive.fit_models(rows), "additive"), f"{out}/models")
    models = store.from_stored(store.read_models(spark, f"{out}/models"), "additive")
    step_ms = F.lit(step_s * 1000).cast("long")
    ahead = last.select("dataset_id", "last", "constant", F.explode(F.sequence(
        F.col("last.ts_ms") + step_ms, F.col("last.ts_ms") + F.lit(hours * 3_600_000), step_ms)).alias("pos"))
    times = ahead.select("dataset_id", "pos", ms_to_timestamp("pos").alias("date_col"), F.lit("ahead").alias("split"),
                         F.when(F.col("constant"), F.col("last.value")).alias("values"))
    forecasts = additive.predict(times, models).select(
        "dataset_id", F.col("pos").alias("ts_ms"), F.coalesce("y", "yhat").alias("bytes"))
    forecasts.write.mode("overwrite").parquet(f"{out}/forecasts")
    reached = spark.read.schema(forecasts.schema).parquet(f"{out}/forecasts").join(last.select("dataset_id", "limit_bytes"), "dataset_id")
    breach = reached.filter(F.col("bytes") >= F.col("limit_bytes")).groupBy("dataset_id").agg(F.min("ts_ms").alias("breach_ms"))
    return last.join(breach, "dataset_id", "left").select(
        *CONTAINER, F.col("last.ts_ms").alias("last_ms"), mib("last.value").alias("last_mib"), mib("limit_bytes").alias("limit_mib"), "breach_ms")


def workload_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """CPU and memory of all pods of each workload's container, every five minutes.

    The totals are written to ``<out_dir>/demand``, and as one stored data set per container and
    resource to ``<out_dir>/samples`` with a manifest, so ``forecast_saved`` can train on them.
    """
    out = out_dir or job_dir(spark, "workload_demand", fresh=True)
    demand = capacity.workload_demand(tables.series_records(spark, tables_dir))
    demand.write.mode("overwrite").parquet(f"{out}/demand")
    stored = spark.read.schema(demand.schema).parquet(f"{out}/demand")
    label = F.concat_ws("/", "metric_namespace", "metric_container")
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("values")) for m in ("cpu_cores", "memory_mib")]))
    samples = stored.select("metric_namespace", "metric_container", label.alias("label"), "slot", measures).filter(F.col("values").isNotNull())
    samples = samples.select(
        F.xxhash64("metric_namespace", "metric_container", "metric").alias("dataset_id"), "label", F.col("slot").alias("date_col"),
        timestamp_to_ms("slot").alias("ts_ms"), "values", short_label("metric_container").alias("container"), "metric")
    write_samples(samples, f"{out}/samples", whole=True)
    manifest = samples.groupBy("dataset_id", "label", "metric").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_col").alias("first_ts"), F.max("date_col").alias("last_ts"))
    manifest.select("*", F.lit("workload").alias("level"), F.lit(None).cast("string").alias("feature_type")).write.mode("overwrite").parquet(f"{out}/manifest")
    return stored


_LABELS = ", ".join(LABEL_COLUMNS)
WORKLOAD_DEMAND_SQL = f"""
WITH s AS (
  SELECT {_LABELS}, ts_ms, max(value) AS value FROM ({_SAMPLES.format(columns=_LABELS, table="series_records")})
  WHERE isfinite(value) AND metric_namespace IS NOT NULL AND metric_container IS NOT NULL
    AND metric___name__ IN ('container_cpu_usage_seconds_total', 'container_memory_usage_bytes')
  GROUP BY ALL
), steps AS (
  SELECT *, lag(ts_ms) OVER w AS since, lag(value) OVER w AS before FROM s WINDOW w AS (PARTITION BY {_LABELS} ORDER BY ts_ms)
), cpu AS (
  SELECT *, unnest(range(since // 300000, (ts_ms - 1) // 300000 + 1)) AS slot, CASE WHEN value < before THEN value ELSE value - before END AS growth
  FROM steps WHERE metric___name__ = 'container_cpu_usage_seconds_total' AND since IS NOT NULL
), parts AS (
  SELECT metric_namespace, metric_container, metric_pod, slot, NULL AS memory,
         growth * (least(ts_ms, (slot + 1) * 300000) - greatest(since, slot * 300000)) / (ts_ms - since) AS cpu
  FROM cpu
  UNION ALL
  SELECT metric_namespace, metric_container, metric_pod, ts_ms // 300000, avg(value), NULL
  FROM s WHERE metric___name__ = 'container_memory_usage_bytes' GROUP BY {_LABELS}, ts_ms // 300000
)
SELECT metric_namespace, metric_container, epoch_ms(slot * 300000) AS slot, sum(cpu) / 300 AS cpu_cores,
       sum(memory) / 1048576 AS memory_mib, count(DISTINCT metric_pod) AS pods
FROM parts GROUP BY metric_namespace, metric_container, slot
"""
