"""From series records to samples: one row per array position.

Only records whose ``timestamps`` and ``values`` have equal length yield samples; a ragged
record is rejected whole, never padded.  Repeated and late records are kept, so equal samples
may appear several times.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kubecast.functions.labels import level_name
from kubecast.functions.numeric import mib
from kubecast.functions.times import ms_to_minute, ms_to_second
from kubecast.schema import LABEL_COLUMNS

CPU_SECONDS_METRICS = (
    "container_cpu_usage_seconds_total",
    "container_cpu_user_seconds_total",
    "container_cpu_system_seconds_total",
)
MEMORY_METRICS = ("container_memory_usage_bytes", "container_memory_working_set_bytes")


def equal_length(records: DataFrame) -> DataFrame:
    return records.filter(F.size("timestamps") == F.size("values"))


def ragged(records: DataFrame) -> DataFrame:
    """Records whose two arrays differ in length."""
    return records.filter(F.size("timestamps") != F.size("values"))


def observe_ragged(records: DataFrame, observation: Observation | str) -> DataFrame:
    """Attach a count of ragged records as an observed metric, filled by the first action.

    ``observation`` is an ``Observation`` to read afterwards, or a name under which query
    listeners receive the metric.
    """
    return records.observe(
        observation, F.count_if(F.size("timestamps") != F.size("values")).alias("ragged_records")
    )


def explode_samples(records: DataFrame, keep=None) -> DataFrame:
    """One row per sample: kept columns, ts_ms, ts (second, UTC) and value.

    ``keep`` defaults to every column except the two arrays.
    """
    if keep is None:
        keep = [c for c in records.columns if c not in ("timestamps", "values")]
    zipped = F.arrays_zip(F.col("timestamps").alias("ts_ms"), F.col("values").alias("value"))
    exploded = equal_length(records).select(*keep, F.inline(zipped))
    return exploded.select(*keep, "ts_ms", ms_to_second("ts_ms").alias("ts"), "value")


BASELINE_GROUP = ("metric___name__", "metric_namespace", "metric_pod")


def record_baselines(records: DataFrame, group=BASELINE_GROUP) -> DataFrame:
    """Earliest non-NaN sandbox sample per group (ties: smallest value): first_ms, baseline.

    Each sandbox record contributes its own earliest sample, found with array functions, so
    samples are never exploded; the minimum per group is a partial aggregate, so a hot pod
    costs one candidate row per task.
    """
    support = equal_length(records).filter(F.col("metric_container").isNull() & F.col("metric_image").isNotNull())
    zipped = F.arrays_zip(F.col("timestamps").alias("ts_ms"), F.col("values").alias("value"))
    first = F.array_min(F.filter(zipped, lambda x: ~F.isnan(x["value"])))
    per_record = support.select(*group, first.alias("first")).filter(F.col("first").isNotNull())
    agg = per_record.groupBy(*group).agg(F.min("first").alias("first"))
    return agg.select(*group, F.col("first.ts_ms").alias("first_ms"), F.col("first.value").alias("baseline"))


def support_baseline(samples: DataFrame, group=BASELINE_GROUP) -> DataFrame:
    """The same baseline computed from exploded samples (ts_ms, value per row)."""
    support = samples.filter(
        F.col("metric_container").isNull() & F.col("metric_image").isNotNull() & ~F.isnan("value")
    )
    first = support.groupBy(*group).agg(F.min(F.struct("ts_ms", "value")).alias("first"))
    return first.select(*group, F.col("first.ts_ms").alias("first_ms"), F.col("first.value").alias("baseline"))


def add_support_baseline(records: DataFrame, container: str, group=BASELINE_GROUP) -> DataFrame:
    """Application samples plus their group's sandbox baseline; unchanged without one.

    The baseline table has one row per group.  It is joined to the application *records*
    (one row per series and file) before they are exploded, on NULL-safe keys; adaptive
    execution broadcasts it when measured small and splits skewed partitions otherwise.
    """
    base = record_baselines(records, group).select(*[F.col(g).alias(f"__b_{g}") for g in group], "baseline")
    app = equal_length(records).filter(
        (F.col("metric_container") == F.lit(container)) & F.col("metric_name").isNotNull())
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"__b_{g}"))
        cond = c if cond is None else cond & c
    joined = app.join(base, cond, "left").select(*LABEL_COLUMNS, "timestamps", "values", "baseline")
    samples = explode_samples(joined, keep=[*LABEL_COLUMNS, "baseline"])
    return samples.select(
        *LABEL_COLUMNS,
        "ts_ms",
        (F.col("value") + F.coalesce(F.col("baseline"), F.lit(0.0))).alias("value"),
    )


def cpu_seconds(samples: DataFrame) -> DataFrame:
    """The CPU-time counters, passed on unchanged in seconds (the 'cpu' feature type)."""
    return samples.filter(F.col("metric___name__").isin(*CPU_SECONDS_METRICS)).select(
        *LABEL_COLUMNS, "ts_ms", F.col("value").alias("seconds")
    )


def memory_mib(samples: DataFrame) -> DataFrame:
    """Memory gauges converted from bytes to mebibytes (the 'memory' feature type)."""
    return samples.filter(F.col("metric___name__").isin(*MEMORY_METRICS)).select(
        *LABEL_COLUMNS, "ts_ms", mib("value").alias("mib")
    )


def memory_levels(samples: DataFrame, container: str) -> DataFrame:
    """Memory in MiB labelled by level: app, support or upperlimit; other containers left out."""
    labelled = samples.withColumn("level", level_name(container))
    return labelled.filter(F.col("level").isNotNull()).select(
        "metric_pod", "metric_name", "metric_id", "level", "ts_ms", mib("value").alias("mib")
    )


def sandbox_share(samples: DataFrame) -> DataFrame:
    """Per metric, namespace, pod and minute: the sandbox level's mean, the whole pod's mean and
    their ratio (NULL when either is missing or the pod's mean is 0).

    NaN samples are left out.  Both means are partial aggregates, so a busy pod costs one row
    per task and minute before the shuffle.
    """
    cont, image = F.col("metric_container"), F.col("metric_image")
    level = (F.when(cont.isNull() & image.isNotNull(), F.lit("support"))
             .when(cont.isNull() & image.isNull(), F.lit("pod")))
    d = samples.filter(F.col("metric_pod").isNotNull() & ~F.isnan("value")).withColumn("level", level)
    d = d.filter(F.col("level").isNotNull()).withColumn("minute", ms_to_minute("ts_ms"))
    keys = ["metric___name__", "metric_namespace", "metric_pod", "minute"]
    means = d.groupBy(*keys).agg(
        F.avg(F.when(F.col("level") == "support", F.col("value"))).alias("support_avg"),
        F.avg(F.when(F.col("level") == "pod", F.col("value"))).alias("pod_avg"))
    share = F.when(F.col("pod_avg") != 0, F.col("support_avg") / F.col("pod_avg"))
    return means.select(*keys, "support_avg", "pod_avg", share.alias("share"))
