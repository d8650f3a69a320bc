"""Memory limits against use, and what all pods of a workload use together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kubecast.functions.numeric import is_finite, mib
from kubecast.functions.times import ms_to_timestamp
from kubecast.operators.series import distinct_samples, with_growth
from kubecast.schema import LABEL_COLUMNS

CONTAINER = ["metric_namespace", "metric_pod", "metric_container"]
WORKING_SET = "container_memory_working_set_bytes"
LIMITS = "kube_pod_container_resource_limits"
CPU_SECONDS = "container_cpu_usage_seconds_total"
MEMORY = "container_memory_usage_bytes"
SLOT_MS = 300_000


def _finite_samples(records: DataFrame) -> DataFrame:
    """Records of whole containers with ``s``, their finite samples as (ts_ms, value)."""
    named = records.filter((F.size("timestamps") == F.size("values")) & F.col("metric_namespace").isNotNull()
                           & F.col("metric_pod").isNotNull() & F.col("metric_container").isNotNull())
    zipped = F.arrays_zip(F.col("timestamps").alias("ts_ms"), F.col("values").alias("value"))
    return named.select(*CONTAINER, F.filter(zipped, lambda x: is_finite(x["value"]) & x["ts_ms"].isNotNull()).alias("s"))


def _greatest(records: DataFrame, order) -> DataFrame:
    """Per container the sample that is greatest by ``order``; each record sends only its own one."""
    each = _finite_samples(records).select(*CONTAINER, F.array_max(F.transform("s", order)).alias("top"))
    return each.filter(F.col("top").isNotNull()).groupBy(*CONTAINER).agg(F.max("top").alias("top"))


def memory_limits(limits: DataFrame) -> DataFrame:
    """Each container's present memory limit in bytes: its latest sample, the smallest of several."""
    memory = limits.filter((F.col("metric___name__") == LIMITS) & (F.col("metric_resource") == "memory"))
    latest = _greatest(memory, lambda x: F.struct(x["ts_ms"].alias("ts_ms"), (-x["value"]).alias("less")))
    return latest.select(*CONTAINER, (-F.col("top.less")).alias("limit_bytes"))


def memory_peaks(records: DataFrame) -> DataFrame:
    """Each container's highest memory working set in bytes and when it was first reached."""
    used = records.filter(F.col("metric___name__") == WORKING_SET)
    peak = _greatest(used, lambda x: F.struct(x["value"].alias("value"), (-x["ts_ms"]).alias("earlier")))
    return peak.select(*CONTAINER, F.col("top.value").alias("peak_bytes"), (-F.col("top.earlier")).alias("peak_ms"))


def limit_headroom(records: DataFrame, limits: DataFrame) -> DataFrame:
    """Per container its memory peak, when it was reached, its limit and the share of it in use.

    Containers without a memory limit stay, with limit and share NULL; a limit of 0 has no share.
    """
    both = memory_peaks(records).join(memory_limits(limits), CONTAINER, "left")
    used = F.when(F.col("limit_bytes") != 0, F.col("peak_bytes") / F.col("limit_bytes"))
    return both.select(*CONTAINER, mib("peak_bytes").alias("peak_mib"), "peak_ms", mib("limit_bytes").alias("limit_mib"), used.alias("used"))


def container_memory(records: DataFrame) -> DataFrame:
    """Distinct memory samples of every container: ts_ms and the largest value at that time."""
    used = _finite_samples(records.filter(F.col("metric___name__") == WORKING_SET)).select(*CONTAINER, F.inline("s"))
    return used.groupBy(*CONTAINER, "ts_ms").agg(F.max("value").alias("value"))


def _shares(slot: Column, begin: Column, end: Column) -> Column:
    """The part of begin..end that lies within a slot."""
    return (F.least(end, slot + SLOT_MS) - F.greatest(begin, slot)) / (end - begin)


def workload_demand(records: DataFrame) -> DataFrame:
    """CPU cores and memory of all pods of a workload's container together, every five minutes.

    CPU time grows evenly between two samples of a series, so each slot gets its share of the
    growth, whatever the scrape times; memory is the sum of each series' average within the slot.
    """
    named = records.filter(F.col("metric___name__").isin(CPU_SECONDS, MEMORY) & F.col("metric_namespace").isNotNull()
                           & F.col("metric_container").isNotNull())
    samples = with_growth(distinct_samples(named)).select(*LABEL_COLUMNS, F.inline("s"))
    is_cpu = F.col("metric___name__") == CPU_SECONDS
    last = F.when(is_cpu, F.col("ts_ms") - 1).otherwise(F.col("ts_ms"))
    first = F.when(is_cpu, F.col("before_ms")).otherwise(F.col("ts_ms"))
    floor = lambda ms: F.floor(ms / F.lit(SLOT_MS)) * SLOT_MS
    slots = samples.filter(first.isNotNull()).withColumn("slot_ms", F.explode(F.sequence(floor(first), floor(last), F.lit(SLOT_MS))))
    growth = F.when(is_cpu, F.col("growth") * _shares(F.col("slot_ms"), F.col("before_ms"), F.col("ts_ms")))
    # One row per series and slot; series are already together, so this needs no further shuffle.
    each = slots.groupBy(*LABEL_COLUMNS, "slot_ms").agg(
        F.sum(growth).alias("cpu"), F.avg(F.when(~is_cpu, F.col("value"))).alias("memory"))
    total = each.groupBy("metric_namespace", "metric_container", "slot_ms").agg(
        F.sum("cpu").alias("cpu"), F.sum("memory").alias("memory"), F.count_distinct("metric_pod").alias("pods"))
    return total.select(
        "metric_namespace", "metric_container", ms_to_timestamp("slot_ms").alias("slot"),
        (F.col("cpu") / F.lit(SLOT_MS / 1000)).alias("cpu_cores"), mib("memory").alias("memory_mib"), "pods")
