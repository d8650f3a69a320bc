"""Exploration: duplicate seconds, values per second, profiles and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kubecast.functions.numeric import is_finite, is_missing
from kubecast.functions.times import block_name_end, block_name_start, ms_to_second, timestamp_to_ms
from kubecast.operators.ordering import number_rows


def find_duplicates(samples: DataFrame) -> DataFrame:
    """Seconds holding more than one sample: ts, count, extra = count - 1.

    A partial count per second is combined before the shuffle, so a busy second costs one row
    per task.
    """
    counts = samples.groupBy("ts").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") > 1).withColumn("extra", F.col("count") - 1)


def values_by_timestamp(samples: DataFrame) -> DataFrame:
    """Per second: n and all values sorted ascending, NaN after every number, repeats kept."""
    return samples.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("value")).alias("vals")
    )


def busiest_second(samples: DataFrame, require_duplicate: bool = True):
    """The second with the most samples (earliest on ties) as epoch ms, or None.

    Only the single winning row reaches the driver.
    """
    counts = samples.groupBy("ts").agg(F.count(F.lit(1)).alias("count"))
    if require_duplicate:
        counts = counts.filter(F.col("count") > 1)
    row = counts.orderBy(F.col("count").desc(), F.col("ts").asc()).select(
        timestamp_to_ms("ts").alias("ms")
    ).first()
    return None if row is None else int(row["ms"])


def pick_duplicate(duplicates: DataFrame, seed: int = 0) -> DataFrame:
    """One duplicated second drawn with probability extra / sum(extra), repeatable by seed.

    Weighted sampling by exponential keys: each second draws u from a hash of (ts, seed), which
    does not depend on partitioning, and the largest log(u) / extra wins.  The top-1 is taken
    with a distributed take-ordered, so no second travels to the driver before the choice.
    """
    u = (F.abs(F.xxhash64(F.col("ts"), F.lit(seed))) % F.lit(1 << 52) + F.lit(1)) / F.lit(float((1 << 52) + 1))
    key = F.log(u) / F.col("extra")
    return duplicates.withColumn("__key", key).orderBy(F.col("__key").desc(), F.col("ts")).limit(1).drop("__key")


def describe_values(samples: DataFrame, key: str = "dataset_id", value: str = "values") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per key, NULL and NaN left out.

    Moments and extremes are partial aggregates.  Quartiles use linear interpolation at
    position q(n-1) of the sorted values: the values are numbered in value order by range
    partitioning, and only the at most six rows at the interpolation positions are kept, so
    no key's values are ever gathered in one task.
    """
    valid = samples.filter(~is_missing(value)).select(key, F.col(value).alias("__v"))
    stats = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"), F.max("__v").alias("max"))
    ranked = number_rows(valid, key, order=("__v",))
    qs = (0.25, 0.5, 0.75)
    wanted = []
    for q in qs:
        h = F.lit(q) * (F.col("n") - 1)
        wanted += [F.floor(h) + 1, F.ceil(h) + 1]
    picked = ranked.filter(F.array_contains(F.array(*wanted), F.col("pos")))
    agg = []
    for i, q in enumerate(qs):
        h = F.lit(q) * (F.col("n") - 1)
        lo = F.max(F.when(F.col("pos") == F.floor(h) + 1, F.col("__v")))
        hi = F.max(F.when(F.col("pos") == F.ceil(h) + 1, F.col("__v")))
        frac = F.first(h - F.floor(h))
        agg.append((lo + (hi - lo) * frac).alias(f"p{int(q * 100)}"))
    quart = picked.groupBy(key).agg(*agg)
    all_keys = samples.select(key).distinct()
    out = all_keys.join(stats, key, "left").join(quart, key, "left")
    return out.select(key, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def distinct_labels(records: DataFrame, label: str = "metric_pod") -> DataFrame:
    """Distinct (metric, label) pairs, NULL as one value."""
    return records.select("metric___name__", label).distinct()


def chart_series(prepared: DataFrame) -> DataFrame:
    """The data behind a line chart: per (dataset_id, container) the sorted (date_col, values) points."""
    return prepared.groupBy("dataset_id", "container").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("date_col", "values"))).alias("points"),
    )


def chart_lines(records: DataFrame, label: str) -> DataFrame:
    """The data behind a line chart of series records: one line per value of ``label``, uncut.

    Samples travel inside their records' arrays and meet only in the row of their line.
    """
    zipped = F.arrays_zip(F.col("timestamps").alias("t"), F.col("values").alias("v"))
    points = F.transform(zipped, lambda x: F.struct(ms_to_second(x["t"]).alias("date_col"), x["v"].alias("values")))
    kept = records.filter((F.size("timestamps") == F.size("values")) & (F.size("timestamps") > 0) & F.col(label).isNotNull())
    lines = kept.select(F.col(label).alias("line"), points.alias("points")).groupBy("line").agg(
        F.sort_array(F.flatten(F.collect_list("points"))).alias("points"))
    return lines.select("line", F.size("points").cast("long").alias("n"), "points")


def profile_metrics(records: DataFrame) -> DataFrame:
    """One scan profiling every metric: records, pods, samples, bad samples, ragged, range, mean.

    Per-record figures come from higher-order functions over the arrays, so samples are never
    exploded; the grouping then combines small partial rows per metric.
    """
    eq = F.size("timestamps") == F.size("values")
    # A ragged record contributes no samples; sizes are taken only of kept arrays, so the
    # result does not depend on how the session sizes a NULL array.
    vals = F.when(eq, F.col("values")).otherwise(F.array().cast("array<double>"))
    finite = F.filter(vals, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    per_record = records.select(
        "metric___name__",
        "metric_pod",
        eq.alias("eq"),
        F.size(vals).alias("n"),
        F.size(finite).alias("n_finite"),
        F.array_min(finite).alias("lo"),
        F.array_max(finite).alias("hi"),
        F.aggregate(finite, F.lit(0.0), lambda acc, x: acc + x).alias("total"),
    )
    agg = per_record.groupBy("metric___name__").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("metric_pod").alias("pods"),
        F.sum("n").cast("long").alias("samples"),
        F.sum(F.col("n") - F.col("n_finite")).cast("long").alias("bad_samples"),
        F.count_if(~F.col("eq")).alias("ragged"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
        F.sum("total").alias("__total"),
        F.sum("n_finite").alias("__finite"),
    )
    return agg.select(
        "metric___name__", "records", "pods", "samples", "bad_samples", "ragged", "min", "max",
        F.when(F.col("__finite") > 0, F.col("__total") / F.col("__finite")).alias("mean"),
    )


def dataset_extent(records: DataFrame) -> DataFrame:
    """Earliest start and latest end among dump file names, and how many distinct names match."""
    names = records.select("file_name").distinct()
    parsed = names.select(block_name_start("file_name").alias("s"), block_name_end("file_name").alias("e"))
    ok = parsed.filter(F.col("s").isNotNull() & F.col("e").isNotNull())
    return ok.agg(
        F.min("s").alias("first_ts"), F.max("e").alias("last_ts"), F.count(F.lit(1)).alias("files")
    )
