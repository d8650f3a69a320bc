"""Feature types applied to stored data sets: none, cpu, memory and CPU utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kubecast.functions.numeric import mib, zero_missing
from kubecast.functions.times import seconds_between
from kubecast.operators.ordering import number_rows, with_previous

FEATURE_TYPES = (None, "none", "cpu", "memory", "cpu_utilization", "utilization")
FEATURE_COLUMNS = ["dataset_id", "pos", "date_col", "values", "container",
                   "time_diff", "usage_diff", "utilization"]


def _lags(prepared: DataFrame, key: str) -> DataFrame:
    d = with_previous(number_rows(prepared, key), {1: ["date_col", "values"], 2: ["values"]}, key)
    return d.withColumnsRenamed({"date_col_lag1": "__prev_t", "values_lag1": "__prev_v", "values_lag2": "__prev_v2"})


def time_diff(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Seconds since the previous row of the same data set; NULL for its first row."""
    d = _lags(prepared, key)
    return d.select(key, "pos", "date_col", "values", "container",
                    seconds_between("__prev_t", "date_col").alias("time_diff"))


def usage_diff(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Value minus the previous row's value; counter resets stay negative."""
    d = _lags(prepared, key)
    return d.select(key, "pos", "date_col", "values", "container",
                    (F.col("values") - F.col("__prev_v")).alias("usage_diff"))


def cpu_utilization(prepared: DataFrame, order: int = 2, key: str = "dataset_id") -> DataFrame:
    """CPU utilization with gaps filled by zero.

    ``order=2`` is the second difference of the usage counter over elapsed seconds times 100;
    ``order=1`` is the first-order rate.  Division by a zero time step gives 0, as do NULL and
    NaN in any of the four columns afterwards.
    """
    if order not in (1, 2):
        raise ValueError("order must be 1 or 2")
    d = _lags(prepared, key)
    td = seconds_between("__prev_t", "date_col")
    ud = F.col("values") - F.col("__prev_v")
    prev_ud = F.col("__prev_v") - F.col("__prev_v2")
    num = ud if order == 1 else ud - prev_ud
    util = F.try_divide(num, td) * F.lit(100.0)
    return d.select(
        key, "pos", "date_col",
        zero_missing("values").alias("values"),
        "container",
        zero_missing(td).alias("time_diff"),
        zero_missing(ud).alias("usage_diff"),
        zero_missing(util).alias("utilization"),
    )


def fill_missing(prepared: DataFrame) -> DataFrame:
    """values with NULL and NaN replaced by 0.0; infinities stay."""
    return prepared.withColumn("values", zero_missing("values"))


def normalize_feature_type(feature_type):
    """Accept both spellings of CPU utilization; reject unknown names before any work."""
    if feature_type in (None, "none", "None", ""):
        return None
    if feature_type in ("cpu_utilization", "utilization"):
        return "cpu_utilization"
    if feature_type in ("cpu", "memory"):
        return feature_type
    raise ValueError(f"unknown feature type {feature_type!r}; expected none, cpu, memory, "
                     "cpu_utilization or utilization")


def engineer_features(prepared: DataFrame, feature_type="utilization", key: str = "dataset_id") -> DataFrame:
    """Apply a feature type; the three feature columns are NULL unless it is CPU utilization."""
    kind = normalize_feature_type(feature_type)
    if kind == "cpu_utilization":
        return cpu_utilization(prepared, order=2, key=key)
    values = mib("values") if kind == "memory" else F.col("values")
    null = F.lit(None).cast("double")
    return number_rows(prepared, key).select(
        key,
        "pos",
        "date_col",
        values.alias("values"),
        "container",
        null.alias("time_diff"), null.alias("usage_diff"), null.alias("utilization"),
    )


def model_input(prepared: DataFrame, target: str = "values", key: str = "dataset_id") -> DataFrame:
    """Series key, ds = time and y = target value, named for model fitting."""
    return prepared.select(key, F.col("date_col").alias("ds"), F.col(target).alias("y"))


def with_target(prepared: DataFrame, target: str = "values", key: str = "dataset_id") -> DataFrame:
    """Data set rows whose ``values`` are the column to forecast."""
    return prepared.select(key, "date_col", F.col(target).alias("values"), "container")
