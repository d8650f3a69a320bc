"""Additive model per stored data set as Spark jobs: fit, predict, forecast and back-test.

Rows are split by the additive rule.  Each data set's finite training values are one
grouped-map task that returns a single coefficient row.  Predictions never return to Python:
trend, seasonal terms and the interval are column expressions over those coefficients, so a
saved model applies to any rows inside whole-stage code generation.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kubecast.functions.numeric import is_finite
from kubecast.functions.times import seconds_between
from kubecast.models import additive_math, ship_with_tasks, spread_groups
from kubecast.operators.splits import assign_splits

ship_with_tasks(additive_math)

MODEL_SCHEMA = (
    "n_train long, status string, t_start double, t_scale double, y_scale double, k double, m double, "
    "changepoints array<double>, deltas array<double>, sigma double, yearly_beta array<double>, "
    "weekly_beta array<double>, daily_beta array<double>"
)
# Two-sided 80% normal interval.
Z80 = 1.2815515655446004


def epoch_seconds(ts) -> Column:
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def split_rows(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    return assign_splits(prepared, "additive", key).select(key, "pos", "date_col", "values", "split", "a", "b", "n")


def fit_models(rows: DataFrame, key: str = "dataset_id") -> DataFrame:
    """One coefficient row per data set, fitted on its finite training values in one task.

    Every data set gets a row; the status tells when it is too short or did not converge.
    """
    # The first row is kept even when a data set has no training rows, so it still gets a row.
    train = rows.filter((F.col("split") == "train") | (F.col("pos") == 1)).select(
        key, "pos", epoch_seconds("date_col").alias("s"),
        F.when((F.col("split") == "train") & is_finite("values"), F.col("values")).alias("y"))
    schema = f"{key} long, {MODEL_SCHEMA}"
    names = [f.split(" ")[0] for f in schema.split(", ")]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf[key].iloc[0])
        pdf = pdf.dropna(subset=["y"]).sort_values("pos")
        model = additive_math.fit(pdf["s"].to_numpy(float), pdf["y"].to_numpy(float))
        model[key] = k
        return pd.DataFrame([{c: model.get(c) for c in names}])

    return spread_groups(train, key).groupBy(key).applyInPandas(fit_group, schema)


def _seasonal(betas: Column, t_days: Column, period: float) -> Column:
    order = F.size(betas) / 2
    terms = F.aggregate(
        F.sequence(F.lit(1), order.cast("int")), F.lit(0.0),
        lambda acc, k: acc
        + F.element_at(betas, 2 * k - 1) * F.sin(F.lit(2 * math.pi) * k * t_days / F.lit(period))
        + F.element_at(betas, 2 * k) * F.cos(F.lit(2 * math.pi) * k * t_days / F.lit(period)),
    )
    return F.when(F.size(betas) > 0, terms).otherwise(F.lit(0.0))


def predict(rows: DataFrame, models: DataFrame, key: str = "dataset_id") -> DataFrame:
    """yhat with trend, yearly, weekly and daily components and an 80% interval, per row."""
    usable = models.filter(F.col("status") != "too_short")
    d = rows.join(usable, key)
    s = epoch_seconds("date_col")
    t = (s - F.col("t_start")) / F.col("t_scale")
    t_days = s / F.lit(additive_math.DAY)
    trend = F.col("m") + F.col("k") * t + F.aggregate(
        F.arrays_zip(F.col("deltas").alias("dl"), F.col("changepoints").alias("cp")), F.lit(0.0),
        lambda acc, z: acc + z["dl"] * F.greatest(t - z["cp"], F.lit(0.0)))
    ys = F.col("y_scale")
    comps = {
        "trend": trend * ys,
        "yearly": _seasonal(F.col("yearly_beta"), t_days, 365.25) * ys,
        "weekly": _seasonal(F.col("weekly_beta"), t_days, 7.0) * ys,
        "daily": _seasonal(F.col("daily_beta"), t_days, 1.0) * ys,
    }
    d = d.select(key, "pos", "date_col", "split", F.col("values").alias("y"),
                 *[c.alias(n) for n, c in comps.items()], (F.col("sigma") * ys).alias("__sd"))
    yhat = F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("daily")
    return d.select(key, "pos", "date_col", "split", "y", yhat.alias("yhat"), "trend", "yearly", "weekly", "daily",
                    (yhat - F.lit(Z80) * F.col("__sd")).alias("yhat_lower"),
                    (yhat + F.lit(Z80) * F.col("__sd")).alias("yhat_upper"))


def with_split_mse(preds: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Adds mse: the mean of (y - yhat)^2 over the split's rows where both are finite."""
    ok = is_finite("y") & is_finite("yhat")
    err = F.when(ok, F.pow(F.col("y") - F.col("yhat"), 2))
    return preds.withColumn("mse", F.avg(err).over(Window.partitionBy(key, "split")))
