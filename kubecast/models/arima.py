"""ARIMA per stored data set as Spark jobs: fit, forecast, tune and back-test.

Rows are split by the cumulative rule.  The training values (NULL and NaN dropped) of a data
set are sent once, to one task that fits all its candidate orders.  Forecasts are produced from the model rows
alone and paired with the actual rows by an equi-join on (key, horizon).
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kubecast.models import arima_math, materialize, ship_with_tasks, spread_groups
from kubecast.operators.splits import assign_splits, score_mse

ship_with_tasks(arima_math)

# The tuning grid in order: p in (1, 2), then d in (0, 1), then q in (0, 1, 2), q fastest.
ORDER_GRID = [(p, d, q) for p in (1, 2) for d in (0, 1) for q in (0, 1, 2)]

MODEL_FIELDS = (
    "grid_index int, p int, d int, q int, const double, ar array<double>, ma array<double>, "
    "sigma2 double, n_train long, status string, tail_y array<double>, tail_w array<double>, "
    "tail_e array<double>"
)


def split_rows(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """key, pos, date_col, values, split, a, b, n under the cumulative rule."""
    return assign_splits(prepared, "cumulative", key).select(key, "pos", "date_col", "values", "split", "a", "b", "n")


def fit_models(rows: DataFrame, orders=((1, 0, 0),), key: str = "dataset_id", on=("train",)) -> DataFrame:
    """One model row per data set and candidate order, fitted on the values of the splits in ``on``.

    Every data set gets a row: a series too short for the order gets status 'too_short', a
    numerical failure 'failed: ...', both with NULL estimates.
    """
    orders = list(orders)
    # The first row is kept even when a data set has no training rows, so it still gets a row.
    chosen = F.col("split").isin(*on)
    train = rows.filter(chosen | (F.col("pos") == 1)).select(key, "pos", F.when(chosen, F.col("values")).alias("values"))
    schema = f"{key} long, {MODEL_FIELDS}"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("pos")["values"].dropna().to_numpy(dtype=float)
        fitted = [{key: int(pdf[key].iloc[0]), "grid_index": i, **arima_math.fit(y, *order)} for i, order in enumerate(orders)]
        return pd.DataFrame(fitted)[[f.split(" ")[0] for f in schema.split(", ")]]

    return spread_groups(train, key).groupBy(key).applyInPandas(fit_group, schema)


def refit(rows: DataFrame, chosen: DataFrame, key: str = "dataset_id") -> DataFrame:
    """The order each data set has in ``chosen`` (key, p, d, q), fitted on its whole history."""
    schema = f"{key} long, {MODEL_FIELDS}"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("pos")["values"].dropna().to_numpy(dtype=float)
        order = [int(pdf[c].iloc[0]) for c in ("p", "d", "q")]
        model = {key: int(pdf[key].iloc[0]), "grid_index": 0, **arima_math.fit(y, *order)}
        return pd.DataFrame([model])[[f.split(" ")[0] for f in schema.split(", ")]]

    history = rows.select(key, "pos", "values").join(chosen.select(key, "p", "d", "q"), key)
    return spread_groups(history, key).groupBy(key).applyInPandas(fit_group, schema)


def forecast_steps(models: DataFrame, horizons: DataFrame, key: str = "dataset_id") -> DataFrame:
    """key, grid_index, h, yhat for h = 1..horizon of each successful model.

    ``horizons`` holds one row per key with the number of steps wanted.  Only the model rows
    travel to Python; each yields its own forecast path, so a task holds one path at a time.
    """
    joined = models.filter(F.col("status") == "ok").join(horizons, key)

    def run(batches):
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                path = arima_math.forecast(rec, int(rec["horizon"]))
                steps = {key: rec[key], "grid_index": rec["grid_index"], "h": range(1, len(path) + 1), "yhat": path}
                yield pd.DataFrame(steps, columns=[key, "grid_index", "h", "yhat"])

    return spread_groups(joined, key, "grid_index").mapInPandas(run, f"{key} long, grid_index int, h long, yhat double")


def _horizons(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg((F.max("n") - F.max("a")).alias("horizon"))


def pair_forecasts(rows: DataFrame, forecasts: DataFrame, key: str = "dataset_id", aligned: bool = True) -> DataFrame:
    """Test and holdout rows paired with forecast steps by an equi-join on (key, horizon).

    A row at pos gets the forecast at horizon pos - a (true horizon from the end of training).
    With ``aligned=False`` holdout rows instead get horizons 1, 2, ... counted from the start of
    the holdout, which pairs them with forecasts starting right after training.
    """
    h = F.col("pos") - F.col("a")
    if not aligned:
        h = F.when(F.col("split") == "holdout", F.col("pos") - F.col("b")).otherwise(h)
    actual = rows.filter(F.col("split") != "train").withColumn("h", h)
    return actual.join(forecasts, [key, "h"]).select(
        key, "grid_index", "pos", "date_col", "split", F.col("values").alias("y"), "yhat")


def predictions(rows: DataFrame, models: DataFrame, key: str = "dataset_id", aligned: bool = True) -> DataFrame:
    """Test and holdout rows paired with the forecasts of ``models`` (see ``pair_forecasts``)."""
    return pair_forecasts(rows, forecast_steps(models, _horizons(rows, key), key), key, aligned)


def tune(rows: DataFrame, orders=tuple(ORDER_GRID), key: str = "dataset_id", models: DataFrame | None = None):
    """(models, scores, forecasts): every order fitted and scored by test-span MSE; best flags the winner.

    The fitted candidates and their forecasts are each used more than once, so both are
    checkpointed to the session's checkpoint folder and computed once.
    """
    if models is None:
        models = materialize(fit_models(rows, orders, key))
    fc = materialize(forecast_steps(models, _horizons(rows, key), key))
    preds = pair_forecasts(rows, fc, key).filter(F.col("split") == "test")
    mse = score_mse(preds, key, y="y", by=("grid_index",)).select(key, "grid_index", "mse")
    scored = models.select(key, "grid_index", "p", "d", "q", "status").join(mse, [key, "grid_index"], "left")
    scored = scored.withColumn("mse", F.when(F.col("status") == "ok", F.col("mse")))
    cand = F.when(F.col("mse").isNotNull(), F.struct("mse", "grid_index"))
    best = F.min(cand).over(Window.partitionBy(key))
    scored = scored.withColumn("best", F.coalesce(cand == best, F.lit(False)))
    return models, scored.select(key, "grid_index", "p", "d", "q", "mse", "best"), fc


def backtest(rows: DataFrame, orders=tuple(ORDER_GRID), key: str = "dataset_id"):
    """(summary, models, predictions, scores) of choosing the order on test and scoring holdout."""
    rows = materialize(rows)
    models, scores, fc = tune(rows, orders, key)
    chosen = scores.filter("best").select(key, "grid_index")
    best_models = models.join(chosen, [key, "grid_index"])
    preds = pair_forecasts(rows, fc.join(chosen, [key, "grid_index"]), key)
    split_mse = score_mse(preds, key, y="y", by=("split",))
    wide = split_mse.groupBy(key).agg(
        F.max(F.when(F.col("split") == "test", F.col("mse"))).alias("test_mse"),
        F.max(F.when(F.col("split") == "holdout", F.col("mse"))).alias("holdout_mse"))
    keys = rows.select(key).distinct()
    summary = keys.join(best_models.select(key, "p", "d", "q"), key, "left").join(wide, key, "left")
    summary = summary.select(
        key, "p", "d", "q", "test_mse", "holdout_mse",
        F.when(F.col("p").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"))
    return summary, best_models, preds, split_mse
