"""The recurrent model per stored data set as Spark jobs: tune, fit, predict and back-test.

Values are scaled by each data set's training range.  A data set travels as one row with its
plain series, and its look-back windows are cut inside the task that needs them, within each
split.  Every (data set, candidate) of the 21-candidate grid (units x optimizer) is
cross-validated in a task of its own.  Predictions are mapped back to original units with
column arithmetic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kubecast.models import materialize, recurrent_math, ship_with_tasks, spread_groups
from kubecast.operators.splits import assign_splits, minmax_unscale_column, score_mse, with_training_range

ship_with_tasks(recurrent_math)

# Candidates in grid order: units outer, optimizer inner.
GRID = [(u, o) for u in recurrent_math.UNITS for o in recurrent_math.OPTIMIZERS]
WEIGHTS = ("Wi", "Wg", "Wo", "bi", "bg", "bo", "Wd", "bd")
LOOK_BACK = 10


def scaled_rows(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Rows with split, the training range (lo, r) and z = (values - lo) / r."""
    return scaled_splits(assign_splits(prepared, "additive", key), key)


def scaled_splits(rows: DataFrame, key: str = "dataset_id") -> DataFrame:
    """``scaled_rows`` for rows that already carry pos, n, a, b and split."""
    d = with_training_range(rows, key)
    return d.withColumn("z", (F.col("values") - F.col("lo")) / F.col("r"))


def series(scaled: DataFrame, key: str = "dataset_id") -> DataFrame:
    """One row per data set: its scaled values z in time order and the split bounds a and b."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "z")))
    return scaled.groupBy(key).agg(F.first("a").alias("a"), F.first("b").alias("b"), F.transform(ordered, lambda e: e["z"]).alias("z"))


def tune(data: DataFrame, key: str = "dataset_id", epochs: int = 1, folds: int = 3) -> DataFrame:
    """Mean cross-validated loss of every candidate per data set; best flags the winner.

    A data set with too few training windows has NULL losses and no winner.
    """
    grid = F.explode(F.array(*[F.struct(F.lit(i).alias("cand"), F.lit(u).alias("units"), F.lit(o).alias("optimizer"))
                               for i, (u, o) in enumerate(GRID)])).alias("g")
    rows = data.select(key, F.slice("z", 1, F.col("a").cast("int")).alias("z"), grid).select(key, "z", "g.*")

    def cv(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                k = getattr(r, key)
                X, Y, _ = recurrent_math.windows(r.z, LOOK_BACK)
                loss = recurrent_math.cross_validate(X, Y, r.units, r.optimizer, folds, epochs, recurrent_math.task_seed(k, r.cand))
                out.append((k, r.cand, r.units, r.optimizer, len(X), loss))
            yield pd.DataFrame(out, columns=[key, "cand", "units", "optimizer", "n_windows", "cv_loss"])

    schema = f"{key} long, cand int, units int, optimizer string, n_windows long, cv_loss double"
    scores = spread_groups(rows, key, "cand").mapInPandas(cv, schema)
    cand = F.when(F.col("cv_loss").isNotNull() & ~F.isnan("cv_loss"), F.struct("cv_loss", "cand"))
    best = F.min(cand).over(Window.partitionBy(key))
    return scores.withColumn("best", F.coalesce(cand == best, F.lit(False)))


def fit_models(data: DataFrame, params: DataFrame, key: str = "dataset_id", epochs: int = 1) -> DataFrame:
    """One model per data set, fitted on all its finite training windows.

    ``params`` holds key, cand, units and optimizer.  A data set without parameters or without
    a training window gets status 'too_short' and no weights.
    """
    weights = ", ".join(f"{w} array<double>" for w in WEIGHTS)
    schema = f"{key} long, cand int, units int, optimizer string, look_back int, steps_ahead int, n_train long, {weights}, status string"
    names = [f.split(" ")[0] for f in schema.split(", ")]
    rows = data.join(params.select(key, "cand", "units", "optimizer"), key, "left").select(
        key, F.slice("z", 1, F.col("a").cast("int")).alias("z"), "cand", "units", "optimizer")

    def fit(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                X, Y, _ = recurrent_math.windows(row["z"], LOOK_BACK)
                model = {key: row[key], "look_back": LOOK_BACK, "steps_ahead": 1, "n_train": len(X), "status": "too_short"}
                if len(X) and isinstance(row["optimizer"], str):
                    units, cand = int(row["units"]), int(row["cand"])
                    fitted = recurrent_math.train(X, Y, units, row["optimizer"], epochs=epochs, seed=recurrent_math.task_seed(row[key], cand))
                    model |= {"cand": cand, "units": units, "optimizer": row["optimizer"], "status": "ok", **recurrent_math.flatten(fitted)}
                out.append({n: model.get(n) for n in names})
            frame = pd.DataFrame(out, columns=names)
            yield frame.astype({"cand": "Int32", "units": "Int32"})

    return spread_groups(rows, key).mapInPandas(fit, schema)


def _with_models(data: DataFrame, models: DataFrame, key: str, run, schema: str) -> DataFrame:
    """``run`` (weights, a, b, z) -> columns after the key, for every data set with a fitted model."""
    rows = models.filter(F.col("status") == "ok").join(data, key)
    names = [f.split(" ")[0] for f in schema.split(", ")]

    def each(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                weights = recurrent_math.unflatten({w: row[w] for w in WEIGHTS}, int(row["look_back"]), int(row["units"]), int(row["steps_ahead"]))
                columns = run(weights, int(row["a"]), int(row["b"]), np.asarray(row["z"], dtype=float))
                yield pd.DataFrame({key: row[key], **columns}, columns=names)

    return rows.mapInPandas(each, schema)


def predict(data: DataFrame, models: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Scaled one-step predictions for every window of every split, from actual previous values."""
    def run(weights, a, b, z):
        pos, zhat = [], []
        for first, last in ((0, a), (a, b), (b, len(z))):
            X, _, at = recurrent_math.windows(z[first:last], LOOK_BACK, finite=False)
            pos.append(first + at + 1)
            zhat.append(recurrent_math.predict(weights, X)[:, 0])
        return {"pos": np.concatenate(pos), "zhat": np.concatenate(zhat)}

    return _with_models(data, models, key, run, f"{key} long, pos long, zhat double")


def forecast(data: DataFrame, models: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Scaled forecasts of all rows after training, each fed by the forecasts before it."""
    def run(weights, a, b, z):
        past = z[:a][np.isfinite(z[:a])][-LOOK_BACK:]
        zhat = recurrent_math.forecast(weights, past, len(z) - a)
        return {"pos": np.arange(a + 1, len(z) + 1), "zhat": zhat}

    return _with_models(data, models, key, run, f"{key} long, pos long, zhat double")


def predictions_in_units(scaled: DataFrame, zhat: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Join scaled predictions to their rows and map them back to original units."""
    rows = scaled.select(key, "pos", "date_col", "split", "values", "lo", "r")
    return zhat.join(rows, [key, "pos"]).select(
        key, "split", "pos", "date_col", F.col("values").alias("y"),
        minmax_unscale_column(F.col("zhat"), F.col("lo"), F.col("r")).alias("yhat"))


def tune_and_fit(data: DataFrame, key: str = "dataset_id", epochs: int = 1) -> tuple[DataFrame, DataFrame]:
    """(scores, models): every candidate scored, the best of each data set refitted."""
    scores = materialize(tune(data, key, epochs))
    return scores, materialize(fit_models(data, scores.filter("best"), key, epochs))


def backtest(prepared: DataFrame, key: str = "dataset_id", epochs: int = 1):
    """(summary, models, predictions, scores): tune, refit the best, score all three splits."""
    scaled = materialize(scaled_rows(prepared, key))
    data = materialize(series(scaled, key))
    scores, models = tune_and_fit(data, key, epochs)
    preds = predictions_in_units(scaled, predict(data, models, key), key)
    mse = score_mse(preds, key, y="y", by=("split",))
    wide = mse.groupBy(key).agg(*[F.max(F.when(F.col("split") == s, F.col("mse"))).alias(f"{s}_mse")
                                  for s in ("train", "test", "holdout")])
    summary = models.select(key, "units", "optimizer", "n_train", "status").join(wide, key, "left")
    return summary.select(key, "units", "optimizer", "n_train", "train_mse", "test_mse", "holdout_mse", "status"), models, preds, scores
