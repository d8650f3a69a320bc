"""A reloadable table of fitted models of every family.

Each row holds the key, the family (``kind``), its hyper-parameters as JSON text, the
training size, status, fit time and the whole fitted state as JSON text.  The state is
written with ``to_json`` and read back with ``from_json`` under the family's fixed schema, so
reloading needs no Python and a saved model forecasts exactly as it did when fitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.models import additive, arima, recurrent
from kubecast.operators.splits import score_mse

KINDS = ("arima", "additive", "lstm")
PARAM_COLUMNS = {"arima": ["p", "d", "q"], "additive": [], "lstm": ["units", "optimizer", "look_back", "steps_ahead"]}
STORED_COLUMNS = ["dataset_id", "kind", "params", "coefficients", "n_train", "status", "fitted_at", "state"]
# Written partitioned by kind; read back with this fixed schema, so an empty table still reads.
STORED_SCHEMA = ("dataset_id long, params string, coefficients array<double>, n_train long, status string, "
                 "fitted_at timestamp, state string, kind string")


def _coefficients(kind: str):
    """The fitted numbers of a family in one flat array (NULL when the fit did not succeed)."""
    if kind == "arima":
        parts = [F.when(F.col("const").isNotNull(), F.array("const")).otherwise(F.array().cast("array<double>")),
                 F.col("ar"), F.col("ma")]
    elif kind == "additive":
        parts = [F.array("m", "k"), F.col("deltas"), F.col("yearly_beta"), F.col("weekly_beta"), F.col("daily_beta")]
    else:
        parts = [F.col(w) for w in recurrent.WEIGHTS]
    return F.when(F.col("status").isin("ok", "not_converged"), F.concat(*parts))


def _state_schema(kind: str) -> str:
    if kind == "arima":
        return arima.MODEL_FIELDS
    if kind == "additive":
        return additive.MODEL_SCHEMA
    weights = ", ".join(f"{w} array<double>" for w in recurrent.WEIGHTS)
    return ("cand int, units int, optimizer string, look_back int, steps_ahead int, n_train long, "
            f"{weights}, status string")


def to_stored(models: DataFrame, kind: str, key: str = "dataset_id") -> DataFrame:
    """Family-specific model rows -> the common stored form."""
    state_cols = [c for c in models.columns if c != key]
    params = F.to_json(F.struct(*PARAM_COLUMNS[kind])) if PARAM_COLUMNS[kind] else F.lit("{}")
    return models.select(
        F.col(key).alias("dataset_id"), F.lit(kind).alias("kind"), params.alias("params"),
        _coefficients(kind).alias("coefficients"), F.col("n_train").cast("long").alias("n_train"), "status",
        F.current_timestamp().alias("fitted_at"), F.to_json(F.struct(*state_cols)).alias("state"))


def from_stored(stored: DataFrame, kind: str, key: str = "dataset_id") -> DataFrame:
    """The stored rows of one family back in that family's model form."""
    rows = stored.filter(F.col("kind") == kind)
    parsed = rows.select(F.col("dataset_id").alias(key), F.from_json("state", _state_schema(kind)).alias("m"))
    return parsed.select(key, "m.*")


def write_models(stored: DataFrame, path: str) -> None:
    """Append-or-replace per family: a rerun of one family replaces only its partition."""
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind").parquet(path))


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def apply_models(stored: DataFrame, prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Forecast the test and holdout spans of every stored model's data set, without refitting.

    Returns key, kind, split, pos, date_col, y, yhat.
    """
    parts = []
    kinds = {r["kind"] for r in stored.select("kind").distinct().collect()}
    if "arima" in kinds:
        rows = arima.split_rows(prepared, key)
        p = arima.predictions(rows, from_stored(stored, "arima", key).withColumn("grid_index", F.lit(0)), key)
        parts.append(p.select(key, F.lit("arima").alias("kind"), "split", "pos", "date_col", "y", "yhat"))
    if "additive" in kinds:
        rows = additive.split_rows(prepared, key).filter(F.col("split") != "train")
        p = additive.predict(rows, from_stored(stored, "additive", key), key)
        parts.append(p.select(key, F.lit("additive").alias("kind"), "split", "pos", "date_col", "y", "yhat"))
    if "lstm" in kinds:
        scaled = recurrent.scaled_rows(prepared, key)
        zhat = recurrent.predict(recurrent.series(scaled, key), from_stored(stored, "lstm", key), key)
        p = recurrent.predictions_in_units(scaled, zhat, key).filter(F.col("split") != "train")
        parts.append(p.select(key, F.lit("lstm").alias("kind"), "split", "pos", "date_col", "y", "yhat"))
    if not parts:
        raise ValueError("no stored models of a known kind")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scores(predictions: DataFrame, key: str = "dataset_id") -> DataFrame:
    return score_mse(predictions, key, y="y", by=("kind", "split"))
