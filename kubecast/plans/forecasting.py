"""Forecasting jobs over stored data sets: ARIMA, the additive model and the recurrent model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.models import arima, materialize
from kubecast.session import job_dir
from kubecast.sources import tables

MODEL_COLUMNS = ["p", "d", "q", "const", "ar", "ma", "sigma2", "n_train", "status"]


def _arima_rows(spark, tables_dir):
    return arima.split_rows(tables.prepared_samples(spark, tables_dir))


def arima_fit(spark: SparkSession, tables_dir: str, order=(1, 0, 0)) -> DataFrame:
    """ARIMA(p,d,q) fitted to each data set's training values; too-short series get a status row."""
    models = arima.fit_models(_arima_rows(spark, tables_dir), [tuple(order)])
    return models.select("dataset_id", *MODEL_COLUMNS)


def arima_predict(spark: SparkSession, tables_dir: str, order=(1, 0, 0)) -> DataFrame:
    """Multi-step forecast over each data set's test span from the training fit, no refit."""
    rows = _arima_rows(spark, tables_dir)
    preds = arima.predictions(rows, arima.fit_models(rows, [tuple(order)]))
    return preds.filter(F.col("split") == "test").select("dataset_id", "pos", "date_col", "y", "yhat")


def arima_forecast(spark: SparkSession, tables_dir: str, order=(1, 0, 0), aligned: bool = True) -> DataFrame:
    """Forecast of each data set's holdout span, aligned by true horizon from the end of training.

    ``aligned=False`` scores the holdout against forecasts starting right after training.
    """
    rows = _arima_rows(spark, tables_dir)
    preds = arima.predictions(rows, arima.fit_models(rows, [tuple(order)]), aligned=aligned)
    return preds.filter(F.col("split") == "holdout").select("dataset_id", "pos", "date_col", "y", "yhat")


def arima_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve ARIMA orders per data set scored by test-span MSE, the best one flagged."""
    _, scores, _ = arima.tune(materialize(_arima_rows(spark, tables_dir)))
    return scores


def arima_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the order by test error, refit, report test and holdout MSE; write all tables.

    Models, predictions and scores are written as Parquet under ``out_dir`` (default: a fresh
    folder under the session's checkpoint folder) and the summary is read back from there.
    """
    summary, models, preds, scores = arima.backtest(_arima_rows(spark, tables_dir))
    out = out_dir or job_dir(spark, "arima_backtest", fresh=True)
    models.write.mode("overwrite").parquet(f"{out}/models")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _additive(spark, tables_dir):
    from kubecast.models import additive
    rows = additive.split_rows(tables.prepared_samples(spark, tables_dir))
    return additive, rows


def additive_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additive model (trend plus seasonalities, default priors) fitted to each training span."""
    additive, rows = _additive(spark, tables_dir)
    return additive.fit_models(rows)


def additive_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive-model predictions at each data set's test times, with components and an interval."""
    additive, rows = _additive(spark, tables_dir)
    preds = additive.predict(rows.filter(F.col("split") == "test"), additive.fit_models(rows))
    return preds.drop("split")


def additive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive-model predictions at each data set's holdout times and their mean squared error."""
    additive, rows = _additive(spark, tables_dir)
    preds = additive.predict(rows.filter(F.col("split") == "holdout"), additive.fit_models(rows))
    return additive.with_split_mse(preds).drop("split")


def additive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set: split 70/20/10, fit without tuning, report test and holdout MSE."""
    from kubecast.operators.splits import score_mse
    additive, rows = _additive(spark, tables_dir)
    rows = materialize(rows)
    models = materialize(additive.fit_models(rows))
    preds = additive.predict(rows.filter(F.col("split") != "train"), models)
    mse = score_mse(preds, y="y", by=("split",))
    wide = mse.groupBy("dataset_id").agg(
        F.max(F.when(F.col("split") == "test", F.col("mse"))).alias("test_mse"),
        F.max(F.when(F.col("split") == "holdout", F.col("mse"))).alias("holdout_mse"))
    return models.select("dataset_id", "n_train", "status").join(wide, "dataset_id", "left").select(
        "dataset_id", "n_train", "test_mse", "holdout_mse", "status")


def _recurrent(spark, tables_dir):
    from kubecast.models import recurrent
    scaled = recurrent.scaled_rows(tables.prepared_samples(spark, tables_dir))
    return recurrent, scaled, recurrent.series(scaled)


def lstm_tune(spark: SparkSession, tables_dir: str, epochs: int = 1) -> DataFrame:
    """Units x optimizer grid scored by three-fold cross-validation, and the best refitted.

    One row per candidate; the best one of each data set carries its refitted weights.
    """
    recurrent, _, data = _recurrent(spark, tables_dir)
    scores, models = recurrent.tune_and_fit(materialize(data), epochs=epochs)
    fitted = models.select("dataset_id", "cand", "look_back", *recurrent.WEIGHTS)
    return scores.join(fitted, ["dataset_id", "cand"], "left")


def lstm_fit(spark: SparkSession, tables_dir: str, units: int = 50, optimizer: str = "adam",
             epochs: int = 1) -> DataFrame:
    """The recurrent model fitted to each data set's scaled training windows (given units and optimizer)."""
    recurrent, _, data = _recurrent(spark, tables_dir)
    return _fit_all(recurrent, data, units, optimizer, epochs)


def _fit_all(recurrent, data, units, optimizer, epochs):
    opt = {o.lower(): o for o in recurrent.recurrent_math.OPTIMIZERS}[optimizer.lower()]
    params = data.select("dataset_id", F.lit(recurrent.GRID.index((units, opt))).alias("cand"), F.lit(units).alias("units"),
                         F.lit(opt).alias("optimizer"))
    return recurrent.fit_models(data, params, epochs=epochs)


def lstm_predict(spark: SparkSession, tables_dir: str, units: int = 50, optimizer: str = "adam",
                 epochs: int = 1) -> DataFrame:
    """One-step predictions from actual previous values on all three splits, in original units."""
    recurrent, scaled, data = _recurrent(spark, tables_dir)
    data = materialize(data)
    models = materialize(_fit_all(recurrent, data, units, optimizer, epochs))
    return recurrent.predictions_in_units(scaled, recurrent.predict(data, models))


def lstm_backtest(spark: SparkSession, tables_dir: str, epochs: int = 1) -> DataFrame:
    """Split, scale, window, tune, refit and score the recurrent model; best parameters and three MSEs."""
    from kubecast.models import recurrent
    return recurrent.backtest(tables.prepared_samples(spark, tables_dir), epochs=epochs)[0]
