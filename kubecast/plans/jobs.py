"""End-to-end jobs: prepare a stored data set, train on stored data sets, persist and apply models."""

from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kubecast.functions.labels import short_label
from kubecast.functions.times import ms_to_second
from kubecast.models import additive, arima, materialize, recurrent, store
from kubecast.operators import features, records as rec, samples as smp
from kubecast.plans.blocks import ingest_blocks
from kubecast.operators.splits import assign_splits, score_mse, with_splits
from kubecast.plans.records import DEFAULT_CONTAINER, DEFAULT_METRIC, DEFAULT_NAMESPACE, DEFAULT_WORKLOAD
from kubecast.schema import LABEL_COLUMNS
from kubecast.session import job_dir
from kubecast.sources import tables
from kubecast.sources.files import read_samples, read_series_json, write_samples

FAMILIES = ("arima", "additive", "lstm")
SAMPLE_COLUMNS = ["date_col", "ts_ms", "values", "container"]
SAMPLE_SCHEMA = "date_col timestamp_ntz, ts_ms long, values double, container string"


def select_records(records: DataFrame, namespace: str, prefix: str, level: str, container: str | None, metric: str,
                   pod: str | None) -> DataFrame:
    """The series records a data set is made of: plain label predicates, which reach the Parquet scan.

    For level 'app+support' the sandbox records stay, as their baseline is added later.
    """
    r = rec.filter_metric(rec.filter_workload(rec.filter_namespace(records, namespace), prefix), metric)
    r = rec.filter_pod(r, pod)
    return r if level == "app+support" else rec.filter_level(r, level, container)


def prepare_samples(records: DataFrame, namespace: str = DEFAULT_NAMESPACE, prefix: str = DEFAULT_WORKLOAD,
                    level: str = "app", container: str | None = DEFAULT_CONTAINER, metric: str = DEFAULT_METRIC,
                    pod: str | None = None, feature_type: str | None = "cpu", keep=(), observe=None) -> DataFrame:
    """Series records -> a sample table: date_col, ts_ms, values, container (short name label).

    One lazy plan: label filters (pushed into the scan), the explode, then the feature type.
    For level 'app+support' the pod sandbox baseline is added to the application samples.
    ``keep`` names labels to keep as well; ``observe`` is an observation that counts the
    selected records with arrays of unequal length.
    """
    kind = features.normalize_feature_type(feature_type)
    if kind == "cpu_utilization":
        raise ValueError("cpu utilization is engineered on a stored data set, not while preparing it")
    r = select_records(records, namespace, prefix, level, container, metric, pod)
    if observe is not None:
        r = smp.observe_ragged(r, observe)
    if level == "app+support":
        samples = smp.add_support_baseline(rec.filter_level(r, "app+support"), container)
    else:
        samples = smp.explode_samples(r)
    values = F.col("value") / F.lit(1048576.0) if kind == "memory" else F.col("value")
    return samples.select(*keep, ms_to_second("ts_ms").alias("date_col"), "ts_ms", values.alias("values"),
                          short_label("metric_name").alias("container"))


def prepare_dataset(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE,
                    prefix: str = DEFAULT_WORKLOAD, level: str = "app", container: str | None = DEFAULT_CONTAINER,
                    metric: str = DEFAULT_METRIC, pod: str | None = None, feature_type: str | None = "cpu",
                    out_dir: str | None = None, by: str | None = None) -> DataFrame:
    """Prepare stored data sets from the series records and write them with a manifest.

    All selected samples are one data set, or one per value of the label ``by`` (such as
    'metric_id').  They are written as Parquet to ``<out_dir>/samples/dataset=<name>/metric=<metric>``
    with their ``dataset_id``, so the folder reads as one partitioned table and
    ``train_saved_dataset`` trains from it.  A rerun replaces its data sets, also when nothing is
    left of them, and leaves others alone.  The manifest (dataset_id, metric, namespace, prefixes,
    level, feature type, label value, first and last time, rows, selected records rejected for
    ragged arrays) goes to ``<out_dir>/manifest``.  Returns the stored samples.
    """
    out = out_dir or job_dir(spark, "datasets")
    name = "|".join(str(x) for x in (metric, namespace, prefix, level, container or "", pod or "", feature_type or "none", *([by] if by else [])))
    ragged = Observation("ragged_records")
    samples = prepare_samples(tables.series_records(spark, tables_dir), namespace, prefix, level, container, metric, pod,
                              feature_type, keep=[by] if by else (), observe=ragged)
    label = F.col(by) if by else F.lit(None).cast("string")
    dataset_id = F.xxhash64(F.lit(name), label)
    folder = f"dataset={quote(name, safe='')}"
    stored = f"{out}/samples/{folder}/metric={quote(metric, safe='')}"
    write_samples(samples.select(dataset_id.alias("dataset_id"), label.alias("label"), *SAMPLE_COLUMNS), stored, partition_by=(), whole=True)
    written = spark.read.schema(f"dataset_id long, label string, {SAMPLE_SCHEMA}").parquet(stored)
    groups = written.groupBy("dataset_id", "label") if by else written.groupBy()
    manifest = groups.agg(F.count(F.lit(1)).alias("rows"), F.min("date_col").alias("first_ts"),
                          F.max("date_col").alias("last_ts")).select(
        (F.col("dataset_id") if by else dataset_id).alias("dataset_id"), F.lit(metric).alias("metric"),
        F.lit(namespace).alias("namespace"), F.lit(prefix).alias("pod_prefix"), F.lit(pod).cast("string").alias("extra_pod_prefix"),
        F.lit(level).alias("level"), F.lit(feature_type).cast("string").alias("feature_type"),
        (F.col("label") if by else label).alias("label"), "first_ts", "last_ts", "rows",
        F.lit(ragged.get.get("ragged_records", 0)).cast("long").alias("rejected_records"),
        F.current_timestamp().alias("created_at"))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest/{folder}")
    return written.select(*SAMPLE_COLUMNS)


def fit_family(prepared: DataFrame, family: str, epochs: int = 1, target: str = "values"):
    """(stored models, predictions over test and holdout) for one family, tuned where it tunes.

    ``target`` names the column to forecast, such as an engineered 'utilization'.
    """
    prepared = features.with_target(prepared, target)
    if family == "arima":
        summary, models, preds, _ = arima.backtest(arima.split_rows(prepared))
        models = models.drop("grid_index")
        preds = preds.select("dataset_id", "split", "pos", "date_col", "y", "yhat")
    elif family == "additive":
        rows = materialize(additive.split_rows(prepared))
        models = materialize(additive.fit_models(rows))
        preds = additive.predict(rows.filter(F.col("split") != "train"), models).select(
            "dataset_id", "split", "pos", "date_col", "y", "yhat")
    elif family == "lstm":
        _, models, preds, _ = recurrent.backtest(prepared, epochs=epochs)
        preds = preds.filter(F.col("split") != "train")
    else:
        raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")
    return store.to_stored(models, family), preds.withColumn("kind", F.lit(family))


def train_models(prepared: DataFrame, family: str, models_dir: str, epochs: int = 1, target: str = "values") -> DataFrame:
    """Back-test one family on every data set, persist its models, return scores per data set."""
    stored, preds = fit_family(prepared, family, epochs, target)
    store.write_models(stored, models_dir)
    mse = store.scores(preds)
    wide = mse.groupBy("dataset_id", "kind").agg(
        F.max(F.when(F.col("split") == "test", F.col("mse"))).alias("test_mse"),
        F.max(F.when(F.col("split") == "holdout", F.col("mse"))).alias("holdout_mse"))
    saved = store.read_models(prepared.sparkSession, models_dir).filter(F.col("kind") == family)
    return saved.select("dataset_id", "kind", "params", "n_train", "status").join(
        wide, ["dataset_id", "kind"], "left")


def write_models(spark: SparkSession, tables_dir: str, family: str = "arima", out_dir: str | None = None) -> DataFrame:
    """Fit a family on every stored data set and persist the models; returns the reloaded table."""
    path = out_dir or job_dir(spark, "models", fresh=True)
    stored, _ = fit_family(tables.prepared_samples(spark, tables_dir), family)
    store.write_models(stored, path)
    return store.read_models(spark, path)


def apply_saved_models(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                       family: str = "arima") -> DataFrame:
    """Reload persisted models and forecast their data sets' test and holdout spans, no refit.

    Without ``models_dir`` the family is first fitted and persisted to a fresh folder, then
    reloaded from there.  Each prediction row carries the data set's metric and level.
    """
    if models_dir is None:
        models_dir = job_dir(spark, "models", fresh=True)
        stored, _ = fit_family(tables.prepared_samples(spark, tables_dir), family)
        store.write_models(stored, models_dir)
    saved = store.read_models(spark, models_dir)
    preds = store.apply_models(saved, tables.prepared_samples(spark, tables_dir))
    manifest = tables.datasets(spark, tables_dir).select("dataset_id", "metric", "level")
    return preds.join(manifest, "dataset_id", "left")


def train_saved_dataset(spark: SparkSession, tables_dir: str, family: str = "arima",
                        models_dir: str | None = None, epochs: int = 1, dataset_id: int | None = None,
                        target: str = "values", saved: str | None = None) -> DataFrame:
    """Back-test the chosen family on the stored data sets; scores per data set, models persisted.

    The data sets are those of ``tables_dir``, or with ``saved`` those that ``prepare_dataset``
    wrote under that folder.  ``dataset_id`` picks one, by default all are trained.  Every data set
    is trained on its stored values, whatever feature type it was built with; the manifest's
    metric, level and feature type label the result.
    """
    path = models_dir or job_dir(spark, "models", fresh=True)
    prepared = read_samples(spark, f"{saved}/samples") if saved else tables.prepared_samples(spark, tables_dir)
    manifest = spark.read.parquet(f"{saved}/manifest") if saved else tables.datasets(spark, tables_dir)
    if dataset_id is not None:
        prepared = prepared.filter(F.col("dataset_id") == dataset_id)
    result = train_models(prepared, family, path, epochs, target)
    return result.join(manifest.select("dataset_id", "metric", "level", "feature_type"), "dataset_id", "left")


def forecast_saved(spark: SparkSession, saved: str, family: str = "arima") -> DataFrame:
    """Forecast the test and holdout spans of every data set that ``prepare_dataset`` saved.

    Reads only the saved samples and their manifest.  The order or settings are chosen on the test
    span, and every forecast starts from the end of training.  Models, and errors of both spans,
    are written to ``models`` and ``scores`` beside the samples.  One row per sample, with the
    label value of its data set; yhat is NULL in training and where no model can be fitted.
    """
    prepared = read_samples(spark, f"{saved}/samples", times="milliseconds")
    samples = materialize(assign_splits(prepared, "cumulative"))
    models, preds = _span_forecasts(samples.drop("container"), family)
    preds = materialize(preds)
    store.write_models(models, f"{saved}/models")
    score_mse(preds, y="y").write.mode("overwrite").parquet(f"{saved}/scores/kind={family}")
    labels = spark.read.parquet(f"{saved}/manifest").select("dataset_id", "label")
    return samples.join(preds.select("dataset_id", "pos", "yhat"), ["dataset_id", "pos"], "left").join(labels, "dataset_id").select(
        "label", F.col("pos").cast("long").alias("pos"), F.date_trunc("second", "date_col").cast("timestamp_ntz").alias("date_col"),
        "values", "container", "split", "yhat")


def train_from_path(spark: SparkSession, tables_dir: str, family: str = "arima", container: str = DEFAULT_CONTAINER,
                    out_dir: str | None = None) -> DataFrame:
    """Save a workload's samples as one data set per container, then train each from the saved path."""
    out = out_dir or job_dir(spark, "saved_datasets", fresh=True)
    prepare_dataset(spark, tables_dir, container=container, by="metric_id", out_dir=out)
    return forecast_saved(spark, out, family).withColumnRenamed("label", "metric_id")


SERIES_LABELS = [c for c in LABEL_COLUMNS if c != "metric___name__"]


def run_full_job(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                 namespace: str = DEFAULT_NAMESPACE, prefix: str = DEFAULT_WORKLOAD, level: str = "app",
                 container: str = DEFAULT_CONTAINER, metric: str = DEFAULT_METRIC, feature_type: str = "cpu",
                 engineer: str = "utilization", target: str = "values", family: str = "arima",
                 out_dir: str | None = None) -> DataFrame:
    """Select and export blocks, prepare samples from them, engineer features, store, back-test, persist.

    Every series is a data set of its own, so each gets its own model and the work spreads with
    their number.  Only the blocks selected by this run are read back; by default that is the
    whole catalog.  The stored table keeps the engineered columns, and ``target`` names the
    column to forecast.  Returns the scores of each series' model with the pod and container.
    """
    out = out_dir or job_dir(spark, "runs", fresh=True)
    blocks = ingest_blocks(spark, tables_dir, start, end, out_dir=f"{out}/blocks")
    names = [r["file_name"] for r in blocks.select("file_name").distinct().collect()]
    exported = read_series_json(spark, [f"{out}/blocks/{n}" for n in names] or f"{out}/blocks")
    samples = prepare_samples(exported, namespace, prefix, level, container, metric, None, feature_type, keep=SERIES_LABELS)
    key = F.xxhash64(*SERIES_LABELS).alias("dataset_id")
    prepared = features.engineer_features(samples.select(key, "date_col", "values", "container"), engineer)
    prepared.write.mode("overwrite").parquet(f"{out}/prepared_samples")
    series = samples.select(key, *SERIES_LABELS).distinct()
    series.write.mode("overwrite").parquet(f"{out}/series")
    stored = spark.read.schema(prepared.schema).parquet(f"{out}/prepared_samples")
    scores = train_models(stored, family, f"{out}/models", target=target)
    labels = spark.read.schema(series.schema).parquet(f"{out}/series").select("dataset_id", "metric_pod", "metric_name")
    return scores.join(labels, "dataset_id", "left")


def _span_forecasts(rows: DataFrame, family: str, epochs: int = 1) -> tuple[DataFrame, DataFrame]:
    """(stored models, forecasts): every row after training forecast from the end of training.

    ``rows`` carry their split; no family is fed values after the training span.
    """
    if family == "arima":
        models, scores, steps = arima.tune(rows)
        chosen = scores.filter("best").select("dataset_id", "grid_index")
        preds = arima.pair_forecasts(rows, steps.join(chosen, ["dataset_id", "grid_index"]))
        models = models.join(chosen, ["dataset_id", "grid_index"]).drop("grid_index")
    elif family == "additive":
        models = materialize(additive.fit_models(rows))
        preds = additive.predict(rows.filter(F.col("split") != "train"), models)
    else:
        scaled = materialize(recurrent.scaled_splits(rows))
        data = materialize(recurrent.series(scaled))
        _, models = recurrent.tune_and_fit(data, epochs=epochs)
        preds = recurrent.predictions_in_units(scaled, recurrent.forecast(data, models))
    return store.to_stored(models, family), preds.select("dataset_id", "split", "pos", "date_col", "y", "yhat")


def compare_model_families(spark: SparkSession, tables_dir: str, epochs: int = 1,
                           models_dir: str | None = None) -> DataFrame:
    """Back-test every model family on every stored data set; test and holdout MSE side by side.

    All families forecast the same rows over the same horizon, from the end of the training
    span.  One row per data set: each family's test and holdout error, and the family with the
    lowest holdout error (the earliest of arima, additive, lstm on ties).  All models are
    persisted to one model table, partitioned by family.
    """
    path = models_dir or job_dir(spark, "models", fresh=True)
    prepared = tables.prepared_samples(spark, tables_dir)
    rows = materialize(additive.split_rows(prepared))
    result = rows.select("dataset_id").distinct()
    for family in FAMILIES:
        stored, preds = _span_forecasts(rows, family, epochs)
        store.write_models(stored, path)
        mse = score_mse(preds, y="y").groupBy("dataset_id").agg(*[
            F.max(F.when(F.col("split") == s, F.col("mse"))).alias(f"{family}_{s}_mse") for s in ("test", "holdout")])
        result = result.join(mse, "dataset_id", "left")
    ranked = F.array_min(F.filter(F.array(*[
        F.struct(F.col(f"{family}_holdout_mse").alias("mse"), F.lit(i).alias("i"), F.lit(family).alias("family"))
        for i, family in enumerate(FAMILIES)]), lambda c: c["mse"].isNotNull() & ~F.isnan(c["mse"])))
    return result.withColumn("best_family", ranked["family"])


def forecast_utilization(spark: SparkSession, tables_dir: str, dataset_id: int | None = None, target: str = "utilization",
                         family: str = "arima", out_dir: str | None = None) -> DataFrame:
    """Forecast CPU utilization itself for the data sets prepared for it, engineered columns kept.

    The model is tuned on the test span and forecasts from the end of the training span.  The
    table with its forecasts, the models and the test and holdout errors are written under
    ``out_dir``; the table is returned.
    """
    out = out_dir or job_dir(spark, "utilization_forecasts", fresh=True)
    chosen = tables.datasets(spark, tables_dir).filter(F.col("feature_type").isin("utilization", "cpu_utilization"))
    if dataset_id is not None:
        chosen = chosen.filter(F.col("dataset_id") == dataset_id)
    prepared = tables.prepared_samples(spark, tables_dir).join(chosen.select("dataset_id").distinct(), "dataset_id", "left_semi")
    table = features.cpu_utilization(prepared).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("dataset_id")))
    table = materialize(with_splits(table, "cumulative"))
    rows = table.select("dataset_id", "pos", "date_col", F.col(target).alias("values"), "split", "a", "b", "n")
    stored, preds = _span_forecasts(rows, family)
    preds = materialize(preds)
    store.write_models(stored, f"{out}/models")
    score_mse(preds, y="y").write.mode("overwrite").parquet(f"{out}/scores")
    result = table.join(preds.select("dataset_id", "pos", "yhat"), ["dataset_id", "pos"], "left").select(
        "dataset_id", F.col("pos").cast("long").alias("pos"), "date_col", "container", "values", "time_diff", "usage_diff",
        "utilization", "split", "yhat")
    result.write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.schema(result.schema).parquet(f"{out}/forecasts")


def forecast_ahead(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every stored data set beyond its last sample, for capacity planning.

    The ARIMA order that forecasts the test span best is refitted on the whole history and
    looks ahead as many steps as the holdout has, at the data set's mean distance in time.  The
    refitted models are written under ``out_dir``.
    """
    out = out_dir or job_dir(spark, "forecasts_ahead", fresh=True)
    rows = materialize(arima.split_rows(tables.prepared_samples(spark, tables_dir)))
    _, scores, _ = arima.tune(rows)
    models = materialize(arima.refit(rows, scores.filter("best")))
    store.write_models(store.to_stored(models.drop("grid_index"), "arima"), f"{out}/models")
    sets = rows.groupBy("dataset_id").agg(
        F.max("n").alias("n"), (F.max("n") - F.max("b")).alias("horizon"), F.min("date_col").alias("first"), F.max("date_col").alias("last"))
    steps = sets.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "horizon")).alias("step"))
    span = F.timestamp_diff("SECOND", F.col("first"), F.col("last"))
    ahead = F.when(F.col("n") > 1, F.floor(F.col("step") * span / (F.col("n") - 1))).otherwise(F.lit(0))
    paths = arima.forecast_steps(models, sets.select("dataset_id", "horizon")).select("dataset_id", F.col("h").alias("step"), "yhat")
    fitted = models.filter("status = 'ok'").select("dataset_id", "p", "d", "q")
    return steps.join(fitted, "dataset_id", "left").join(paths, ["dataset_id", "step"], "left").select(
        "dataset_id", "step", F.timestamp_add("SECOND", ahead, F.col("last")).alias("date_col"), "p", "d", "q", "yhat")


# The stored samples of prepare_dataset with its default parameters.
PREPARE_DATASET_SQL = """
SELECT epoch_ms((ts_ms // 1000) * 1000) AS date_col, ts_ms, value AS "values",
       CASE WHEN metric_name IS NULL THEN 'None'
            WHEN length(metric_name) > 7 THEN substr(metric_name, 1, 7) || '..'
            ELSE metric_name END AS container
FROM (SELECT *, unnest(timestamps) AS ts_ms, unnest("values") AS value
      FROM series_records WHERE len(timestamps) = len("values"))
WHERE metric_namespace = 'corenet' AND starts_with(metric_pod, 'ngc-amf') AND metric_container = 'amf'
  AND metric___name__ = 'container_cpu_usage_seconds_total'
"""
