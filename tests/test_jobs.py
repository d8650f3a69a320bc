"""End-to-end jobs: preparation, per-series training and the comparison of model families."""

import datetime as dt
import math
import os
import threading

import numpy as np
import pytest

from kubecast.plans import forecasting, jobs
from kubecast.schema import BLOCKS, PREPARED_SAMPLES, SERIES_RECORDS

START = 1_709_510_400_000  # 2024-03-04 00:00 UTC
NAME = "20240304 000000-20240304 020000.json"


def record(pod, values, metric="container_cpu_usage_seconds_total", times=None):
    times = times or [START + 30_000 * i for i in range(len(values))]
    return (NAME, metric, "corenet", pod, "amf", f"k8s_amf_{pod}", "img", f"/pods/{pod}", None, "10.0.0.1:10250",
            "kubelet", "node", None, times, [float(v) for v in values])


def write_tables(spark, folder, records):
    spark.createDataFrame(records, SERIES_RECORDS).write.parquet(f"{folder}/series_records.parquet")
    spark.createDataFrame([("a", START, START + 7_200_000, 1)], BLOCKS).write.parquet(f"{folder}/blocks.parquet")
    return str(folder)


def test_full_job_trains_one_model_per_series(spark, tmp_path):
    rng = np.random.default_rng(8)
    usage = lambda: np.cumsum(rng.uniform(1, 5, 200))
    tables = write_tables(spark, tmp_path / "in", [record("ngc-amf-1", usage()), record("ngc-amf-2", usage()), record("other", usage())])
    out = str(tmp_path / "out")
    scores = jobs.run_full_job(spark, tables, out_dir=out).collect()
    assert sorted(r["metric_pod"] for r in scores) == ["ngc-amf-1", "ngc-amf-2"]
    assert all(r["status"] == "ok" and r["holdout_mse"] >= 0 for r in scores)
    assert {"time_diff", "usage_diff", "utilization"} <= set(spark.read.parquet(f"{out}/prepared_samples").columns)
    other = jobs.run_full_job(spark, tables, target="utilization", out_dir=str(tmp_path / "util")).collect()
    assert {r["holdout_mse"] for r in scores}.isdisjoint(r["holdout_mse"] for r in other)


def test_prepared_data_set_filters_at_the_scan_and_may_be_empty(spark, tmp_path, capsys):
    tables = write_tables(spark, tmp_path / "in", [record("ngc-amf-1", [1, 2]), record("ngc-amf-1", [1, 2], times=[START])])
    records = spark.read.schema(SERIES_RECORDS).parquet(f"{tables}/series_records.parquet")
    from pyspark.sql import Observation
    jobs.prepare_samples(records, observe=Observation("ragged")).explain("formatted")
    assert "EqualTo(metric___name__,container_cpu_usage_seconds_total)" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert jobs.prepare_dataset(spark, tables, out_dir=out).count() == 2
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    assert [(r["rows"], r["rejected_records"]) for r in manifest] == [(2, 1)]
    assert jobs.prepare_dataset(spark, tables, prefix="none", out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/samples").count() == 2
    # A rerun that keeps nothing leaves nothing of the earlier data set.
    emptied = write_tables(spark, tmp_path / "emptied", [record("other", [1, 2])])
    assert jobs.prepare_dataset(spark, emptied, out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/samples").count() == 0


def test_families_are_compared_over_the_same_span(spark, tmp_path):
    start = dt.datetime(2024, 3, 4)
    rng = np.random.default_rng(9)
    rows = []
    for i in range(24 * 14):
        # Data set 1 repeats every day around a trend; data set 2 falls back to its level at once.
        daily = 100 + i / 10 + 30 * math.sin(2 * math.pi * i / 24) + rng.normal()
        rows += [(1, start + dt.timedelta(hours=i), daily, "c"), (2, start + dt.timedelta(hours=i), 50.0, "c")]
    spark.createDataFrame(rows, PREPARED_SAMPLES).write.parquet(f"{tmp_path}/prepared_samples.parquet")
    found = {r["dataset_id"]: r for r in jobs.compare_model_families(spark, str(tmp_path)).collect()}
    assert found[1]["best_family"] == "additive" and found[2]["best_family"] == "arima"
    assert found[2]["arima_holdout_mse"] < 1e-12


def test_one_stored_data_set_can_be_trained(spark, sf0001, tmp_path):
    prepared = spark.read.parquet(os.path.join(sf0001, "prepared_samples.parquet"))
    chosen = prepared.groupBy("dataset_id").count().orderBy("count", ascending=False).first()["dataset_id"]
    got = jobs.train_saved_dataset(spark, sf0001, dataset_id=chosen, models_dir=str(tmp_path / "m")).collect()
    assert [r["dataset_id"] for r in got] == [chosen]


def test_forecasts_beyond_the_last_sample(spark, tmp_path):
    start, rng = dt.datetime(2024, 3, 4), np.random.default_rng(10)
    noise = np.cumsum(rng.normal(size=101))
    rows = []
    for i in range(101):
        at = start + dt.timedelta(seconds=30 * i)
        rows += [(1, at, 7.0, "c"), (2, at, float(noise[i]), "c"), (3, at, float(noise[i]) + 500, "c")]
    rows.append((4, start, None, "c"))
    spark.createDataFrame(rows, PREPARED_SAMPLES).write.parquet(f"{tmp_path}/prepared_samples.parquet")
    found = {(r["dataset_id"], r["step"]): r for r in jobs.forecast_ahead(spark, str(tmp_path)).collect()}
    assert len(found) == 3 * (101 - math.floor(101 * 0.9)) + 1
    assert found[1, 3]["date_col"] == start + dt.timedelta(seconds=30 * 103) and abs(found[1, 3]["yhat"] - 7) < 1e-9
    assert all(abs(found[2, k]["yhat"] + 500 - found[3, k]["yhat"]) < 1e-3 for k in range(1, 11))
    assert found[4, 1]["p"] is None and found[4, 1]["yhat"] is None and found[4, 1]["date_col"] == start


def test_utilization_is_forecast_without_the_holdout(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    import shutil
    first = jobs.forecast_utilization(spark, sf001, out_dir=str(tmp_path / "a"))
    assert first.count() > 0 and first.filter("split = 'train' AND yhat IS NOT NULL").count() == 0
    assert spark.read.parquet(str(tmp_path / "a/scores")).count() > 0
    changed = tmp_path / "changed"
    os.makedirs(changed)
    shutil.copy(os.path.join(sf001, "datasets.parquet"), changed)
    held = first.groupBy("dataset_id").agg(F.min(F.when(F.col("split") == "holdout", F.col("date_col"))).alias("from"))
    prepared = spark.read.parquet(os.path.join(sf001, "prepared_samples.parquet")).join(held, "dataset_id")
    later = F.when(F.col("date_col") > F.col("from"), F.col("values") * 3).otherwise(F.col("values"))
    prepared.select("dataset_id", "date_col", later.alias("values"), "container").write.parquet(f"{changed}/prepared_samples.parquet")
    second = jobs.forecast_utilization(spark, str(changed), out_dir=str(tmp_path / "b"))
    both = first.alias("x").join(second.alias("y"), ["dataset_id", "pos"])
    assert both.filter("abs(x.yhat - y.yhat) > 1e-6 * (1 + abs(x.yhat)) OR (x.yhat IS NULL) <> (y.yhat IS NULL)").count() == 0


def test_saved_data_sets_are_trained_from_their_path_alone(spark, tmp_path):
    rng = np.random.default_rng(11)
    usage = [np.cumsum(rng.uniform(1, 5, 120)) for _ in range(2)]
    rows = [record("ngc-amf-1", usage[0]), record("ngc-amf-2", usage[1]), record("ngc-amf-3", [1.0, 2.0])]
    tables = write_tables(spark, tmp_path / "in", rows)
    out = str(tmp_path / "out")
    jobs.prepare_dataset(spark, tables, by="metric_id", out_dir=out)
    missing = str(tmp_path / "no such tables")
    for family, fitted in (("arima", 2), ("additive", 3)):  # no order fits two samples
        scores = {r["dataset_id"]: r for r in jobs.train_saved_dataset(spark, missing, family, saved=out).collect()}
        assert len(scores) == fitted and {r["metric"] for r in scores.values()} == {"container_cpu_usage_seconds_total"}
    found = jobs.forecast_saved(spark, out).collect()
    by_label = {label: [r for r in found if r["label"] == label] for label in ("/pods/ngc-amf-1", "/pods/ngc-amf-2", "/pods/ngc-amf-3")}
    assert [len(v) for v in by_label.values()] == [120, 120, 2]
    assert all((r["yhat"] is None) == (r["split"] == "train") for r in by_label["/pods/ngc-amf-1"])
    assert all(r["yhat"] is None for r in by_label["/pods/ngc-amf-3"])
    assert spark.read.parquet(f"{out}/scores").filter("split = 'holdout'").count() == 2
    # Neither other data sets nor the holdout change a forecast.
    usage[0][108:] += 50
    changed = write_tables(spark, tmp_path / "changed", [record("ngc-amf-1", usage[0])])
    again = {r["pos"]: r for r in jobs.train_from_path(spark, changed, out_dir=str(tmp_path / "again")).collect()}
    assert all(again[r["pos"]]["yhat"] == r["yhat"] for r in by_label["/pods/ngc-amf-1"])
    assert again[120]["metric_id"] == "/pods/ngc-amf-1" and again[120]["values"] == usage[0][119]


# Microseconds that a made-up CPU counter grows by between scrapes; the row after the nineteenth step repeats it.
GROWTH = [
    2121044, 2253421, 2384632, 194486, 72386, 571484, 947681, 117865, 179602, 1237713, 1034771, 156524, 1641044, 1286915, 643370,
    2348627, 72855, 70540, 0, 2150036, 2200403, 594121, 10630, 1547019, 1851162, 1134117, 1113165, 1172592, 518459, 70797,
    1036202, 1905656, 1579044, 2002375, 458388, 1612424, 1320619, 725152, 2180007, 4930, 1540861, 1344975, 2267391, 596658, 2081078,
    1162967, 668425, 2169751, 1493993, 2384253, 774328, 578120, 372373, 2304349, 2109520, 1258022, 2141348, 151036, 1326705,
]


@pytest.mark.parametrize("query", [forecasting.additive_backtest, forecasting.additive_fit, forecasting.additive_forecast, forecasting.additive_predict, jobs.compare_model_families])
def test_additive_jobs_fit_a_short_counter_with_a_repeated_row(spark, tmp_path, query):
    values = [25355.95607, *(25355.95607 + np.cumsum(GROWTH) / 1e6).round(6).tolist()]
    times = [dt.datetime(2024, 3, 4) + dt.timedelta(seconds=30 * (i - (i > 18))) for i in range(len(values))]
    rows = [(1, t, v, "amf") for t, v in zip(times, values)]
    spark.createDataFrame(rows, PREPARED_SAMPLES).write.parquet(f"{tmp_path}/prepared_samples.parquet")
    assert {r["dataset_id"] for r in query(spark, str(tmp_path)).collect()} == {1}


@pytest.mark.parametrize("query", [forecasting.additive_fit, forecasting.additive_forecast, forecasting.additive_predict, jobs.compare_model_families])
def test_additive_jobs_end_when_rounding_leads_in_a_circle(spark, tmp_path, query, circling_series):
    seconds, values = circling_series  # the training span; 14 rows more make it 70 %
    seconds, values = seconds + [900.0 + 30 * i for i in range(14)], values + [values[-1]] * 14
    rows = [(1, dt.datetime(2024, 3, 4) + dt.timedelta(seconds=s), v, "amf") for s, v in zip(seconds, values)]
    spark.createDataFrame(rows, PREPARED_SAMPLES).write.parquet(f"{tmp_path}/prepared_samples.parquet")
    late = threading.Timer(90, spark.sparkContext.cancelAllJobs)
    late.start()
    try:
        assert {r["dataset_id"] for r in query(spark, str(tmp_path)).collect()} == {1}
    finally:
        late.cancel()


def write_almost_straight(spark, folder, series):
    seconds, values = series  # the training span; 11 rows more make it 70 %
    seconds, values = seconds + [seconds[-1] + 30 * i for i in range(1, 12)], values + [values[-1]] * 11
    rows = [(1, dt.datetime(2024, 3, 4) + dt.timedelta(seconds=s), v, "amf") for s, v in zip(seconds, values)]
    spark.createDataFrame(rows, PREPARED_SAMPLES).write.parquet(f"{folder}/prepared_samples.parquet")


@pytest.mark.parametrize("query", [forecasting.additive_forecast, forecasting.additive_predict])
def test_additive_forecasts_of_an_almost_straight_series_go_on_from_it(spark, tmp_path, query, almost_straight_series):
    write_almost_straight(spark, tmp_path, almost_straight_series)
    found = query(spark, str(tmp_path)).collect()
    assert found and all(abs(r["yhat"] - r["y"]) < 30 for r in found)


def test_additive_errors_on_an_almost_straight_series_are_compared(spark, tmp_path, almost_straight_series):
    write_almost_straight(spark, tmp_path, almost_straight_series)
    found = jobs.compare_model_families(spark, str(tmp_path)).collect()
    assert [r["dataset_id"] for r in found] == [1] and found[0]["additive_test_mse"] < 900 and found[0]["additive_holdout_mse"] < 900
