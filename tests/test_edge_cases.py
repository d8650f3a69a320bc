"""Small hand-built inputs for the decisions that shape the results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from kubecast.operators import explore, features, samples as smp, splits
from kubecast.schema import PREPARED_SAMPLES, SERIES_RECORDS
from kubecast.sources import blocks as blk

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def prepared(spark, values, seconds=None, dataset=1, container="c"):
    seconds = seconds if seconds is not None else [30 * i for i in range(len(values))]
    rows = [(dataset, T0 + dt.timedelta(seconds=s), v, container) for s, v in zip(seconds, values)]
    return spark.createDataFrame(rows, PREPARED_SAMPLES)


def record(name="container_cpu_usage_seconds_total", ns="core", pod="svc-api-0", container="api",
           cname="c1-main", image="api:1", ts=(), vals=(), file_name="20240304 000000-20240304 020000.json"):
    return (file_name, name, ns, pod, container, cname, image, f"/pods/{pod}/{container}", None,
            "10.0.0.1:10250", "kubelet", "node-1", None, list(ts), list(vals))


def column(df, name, order="pos"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_utilization_second_difference_and_rate(spark):
    p = prepared(spark, [0.0, 3.0, 6.0, 12.0, 18.0])
    assert column(features.cpu_utilization(p, order=2), "utilization") == pytest.approx([0, 0, 0, 10, 0])
    assert column(features.cpu_utilization(p, order=1), "utilization") == pytest.approx([0, 10, 10, 20, 20])


def test_counter_reset_stays_negative(spark):
    p = prepared(spark, [10.0, 12.0, 1.0])
    assert column(features.usage_diff(p), "usage_diff") == [None, 2.0, -11.0]
    assert column(features.cpu_utilization(p), "usage_diff") == [0.0, 2.0, -11.0]


def test_zero_time_step_gives_zero(spark):
    p = prepared(spark, [0.0, 3.0, 9.0], seconds=[0, 30, 30])
    assert column(features.cpu_utilization(p, order=1), "utilization")[-1] == 0.0


def test_no_difference_crosses_data_sets(spark):
    a = prepared(spark, [0.0, 30.0], dataset=1)
    b = prepared(spark, [1000.0, 1030.0], seconds=[15, 45], dataset=2)
    out = features.cpu_utilization(a.unionByName(b), order=1).orderBy("dataset_id", "pos").collect()
    assert [r["utilization"] for r in out] == pytest.approx([0, 100, 0, 100])


def test_memory_feature_type_and_unknown_type(spark):
    p = prepared(spark, [1048576.0, 1572864.0])
    assert column(features.engineer_features(p, "memory"), "values") == [1.0, 1.5]
    assert column(features.engineer_features(p, "utilization"), "utilization") == [0.0, 0.0]
    with pytest.raises(ValueError):
        features.engineer_features(p, "gpu")


def test_fill_missing_keeps_infinity(spark):
    p = prepared(spark, [None, float("nan"), float("inf"), 2.0])
    vals = [r["values"] for r in features.fill_missing(p).orderBy("date_col").collect()]
    assert vals == [0.0, 0.0, float("inf"), 2.0]


def test_support_baseline_added_and_absent(spark):
    rows = [
        record(container=None, cname="s1", image="pause:3", ts=[1000, 2000, 3000], vals=[5.0, 2.0, 9.0]),
        record(ts=[1000, 2000], vals=[10.0, 20.0]),
        record(pod="svc-api-9", ts=[1000, 2000], vals=[10.0, 20.0]),
    ]
    df = spark.createDataFrame(rows, SERIES_RECORDS)
    out = smp.add_support_baseline(df, "api").orderBy("metric_pod", "ts_ms").collect()
    by_records = {(r["metric_pod"], r["baseline"]) for r in smp.record_baselines(df).collect()}
    by_samples = {(r["metric_pod"], r["baseline"]) for r in smp.support_baseline(smp.explode_samples(df)).collect()}
    assert by_records == by_samples == {("svc-api-0", 5.0)}
    assert [r["value"] for r in out] == [15.0, 25.0, 10.0, 20.0]


def test_duplicate_seconds(spark):
    rows = [record(pod=f"p{i}", ts=[t], vals=[1.0]) for i, t in enumerate([1000, 1400, 1999])]
    d = explore.find_duplicates(smp.explode_samples(spark.createDataFrame(rows, SERIES_RECORDS))).collect()
    assert [(r["count"], r["extra"]) for r in d] == [(3, 2)]


def test_ragged_record_is_rejected_not_padded(spark):
    rows = [record(ts=[1000, 2000], vals=[1.0]), record(ts=[1000], vals=[1.0]), record(ts=[], vals=[])]
    df = spark.createDataFrame(rows, SERIES_RECORDS)
    assert smp.explode_samples(df).count() == 1
    assert smp.ragged(df).count() == 1


def test_block_selection_and_coverage(spark):
    h = 3600 * 1000
    b = spark.createDataFrame([("a", 12 * h, 14 * h, 1), ("b", 14 * h, 16 * h, 1), ("c", 16 * h, 18 * h, 1),
                               ("junk", None, None, None)], "block_id string, min_time long, max_time long, compaction_level int")
    assert [r[0] for r in blk.select_blocks(b, 13 * h, 17 * h).collect()] == ["b"]
    assert [r[0] for r in blk.select_blocks(b, 14 * h, 16 * h).collect()] == ["b"]
    assert blk.block_coverage(b, 11 * h, 15 * h).first()["covered"] is False
    assert blk.block_coverage(b, 12 * h, 18 * h).first()["covered"] is True


@pytest.mark.parametrize("n,cumulative,additive", [(100, (70, 20, 10), (70, 20, 10)), (19, (13, 4, 2), (13, 3, 3)),
                                                    (720, (504, 144, 72), (503, 144, 73))])
def test_split_sizes(spark, n, cumulative, additive):
    p = prepared(spark, [float(i) for i in range(n)])
    for rule, expected in (("cumulative", cumulative), ("additive", additive)):
        counts = {r["split"]: r["count"] for r in splits.split_rows(p, rule).groupBy("split").count().collect()}
        assert (counts.get("train", 0), counts.get("test", 0), counts.get("holdout", 0)) == expected


def test_window_counts_and_folds(spark):
    p = prepared(spark, [float(i) for i in range(240)])
    w = splits.lookback_windows(p, 10, 1)
    counts = {r["split"]: r["count"] for r in w.groupBy("split").count().collect()}
    assert counts == {"train": 158, "test": 38, "holdout": 14}
    first = w.filter("split = 'train' and window = 1").first()
    assert first["x"] == [float(i) for i in range(10)] and first["y"] == [10.0] and first["target_pos"] == 11
    folds = {r["fold"]: r["count"] for r in splits.cv_folds(p).groupBy("fold").count().collect()}
    assert folds == {1: 53, 2: 53, 3: 52}
    short = splits.lookback_windows(prepared(spark, [float(i) for i in range(100)]), 10, 1)
    assert short.filter("split = 'holdout'").count() == 0


def test_scaling_uses_training_range_only(spark):
    p = prepared(spark, [10.0, 20.0, 10.0, 20.0, 10.0, 20.0, 10.0, 30.0, 30.0, 30.0])
    z = column(splits.minmax_scale(p), "z")
    assert z[:7] == pytest.approx([0, 1, 0, 1, 0, 1, 0]) and z[7:] == pytest.approx([2, 2, 2])
    const = column(splits.minmax_scale(prepared(spark, [5.0] * 10)), "z")
    assert const == pytest.approx([0.0] * 10)


def test_best_lag_tie_takes_earliest(spark):
    # A constant series: every lag forecasts perfectly, so the first candidate wins.
    p = prepared(spark, [3.0] * 40)
    row = splits.best_lag(p, lags=(1, 2, 5)).first()
    assert row["best_lag"] == 1 and row["mse"] == 0.0


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], SERIES_RECORDS)
    d = explore.find_duplicates(smp.explode_samples(empty))
    assert d.count() == 0 and d.columns == ["ts", "count", "extra"]
    from kubecast.operators.records import drop_null_columns, null_profile
    assert drop_null_columns(empty).columns == empty.columns
    assert {r["nulls"] for r in null_profile(empty).collect()} == {0}


def test_pick_duplicate_is_repeatable_and_weighted(spark):
    rows = [(T0 + dt.timedelta(seconds=i), e + 1, e) for i, e in enumerate([1, 1, 98])]
    d = spark.createDataFrame(rows, "ts timestamp_ntz, count long, extra long")
    assert explore.pick_duplicate(d, seed=3).collect() == explore.pick_duplicate(d, seed=3).collect()
    picks = [explore.pick_duplicate(d, seed=s).first()["extra"] for s in range(30)]
    assert picks.count(98) >= 20


def test_describe_small_groups(spark):
    p = prepared(spark, [None, float("nan")], dataset=1).unionByName(
        prepared(spark, [4.0], dataset=2)).unionByName(prepared(spark, [1.0, 3.0, None], dataset=3))
    got = {r["dataset_id"]: r for r in explore.describe_values(p).collect()}
    assert got[1]["n"] == 0 and got[1]["mean"] is None and got[1]["p50"] is None
    assert got[2]["n"] == 1 and got[2]["std"] is None and (got[2]["p25"], got[2]["p50"], got[2]["p75"]) == (4.0, 4.0, 4.0)
    assert (got[3]["p25"], got[3]["p50"], got[3]["p75"]) == (1.5, 2.0, 2.5)


def test_profile_counts_ragged_records_apart(spark):
    rows = [record(ts=[1000, 2000, 3000], vals=[1.0, float("nan"), float("inf")]),
            record(ts=[1000, 2000], vals=[5.0]), record(ts=[], vals=[])]
    p = explore.profile_metrics(spark.createDataFrame(rows, SERIES_RECORDS)).first()
    assert (p["records"], p["samples"], p["bad_samples"], p["ragged"]) == (3, 3, 2, 1)
    assert (p["min"], p["max"], p["mean"]) == (1.0, 1.0, 1.0)


def test_overlay_keeps_every_row(spark):
    p = prepared(spark, [float(i) for i in range(10)])
    rows = splits.assign_splits(p, "cumulative")
    preds = spark.createDataFrame([(1, 9, 8.5), (1, 10, 9.5)], "dataset_id long, pos long, yhat double")
    out = splits.overlay(rows, preds).orderBy("pos").collect()
    assert len(out) == 10 and [r["yhat"] for r in out][-3:] == [None, 8.5, 9.5]
    assert [r["split"] for r in out][-1] == "holdout"
