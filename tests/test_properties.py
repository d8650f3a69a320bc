"""Properties that must hold for any input: partitions, identities and order independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kubecast.operators import features, splits
from kubecast.schema import PREPARED_SAMPLES

T0 = dt.datetime(2024, 3, 4)
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.integers(-5, 5).map(float))
series = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), values), min_size=0, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions=3):
    data = [(ds, T0 + dt.timedelta(seconds=30 * s), v, "c") for ds, s, v in rows]
    return spark.createDataFrame(data, PREPARED_SAMPLES).repartition(partitions)


@SETTINGS
@given(rows=series)
def test_splits_partition_rows(spark, rows):
    df = frame(spark, rows)
    for rule in ("cumulative", "additive"):
        out = splits.split_rows(df, rule)
        assert out.count() == len(rows)
        assert out.select("dataset_id", "pos").distinct().count() == len(rows)


@SETTINGS
@given(rows=series)
def test_scale_then_unscale_is_identity(spark, rows):
    out = splits.minmax_unscale(frame(spark, rows)).join(
        splits.minmax_scale(frame(spark, rows)).select("dataset_id", "pos", "values"), ["dataset_id", "pos"])
    # Rounding error grows with the magnitude of the data, not of the single value.
    scale = max([abs(v) for _, _, v in rows if v is not None and v == v] + [1.0])
    for r in out.collect():
        v, back = r["values"], r["back"]
        if v is None or back is None:
            continue
        if v != v:
            assert back != back
        else:
            assert abs(back - v) <= 1e-9 * scale


@SETTINGS
@given(rows=series)
def test_features_ignore_partitioning(spark, rows):
    a = features.cpu_utilization(frame(spark, rows, 1)).orderBy("dataset_id", "pos").collect()
    b = features.cpu_utilization(frame(spark, rows, 5)).orderBy("dataset_id", "pos").collect()
    assert [tuple(map(str, r)) for r in a] == [tuple(map(str, r)) for r in b]


@SETTINGS
@given(rows=series)
def test_holdout_never_changes_training_range(spark, rows):
    df = frame(spark, rows)
    fit = {r["dataset_id"]: (r["lo"], r["hi"]) for r in splits.minmax_fit(df).collect()}
    tail = splits.assign_splits(df, "additive").withColumn(
        "values", F.when(F.col("split") == "holdout", F.lit(1e9)).otherwise(F.col("values")))
    fit2 = {r["dataset_id"]: (r["lo"], r["hi"]) for r in splits.minmax_fit(tail.drop("pos", "n", "a", "b", "split")).collect()}
    assert fit == fit2


def _sort_key(v):
    """Spark's ascending order for doubles: NULL first, then numbers, then NaN."""
    if v is None:
        return (0, 0.0)
    if v != v:
        return (2, 0.0)
    return (1, v)


@SETTINGS
@given(rows=series)
def test_positions_match_sorting(spark, rows):
    from kubecast.operators.ordering import number_rows
    df = frame(spark, rows)
    got = number_rows(df).collect()
    expect = {}
    for ds, s, v in rows:
        expect.setdefault(ds, []).append((T0 + dt.timedelta(seconds=30 * s), _sort_key(v)))
    by = {}
    for r in got:
        by.setdefault(r["dataset_id"], []).append((r["pos"], (r["date_col"], _sort_key(r["values"])), r["n"]))
    assert set(by) == set(expect)
    for ds, items in by.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k, _ in items] == sorted(expect[ds])
        assert {n for _, _, n in items} == {len(expect[ds])}
