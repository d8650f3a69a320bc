"""Level changes, leading metrics and capacity jobs against plain versions and hand-made cases."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from kubecast.operators import signal_math
from kubecast.plans import capacity, jobs, signals
from kubecast.schema import DATASETS, LABEL_COLUMNS, LIMIT_RECORDS, PREPARED_SAMPLES, SERIES_RECORDS

START = 1_709_510_400_000  # 2024-03-04 00:00 UTC


def record(metric, values, times, pod="p-1", container="amf", namespace="ns"):
    labels = dict.fromkeys(LABEL_COLUMNS) | {
        "metric___name__": metric, "metric_namespace": namespace, "metric_pod": pod, "metric_container": container,
        "metric_id": f"/{pod}/{container}", "metric_instance": "i", "metric_job": "j", "metric_node": "n"}
    return ("f", *labels.values(), list(times), [float(v) for v in values])


def limit(value, at=START, pod="p-1", container="amf", resource="memory"):
    return ("f", "kube_pod_container_resource_limits", "ns", pod, container, "u", "n", resource, "byte", "i", "j", [at], [float(value)])


def write(spark, folder, **given):
    schemas = {"series_records": SERIES_RECORDS, "soak_records": SERIES_RECORDS, "limit_records": LIMIT_RECORDS,
               "prepared_samples": PREPARED_SAMPLES, "datasets": DATASETS}
    for name, schema in schemas.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plain_cuts(values, least, share):
    """The best cuts by trying all of them."""
    def off(part):
        return sum((v - sum(part) / len(part)) ** 2 for v in part)

    n, options = len(values), []
    if n < 2 * least or len(set(values)) == 1:
        return []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in itertools.pairwise(edges)):
                cost = sum(off(values[a:b]) for a, b in itertools.pairwise(edges)) + share * off(values) * count
                options.append((round(cost, 7), count, list(cuts)))
    return min(options)[2]


def test_cuts_equal_all_combinations():
    rng = np.random.default_rng(1)
    for _ in range(300):
        values = np.concatenate([rng.integers(0, 3, rng.integers(1, 6)) + rng.integers(0, 8) for _ in range(rng.integers(1, 5))]).tolist()
        for least, share in ((1, 0.05), (2, 0.1), (3, 0.02)):
            expected = plain_cuts(values, least, share)
            for changed in (values, [v * 1e-6 for v in values], [v * 3 + 1e6 for v in values]):
                assert signal_math.level_cuts(np.array(changed, float), least, share) == expected


def test_long_lines_are_cut_where_the_level_changes():
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(level, 1, 4000) for level in (0, 9, 4)])
    assert np.abs(np.array(signal_math.level_cuts(values, 30, 0.1)) - [4000, 8000]).max() <= 2


def test_level_shifts_skips_counters(spark, tmp_path):
    at = lambda i: dt.datetime(2024, 3, 4) + dt.timedelta(minutes=i)
    rows = [(s, at(i), 1.0 if i < 40 else 5.0, "c") for s in (1, 2) for i in range(80)] + [(1, at(1), math.nan, "c"), (1, at(2), None, "c"), (1, at(0), 7.0, "d")]
    sets = [(1, "threads", None, "app", None, "f", at(0)), (2, "cpu_total", None, "app", None, "f", at(0))]
    found = signals.level_shifts(spark, write(spark, tmp_path, prepared_samples=rows, datasets=sets)).orderBy("container", "stretch").collect()
    assert [tuple(r) for r in found] == [
        (1, "c", 1, at(0), at(39), 40, 1.0), (1, "c", 2, at(40), at(79), 40, 5.0), (1, "d", 1, at(0), at(0), 1, 7.0)]


@pytest.mark.parametrize("lag", [-4, 0, 7])
def test_leading_metric_is_found(spark, tmp_path, lag):
    rng = np.random.default_rng(3)
    signal = rng.normal(size=200)
    times = START + 60_000 * np.arange(200)
    soak = [record("a", signal, times.tolist()), record("b", -2 * signal, (times + 60_000 * lag + 7).tolist()),
            record("b", -9 - 2 * signal, (times + 60_000 * lag + 7).tolist()),  # lower repeats count once
            record("constant", np.ones(200), times.tolist()), record("short_total", range(20), times[:20].tolist())]
    row, = signals.lagged_correlation(spark, write(spark, tmp_path, soak_records=soak)).collect()
    assert (row.metric_a, row.metric_b, row.lag, row.minutes) == ("a", "b", lag, 200) and abs(row.correlation + 1) < 1e-9


def test_ties_between_lags_go_to_the_nearest():
    line = np.arange(100.0)
    assert signal_math.best_lag(line, line, 10, 30)[0] == 0
    wave = np.array([0.0, 1.0] * 50)
    assert signal_math.best_lag(wave, np.roll(wave, 1), 10, 30)[0] == 0  # -1 at lag 0 equals +1 at lag 1


def test_seasonal_anomaly(spark, tmp_path):
    times = [START + 86_400_000 * day + 60_000 * m for day in range(3) for m in range(3)]
    values = [10, 11, 12, 10, 11, 12, 10, 11, 50]
    row, = signals.seasonal_anomalies(spark, write(spark, tmp_path, series_records=[record("m", values, times)])).collect()
    assert (row.ts_ms, row.x, row.usual) == (times[-1], 50.0, 11.0) and abs(row.score - 0.6745 * 39) < 1e-9


def test_headroom_of_a_raised_limit(spark, tmp_path):
    mib = 1048576
    memory = record("container_memory_working_set_bytes", [5 * mib, 8 * mib, 8 * mib, math.nan], [START, START + 2, START + 1, START + 3])
    other = record("container_memory_working_set_bytes", [mib], [START], pod="p-2")
    limits = [limit(10 * mib), limit(16 * mib, START + 9), limit(20 * mib, START + 9), limit(1, START + 10, resource="cpu")]
    tables = write(spark, tmp_path, series_records=[memory], soak_records=[other], limit_records=limits)
    rows = capacity.limit_headroom(spark, tables).orderBy("metric_pod").collect()
    assert [tuple(r)[3:] for r in rows] == [(8.0, START + 1, 16.0, 0.5), (1.0, START, None, None)]


def test_breach_is_forecast_and_never_earlier_for_a_higher_limit(spark, tmp_path):
    times = [START + 60_000 * i for i in range(600)]
    grows = [1000.0 + i for i in range(600)]  # one more each minute
    name = "container_memory_working_set_bytes"
    records = [record(name, grows, times, pod=p) for p in ("p-1", "p-2", "p-3")] + [record(name, [99.9] * 600, times, pod="flat"), record(name, [1], [START], pod="one")]
    limits = [limit(1700), limit(1900, pod="p-2"), limit(9000, pod="p-3"), limit(100, pod="flat"), limit(100, pod="one")]
    out = str(tmp_path / "out")
    rows = {r.metric_pod: r for r in capacity.forecast_limit_breach(spark, write(spark, tmp_path / "in", series_records=records, limit_records=limits), out_dir=out).collect()}
    ahead = {pod: r.breach_ms and (r.breach_ms - times[-1]) / 60_000 for pod, r in rows.items()}
    assert abs(ahead["p-1"] - 101) < 15 and abs(ahead["p-2"] - 301) < 45
    assert ahead["p-3"] is ahead["flat"] is ahead["one"] is None
    assert spark.read.parquet(f"{out}/models").count() == 5 and spark.read.parquet(f"{out}/forecasts").count() == 4 * 1440


def test_demand_spreads_growth_and_can_be_trained_on(spark, tmp_path):
    cpu, minute = "container_cpu_usage_seconds_total", 60_000
    records = [
        record(cpu, [10, 40, 5], [START + 4 * minute, START + 7 * minute, START + 8 * minute]),
        record(cpu, [0, 60], [START, START + 5 * minute], pod="p-2"),
        record("container_memory_usage_bytes", [1048576, 3145728], [START, START + 1], pod="p-3"),
    ]
    out = str(tmp_path / "out")
    rows = capacity.workload_demand(spark, write(spark, tmp_path / "in", series_records=records), out_dir=out).orderBy("slot").collect()
    assert [(r.cpu_cores * 300, r.memory_mib, r.pods) for r in rows] == [(70.0, 2.0, 3), (25.0, None, 1)]
    assert jobs.forecast_saved(spark, out).count() == 3


def test_anomalies_never_sort_samples_that_repeat_their_labels(spark, tmp_path, capsys):
    signals.seasonal_anomalies(spark, write(spark, tmp_path)).explain()
    assert "Window" not in capsys.readouterr().out


def test_metrics_are_compared_from_one_row_per_series(spark, tmp_path, monkeypatch):
    """Rows per minute would repeat the labels of a series for every minute of it."""
    records = [record(m, np.arange(240) % (7 + i), range(START, START + 240 * 30_000, 30_000)) for i, m in enumerate(("threads", "processes"))]
    folder, seen = write(spark, tmp_path, soak_records=records), []
    grouped = type(spark.range(1).groupBy("id"))
    monkeypatch.setattr(grouped, "applyInPandas", lambda self, run, schema: seen.append(self._df.count()) or self._df)
    signals.lagged_correlation(spark, folder)
    assert seen == [2]
