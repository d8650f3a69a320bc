"""Jobs without a SQL statement, checked against plain-Python brute force on the tables."""

import json
import math
import os
import re

import duckdb
import numpy as np
import pytest

from kubecast.plans import forecasting, records, samples

LABELS = ("metric___name__, metric_namespace, metric_pod, metric_container, metric_name, metric_image, "
          "metric_id, metric_endpoint, metric_instance, metric_job, metric_node, metric_service")
VALUE_TEXT = re.compile(r"^(NaN|[+-]?Inf|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ["series_records", "dump_lines", "prepared_samples"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_series_count_sketch_within_bounds(spark, tables_dir, duck):
    exact = {(r[0], r[1]): r[2] for r in duck.execute(
        f"SELECT metric___name__, metric_namespace, count(*) FROM (SELECT DISTINCT {LABELS} FROM series_records) GROUP BY ALL").fetchall()}
    got = {(r[0], r[1]): r[2] for r in samples.approx_series_count(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, tables_dir, duck):
    vals = {}
    for m, v in duck.execute('SELECT metric___name__, unnest("values") FROM series_records WHERE len(timestamps) = len("values")').fetchall():
        if v is not None and math.isfinite(v):
            vals.setdefault(m, []).append(v)
    rows = samples.approx_sample_quantiles(spark, tables_dir).collect()
    assert {r[0] for r in rows} == set(vals)
    for r in rows:
        xs = sorted(vals[r[0]])
        n = len(xs)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for f, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - math.ceil(f * n)) for k in ranks) <= 0.01 * n


def _parse(line):
    if not line.lstrip().startswith("{"):
        return None, None
    try:
        obj = json.loads(line)
    except ValueError:
        return None, None
    if not isinstance(obj, dict) or not isinstance(obj.get("metric"), dict):
        return None, None
    ts, vs = obj.get("timestamps"), obj.get("values")
    if not isinstance(ts, list) or not isinstance(vs, list):
        return obj, None
    if not all(isinstance(t, int) and not isinstance(t, bool) for t in ts):
        return obj, None
    out = []
    for v in vs:
        if isinstance(v, bool) or v is None:
            return obj, None
        if isinstance(v, (int, float)):
            out.append(float(v))
        elif isinstance(v, str) and VALUE_TEXT.match(v):
            out.append(float(v.replace("Inf", "inf")))
        else:
            return obj, None
    return obj, (ts, out)


def test_dump_parsing_and_label_discovery(spark, tables_dir, duck):
    keys, parsed = {}, {}
    for path, ln, line in duck.execute("SELECT path, line_no, line FROM dump_lines").fetchall():
        obj, arrays = _parse(line)
        if obj is None:
            continue
        for k in obj["metric"]:
            keys[k] = keys.get(k, 0) + 1
        if arrays and len(arrays[0]) == len(arrays[1]):
            parsed[(path, ln)] = (obj["metric"].get("__name__"), obj["metric"].get("pod"), tuple(arrays[0]))
    assert {r["label"]: r["lines"] for r in records.flatten_labels(spark, tables_dir).collect()} == keys
    got = {(r["path"], r["line_no"]): (r["metric___name__"], r["metric_pod"], tuple(r["timestamps"]))
           for r in records.ingest_dump_files(spark, tables_dir).collect()}
    assert got == parsed


def test_arima_first_order_matches_least_squares(spark, tables_dir, duck):
    rows = duck.execute('SELECT dataset_id, "values" FROM prepared_samples '
                        'ORDER BY dataset_id, date_col, "values" NULLS FIRST, container').fetchall()
    by = {}
    for ds, v in rows:
        by.setdefault(ds, []).append(np.nan if v is None else v)
    fits = {r["dataset_id"]: r for r in forecasting.arima_fit(spark, tables_dir).collect()}
    preds = {(r["dataset_id"], r["pos"]): r["yhat"] for r in forecasting.arima_predict(spark, tables_dir).collect()}
    fcs = {(r["dataset_id"], r["pos"]): r["yhat"] for r in forecasting.arima_forecast(spark, tables_dir).collect()}
    for ds, ys in by.items():
        y = np.array(ys)
        n = len(y)
        a, b = int(math.floor(n * (1 - 0.2 - 0.1))), int(math.floor(n * (1 - 0.1)))
        train = y[:a][~np.isnan(y[:a])]
        X = np.column_stack([np.ones(len(train) - 1), train[:-1]])
        c, phi = np.linalg.lstsq(X, train[1:], rcond=None)[0]
        if abs(phi) >= 1:
            continue
        assert fits[ds]["ar"][0] == pytest.approx(phi, rel=1e-6, abs=1e-9)
        level = train[-1]
        for pos in range(a + 1, n + 1):
            level = c + phi * level
            got = preds[(ds, pos)] if pos <= b else fcs[(ds, pos)]
            assert got == pytest.approx(level, rel=1e-6)


def test_union_is_records_plus_parsed_lines(spark, tables_dir, duck):
    from kubecast.schema import RECORD_COLUMNS
    from kubecast.sources import dumps, tables
    union = records.union_blocks(spark, tables_dir)
    decoded = tables.series_records(spark, tables_dir)
    parsed = dumps.parse_dump_records(tables.dump_lines(spark, tables_dir)).select(*RECORD_COLUMNS)
    candidates = sum(1 for (line,) in duck.execute("SELECT line FROM dump_lines").fetchall()
                     if _parse(line)[0] is not None and _parse(line)[1] is not None)
    assert parsed.count() == candidates
    assert union.count() == decoded.count() + candidates
    assert union.exceptAll(decoded.unionByName(parsed)).count() == 0


def test_drop_null_columns_drops_exactly_the_empty_ones(spark, tables_dir, duck):
    cols = [d[0] for d in duck.execute("SELECT * FROM series_records LIMIT 0").description]
    empty = {c for c in cols if duck.execute(f'SELECT count("{c}") FROM series_records').fetchall()[0][0] == 0}
    assert set(records.drop_null_columns(spark, tables_dir).columns) == set(cols) - empty


def test_picked_duplicate_is_a_duplicated_second(spark, tables_dir):
    dups = {r["ts"]: (r["count"], r["extra"]) for r in samples.find_duplicates(spark, tables_dir).collect()}
    picked = samples.pick_duplicate(spark, tables_dir, seed=7).collect()
    assert len(picked) == (1 if dups else 0)
    for r in picked:
        assert dups[r["ts"]] == (r["count"], r["extra"])


def test_tuning_flags_the_lowest_error(spark, tables_dir):
    rows = forecasting.arima_tune(spark, tables_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["dataset_id"], []).append(r)
    for ds, cands in by.items():
        assert sorted(c["grid_index"] for c in cands) == list(range(12))
        ok = [c for c in cands if c["mse"] is not None]
        best = [c for c in cands if c["best"]]
        if ok:
            want = min(ok, key=lambda c: (c["mse"], c["grid_index"]))
            assert [b["grid_index"] for b in best] == [want["grid_index"]]
        else:
            assert best == []
