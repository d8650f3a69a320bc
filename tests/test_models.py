"""Model families recover known parameters and run per data set as Spark jobs."""

import datetime as dt
import math
import signal

import numpy as np
import pandas as pd
import pytest

from kubecast.models import additive, additive_math, arima, arima_math, recurrent_math, store
from kubecast.schema import PREPARED_SAMPLES

T0 = dt.datetime(2024, 3, 4)


def ar1(n, phi, mean, seed):
    rng = np.random.default_rng(seed)
    y = np.zeros(n)
    y[0] = mean
    for t in range(1, n):
        y[t] = mean + phi * (y[t - 1] - mean) + rng.normal()
    return y


def test_arima_recovers_ar1_and_decays_to_mean():
    y = ar1(2000, 0.7, 10.0, 1)
    m = arima_math.fit(y, 1, 0, 0)
    assert abs(m["ar"][0] - 0.7) < 0.05
    assert abs(m["const"] / (1 - m["ar"][0]) - 10.0) < 0.5
    assert abs(arima_math.forecast(m, 200)[-1] - 10.0) < 0.5


def test_arima_recovers_arma11():
    rng = np.random.default_rng(2)
    e = rng.normal(size=5000)
    y = np.zeros(5000)
    for t in range(1, 5000):
        y[t] = 0.5 * y[t - 1] + e[t] + 0.4 * e[t - 1]
    m = arima_math.fit(y, 1, 0, 1)
    assert abs(m["ar"][0] - 0.5) < 0.1 and abs(m["ma"][0] - 0.4) < 0.1
    assert arima_math.is_stationary(m["ar"]) and arima_math.is_invertible(m["ma"])


def test_arima_integrated_and_short_and_constant():
    x = np.cumsum(ar1(3000, 0.6, 0.0, 3))
    m = arima_math.fit(x, 1, 1, 0)
    assert abs(m["ar"][0] - 0.6) < 0.05 and m["const"] is None
    assert arima_math.fit([1.0, 2.0, 3.0], 2, 0, 2)["status"] == "too_short"
    c = arima_math.fit(np.full(200, 5.0), 1, 0, 0)
    assert arima_math.forecast(c, 3) == pytest.approx([5.0, 5.0, 5.0])


def test_least_squares_matches_closed_form():
    y = ar1(300, 0.3, 2.0, 4)
    m = arima_math.fit(y, 1, 0, 0)
    X = np.column_stack([np.ones(299), y[:-1]])
    beta = np.linalg.lstsq(X, y[1:], rcond=None)[0]
    assert m["const"] == pytest.approx(beta[0]) and m["ar"][0] == pytest.approx(beta[1])


def test_additive_finds_kinked_trend_and_daily_cycle():
    hours = np.arange(30 * 24)
    secs = 1.7e9 + hours * 3600.0
    t = hours / 24.0
    y = np.where(t < 15, t, 15 + 3 * (t - 15)) + 2 * np.sin(2 * math.pi * t) + 100
    m = additive_math.fit(secs, y)
    days = m["t_scale"] / 86400
    slopes = np.cumsum([m["k"]] + m["deltas"]) * m["y_scale"] / days
    assert abs(slopes[2] - 1) < 0.3 and abs(slopes[-1] - 3) < 0.3
    amp = np.hypot(*m["daily_beta"][:2]) * m["y_scale"]
    assert abs(amp - 2) < 0.3 and m["yearly_beta"] == []


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    X, Y = rng.normal(size=(6, 10)), rng.normal(size=(6, 1))
    p = recurrent_math.init(10, 5, 1, 7)
    loss, g = recurrent_math.gradients(p, X, Y)
    for k in p:
        q = {kk: vv.copy() for kk, vv in p.items()}
        q[k].flat[0] += 1e-6
        assert (recurrent_math.gradients(q, X, Y)[0] - loss) / 1e-6 == pytest.approx(g[k].flat[0], abs=1e-4)


def test_lstm_beats_last_value_on_sine():
    z = (np.sin(2 * math.pi * np.arange(720) / 24) + 1) / 2
    X = np.array([z[j:j + 10] for j in range(710)])
    Y = z[10:]
    p = recurrent_math.train(X[:500], Y[:500], 50, "Adam", epochs=20, seed=1)
    mse = np.mean((recurrent_math.predict(p, X[500:]).ravel() - Y[500:]) ** 2)
    assert mse < np.mean((X[500:, -1] - Y[500:]) ** 2)


def test_optimizer_step_matches_hand_computed_sgd():
    params = {"w": np.array([1.0])}
    opt = recurrent_math.Optimizer("SGD")
    opt.step(params, {"w": np.array([2.0])})
    assert params["w"][0] == pytest.approx(1.0 - 0.01 * 2.0)


def hourly(spark, n=240, datasets=2):
    rows = []
    for ds in range(1, datasets + 1):
        y = ar1(n, 0.8, 50.0 * ds, ds)
        rows += [(ds, T0 + dt.timedelta(hours=i), float(v), "c") for i, v in enumerate(y)]
    rows.append((99, T0, 1.0, "c"))  # a data set far too short to fit
    return spark.createDataFrame(rows, PREPARED_SAMPLES)


def test_arima_job_per_data_set(spark):
    rows = arima.split_rows(hourly(spark))
    models = arima.fit_models(rows, [(1, 0, 0)])
    status = {r["dataset_id"]: r["status"] for r in models.collect()}
    assert status == {1: "ok", 2: "ok", 99: "too_short"}
    preds = arima.predictions(rows, models)
    assert preds.filter("split = 'test'").count() == 2 * 48
    summary, *_ = arima.backtest(rows, orders=[(1, 0, 0), (2, 0, 0)])
    got = {r["dataset_id"]: r["status"] for r in summary.collect()}
    assert got == {1: "ok", 2: "ok", 99: "failed"}


def test_saved_models_predict_identically(spark, tmp_path):
    prepared = hourly(spark)
    rows = additive.split_rows(prepared)
    models = additive.fit_models(rows)
    direct = additive.predict(rows.filter("split != 'train'"), models).select("dataset_id", "pos", "yhat")
    path = str(tmp_path / "models")
    store.write_models(store.to_stored(models, "additive"), path)
    reloaded = store.apply_models(store.read_models(spark, path), prepared)
    a = sorted((r[0], r[1], round(r[2], 9)) for r in direct.collect())
    b = sorted((r["dataset_id"], r["pos"], round(r["yhat"], 9)) for r in reloaded.collect())
    assert a == b


@pytest.mark.parametrize("family", ["arima", "additive", "lstm"])
def test_every_family_persists_and_reapplies(spark, tmp_path, family):
    from kubecast.plans.jobs import fit_family
    prepared = hourly(spark, n=160)
    stored, preds = fit_family(prepared, family)
    path = str(tmp_path / "models")
    store.write_models(stored, path)
    saved = store.read_models(spark, path)
    assert {r["kind"] for r in saved.collect()} == {family}
    ok = saved.filter("status = 'ok'")
    assert ok.count() == 2 and all(r["coefficients"] for r in ok.collect())
    applied = store.apply_models(saved, prepared)
    a = sorted((r["dataset_id"], r["pos"], round(r["yhat"], 8)) for r in preds.collect())
    b = sorted((r["dataset_id"], r["pos"], round(r["yhat"], 8)) for r in applied.collect())
    assert a == b


def test_additive_fit_per_data_set(spark):
    got = {r["dataset_id"]: r for r in additive.fit_models(additive.split_rows(hourly(spark, n=24 * 9))).collect()}
    assert got[99]["status"] == "too_short"
    for ds in (1, 2):
        assert got[ds]["status"] == "ok" and len(got[ds]["changepoints"]) == 25
        assert len(got[ds]["daily_beta"]) == 8 and got[ds]["weekly_beta"] == []


def test_additive_fit_is_the_posterior_mode():
    rng = np.random.default_rng(3)
    for seed in range(5):
        X = rng.normal(size=(80, 12)).cumsum(axis=0) / 10
        y = X @ rng.normal(size=12) + rng.normal(size=80)
        l1, H, c = np.where(np.arange(12) < 3, 0.0, 5.0), X.T @ X + 1e-3 * np.eye(12), X.T @ y
        beta = additive_math.penalised_mode(H, c, l1, np.zeros(12))
        slope = H @ beta - c
        assert np.allclose(slope[beta != 0], (-l1 * np.sign(beta))[beta != 0], atol=1e-6)
        assert np.all(np.abs(slope[beta == 0]) <= l1[beta == 0] + 1e-6)


def test_additive_fit_with_a_repeated_row_and_no_noise():
    """Two changepoints at one instant: their columns are equal, and rounding loses the prior beside them."""
    H = 2.0**60 * np.array([[4.0, 2, 2], [2, 2, 2], [2, 2, 2]]) + np.diag([0.04, 1e-9, 1e-9])
    c, l1 = 2.0**60 * np.array([2.0, 2, 2]), np.array([0.0, 20, 20])
    beta = additive_math.penalised_mode(H, c, l1, np.array([0.0, 0.5, 0.5]))
    assert np.allclose([beta[0], beta[1] + beta[2]], [0, 1])


def test_additive_fit_ends_when_rounding_leads_in_a_circle(circling_series):
    seconds, values = (np.array(x) for x in circling_series)
    before = signal.signal(signal.SIGALRM, lambda *_: pytest.fail("the fit does not end"))
    signal.alarm(20)
    try:
        model = additive_math.fit(1.71e9 + seconds, values)
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, before)
    t = seconds / model["t_scale"]
    hinges = np.maximum(t[:, None] - np.array(model["changepoints"]), 0) @ np.array(model["deltas"])
    error = values - model["y_scale"] * (model["m"] + model["k"] * t + hinges)
    assert np.abs(error).max() < 2 * 4096


def test_additive_fit_takes_equal_changepoints_as_one(almost_straight_series):
    seconds, values = (np.array(x) for x in almost_straight_series)
    model = additive_math.fit(1.71e9 + seconds, values)
    changepoints, deltas = np.array(model["changepoints"]), np.array(model["deltas"])
    assert len(deltas) == len(changepoints) > len(set(changepoints))
    assert all(len(set(deltas[changepoints == at])) == 1 for at in changepoints)
    t = seconds / model["t_scale"]
    trend = model["m"] + model["k"] * t + np.maximum(t[:, None] - changepoints, 0) @ deltas
    assert np.abs(values - model["y_scale"] * trend).max() < 4


def test_no_random_start_beats_an_arima_fit():
    rng = np.random.default_rng(4)
    walk = np.cumsum(rng.normal(size=300)) + 20 * np.sin(np.arange(300) / 9)
    for order in arima.ORDER_GRID:
        fitted = arima_math.fit(walk, *order)
        assert arima_math.is_stationary(fitted["ar"])
        p, d, q = order
        w = np.diff(walk, n=d) if d else walk - walk.mean()
        problem = arima_math.Problem(w / np.abs(w).max(), p, q, d == 0)
        best = min(problem.refined(np.r_[np.zeros(problem.k), rng.normal(size=p + q)])[0] for _ in range(8))
        assert fitted["sigma2"] * len(problem.target) / np.abs(w).max() ** 2 <= 1.001 * best


def test_shifted_series_shift_their_forecasts():
    y = ar1(200, 0.7, 5.0, 6)
    for order in ((1, 0, 0), (2, 0, 2), (1, 1, 1)):
        plain, shifted = (arima_math.forecast(arima_math.fit(v, *order), 20) for v in (y, y + 1000.0))
        assert np.allclose(np.array(plain) + 1000.0, shifted, atol=1e-4)


def test_filter_matches_the_recursion():
    rng = np.random.default_rng(5)
    for n, theta in ((5, [0.4]), (200, [0.5, -0.3]), (64, [-0.999])):
        x = rng.normal(size=(n, 2))
        want = x.copy()
        for t in range(n):
            for j, value in enumerate(theta):
                if t > j:
                    want[t] -= value * want[t - 1 - j]
        assert np.allclose(arima_math.ma_filter(x, theta), want)


def test_recurrent_tuning_refits_the_best_and_marks_short_data_sets(spark):
    from kubecast.models import recurrent
    data = recurrent.series(recurrent.scaled_rows(hourly(spark, n=120)))
    scores, models = recurrent.tune_and_fit(data)
    best = {(r["dataset_id"], r["cand"]) for r in scores.filter("best").collect()}
    fitted = {r["dataset_id"]: r for r in models.collect()}
    assert {(k, r["cand"]) for k, r in fitted.items() if r["status"] == "ok"} == best and len(best) == 2
    assert fitted[99]["status"] == "too_short" and fitted[99]["Wi"] is None


def test_no_other_start_finds_a_better_fit(sf001):
    """Thirty random starts, refined to the end, beat no fit of a stored data set by 0.1%."""
    import os
    import pandas as pd
    from kubecast.models import arima_math
    stored = pd.read_parquet(os.path.join(sf001, "prepared_samples.parquet")).sort_values(["date_col", "values", "container"])
    rng = np.random.default_rng(12)
    for _, rows in stored.groupby("dataset_id"):
        y = rows["values"].dropna().to_numpy()[: int(len(rows) * 0.7)]
        if len(y) > 500:
            continue
        for p, d, q in [(1, 0, 1), (1, 0, 2), (2, 0, 2), (2, 1, 2)]:
            w = np.diff(y, n=d) - (0 if d else y.mean())
            problem = arima_math.Problem(w / np.abs(w).max(), p, q, d == 0)
            beta, theta = problem.solve()
            cost = np.sum(arima_math.ma_filter(problem.target - problem.inputs @ beta, theta) ** 2)
            starts = [np.r_[np.zeros(problem.k), np.arctanh(rng.uniform(-0.99, 0.99, p + q))] for _ in range(30)]
            assert cost <= 1.001 * min(problem.refined(x)[0] for x in starts)


def test_a_batch_of_models_yields_one_forecast_path_at_a_time(spark, monkeypatch):
    """Many models come in one batch: a task that gathered their paths would hold them all."""
    model = {"grid_index": 0, "p": 1, "d": 0, "q": 0, "const": 0.0, "ar": [1.0], "ma": [], "status": "ok", "tail_y": [], "tail_e": []}
    batch = pd.DataFrame([{"dataset_id": i, **model, "tail_w": [float(i)], "horizon": 200 * (i % 3)} for i in range(30)])
    models = spark.createDataFrame([(1, 0, "ok")], "dataset_id long, grid_index int, status string")
    monkeypatch.setattr(type(models), "mapInPandas", lambda self, run, schema: list(run(iter([batch]))))
    frames = arima.forecast_steps(models, spark.createDataFrame([(1, 5)], "dataset_id long, horizon long"))
    assert [len(f) for f in frames] == [200 * (i % 3) for i in range(30)]
    assert all((f["yhat"] == f["dataset_id"]).all() and f["h"].tolist() == list(range(1, len(f) + 1)) for f in frames)
