"""Additive model: piecewise-linear trend plus Fourier seasonalities (Taylor and Letham, 2018).

Defaults follow the published model: time scaled to [0, 1] over the training span, y scaled
by its largest absolute value, 25 potential changepoints placed at evenly spaced training rows
within the first 80% of history under a Laplace(0, 0.05) prior, trend slope and offset under
N(0, 5), seasonal coefficients under N(0, 10) and the noise scale under a half-normal(0, 0.5).
Seasonalities (yearly order 10, weekly order 3, daily order 4) are enabled when the history
spans two periods and the sampling is finer than the period.  The fit is the posterior mode:
for a given noise scale the coefficients are solved exactly, changepoints entering and leaving
one by one, and both are updated in turn until neither moves.
"""

import math

import numpy as np

DAY = 86400.0
# name, period in days, Fourier order
SEASONALITIES = (("yearly", 365.25, 10), ("weekly", 7.0, 3), ("daily", 1.0, 4))
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
TREND_PRIOR_SD = 5.0
SEASONALITY_PRIOR = 10.0
SIGMA_PRIOR_SD = 0.5


def fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        x = 2.0 * math.pi * n * t_days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols) if cols else np.zeros((len(t_days), 0))


def changepoint_rows(n_hist: int, n_changepoints: int = N_CHANGEPOINTS) -> np.ndarray:
    hist_size = int(math.floor(n_hist * CHANGEPOINT_RANGE))
    n_cp = min(n_changepoints, hist_size - 1)
    if n_cp <= 0:
        return np.zeros(0, dtype=int)
    return np.linspace(0, hist_size - 1, n_cp + 1).round().astype(int)[1:]


def enabled_orders(span_days: float, min_step_days: float) -> dict:
    """Fourier order of each seasonality: on when history spans two periods and the smallest
    non-zero sampling step is below the period."""
    return {name: (order if span_days >= 2 * period and min_step_days < period else 0)
            for name, period, order in SEASONALITIES}


def design(seconds: np.ndarray, t_start: float, t_scale: float, cps: np.ndarray, orders: dict) -> np.ndarray:
    """Basis columns: offset, slope, one hinge per changepoint, then the Fourier terms."""
    t = (seconds - t_start) / t_scale
    cols = [np.ones(len(t)), t] + [np.maximum(t - c, 0.0) for c in cps]
    X = np.column_stack(cols)
    for name, period, _ in SEASONALITIES:
        if orders[name]:
            X = np.column_stack([X, fourier(seconds / DAY, period, orders[name])])
    return X


def solved(H: np.ndarray, c: np.ndarray) -> np.ndarray:
    """x with Hx = c.

    With hardly any noise H is so large that rounding loses the small prior that tells dependent
    columns apart.  Of the equally good solutions the smallest is taken then.
    """
    try:
        return np.linalg.solve(H, c)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(H, c, rcond=None)[0]


def penalised_mode(H: np.ndarray, c: np.ndarray, l1: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """The minimum of b'Hb / 2 - c'b + sum l1 |b|, starting from ``beta``.

    An active-set search: signs of the penalised coefficients are guessed, the linear system
    they give is solved, and the step stops at the best sign change on its way.  Each step
    lowers the objective, so no set of signs comes twice and the search ends at the minimum.
    With dependent columns rounding can lead back to signs already solved for; the search then
    is at the minimum as far as it can tell, and ends too.
    """
    def cost(v):
        return v @ H @ v / 2 - c @ v + l1 @ np.abs(v)

    free, beta = l1 == 0, beta.copy()
    signs, solved_for = np.sign(beta), set()
    while True:
        active = free | (signs != 0)
        wanted = np.zeros(len(c))
        wanted[active] = solved(H[np.ix_(active, active)], (c - l1 * signs)[active])
        crossing = ~free & active & (wanted * signs < 0)
        if crossing.any():
            # The objective is quadratic between sign changes: compare the ends of those stretches.
            with np.errstate(divide="ignore", invalid="ignore"):
                at = np.where(crossing & (beta != 0), beta / (beta - wanted), np.nan)
            points = []
            for share in [*at[np.isfinite(at)], 1.0]:
                point = beta + share * (wanted - beta)
                point[crossing & (np.abs(at - share) < 1e-12)] = 0.0
                points.append(point)
            best = min(points, key=cost)
            if cost(best) >= cost(beta):
                return beta
            beta, signs = best, np.where(free, 0, np.sign(best))
            continue
        beta = wanted
        slope = H @ beta - c
        excess = np.where(free | (signs != 0), 0.0, np.abs(slope) - l1)
        enter = int(excess.argmax())
        if excess[enter] <= 1e-9 * max(1.0, l1[enter]) or signs.tobytes() in solved_for:
            return beta
        solved_for.add(signs.tobytes())
        signs[enter] = -np.sign(slope[enter])


def solve(G: np.ndarray, b: np.ndarray, yy: float, n: int, n_cp: int, most: int = 1000) -> tuple:
    """Posterior mode from the Gram matrix of the scaled design: (beta, sigma, converged).

    The Laplace prior on the changepoint deltas is an L1 penalty, the normal priors are L2
    penalties; the noise variance is updated in closed form.
    """
    p = len(b)
    l1 = np.zeros(p)
    l1[2:2 + n_cp] = 1.0 / CHANGEPOINT_PRIOR
    l2 = np.full(p, 1.0 / SEASONALITY_PRIOR ** 2)
    l2[:2] = 1.0 / TREND_PRIOR_SD ** 2
    l2[2:2 + n_cp] = 1e-9  # keeps a changepoint at the very start solvable, as it equals the slope
    beta, sigma2 = np.zeros(p), max(yy / n, 1e-12)
    for _ in range(most):
        beta = penalised_mode(G / sigma2 + np.diag(l2), b / sigma2, l1, beta)
        before, sigma2 = sigma2, _sigma2_mode(n, max(float(yy - 2 * beta @ b + beta @ G @ beta), 0.0))
        if abs(sigma2 - before) <= 1e-10 * before:
            return beta, math.sqrt(sigma2), True
    return beta, math.sqrt(sigma2), False


def unpack(beta: np.ndarray, n_cp: int, orders: dict) -> dict:
    out = {"m": float(beta[0]), "k": float(beta[1]), "deltas": [float(v) for v in beta[2:2 + n_cp]]}
    pos = 2 + n_cp
    for name, _, _ in SEASONALITIES:
        width = 2 * orders[name]
        out[f"{name}_beta"] = [float(v) for v in beta[pos:pos + width]]
        pos += width
    return out


def fit(seconds: np.ndarray, y: np.ndarray) -> dict:
    """Fit on training times (epoch seconds, ascending) and values (finite).

    status is 'ok', 'too_short' for fewer than two values or a single instant, or
    'not_converged' for a usable fit whose noise scale was still moving.
    """
    n = len(y)
    out = {"n_train": n, "status": "ok"}
    if n < 2 or seconds[-1] <= seconds[0]:
        out["status"] = "too_short"
        return out
    t_start, t_scale = float(seconds[0]), float(seconds[-1] - seconds[0])
    y_scale = float(np.max(np.abs(y))) or 1.0
    cps = ((seconds - t_start) / t_scale)[changepoint_rows(n)]
    steps = np.diff(seconds)
    steps = steps[steps > 0]
    orders = enabled_orders(t_scale / DAY, float(np.min(steps)) / DAY if len(steps) else float("inf"))
    # Rows at one instant can give equal changepoints, whose columns no solver tells apart: they are
    # fitted as one, and share its change of slope.
    instants, which, copies = np.unique(cps, return_inverse=True, return_counts=True)
    X = design(seconds, t_start, t_scale, instants, orders)
    ys = y / y_scale
    beta, sigma, converged = solve(X.T @ X, X.T @ ys, float(ys @ ys), n, len(instants))
    changes, seasonal = np.split(beta[2:], [len(instants)])
    beta = np.concatenate([beta[:2], (changes / copies)[which], seasonal])
    out["status"] = "ok" if converged else "not_converged"
    out.update(t_start=t_start, t_scale=t_scale, y_scale=y_scale, changepoints=[float(v) for v in cps],
               sigma=sigma, **unpack(beta, len(cps), orders))
    return out


def _sigma2_mode(n: int, sse: float) -> float:
    """Posterior mode of the noise variance given the squared error, half-normal(0.5) prior.

    Minimises n log s + sse / (2 s^2) + s^2 / (2 * 0.5^2), i.e. 4 v^2 + n v - sse = 0 in v = s^2.
    """
    a = 1.0 / (SIGMA_PRIOR_SD ** 2)
    v = 2.0 * sse / (n + math.sqrt(n * n + 4.0 * a * sse))  # free of cancellation
    return max(v, 1e-12)
