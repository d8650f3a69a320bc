"""ARIMA(p, d, q) by conditional least squares, in NumPy (one series at a time).

The model on w, the series differenced d times, is
    w_t = c + sum_i phi_i w_(t-i) + e_t + sum_j theta_j e_(t-j),
with the constant only when d = 0.  Estimates minimise the sum of e_t^2 over t > p with
earlier errors taken as 0, inside the stationary and invertible region.

For given moving-average coefficients the residuals are linear in the rest, so least squares over
a grid of the invertible region shows its valleys.  Levenberg-Marquardt steps follow every valley
to its end, in partial autocorrelations, which reach every point of the region and none outside it.
"""

import itertools

import numpy as np

BLOCK = 64  # steps of the moving-average filter taken together
# Partial autocorrelations of the grid, denser towards the edge of the region, where narrow valleys lie.
GRID = {1: np.tanh(np.linspace(-3.8, 3.8, 31)), 2: np.tanh(np.linspace(-3.5, 3.5, 15))}
GRID_VALUES = 1 << 20  # numbers filtered together
LIMIT = 1 - 1e-6  # of a partial autocorrelation


def is_stationary(phi) -> bool:
    """All roots of 1 - sum phi_i z^i lie outside the unit circle."""
    phi = np.trim_zeros(np.asarray(phi, dtype=float), "b")
    return not len(phi) or bool(np.all(np.abs(np.roots(np.r_[-phi[::-1], 1.0])) > 1.0 + 1e-9))


def is_invertible(theta) -> bool:
    """All roots of 1 + sum theta_j z^j lie outside the unit circle."""
    return is_stationary(-np.asarray(theta, dtype=float))


def ma_filter(inputs: np.ndarray, theta) -> np.ndarray:
    """x_t = in_t - sum_j theta_j x_(t-j), column by column, in time linear in the length."""
    theta = np.asarray(theta, dtype=float)
    if not len(theta) or not len(inputs):
        return np.array(inputs, dtype=float)
    columns = np.reshape(inputs, (len(inputs), -1))
    return ma_filters(columns, theta[None])[0].reshape(np.shape(inputs))


def ma_filters(columns: np.ndarray, thetas: np.ndarray) -> np.ndarray:
    """The columns filtered with each row of ``thetas``: (filters, length, columns).

    Blocks are filtered from rest by one matrix product; what earlier steps add is carried from
    block to block by the last outputs.
    """
    filters, q = thetas.shape
    n, width = columns.shape
    answer = np.zeros((filters, BLOCK + q, q + 1))  # to a unit input at the start, and to each earlier output
    answer[:, q, 0] = 1.0
    answer[:, :q, 1:] = np.eye(q)[::-1]
    for t in range(q, BLOCK + q):
        answer[:, t] -= (thetas[:, None] @ answer[:, t - q:t][:, ::-1])[:, 0]
    impulse, carried = answer[:, q:, 0], answer[:, q:, 1:]
    steps = np.subtract.outer(np.arange(BLOCK), np.arange(BLOCK))
    rest = np.where(steps >= 0, impulse[:, steps], 0.0)
    count = -(-n // BLOCK)
    blocks = np.zeros((count * BLOCK, width))
    blocks[:n] = columns
    side_by_side = blocks.reshape(count, BLOCK, width).transpose(1, 0, 2).reshape(BLOCK, count * width)
    out = np.ascontiguousarray((rest @ side_by_side).reshape(filters, BLOCK, count, width).transpose(2, 0, 1, 3))
    for before, block in itertools.pairwise(out):
        block += carried @ before[:, :-q - 1:-1]
    return out.transpose(1, 0, 2, 3).reshape(filters, count * BLOCK, width)[:, :n]


def coefficients(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients of partial autocorrelations (Durbin-Levinson)."""
    phi = np.zeros(0)
    for r in partial:
        phi = np.append(phi - r * phi[::-1], r)
    return phi


def partials(phi: np.ndarray) -> np.ndarray:
    """The inverse of ``coefficients``, pulled inside the region where ``phi`` is outside."""
    phi, out = np.array(phi, dtype=float), []
    while len(phi):
        r = float(np.clip(phi[-1], -0.99, 0.99))
        out.append(r)
        phi = (phi[:-1] + r * phi[:-1][::-1]) / (1 - r * r)
    return np.array(out[::-1])


class Problem:
    """The residuals of one series as a function of constant, phi and theta."""

    def __init__(self, w: np.ndarray, p: int, q: int, with_const: bool):
        self.p, self.q, self.k = p, q, int(with_const)
        self.target = w[p:]
        lags = [w[p - 1 - i:len(w) - 1 - i] for i in range(p)]
        self.inputs = np.column_stack([np.ones(len(self.target))] * self.k + lags + [np.zeros((len(self.target), 0))])

    def given_thetas(self, thetas: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """For each row of moving-average coefficients the least cost, and its constant and phi."""
        columns, found = np.column_stack([self.target, self.inputs]), []
        together = max(1, GRID_VALUES // columns.size)
        for i in range(0, len(thetas), together):
            for filtered in ma_filters(columns, thetas[i:i + together]):
                products = filtered.T @ filtered  # a start to refine: the small normal equations are exact enough
                beta = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=None)[0]
                e = filtered[:, 0] - filtered[:, 1:] @ beta
                found.append((float(e @ e), beta))
        return found

    def starts(self) -> list[np.ndarray]:
        """Where the cost, over a grid of moving-average coefficients, is lowest among its neighbours."""
        grid = GRID[min(self.q, 2)]
        points = np.array(list(itertools.product(grid, repeat=self.q)))
        found = self.given_thetas(np.array([-coefficients(r) for r in points]))
        shape = (len(grid),) * self.q
        costs = np.pad(np.reshape([cost for cost, _ in found], shape), 1, constant_values=np.inf)
        around = np.lib.stride_tricks.sliding_window_view(costs, (3,) * self.q).reshape(len(points), -1).min(axis=1)
        lowest = [i for i, (cost, _) in enumerate(found) if cost <= around[i]]
        return [np.r_[found[i][1][:self.k], np.arctanh(np.r_[partials(found[i][1][self.k:]), points[i]] / LIMIT)] for i in lowest]

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(constant and phi, theta) of the free parameters."""
        r = LIMIT * np.tanh(x[self.k:])
        return np.r_[x[:self.k], coefficients(r[:self.p])], -coefficients(r[self.p:])

    def residuals(self, x: np.ndarray) -> np.ndarray:
        beta, theta = self.split(x)
        return ma_filter(self.target - self.inputs @ beta, theta)

    def jacobian(self, x: np.ndarray, e: np.ndarray) -> np.ndarray:
        """Derivatives of the residuals: all obey the filter of the residuals themselves."""
        _, theta = self.split(x)
        lagged = [np.r_[np.zeros(j + 1), e[:-j - 1]] for j in range(self.q)]
        natural = -ma_filter(np.column_stack([self.inputs, *lagged]), theta)
        flat = lambda z: np.concatenate(self.split(z))
        step = 1e-6
        change = np.column_stack([(flat(x + step * d) - flat(x - step * d)) / (2 * step) for d in np.eye(len(x))])
        return natural @ change

    def refined(self, x: np.ndarray, most: int = 100) -> tuple[float, np.ndarray]:
        """(cost, parameters) after Levenberg-Marquardt steps from ``x``."""
        e = self.residuals(x)
        cost, damping = float(e @ e), 1e-3
        for _ in range(most):
            J = self.jacobian(x, e)
            A, g = J.T @ J, J.T @ e
            while damping < 1e12:
                z = x - np.linalg.lstsq(A + damping * np.diag(np.diag(A) + 1e-12), g, rcond=None)[0]
                new = self.residuals(z)
                if (new_cost := float(new @ new)) < cost:
                    break
                damping *= 10
            else:
                break
            gain, x, e, cost, damping = cost - new_cost, z, new, new_cost, damping * 0.1
            if gain <= 1e-9 * cost:
                break
        return cost, x

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """(constant and phi, theta) with the least cost found."""
        if self.q:
            starts = self.starts()
        else:
            beta = np.linalg.lstsq(self.inputs, self.target, rcond=None)[0]
            if is_stationary(beta[self.k:]):
                return beta, np.zeros(0)
            starts = [np.r_[beta[:self.k], np.arctanh(partials(beta[self.k:]) / LIMIT)]]
        return self.split(min((self.refined(x) for x in starts), key=lambda found: found[0])[1])


def fit(y, p: int, d: int, q: int) -> dict:
    """Fit on the values ``y`` (NULL and NaN already dropped). Returns a dict with status."""
    y = np.asarray(y, dtype=float)
    w = np.diff(y, n=d) if d else y
    out = {"p": p, "d": d, "q": q, "n_train": int(len(w)), "const": None, "ar": None, "ma": None,
           "sigma2": None, "status": "ok", "tail_y": [float(v) for v in y[len(y) - d:]] if d else [],
           "tail_w": None, "tail_e": None}
    if len(w) < p + q + 2:
        out["status"] = "too_short"
        return out
    try:
        # Centred and scaled, so that neither a shift nor a change of units alters the fit.
        centre = float(w.mean()) if d == 0 else 0.0
        scale = float(np.abs(w - centre).max()) or 1.0
        problem = Problem((w - centre) / scale, p, q, d == 0)
        beta, theta = problem.solve()
        phi = beta[problem.k:]
        e = ma_filter(problem.target - problem.inputs @ beta, theta) * scale
        const = float(beta[0] * scale + centre * (1 - phi.sum())) if d == 0 else None
        out.update(const=const, ar=[float(v) for v in phi], ma=[float(v) for v in theta], sigma2=float(e @ e) / len(e),
                   tail_w=[float(v) for v in w[len(w) - p:]], tail_e=[float(v) for v in e[len(e) - q:]] if q else [])
        if not np.isfinite(out["sigma2"]):
            raise FloatingPointError("non-finite fit")
    except (np.linalg.LinAlgError, FloatingPointError, ValueError, OverflowError) as err:
        out.update(status=f"failed: {type(err).__name__}", const=None, ar=None, ma=None, sigma2=None)
    return out


def forecast(model: dict, horizon: int) -> list:
    """Forecasts for steps 1..horizon after the end of training, actuals never fed back."""
    if model.get("status") != "ok" or horizon <= 0:
        return []
    p, d, q = model["p"], model["d"], model["q"]
    c = model.get("const")
    c = 0.0 if c is None or c != c else float(c)
    phi, theta = list(model["ar"]), list(model["ma"])
    w_hist = list(model["tail_w"])
    e_hist = list(model["tail_e"])
    out_w = []
    for _ in range(horizon):
        v = c
        for i in range(p):
            v += phi[i] * w_hist[-1 - i]
        for j in range(q):
            if j < len(e_hist):
                v += theta[j] * e_hist[-1 - j]
        out_w.append(v)
        w_hist.append(v)
        e_hist.append(0.0)
    if d == 0:
        return out_w
    level = list(model["tail_y"])
    # Undifference: each order integrates once, seeded from the last training values.
    series = np.asarray(out_w)
    for k in range(d, 0, -1):
        base = np.diff(np.asarray(level), n=k - 1)[-1] if k - 1 else level[-1]
        series = base + np.cumsum(series)
    return [float(v) for v in series]
