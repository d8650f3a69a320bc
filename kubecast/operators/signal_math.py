"""Numerics of one series or one pair of series, in NumPy."""

import numpy as np

# Results closer than this (relative to the largest possible) are equal but for rounding.
ROUNDING = 1e-10


def level_cuts(values: np.ndarray, least: int, share: float) -> list[int]:
    """Where to cut ``values`` so that squared deviations plus a penalty per cut are smallest.

    Stretches have at least ``least`` values; a cut costs ``share`` of the whole squared deviation.
    Of equally good cuts the fewest are taken, then the earliest.  Works from the end: the best
    total of every suffix follows from those of shorter ones.  An end that is worse than cutting at
    the present place stays worse for every earlier start, so it is dropped.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return []
    centred = values - values.mean()
    centred = centred / np.abs(centred).max()
    one, two = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred**2))
    whole = float(two[-1] - one[-1] ** 2 / n)
    slack, penalty = ROUNDING * whole, share * whole
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    total[n], cuts[n] = -penalty, -1  # the last stretch ends without a cut
    ends, dropped_from = np.array([n]), np.full(n + 1, -1)
    for start in range(n - least, -1, -1):
        if start + least <= n - least:
            ends = np.append(ends, start + least)
        if start % 64 == 0:
            ends = ends[dropped_from[ends] < start]
        size = ends - start
        deviation = two[ends] - two[start] - (one[ends] - one[start]) ** 2 / size
        sums = deviation + penalty + total[ends]
        good = ends[sums <= sums.min() + slack]
        best = good[np.lexsort((good, cuts[good]))[0]]
        total[start], cuts[start], following[start] = sums.min(), cuts[best] + 1, best
        # Cutting at ``start`` is open to stretches that begin ``least`` values earlier.
        worse = ends[sums - penalty > total[start] + slack]
        dropped_from[worse] = np.maximum(dropped_from[worse], start - least)
    found, place = [], following[0]
    while place < n:
        found.append(int(place))
        place = following[place]
    return found


def means(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The mean of the values at each of ``size`` places, NaN where there is none."""
    count = np.bincount(places, minlength=size)
    return np.divide(np.bincount(places, values, size), count, out=np.full(size, np.nan), where=count > 0)


def best_lag(a: np.ndarray, b: np.ndarray, most: int, least_pairs: int) -> tuple[int, float, int] | None:
    """(lag, correlation, pairs) with the largest absolute correlation of a[t] and b[t + lag].

    NaN marks minutes without a value.  Ties go to the lag nearest 0, then to the positive one.
    """
    best = None
    for lag in sorted(range(-most, most + 1), key=lambda lag: (abs(lag), -lag)):
        x, y = (a[: len(a) - lag], b[lag:]) if lag >= 0 else (a[-lag:], b[:lag])
        both = ~(np.isnan(x) | np.isnan(y))
        x, y = x[both], y[both]
        if len(x) < max(least_pairs, 2) or x.min() == x.max() or y.min() == y.max():
            continue
        x, y = x - x.mean(), y - y.mean()
        r = float(np.clip((x @ y) / np.sqrt((x @ x) * (y @ y)), -1, 1))
        if best is None or abs(r) > abs(best[1]) + ROUNDING:
            best = lag, r, len(x)
    return best
