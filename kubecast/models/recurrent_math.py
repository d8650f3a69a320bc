"""One-layer LSTM with a linear output, trained by mini-batch gradient descent in NumPy.

Each window is fed as a single time step of ``look_back`` features with zero initial state,
so the forget gate and recurrent weights have no effect and the layer reduces to
    h = sigmoid(x Wo + bo) * tanh(sigmoid(x Wi + bi) * tanh(x Wg + bg)),
followed by a dense layer with ``steps_ahead`` outputs under mean squared error.  Weights use
Glorot-uniform initialisation and zero biases; batches of 32 are shuffled each epoch.  The
seven optimizers use their common published defaults.
"""

import math

import numpy as np

OPTIMIZERS = ("SGD", "RMSprop", "Adagrad", "Adadelta", "Adam", "Adamax", "Nadam")
UNITS = (50, 100, 150)
EPS = 1e-7


def glorot(rng, fan_in, fan_out):
    limit = math.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def init(look_back: int, units: int, outputs: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    # The LSTM kernel is one (look_back, 4 * units) matrix; its input, cell and output blocks matter.
    kernel = glorot(rng, look_back, 4 * units)
    return {
        "Wi": kernel[:, :units], "Wg": kernel[:, 2 * units:3 * units], "Wo": kernel[:, 3 * units:],
        "bi": np.zeros(units), "bg": np.zeros(units), "bo": np.zeros(units),
        "Wd": glorot(rng, units, outputs), "bd": np.zeros(outputs),
    }


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _pack(params: dict) -> np.ndarray:
    """All weights in one vector: gate kernel (input, cell, output blocks), gate biases, dense."""
    W = np.concatenate([params["Wi"], params["Wg"], params["Wo"]], axis=1)
    b = np.concatenate([params["bi"], params["bg"], params["bo"]])
    return np.concatenate([W.ravel(), b, params["Wd"].ravel(), params["bd"]])


def _views(theta: np.ndarray, look_back: int, units: int, outputs: int):
    a = look_back * 3 * units
    W = theta[:a].reshape(look_back, 3 * units)
    b = theta[a:a + 3 * units]
    c = a + 3 * units
    Wd = theta[c:c + units * outputs].reshape(units, outputs)
    bd = theta[c + units * outputs:]
    return W, b, Wd, bd


def _unpack(theta: np.ndarray, look_back: int, units: int, outputs: int) -> dict:
    W, b, Wd, bd = _views(theta, look_back, units, outputs)
    u = units
    return {"Wi": W[:, :u].copy(), "Wg": W[:, u:2 * u].copy(), "Wo": W[:, 2 * u:].copy(),
            "bi": b[:u].copy(), "bg": b[u:2 * u].copy(), "bo": b[2 * u:].copy(), "Wd": Wd.copy(), "bd": bd.copy()}


def _forward(theta, X, look_back, units, outputs):
    W, b, Wd, bd = _views(theta, look_back, units, outputs)
    z = X @ W + b
    i = _sigmoid(z[:, :units])
    g = np.tanh(z[:, units:2 * units])
    o = _sigmoid(z[:, 2 * units:])
    tc = np.tanh(i * g)
    h = o * tc
    return h @ Wd + bd, (i, g, o, tc, h)


def _gradient(theta, X, Y, look_back, units, outputs):
    """Loss (mean over batch and outputs) and its gradient as one vector."""
    W, b, Wd, bd = _views(theta, look_back, units, outputs)
    out, (i, g, o, tc, h) = _forward(theta, X, look_back, units, outputs)
    diff = out - Y
    loss = float(np.mean(diff ** 2))
    d_out = 2.0 * diff / diff.size
    dh = d_out @ Wd.T
    do = dh * tc * o * (1 - o)
    dc = dh * o * (1 - tc ** 2)
    dz = np.concatenate([dc * g * i * (1 - i), dc * i * (1 - g ** 2), do], axis=1)
    grad = np.concatenate([(X.T @ dz).ravel(), dz.sum(axis=0), (h.T @ d_out).ravel(), d_out.sum(axis=0)])
    return loss, grad


def forward(params: dict, X: np.ndarray):
    look_back, units = params["Wi"].shape
    return _forward(_pack(params), X, look_back, units, params["Wd"].shape[1])


def predict(params: dict, X: np.ndarray) -> np.ndarray:
    return forward(params, X)[0]


def gradients(params: dict, X: np.ndarray, Y: np.ndarray):
    """Loss and its gradient for every named parameter."""
    look_back, units = params["Wi"].shape
    outputs = params["Wd"].shape[1]
    loss, grad = _gradient(_pack(params), X, Y, look_back, units, outputs)
    return loss, _unpack(grad, look_back, units, outputs)


class Optimizer:
    """Update rules with the usual default hyper-parameters, on one parameter vector."""

    def __init__(self, name: str):
        if name not in OPTIMIZERS:
            raise ValueError(f"unknown optimizer {name!r}")
        self.name, self.t, self.state = name, 0, {}
        self.lr = {"SGD": 0.01}.get(name, 0.001)

    def step(self, params, grads):
        """Update ``params`` in place: a vector with its gradient, or dicts of named arrays."""
        self.t += 1
        if isinstance(params, dict):
            for k in grads:
                self._update(k, params[k], grads[k])
        else:
            self._update("theta", params, grads)

    def _update(self, k, p, gr):
        s = self.state.setdefault(k, {})
        t, lr = self.t, self.lr
        if self.name == "SGD":
            p -= lr * gr
        elif self.name == "RMSprop":
            v = s["v"] = 0.9 * s.get("v", 0.0) + 0.1 * gr * gr
            p -= lr * gr / (np.sqrt(v) + EPS)
        elif self.name == "Adagrad":
            a = s["a"] = s.get("a", 0.1) + gr * gr
            p -= lr * gr / (np.sqrt(a) + EPS)
        elif self.name == "Adadelta":
            acc = s["acc"] = 0.95 * s.get("acc", 0.0) + 0.05 * gr * gr
            upd = gr * np.sqrt(s.get("du", 0.0) + EPS) / np.sqrt(acc + EPS)
            s["du"] = 0.95 * s.get("du", 0.0) + 0.05 * upd * upd
            p -= lr * upd
        elif self.name in ("Adam", "Nadam"):
            m = s["m"] = 0.9 * s.get("m", 0.0) + 0.1 * gr
            v = s["v"] = 0.999 * s.get("v", 0.0) + 0.001 * gr * gr
            m_hat = m / (1 - 0.9 ** t)
            v_hat = v / (1 - 0.999 ** t)
            if self.name == "Nadam":
                m_hat = 0.9 * m_hat + 0.1 * gr / (1 - 0.9 ** t)
            p -= lr * m_hat / (np.sqrt(v_hat) + EPS)
        elif self.name == "Adamax":
            m = s["m"] = 0.9 * s.get("m", 0.0) + 0.1 * gr
            u = s["u"] = np.maximum(0.999 * s.get("u", 0.0), np.abs(gr))
            p -= (lr / (1 - 0.9 ** t)) * m / (u + EPS)


def train(X, Y, units: int, optimizer: str, epochs: int = 1, batch_size: int = 32, seed: int = 0) -> dict:
    X = np.asarray(X, dtype=float)
    Y = np.asarray(Y, dtype=float).reshape(len(X), -1)
    look_back, outputs = X.shape[1], Y.shape[1]
    theta = _pack(init(look_back, units, outputs, seed))
    opt = Optimizer(optimizer)
    rng = np.random.default_rng(seed + 1)
    for _ in range(epochs):
        order = rng.permutation(len(X))
        for start in range(0, len(X), batch_size):
            idx = order[start:start + batch_size]
            _, grad = _gradient(theta, X[idx], Y[idx], look_back, units, outputs)
            opt.step(theta, grad)
    return _unpack(theta, look_back, units, outputs)


def flatten(params: dict) -> dict:
    return {k: [float(v) for v in np.ravel(a)] for k, a in params.items()}


def unflatten(flat: dict, look_back: int, units: int, outputs: int) -> dict:
    shapes = {"Wi": (look_back, units), "Wg": (look_back, units), "Wo": (look_back, units),
              "bi": (units,), "bg": (units,), "bo": (units,), "Wd": (units, outputs), "bd": (outputs,)}
    return {k: np.asarray(flat[k], dtype=float).reshape(s) for k, s in shapes.items()}


def windows(series, look_back: int, finite: bool = True):
    """(inputs, next values, index of the next value) of every window of a series.

    With ``finite`` windows that hold a missing or infinite value are left out.
    """
    z = np.asarray(series, dtype=float)
    if len(z) <= look_back:
        return np.zeros((0, look_back)), np.zeros((0, 1)), np.zeros(0, dtype=int)
    cut = np.lib.stride_tricks.sliding_window_view(z, look_back + 1)
    at = np.arange(look_back, len(z))
    if finite:
        keep = np.isfinite(cut).all(axis=1)
        cut, at = cut[keep], at[keep]
    return cut[:, :-1], cut[:, -1:], at


def forecast(params: dict, past, steps: int) -> np.ndarray:
    """The next ``steps`` values after ``past``, each forecast feeding the following ones."""
    values = list(past)
    for _ in range(steps):
        values.append(float(predict(params, np.array([values[-len(params["Wi"]):]]))[0, 0]))
    return np.array(values[len(past):])


def contiguous_folds(n: int, folds: int = 3):
    """Index arrays of ``folds`` consecutive blocks; the first (n mod folds) hold one more."""
    sizes = [n // folds + (1 if f < n % folds else 0) for f in range(folds)]
    bounds = np.cumsum([0] + sizes)
    return [np.arange(bounds[f], bounds[f + 1]) for f in range(folds)]


def cross_validate(X, Y, units: int, optimizer: str, folds: int = 3, epochs: int = 1, seed: int = 0):
    """Mean held-out loss over contiguous, unshuffled folds; None when a fold cannot be formed."""
    if len(X) < folds * 2:
        return None
    X = np.asarray(X, dtype=float)
    Y = np.asarray(Y, dtype=float).reshape(len(X), -1)
    losses = []
    for f, test_idx in enumerate(contiguous_folds(len(X), folds)):
        mask = np.ones(len(X), dtype=bool)
        mask[test_idx] = False
        params = train(X[mask], Y[mask], units, optimizer, epochs=epochs, seed=seed + f)
        losses.append(float(np.mean((predict(params, X[test_idx]) - Y[test_idx]) ** 2)))
    return float(np.mean(losses))


def task_seed(key_value: int, candidate: int) -> int:
    """A seed from the series key and candidate, never from the partition a task runs in."""
    return (int(key_value) * 1000003 + int(candidate) * 7919) % (2 ** 31)
