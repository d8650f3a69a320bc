"""Train / test / holdout splits of stored data sets and what is built on them.

Two 70/20/10 rules exist and both are kept, in IEEE double arithmetic:

* cumulative (autoregressive model): a = floor(n * (1 - 0.2 - 0.1)), b = floor(n * (1 - 0.1));
* additive (additive and recurrent models): a = floor(n * 0.7), b = a + floor(n * 0.2).

Rows with pos <= a are 'train', a < pos <= b 'test', the rest 'holdout'.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kubecast.functions.numeric import is_finite
from kubecast.operators.ordering import number_rows, with_previous

TEST_FRACTION = 0.2
HOLDOUT_FRACTION = 0.1
# The cumulative rule's fractions, evaluated left to right in doubles as the rule states.
CUMULATIVE_TRAIN = 1 - TEST_FRACTION - HOLDOUT_FRACTION
CUMULATIVE_TRAIN_TEST = 1 - HOLDOUT_FRACTION
ADDITIVE_TRAIN = 0.7
ADDITIVE_TEST = 0.2

SPLITS = ("train", "test", "holdout")


def split_bounds(n, rule: str):
    """(a, b) as Columns of the row count ``n`` for 'cumulative' or 'additive'."""
    nd = n.cast("double")
    if rule == "cumulative":
        a = F.floor(nd * F.lit(CUMULATIVE_TRAIN))
        b = F.floor(nd * F.lit(CUMULATIVE_TRAIN_TEST))
    elif rule == "additive":
        a = F.floor(nd * F.lit(ADDITIVE_TRAIN))
        b = a + F.floor(nd * F.lit(ADDITIVE_TEST))
    else:
        raise ValueError(f"unknown split rule {rule!r}")
    return a.cast("long"), b.cast("long")


def split_label(pos, a, b):
    return F.when(pos <= a, F.lit("train")).when(pos <= b, F.lit("test")).otherwise(F.lit("holdout"))


def assign_splits(prepared: DataFrame, rule: str, key: str = "dataset_id") -> DataFrame:
    """Add pos, n, a, b and split to every row."""
    return with_splits(number_rows(prepared, key), rule)


def with_splits(d: DataFrame, rule: str) -> DataFrame:
    """Add a, b and split to rows that carry pos and n."""
    a, b = split_bounds(F.col("n"), rule)
    d = d.withColumn("a", a).withColumn("b", b)
    return d.withColumn("split", split_label(F.col("pos"), F.col("a"), F.col("b")))


def split_rows(prepared: DataFrame, rule: str, key: str = "dataset_id") -> DataFrame:
    """dataset_id, pos, date_col, values, split."""
    return assign_splits(prepared, rule, key).select(key, "pos", "date_col", "values", "split")


def _within_split(d: DataFrame, key: str) -> DataFrame:
    """Add k, the 1-based row number inside the split, and m, the split's size."""
    start = F.when(F.col("split") == "train", F.lit(0)).when(F.col("split") == "test", F.col("a")).otherwise(F.col("b"))
    end = F.when(F.col("split") == "train", F.col("a")).when(F.col("split") == "test", F.col("b")).otherwise(F.col("n"))
    return d.withColumn("k", F.col("pos") - start).withColumn("m", end - start)


def lookback_windows(prepared: DataFrame, look_back: int = 10, steps_ahead: int = 1,
                     rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """Supervised windows within each split: x = ``look_back`` values, y = the next ``steps_ahead``.

    Window j's target starts at split row j + L; NULL and NaN stay in place, and a window is
    kept only when all its rows lie in the split.
    """
    L, H = look_back, steps_ahead
    d = _within_split(assign_splits(prepared, rule, key), key)
    w = Window.partitionBy(key, "split").orderBy("pos")
    x = F.array(*[F.lag("values", L - i).over(w) for i in range(L)])
    y = F.array(*[F.lead("values", h).over(w) if h else F.col("values") for h in range(H)])
    keep = (F.col("k") > L) & (F.col("k") + H - 1 <= F.col("m"))
    return d.select(key, "split", "pos", "k", "m", x.alias("x"), y.alias("y")).filter(keep).select(
        key, "split", (F.col("k") - L).cast("long").alias("window"), F.col("pos").cast("long").alias("target_pos"), "x", "y")


def cv_folds(prepared: DataFrame, look_back: int = 10, steps_ahead: int = 1, folds: int = 3,
             rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """Contiguous, unshuffled folds over each data set's training windows.

    Training window j has its first target at train row j + look_back, so every window is
    read off its target row; with w windows the first (w mod k) folds hold one window more.
    """
    d = assign_splits(prepared, rule, key)
    w = d.select(key, "pos", (F.col("a") - look_back - steps_ahead + 1).alias("w")).filter(
        (F.col("pos") > look_back) & (F.col("pos") - look_back <= F.col("w")))
    d = w.select(key, "w", (F.col("pos") - look_back).cast("long").alias("window"))
    q = F.floor(F.col("w") / folds)
    r = F.col("w") - q * folds
    big = r * (q + 1)
    fold = F.when(F.col("window") <= big, F.ceil(F.col("window") / (q + 1))).otherwise(
        r + F.ceil((F.col("window") - big) / q)
    )
    return d.select(key, "window", fold.cast("int").alias("fold"))


def minmax_fit(prepared: DataFrame, rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """Per data set: lo and hi of the training values (NULL and NaN ignored) and n_train = a."""
    d = assign_splits(prepared, rule, key)
    v = F.when((F.col("split") == "train") & ~F.isnan("values"), F.col("values"))
    return d.groupBy(key).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.first("a").alias("n_train"))


def with_training_range(d: DataFrame, key: str) -> DataFrame:
    """Join each row to its data set's training range lo, hi and r (hi - lo, or 1 when 0)."""
    v = F.when((F.col("split") == "train") & ~F.isnan("values"), F.col("values"))
    rng = d.groupBy(key).agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    rng = rng.withColumn("r", F.when(F.col("hi") - F.col("lo") == 0, F.lit(1.0)).otherwise(F.col("hi") - F.col("lo")))
    return d.join(rng, key)


def minmax_scale(prepared: DataFrame, rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """z = (values - lo) / r for every row, r = hi - lo or 1 when that is 0; unclipped."""
    d = with_training_range(assign_splits(prepared, rule, key), key)
    return d.select(key, "pos", "split", "values", ((F.col("values") - F.col("lo")) / F.col("r")).alias("z"))


def minmax_unscale_column(z, lo, r):
    """Back to original units: z * r + lo."""
    return z * r + lo


def minmax_unscale(prepared: DataFrame, rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """Scale then map back: back equals values (NaN stays NaN; NULL without a range)."""
    d = with_training_range(assign_splits(prepared, rule, key), key)
    z = (F.col("values") - F.col("lo")) / F.col("r")
    return d.select(key, "pos", z.alias("z"), minmax_unscale_column(z, F.col("lo"), F.col("r")).alias("back"))


def score_mse(pairs: DataFrame, key: str = "dataset_id", y: str = "values", yhat: str = "yhat",
              by=("split",)) -> DataFrame:
    """Mean squared error per key and split over pairs where both sides are finite."""
    ok = is_finite(y) & is_finite(yhat)
    err = F.when(ok, F.pow(F.col(y) - F.col(yhat), 2))
    return pairs.groupBy(key, *by).agg(F.count_if(ok).alias("n"), F.avg(err).alias("mse"))


def last_value_scores(prepared: DataFrame, rule: str = "additive", key: str = "dataset_id") -> DataFrame:
    """MSE per data set and split of the last-value forecast (previous row of the data set)."""
    d = with_previous(assign_splits(prepared, rule, key), {1: ["values"]}, key)
    return score_mse(d.withColumnRenamed("values_lag1", "yhat"), key)


def align_predictions(prepared: DataFrame, look_back: int = 10, rule: str = "additive",
                      key: str = "dataset_id") -> DataFrame:
    """Pair window-based predictions with their targets by position inside each split.

    The stand-in prediction of window j is its last input (the previous row of the split);
    the first ``look_back`` rows of each split have no prediction.
    """
    d = _within_split(assign_splits(prepared, rule, key), key)
    d = with_previous(d, {1: ["values"]}, key, within="split")
    return d.filter(F.col("k") > look_back).select(
        key, "split", "pos", "date_col", F.col("values").alias("y"), F.col("values_lag1").alias("yhat")
    )


# Stand-in candidates: forecast a row by the value this many rows earlier.
LAG_CANDIDATES = (1, 2, 5, 10, 120, 2880)


def best_lag(prepared: DataFrame, lags=LAG_CANDIDATES, key: str = "dataset_id") -> DataFrame:
    """Per data set the lag with the lowest test MSE; earliest in grid on ties; failures skipped.

    One window pass gives every candidate as a lag column, scored by one aggregate.
    """
    d = assign_splits(prepared, "cumulative", key)
    w = Window.partitionBy(key).orderBy("pos")
    lagged = d.select(key, "split", "values", *[F.lag("values", k).over(w).alias(f"__f{i}") for i, k in enumerate(lags)])
    test = lagged.filter(F.col("split") == "test")
    aggs = [F.avg(F.when(is_finite("values") & is_finite(f"__f{i}"), F.pow(F.col("values") - F.col(f"__f{i}"), 2)))
            .alias(f"__m{i}") for i in range(len(lags))]
    m = test.groupBy(key).agg(*aggs)
    cands = F.array(*[F.struct(F.col(f"__m{i}").alias("mse"), F.lit(i).alias("idx"), F.lit(k).alias("lag"))
                      for i, k in enumerate(lags)])
    best = F.array_min(F.filter(cands, lambda c: c["mse"].isNotNull()))
    return m.select(key, best.alias("b")).filter(F.col("b").isNotNull()).select(
        key, F.col("b.lag").cast("int").alias("best_lag"), F.col("b.mse").alias("mse"))


def last_train_overlay(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """The data behind a forecast chart with the last-train-value forecast beside the actuals."""
    d = assign_splits(prepared, "cumulative", key)
    last = d.filter(F.col("pos") == F.col("a")).select(key, F.col("values").alias("__last"))
    d = d.join(last, key, "left")
    yhat = F.when(F.col("split") != "train", F.col("__last"))
    return d.select(key, "pos", "date_col", "split", F.col("values").alias("y"), yhat.alias("yhat"))


def overlay(rows: DataFrame, predictions: DataFrame, key: str = "dataset_id") -> DataFrame:
    """The data behind a forecast chart: every split row with its prediction beside it (or NULL).

    ``rows`` carries key, pos, date_col, split and values; ``predictions`` key, pos and yhat.
    """
    preds = predictions.select(key, "pos", "yhat")
    return rows.join(preds, [key, "pos"], "left").select(
        key, "pos", "date_col", "split", F.col("values").alias("y"), "yhat")
