"""Jobs over stored data sets (prepared_samples and the datasets manifest)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.functions.times import parse_text_time
from kubecast.operators import explore, features, ordering, splits
from kubecast.plans import sql_inf, sql_nan
from kubecast.sources import tables

# Row order of a data set in DuckDB: time, then value with NULL first and NaN last, then container.
_ORDER = 'date_col, "values" ASC NULLS FIRST, container'
_POS = f"row_number() OVER (PARTITION BY dataset_id ORDER BY {_ORDER})"
_N = "count(*) OVER (PARTITION BY dataset_id)"


def _prepared(spark, tables_dir) -> DataFrame:
    return tables.prepared_samples(spark, tables_dir)


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored data set rows numbered in ascending time order."""
    return ordering.order_by_time(_prepared(spark, tables_dir)).select(
        "dataset_id", "pos", "date_col", "values", "container")


ORDER_BY_TIME_SQL = f'SELECT dataset_id, {_POS} AS pos, date_col, "values", container FROM prepared_samples'


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each stored data set in time order."""
    return ordering.preview(_prepared(spark, tables_dir), n).select(
        "dataset_id", "pos", "date_col", "values", "container")


PREVIEW_SQL = f"""
SELECT * FROM (SELECT dataset_id, {_POS} AS pos, date_col, "values", container FROM prepared_samples)
WHERE pos <= 5
"""


def time_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the previous sample of the same data set."""
    return features.time_diff(_prepared(spark, tables_dir))


_LAGS = f"""
WITH o AS (
  SELECT dataset_id, {_POS} AS pos, date_col, "values", container FROM prepared_samples
), l AS (
  SELECT *, lag(date_col) OVER w AS pt, lag("values") OVER w AS pv, lag("values", 2) OVER w AS pv2
  FROM o WINDOW w AS (PARTITION BY dataset_id ORDER BY pos)
)"""

TIME_DIFF_SQL = f"""{_LAGS}
SELECT dataset_id, pos, date_col, "values", container,
       epoch_us(date_col) / 1e6 - epoch_us(pt) / 1e6 AS time_diff FROM l
"""


def usage_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the value since the previous sample; counter resets stay negative."""
    return features.usage_diff(_prepared(spark, tables_dir))


USAGE_DIFF_SQL = f"""{_LAGS}
SELECT dataset_id, pos, date_col, "values", container, "values" - pv AS usage_diff FROM l
"""


def _util_sql(order: int) -> str:
    num = '("values" - pv)' if order == 1 else '(("values" - pv) - (pv - pv2))'
    return f"""{_LAGS},
f AS (
  SELECT *, (epoch_us(date_col) - epoch_us(pt)) / 1e6 AS td, "values" - pv AS ud,
         CASE WHEN (epoch_us(date_col) - epoch_us(pt)) = 0 THEN NULL
              ELSE {num} / ((epoch_us(date_col) - epoch_us(pt)) / 1e6) * 100 END AS ut
  FROM l
)
SELECT dataset_id, pos, date_col,
  CASE WHEN "values" IS NULL OR {sql_nan('"values"')} THEN 0.0 ELSE "values" END AS "values",
  container,
  CASE WHEN td IS NULL OR {sql_nan('td')} THEN 0.0 ELSE td END AS time_diff,
  CASE WHEN ud IS NULL OR {sql_nan('ud')} THEN 0.0 ELSE ud END AS usage_diff,
  CASE WHEN ut IS NULL OR {sql_nan('ut')} THEN 0.0 ELSE ut END AS utilization
FROM f
"""


def cpu_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU utilization as a second difference of the usage counter over elapsed seconds, times 100."""
    return features.cpu_utilization(_prepared(spark, tables_dir), order=2)


CPU_UTILIZATION_SQL = _util_sql(2)


def cpu_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU utilization as a first-order rate of the usage counter, times 100."""
    return features.cpu_utilization(_prepared(spark, tables_dir), order=1)


CPU_RATE_SQL = _util_sql(1)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing sample values replaced by zero."""
    return features.fill_missing(_prepared(spark, tables_dir))


FILL_MISSING_SQL = f"""
SELECT dataset_id, date_col, CASE WHEN "values" IS NULL OR {sql_nan('"values"')} THEN 0.0 ELSE "values" END AS "values",
       container FROM prepared_samples
"""


def engineer_features(spark: SparkSession, tables_dir: str, feature_type: str | None = "utilization") -> DataFrame:
    """Apply a named feature type: none, cpu, memory, or CPU utilization under either spelling."""
    return features.engineer_features(_prepared(spark, tables_dir), feature_type)


ENGINEER_FEATURES_SQL = CPU_UTILIZATION_SQL


def model_input(spark: SparkSession, tables_dir: str, target: str = "values") -> DataFrame:
    """Stored data sets narrowed to key, ds and y."""
    return features.model_input(_prepared(spark, tables_dir), target)


MODEL_INPUT_SQL = 'SELECT dataset_id, date_col AS ds, "values" AS y FROM prepared_samples'


def describe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each data set's values."""
    return explore.describe_values(_prepared(spark, tables_dir))


DESCRIBE_SAMPLES_SQL = f"""
WITH vv AS (SELECT dataset_id, CASE WHEN {sql_nan('"values"')} THEN NULL ELSE "values" END AS v FROM prepared_samples)
SELECT dataset_id, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS "min",
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS "max"
FROM vv GROUP BY dataset_id
"""


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set and shortened container label, the time-ordered points of a line chart."""
    return explore.chart_series(_prepared(spark, tables_dir))


CHART_SERIES_SQL = """
SELECT dataset_id, container, count(*) AS n,
       list(struct_pack(date_col := date_col, "values" := "values")
            ORDER BY date_col, "values" ASC NULLS FIRST) AS points
FROM prepared_samples GROUP BY dataset_id, container
"""


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time range each stored data set was built for, read from its file name."""
    ds = tables.datasets(spark, tables_dir)
    pattern = r"_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.parquet$"
    start = F.regexp_extract("file_name", pattern, 1)
    end = F.regexp_extract("file_name", pattern, 2)
    s, e = parse_text_time(start), parse_text_time(end)
    both = s.isNotNull() & e.isNotNull()
    return ds.select("dataset_id", "file_name", F.when(both, s).alias("start_ts"), F.when(both, e).alias("end_ts"))


PARSE_TIMES_SQL = r"""
WITH p AS (
  SELECT dataset_id, file_name,
    try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.parquet$', 1), '%Y-%m-%d %H:%M:%S') AS s,
    try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.parquet$', 2), '%Y-%m-%d %H:%M:%S') AS e
  FROM datasets
)
SELECT dataset_id, file_name, CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS start_ts,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS end_ts FROM p
"""


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One provenance row per stored data set found in either table."""
    ds = tables.datasets(spark, tables_dir).select("dataset_id", "metric", "level", "feature_type", "pod_prefix")
    stats = _prepared(spark, tables_dir).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_col").alias("first_ts"), F.max("date_col").alias("last_ts"))
    joined = ds.join(stats, "dataset_id", "full_outer")
    return joined.select("dataset_id", "metric", "level", "feature_type", "pod_prefix",
                         F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_ts", "last_ts")


DATASET_MANIFEST_SQL = """
WITH s AS (SELECT dataset_id, count(*) AS "rows", min(date_col) AS first_ts, max(date_col) AS last_ts
           FROM prepared_samples GROUP BY dataset_id)
SELECT coalesce(d.dataset_id, s.dataset_id) AS dataset_id, d.metric, d.level, d.feature_type, d.pod_prefix,
       coalesce(s."rows", 0) AS "rows", s.first_ts, s.last_ts
FROM datasets d FULL OUTER JOIN s ON d.dataset_id = s.dataset_id
"""


def split_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, test and holdout by the cumulative 70/20/10 rule."""
    return splits.split_rows(_prepared(spark, tables_dir), "cumulative")


def split_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, test and holdout by the additive 70/20/10 rule."""
    return splits.split_rows(_prepared(spark, tables_dir), "additive")


def _split_cte(rule: str) -> str:
    if rule == "cumulative":
        ab = "floor(n * (1::DOUBLE - 0.2::DOUBLE - 0.1::DOUBLE)) AS a, floor(n * (1::DOUBLE - 0.1::DOUBLE)) AS b"
    else:
        ab = "floor(n * 0.7::DOUBLE) AS a, floor(n * 0.7::DOUBLE) + floor(n * 0.2::DOUBLE) AS b"
    return f"""
o AS (SELECT *, {_POS} AS pos, {_N} AS n FROM prepared_samples),
ab AS (SELECT *, {ab} FROM o),
sp AS (SELECT *, CASE WHEN pos <= a THEN 'train' WHEN pos <= b THEN 'test' ELSE 'holdout' END AS split FROM ab)"""


SPLIT_CUMULATIVE_SQL = f'WITH {_split_cte("cumulative")} SELECT dataset_id, pos, date_col, "values", split FROM sp'
SPLIT_ADDITIVE_SQL = f'WITH {_split_cte("additive")} SELECT dataset_id, pos, date_col, "values", split FROM sp'


def lookback_windows(spark: SparkSession, tables_dir: str, look_back: int = 10, steps_ahead: int = 1) -> DataFrame:
    """Supervised windows of the previous ``look_back`` values and the next ``steps_ahead``, per split."""
    return splits.lookback_windows(_prepared(spark, tables_dir), look_back, steps_ahead)


_WITHIN = """
k AS (SELECT *, pos - CASE split WHEN 'train' THEN 0 WHEN 'test' THEN a ELSE b END AS k,
             CASE split WHEN 'train' THEN a WHEN 'test' THEN b - a ELSE n - b END AS m FROM sp)"""

LOOKBACK_WINDOWS_SQL = f"""
WITH {_split_cte("additive")}, {_WITHIN},
x AS (
  SELECT dataset_id, split, k, m, pos,
    list("values") OVER (PARTITION BY dataset_id, split ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x,
    [\"values\"] AS y
  FROM k
)
SELECT dataset_id, split, k - 10 AS "window", pos AS target_pos, x, y FROM x WHERE k > 10 AND k <= m
"""


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three contiguous, unshuffled folds over each data set's training windows."""
    return splits.cv_folds(_prepared(spark, tables_dir))


CV_FOLDS_SQL = """
WITH c AS (SELECT dataset_id, floor(count(*) * 0.7::DOUBLE) - 10 AS w FROM prepared_samples GROUP BY dataset_id),
g AS (SELECT dataset_id, w, unnest(range(1::BIGINT, (w + 1)::BIGINT)) AS "window" FROM c WHERE w > 0)
SELECT dataset_id, "window", ntile(3) OVER (PARTITION BY dataset_id ORDER BY "window") AS fold FROM g
"""


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each data set's training values."""
    return splits.minmax_fit(_prepared(spark, tables_dir))


MINMAX_FIT_SQL = f"""
WITH {_split_cte("additive")}
SELECT dataset_id, min("values") FILTER (WHERE split = 'train' AND NOT {sql_nan('"values"')}) AS lo,
       max("values") FILTER (WHERE split = 'train' AND NOT {sql_nan('"values"')}) AS hi, any_value(a) AS n_train
FROM sp GROUP BY dataset_id
"""

_RANGE = f"""
rg AS (
  SELECT *, min("values") FILTER (WHERE split = 'train' AND NOT {sql_nan('"values"')}) OVER (PARTITION BY dataset_id) AS lo,
            max("values") FILTER (WHERE split = 'train' AND NOT {sql_nan('"values"')}) OVER (PARTITION BY dataset_id) AS hi
  FROM sp
), r AS (SELECT *, CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS r FROM rg)"""


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value scaled by its data set's training range, unclipped."""
    return splits.minmax_scale(_prepared(spark, tables_dir))


MINMAX_SCALE_SQL = f"""
WITH {_split_cte("additive")}, {_RANGE}
SELECT dataset_id, pos, split, "values", ("values" - lo) / r AS z FROM r
"""


def minmax_unscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled values mapped back to original units."""
    return splits.minmax_unscale(_prepared(spark, tables_dir))


MINMAX_UNSCALE_SQL = f"""
WITH {_split_cte("additive")}, {_RANGE}
SELECT dataset_id, pos, ("values" - lo) / r AS z, (("values" - lo) / r) * r + lo AS back FROM r
"""


def score_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error per data set and split of the last-value forecast."""
    return splits.last_value_scores(_prepared(spark, tables_dir))


SCORE_MSE_SQL = f"""
WITH {_split_cte("additive")},
p AS (SELECT *, lag("values") OVER (PARTITION BY dataset_id ORDER BY pos) AS yhat FROM sp),
q AS (SELECT *, "values" IS NOT NULL AND NOT {sql_nan('"values"')} AND NOT {sql_inf('"values"')}
              AND yhat IS NOT NULL AND NOT {sql_nan('yhat')} AND NOT {sql_inf('yhat')} AS ok FROM p)
SELECT dataset_id, split, count(*) FILTER (WHERE ok) AS n,
       avg(("values" - yhat) * ("values" - yhat)) FILTER (WHERE ok) AS mse
FROM q GROUP BY dataset_id, split
"""


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-based predictions paired with the actual values they target."""
    return splits.align_predictions(_prepared(spark, tables_dir))


ALIGN_PREDICTIONS_SQL = f"""
WITH {_split_cte("additive")}, {_WITHIN}
SELECT dataset_id, split, pos, date_col, y, yhat FROM (
  SELECT *, "values" AS y, lag("values") OVER (PARTITION BY dataset_id, split ORDER BY pos) AS yhat FROM k
) WHERE k > 10
"""


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set, the candidate with the lowest test error (earliest on ties)."""
    return splits.best_lag(_prepared(spark, tables_dir))


_LAG_LIST = (1, 2, 5, 10, 120, 2880)
BEST_CANDIDATE_SQL = f"""
WITH {_split_cte("cumulative")},
g AS (SELECT * FROM (VALUES {", ".join(f"({i}, {k})" for i, k in enumerate(_LAG_LIST))}) AS t(idx, lag)),
f AS (
  SELECT sp.*, {", ".join(f'lag("values", {k}) OVER (PARTITION BY dataset_id ORDER BY pos) AS f{i}' for i, k in enumerate(_LAG_LIST))}
  FROM sp
),
e AS (
  SELECT dataset_id, g.idx, g.lag,
    avg(("values" - CASE g.idx {" ".join(f"WHEN {i} THEN f{i}" for i in range(len(_LAG_LIST)))} END) ** 2)
      FILTER (WHERE "values" IS NOT NULL AND NOT {sql_nan('"values"')} AND NOT {sql_inf('"values"')}
              AND (CASE g.idx {" ".join(f"WHEN {i} THEN f{i}" for i in range(len(_LAG_LIST)))} END) IS NOT NULL
              AND NOT isnan(CASE g.idx {" ".join(f"WHEN {i} THEN f{i}" for i in range(len(_LAG_LIST)))} END)
              AND NOT isinf(CASE g.idx {" ".join(f"WHEN {i} THEN f{i}" for i in range(len(_LAG_LIST)))} END)) AS mse
  FROM f, g WHERE split = 'test' GROUP BY dataset_id, g.idx, g.lag
)
SELECT dataset_id, arg_min(lag, (mse, idx)) AS best_lag, min(mse) AS mse FROM e WHERE mse IS NOT NULL GROUP BY dataset_id
"""


def forecast_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual values by split on one time axis with the last-train-value forecast beside them."""
    return splits.last_train_overlay(_prepared(spark, tables_dir))


FORECAST_OVERLAY_SQL = f"""
WITH {_split_cte("cumulative")},
l AS (SELECT *, max(CASE WHEN pos = a THEN "values" END) OVER (PARTITION BY dataset_id) AS last_train FROM sp)
SELECT dataset_id, pos, date_col, split, "values" AS y, CASE WHEN split <> 'train' THEN last_train END AS yhat FROM l
"""
