"""Row order and positions of stored data sets.

Within a data set, rows are ordered by date_col, then values (NULL first, NaN after every
number: Spark's ascending order), then container; rows still tied are identical, so every
position-based result is deterministic.

A stored data set spans a bounded time range, while the table grows by adding data sets.  One
window pass per data set therefore spreads over as many tasks as there are data sets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("date_col", "values", "container")


def number_rows(df: DataFrame, key: str = "dataset_id", order=ORDER) -> DataFrame:
    """Add pos (1-based rank in ``order`` within ``key``) and n (the key's row count)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.select(*df.columns, F.row_number().over(w).alias("pos"),
                     F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"))


def with_previous(numbered: DataFrame, lags: dict, key: str = "dataset_id", within=None) -> DataFrame:
    """Add, for each lag k and column c in ``lags`` ({k: [c, ...]}), ``c_lag<k>``: the value of c
    k positions earlier in the same key (NULL when there is none).

    ``within`` names a column (such as the split) that must also match, so lags never cross it.
    """
    w = Window.partitionBy(key, *([within] if within else [])).orderBy("pos")
    cols = [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for k, cs in sorted(lags.items()) for c in cs]
    return numbered.select("*", *cols)


def order_by_time(prepared: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Add pos, the 1-based position in time order within each data set."""
    return number_rows(prepared, key).drop("n")


def preview(prepared: DataFrame, n: int = 5, key: str = "dataset_id") -> DataFrame:
    """The first ``n`` rows of every data set in time order."""
    return order_by_time(prepared, key).filter(F.col("pos") <= n)
