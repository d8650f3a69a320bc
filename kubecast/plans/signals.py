"""Jobs that find what stands out: level changes, unusual samples and leading metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.operators import signals
from kubecast.schema import LABEL_COLUMNS
from kubecast.sources import tables


def seasonal_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Samples that are unusual for their series at that hour of the day."""
    return signals.seasonal_anomalies(tables.series_records(spark, tables_dir), threshold)


_LABELS = ", ".join(LABEL_COLUMNS)
SEASONAL_ANOMALIES_SQL = f"""
WITH s AS (
  SELECT {_LABELS}, ts_ms, max(value) AS value
  FROM (SELECT {_LABELS}, unnest(timestamps) AS ts_ms, unnest("values") AS value FROM series_records
        WHERE len(timestamps) = len("values"))
  WHERE isfinite(value) GROUP BY ALL
), d AS (
  SELECT *, lag(value) OVER w AS before, lag(ts_ms) OVER w AS since FROM s WINDOW w AS (PARTITION BY {_LABELS} ORDER BY ts_ms)
), l AS (
  SELECT {_LABELS}, ts_ms, ts_ms // 3600000 % 24 AS hour,
         CASE WHEN metric___name__ NOT LIKE '%\\_total' ESCAPE '\\' THEN value
              ELSE (CASE WHEN value < before THEN value ELSE value - before END) / ((ts_ms - since) / 1000.0) END AS x
  FROM d
), u AS (SELECT *, median(x) OVER (PARTITION BY {_LABELS}, hour) AS usual FROM l WHERE x IS NOT NULL),
v AS (SELECT *, median(abs(x - usual)) OVER (PARTITION BY {_LABELS}, hour) AS spread FROM u)
SELECT {_LABELS}, ts_ms, x, usual, 0.6745 * (x - usual) / spread AS score FROM v
WHERE spread > 0 AND abs(0.6745 * (x - usual) / spread) > 3.5
"""


def lagged_correlation(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """Which metric of a soak-test container moves ahead of another, and by how many minutes."""
    return signals.lagged_correlation(tables.soak_records(spark, tables_dir), most)


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the normal level of each stored line changed; counters have no level and are left out."""
    levels = tables.datasets(spark, tables_dir).filter(~F.col("metric").endswith("_total")).select("dataset_id")
    return signals.level_shifts(tables.prepared_samples(spark, tables_dir).join(levels, "dataset_id", "left_semi"))
