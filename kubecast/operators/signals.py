"""What stands out in series: changes of level, unusual samples and metrics that lead others."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kubecast.functions.numeric import is_finite
from kubecast.models import ship_with_tasks, spread_groups
from kubecast.operators import signal_math
from kubecast.operators.series import series_levels
from kubecast.schema import LABEL_COLUMNS

ship_with_tasks(signal_math)


def _median(ascending: Column) -> Column:
    """The median of a sorted array that is not empty."""
    below, above = F.floor((F.size(ascending) + 1) / 2), F.floor(F.size(ascending) / 2) + 1
    return F.lit(0.5) * F.element_at(ascending, below.cast("int")) + F.lit(0.5) * F.element_at(ascending, above.cast("int"))


def seasonal_anomalies(records: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Samples unusual for their series at that UTC hour of the day, by the modified z-score.

    ``usual`` is the median of the hour over all days and the spread the median distance from it,
    so a few outliers shift neither.  Counters are judged by their growth per second.  An hour's
    samples of one series are bounded by the retention time, so both medians are exact.  They stay
    in one array per hour: only unusual samples become rows that repeat the labels.
    """
    hour = lambda x: F.pmod(F.floor(x["ts_ms"] / F.lit(3_600_000)), F.lit(24))
    by_hour = F.sort_array(F.transform("s", lambda x: F.struct(hour(x).alias("hour"), x["x"].alias("x"), x["ts_ms"].alias("ts_ms"))))
    ordered = series_levels(records).select(*LABEL_COLUMNS, by_hour.alias("s"))
    ordered = ordered.select("*", F.transform("s", lambda x: x["hour"]).alias("hours"))
    # The hours are in order, so the next one starts where an hour ends.
    starts = F.transform(F.array_distinct("hours"), lambda h: F.array_position("hours", h).cast("int"))
    ordered = ordered.select("*", F.concat(starts, F.array(F.size("s") + 1)).alias("starts"))
    spans = F.zip_with(F.slice("starts", 1, F.size("starts") - 1), F.slice("starts", 2, F.size("starts") - 1), lambda a, b: F.slice("s", a, b - a))
    hours = ordered.select(*LABEL_COLUMNS, F.explode(spans).alias("s"))
    usual = hours.select("*", _median(F.col("s.x")).alias("usual"))
    spread = usual.select("*", F.sort_array(F.transform("s", lambda x: F.abs(x["x"] - F.col("usual")))).alias("distances"))
    spread = spread.select(*LABEL_COLUMNS, "s", "usual", _median(F.col("distances")).alias("spread"))
    score = lambda x: F.when(F.col("spread") > 0, F.lit(0.6745) * (x["x"] - F.col("usual")) / F.col("spread"))
    scored = F.transform("s", lambda x: F.struct(x["ts_ms"].alias("ts_ms"), x["x"].alias("x"), F.col("usual").alias("usual"), score(x).alias("score")))
    return spread.select(*LABEL_COLUMNS, F.inline(F.filter(scored, lambda x: F.abs(x["score"]) > threshold)))


def lagged_correlation(records: DataFrame, most: int = 10, least_minutes: int = 30) -> DataFrame:
    """For every two metrics of a container, the lag in minutes at which they correlate most.

    A positive lag means that ``metric_a`` moves first.  Sample times differ between metrics, so
    both are averaged by minute.  One task compares the metrics of one container, whose minutes
    are bounded by the retention time; each series reaches it as one row.
    """
    container = [c for c in LABEL_COLUMNS if c != "metric___name__"]
    minutes = F.transform("s", lambda x: F.floor(x["ts_ms"] / F.lit(60_000))).alias("minutes")
    series = series_levels(records).filter(F.size("s") > 0).select(*LABEL_COLUMNS, minutes, F.col("s.x").alias("x"))
    schema = ", ".join(f"{c} string" for c in container) + ", metric_a string, metric_b string, lag int, correlation double, minutes long"

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("metric___name__")
        names = pdf["metric___name__"].tolist()
        start, end = min(m[0] for m in pdf["minutes"]), max(m[-1] for m in pdf["minutes"])
        grid = [signal_math.means(m - start, x, end - start + 1) for m, x in zip(pdf["minutes"], pdf["x"])]
        found = [
            (*pdf[container].iloc[0], a, b, *best)
            for i, a in enumerate(names)
            for j, b in enumerate(names[i + 1 :], i + 1)
            if (best := signal_math.best_lag(grid[i], grid[j], most, least_minutes))
        ]
        return pd.DataFrame(found, columns=[*container, "metric_a", "metric_b", "lag", "correlation", "minutes"])

    return spread_groups(series, *container).groupBy(*container).applyInPandas(compare, schema)


def level_shifts(prepared: DataFrame, least: int = 30, share: float = 0.1) -> DataFrame:
    """Stretches of each stored line with a level of their own: start, end, rows and mean.

    The cuts minimise the squared deviations from the stretches' means, where a cut must save at
    least ``share`` of the whole line's squared deviation and a stretch has ``least`` rows or more.
    """
    line = ["dataset_id", "container"]
    rows = prepared.filter(is_finite("values")).select(*line, "date_col", "values")
    schema = "dataset_id long, container string, stretch int, start_ts timestamp_ntz, end_ts timestamp_ntz, rows long, level double"

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date_col", "values"], kind="stable")
        values, times = pdf["values"].to_numpy(float), pdf["date_col"].to_numpy()
        ends = [*signal_math.level_cuts(values, least, share), len(values)]
        found = [
            (*pdf[line].iloc[0], i, times[a], times[b - 1], b - a, float(values[a:b].mean()))
            for i, (a, b) in enumerate(zip([0, *ends], ends), 1)
        ]
        return pd.DataFrame(found, columns=[*line, "stretch", "start_ts", "end_ts", "rows", "level"])

    return spread_groups(rows, *line).groupBy(*line).applyInPandas(cut, schema)
