"""Numeric guards for NaN, infinities and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def zero_missing(c) -> Column:
    """NULL and NaN -> 0.0; infinities stay."""
    x = _col(c)
    return F.when(is_missing(x), F.lit(0.0)).otherwise(x)


def mib(c) -> Column:
    """Bytes -> mebibytes."""
    return _col(c) / F.lit(1048576.0)
