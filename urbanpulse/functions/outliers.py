"""Outlier tests and array statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale that turns the median absolute deviation into a consistent estimate
# of the standard deviation for normally distributed data.
MAD_SCALE = 1.4826


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_outliers(value, lower, upper) -> Column:
    """``value > upper OR value < lower``; both bounds are strict.

    A value on a bound is normal.  The flag is null when the value or either
    bound is null (plain SQL ``OR`` would turn ``true OR null`` into true).
    """
    v, lo, hi = _col(value), _col(lower), _col(upper)
    return (F.when(v.isNull() | lo.isNull() | hi.isNull(), F.lit(None).cast("boolean"))
            .otherwise((v > hi) | (v < lo)))


def sorted_array_median(arr) -> Column:
    """Median of an ascending array: the middle element, or the mean of the
    two middle elements for an even length.  Null for an empty array."""
    a = _col(arr)
    n = F.size(a)
    lo = F.get(a, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(a, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def absolute_deviations(arr, center) -> Column:
    """Each element's absolute deviation from ``center``, order kept."""
    c = _col(center)
    return F.transform(_col(arr), lambda x: F.abs(x - c))
