"""Group statistics for anomaly bounds: exact and approximate median with
scaled MAD, and mean with population standard deviation.

All of them are grouped aggregations with map-side partial aggregation, so
a group that holds a large share of the rows is combined in every map task
before anything is shuffled.  None of them is a window over the group,
which would place a hot group's rows in one task.

Exact medians are weighted percentiles over a histogram of distinct
``(group, value)`` pairs: the raw rows are shuffled once, already reduced
to one row per distinct value, and the final merge of a group holds its
distinct values only.  The approximate variants keep a bounded sketch per
group instead and fit groups with any number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.outliers import MAD_SCALE, flag_outliers
from ..runtime import join_on_keys

_W = "__w"


def value_histogram(df: DataFrame, keys: list[str], value: str,
                    weight: str | None = None) -> DataFrame:
    """``keys, value, __w``: the number of rows (or the sum of ``weight``)
    per distinct value in each group.  Null values are kept as their own
    entry so that groups without any value still appear."""
    w = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*keys, value).agg(w.alias(_W))


def _bounds(center: Column, spread: Column, k: float):
    return (center - F.lit(k) * spread).alias("lower_threshold"), \
        (center + F.lit(k) * spread).alias("upper_threshold")


def median_mad(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
               scale: float = MAD_SCALE, count_name: str = "readings",
               with_mean: bool = False, weight: str | None = None) -> DataFrame:
    """One row per group: count of non-null values, exact ``median``, ``mad``
    (``scale`` times the median absolute deviation from the median) and
    ``lower_threshold``/``upper_threshold`` = median -/+ k * mad.

    An even count averages the two middle values.  Groups whose values are
    all null keep a row with count 0 and null statistics.  Keys may be null;
    nulls form their own group.  With ``weight``, each row stands for that
    many copies of its value.
    """
    hist = value_histogram(df, keys, value, weight)
    v, w = F.col(value), F.col(_W)
    aggs = [F.sum(F.when(v.isNotNull(), w).otherwise(F.lit(0))).cast("long").alias(count_name),
            F.percentile(v, 0.5, w).alias("median")]
    if with_mean:
        aggs.append((F.sum(v * w) / F.sum(F.when(v.isNotNull(), w))).alias("mean"))
    centers = hist.groupBy(*keys).agg(*aggs)
    # Every histogram entry meets its group's center; the same histogram
    # feeds both sides, so its shuffle is computed once and reused.  Null
    # values give null deviations, which the percentile skips.
    carried = [count_name, "median"] + (["mean"] if with_mean else [])
    met = join_on_keys(hist, centers, keys)
    out = met.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in carried],
        F.percentile(F.abs(v - F.col("median")), 0.5, w).alias("__mad"))
    spread = F.lit(scale) * F.col("__mad")
    lower, upper = _bounds(F.col("median"), spread, k)
    return out.select(*keys, *carried, spread.alias("mad"), lower, upper)


def approx_median_mad(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
                      scale: float = MAD_SCALE, accuracy: int = 1000,
                      count_name: str = "readings") -> DataFrame:
    """Like :func:`median_mad` with ``percentile_approx`` sketches.

    With ``accuracy`` A the returned median lies within n / A ranks of the
    middle rank ceil(n / 2), and the MAD likewise among the deviations from
    the returned median; the default keeps the error at a tenth of one
    percent of the group.  Memory per group is bounded by the sketch,
    whatever the number of rows or distinct values.
    """
    v = F.col(value)
    centers = df.groupBy(*keys).agg(
        F.count(v).alias(count_name),
        F.percentile_approx(v, 0.5, accuracy).alias("median"))
    met = join_on_keys(df.select(*keys, value), centers, keys)
    out = met.groupBy(*keys).agg(
        F.first(count_name).alias(count_name), F.first("median").alias("median"),
        F.percentile_approx(F.abs(v - F.col("median")), 0.5, accuracy).alias("__mad"))
    spread = F.lit(scale) * F.col("__mad")
    lower, upper = _bounds(F.col("median"), spread, k)
    return out.select(*keys, count_name, "median", spread.alias("mad"), lower, upper)


def mean_stddev(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
                count_name: str = "readings") -> DataFrame:
    """One row per group: count of non-null values, ``mean``, population
    ``stddev`` (0 for equal values, never NaN) and mean -/+ k * stddev."""
    v = F.col(value)
    stats = df.groupBy(*keys).agg(
        F.count(v).alias(count_name),
        # The sum of equal values rounds, so their mean is taken from them directly.
        F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.avg(v)).alias("mean"),
        F.stddev_pop(v).alias("stddev"))
    lower, upper = _bounds(F.col("mean"), F.col("stddev"), k)
    return stats.select(*keys, count_name, "mean", "stddev", lower, upper)


def flag_against(rows: DataFrame, bands: DataFrame, keys: list[str], value: str,
                 band_columns: list[str]) -> DataFrame:
    """Attach each row's group band (left join, nulls equal) and add
    ``is_anomaly``.  Rows whose group has no band keep a null flag."""
    joined = join_on_keys(rows, bands.select(*keys, *band_columns), keys, "left")
    return joined.withColumn(
        "is_anomaly", flag_outliers(value, "lower_threshold", "upper_threshold"))


def count_by_flag(df: DataFrame, flag: str = "is_anomaly", name: str = "rows") -> DataFrame:
    """Rows per flag value, null included."""
    return df.groupBy(flag).agg(F.count(F.lit(1)).alias(name))


def mad_thresholds(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
                   scale: float = MAD_SCALE) -> DataFrame:
    """One row per group: ``median, mad, lower_threshold, upper_threshold``
    (median -/+ k * mad), exact, with the group's non-null value count."""
    return median_mad(df, keys, value, k=k, scale=scale)


def window_mean_stddev(df: DataFrame, keys: list[str], value: str, k: float = 3.0) -> DataFrame:
    """Add the group's ``mean`` and population ``stddev`` (and the k-sigma
    bounds) to every row, the row's own value included.

    Computed as a grouped aggregate joined back (nulls in keys equal), not
    as a window, so a hot group is combined map-side instead of gathered in
    one task.
    """
    bands = mean_stddev(df, keys, value, k=k)
    return join_on_keys(df, bands.drop("readings"), keys, "left")


def window_mad(df: DataFrame, keys: list[str], value: str, k: float = 3.0,
               scale: float = MAD_SCALE) -> DataFrame:
    """Add the group's exact ``median``, ``mad`` and both bounds to every
    row; null values are left out of the statistics.  A grouped aggregate
    joined back, like :func:`window_mean_stddev`."""
    bands = median_mad(df, keys, value, k=k, scale=scale)
    return join_on_keys(df, bands.drop("readings"), keys, "left")
