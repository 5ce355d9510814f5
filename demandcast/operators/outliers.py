"""Global outlier rules on one numeric column.

Each rule computes a one-row ``(lower, upper)`` bounds frame with a few
global aggregates (partially aggregated per task), and rows are kept when
``lower <= x <= upper``. The bounds frame has exactly one row, so it is
broadcast. NULL bounds keep nothing.

What the project calls a scaled deviation is ``1.4826 * mean |x - c|`` -- a
*mean* absolute deviation around a centre ``c`` -- not a median absolute
deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.positions import exact_quantiles

# Scale that makes an absolute deviation comparable to a standard deviation.
DEVIATION_SCALE = 1.4826
# Width of the kept band, in scaled deviations (or standard deviations).
WIDTH = 3.0
# Tukey's fence factor for the interquartile rule.
IQR_FACTOR = 1.5


def _mean_deviation_bounds(df: DataFrame, column: str, centre: DataFrame,
                           spread_excludes_ones: bool) -> DataFrame:
    x = F.col(column)
    rows = df.where(x != 1) if spread_excludes_ones else df
    dev = (rows.crossJoin(F.broadcast(centre))
           .agg(F.first("c", ignorenulls=True).alias("c0"),
                F.avg(F.abs(x - F.col("c"))).alias("mad")))
    dev = dev.crossJoin(F.broadcast(centre)).select(
        F.coalesce("c0", "c").alias("c"), (F.lit(DEVIATION_SCALE) * F.col("mad")).alias("d"))
    return dev.select((F.col("c") - F.lit(WIDTH) * F.col("d")).alias("lower"),
                      (F.col("c") + F.lit(WIDTH) * F.col("d")).alias("upper"))


def sigma_bounds(df: DataFrame, column: str) -> DataFrame:
    """Mean +- 3 sample standard deviations over all rows."""
    x = F.col(column)
    return (df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"))
            .select((F.col("m") - F.lit(WIDTH) * F.col("s")).alias("lower"),
                    (F.col("m") + F.lit(WIDTH) * F.col("s")).alias("upper")))


def iqr_bounds(df: DataFrame, column: str) -> DataFrame:
    """Tukey fences ``[q1 - 1.5 IQR, q3 + 1.5 IQR]`` from exact quartiles."""
    q = exact_quantiles(df, column, {"q1": 0.25, "q3": 0.75})
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    q = one.join(q.withColumn("_one", F.lit(1)), "_one", "left")
    iqr = F.col("q3") - F.col("q1")
    return q.select((F.col("q1") - F.lit(IQR_FACTOR) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(IQR_FACTOR) * iqr).alias("upper"))


def mean_deviation_bounds(df: DataFrame, column: str) -> DataFrame:
    """Centre = mean of all rows, spread = scaled mean absolute deviation over all rows."""
    centre = df.agg(F.avg(column).alias("c"))
    return _mean_deviation_bounds(df, column, centre, spread_excludes_ones=False)


def excluding_ones_bounds(df: DataFrame, column: str) -> DataFrame:
    """Centre and spread both computed over rows whose value is not 1."""
    centre = df.where(F.col(column) != 1).agg(F.avg(column).alias("c"))
    return _mean_deviation_bounds(df, column, centre, spread_excludes_ones=True)


def excluding_ones_bounds_by(df: DataFrame, column: str, key: str) -> DataFrame:
    """``key, lower, upper``: the rule of :func:`excluding_ones_bounds` for each value of ``key``, few as they are."""
    x = F.col(column)
    rows = df.where(x != 1)
    centre = rows.groupBy(key).agg(F.avg(x).alias("c"))
    spread = F.lit(WIDTH * DEVIATION_SCALE) * F.avg(F.abs(x - F.col("c")))
    return rows.join(F.broadcast(centre), key).groupBy(key, "c").agg(spread.alias("d")).select(
        key, (F.col("c") - F.col("d")).alias("lower"), (F.col("c") + F.col("d")).alias("upper"))


def median_centred_bounds(df: DataFrame, column: str) -> DataFrame:
    """Centre = exact median of all rows; spread over rows whose value is not 1."""
    med = exact_quantiles(df, column, {"c": 0.5})
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    centre = one.join(med.withColumn("_one", F.lit(1)), "_one", "left").select("c")
    return _mean_deviation_bounds(df, column, centre, spread_excludes_ones=True)


RULES = {
    "sigma": sigma_bounds,
    "iqr": iqr_bounds,
    "mean_deviation": mean_deviation_bounds,
    "excluding_ones": excluding_ones_bounds,
    "median_centred": median_centred_bounds,
}


def bounds(df: DataFrame, column: str, rule: str) -> DataFrame:
    """One-row ``(lower, upper)`` frame of the named rule."""
    return RULES[rule](df, column)


def keep_within(df: DataFrame, column: str, bounds_df: DataFrame) -> DataFrame:
    """Rows with ``lower <= column <= upper``; NULL bounds keep nothing."""
    cols = df.columns
    return (df.crossJoin(F.broadcast(bounds_df))
            .where(F.col(column).between(F.col("lower"), F.col("upper")))
            .select(*cols))


def trim(df: DataFrame, column: str, rule: str) -> DataFrame:
    """Keep the rows inside the named rule's bounds."""
    return keep_within(df, column, bounds(df, column, rule))
