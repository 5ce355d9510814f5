"""Feature encoders: dense label codes, time-shifted target means, one-hot,
cyclical month and min-max scaling. Each is a ``DataFrame -> DataFrame``
function, so plans chain them with ``DataFrame.transform``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.joins import bounded_broadcast
from demandcast.operators.lags import calendar_lags
from demandcast.operators.positions import with_positions


def label_codes(values: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """``column -> output`` codes: 0-based rank among distinct non-NULL values.

    Values are ranked in their native order (strings by code point).
    """
    output = output or f"{column}_encoded"
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    coded = with_positions(distinct, [column], output="_code")
    return coded.select(column, F.col("_code").cast("int").alias(output))


def target_encode(df: DataFrame, key: str, *, label: str = "item_cnt_month",
                  history: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """``<key>_TE`` = mean label of the same key one period earlier, 0 if absent.

    ``<key>_TE_NAN`` flags the absent ones (a NULL key counts as absent). The
    means come from ``history`` (default: ``df`` itself), so a caller can fit
    on training rows only; there is no smoothing and no look-ahead. With
    ``within``, only rows that agree in those columns count.
    """
    stem = f"_{key}_te"
    out = calendar_lags(df, [*within, key], {stem: label}, {stem: [1]}, flag_suffix="_nan",
                        source=None if history is None else history.select(*within, key, "date_block_num", label))
    return (out.withColumnRenamed(f"{stem}_1", f"{key}_TE")
            .withColumn(f"{key}_TE_NAN", F.col(f"{stem}_1_nan").cast("int")).drop(f"{stem}_1_nan"))


def one_hot_encode(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Add ``<column>_onehot``: a sparse 0/1 vector with one place for each sorted level but the first.

    Vectors hold any number of levels. A row with the first level, or with
    none, is all zeros.
    """
    output = output or f"{column}_onehot"
    codes = label_codes(df, column, "_level")
    levels = codes.count()
    if levels < 2:
        return df.withColumn(output, array_to_vector(F.array().cast("array<double>")))
    # The encoder leaves out the last index, which is where the first level and missing ones are put.
    first_last = F.coalesce(F.pmod(F.col("_level") - 1, F.lit(levels)), F.lit(levels - 1)).cast("double")
    indexed = df.join(bounded_broadcast(codes), column, "left").withColumn("_level", first_last)
    size = df.sparkSession.createDataFrame([(float(levels - 1),)], "_level double")
    return OneHotEncoder(inputCols=["_level"], outputCols=[output]).fit(size).transform(indexed).drop("_level")


# Length of the calendar cycle, in months.
MONTHS_PER_YEAR = 12


def cyclical_encode(df: DataFrame, column: str = "month", period: int = MONTHS_PER_YEAR) -> DataFrame:
    """``<column>_sin`` and ``<column>_cos`` of ``2 pi x / period``; the source is dropped."""
    angle = F.lit(2.0 * math.pi) * F.col(column) / F.lit(float(period))
    return df.withColumns({f"{column}_sin": F.sin(angle), f"{column}_cos": F.cos(angle)}).drop(column)


def min_max_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``<c>_lo`` and ``<c>_hi`` per column, from one pass."""
    return df.agg(*[F.min(c).alias(f"{c}_lo") for c in columns],
                  *[F.max(c).alias(f"{c}_hi") for c in columns])


def min_max_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled",
                  bounds: DataFrame | None = None) -> DataFrame:
    """``(x - lo) / (hi - lo)``; 0 for a constant column, NULL for NULL.

    ``bounds`` lets a caller fit on training rows and apply elsewhere.
    """
    b = min_max_bounds(df, columns) if bounds is None else bounds
    out = df.crossJoin(F.broadcast(b))
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        scaled[f"{c}{suffix}"] = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return out.withColumns(scaled).drop(*[f"{c}_lo" for c in columns], *[f"{c}_hi" for c in columns])


def encode_dataset(df: DataFrame, plan: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply an ordered list of encoders with ``DataFrame.transform``."""
    for step in plan:
        df = df.transform(step)
    return df
