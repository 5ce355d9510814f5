"""Profiling building blocks: table shape, numeric summaries, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.positions import exact_quantiles


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, row count and non-null count, from one pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    stacked = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)])).alias("s"))
    return stacked.select(F.lit(table_name).alias("table_name"), "s.column_name", "s.data_type",
                          F.col("_n").cast("long").alias("n_rows"),
                          F.col("s.non_null").cast("long").alias("non_null"))


def long_form(df: DataFrame, columns: Sequence[str], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """Stack ``columns`` (cast to double) into ``(name, value)`` rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])).alias("_s")
    ).select(f"_s.{name}", f"_s.{value}")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column."""
    stacked = long_form(df, columns)
    basic = stacked.groupBy("column_name").agg(
        F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(stacked, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                            keys=["column_name"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(basic, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std",
                    "min", "q1", "median", "q3", "max"))


def distinct_with_null(df: DataFrame, column: str) -> DataFrame:
    """Exact distinct values of ``column``, counting a NULL as one value."""
    return df.agg((F.count_distinct(column)
                   + F.max(F.col(column).isNull().cast("int"))).cast("long").alias("n_distinct"))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """``bins`` equal-width bins between min and max, empty bins included.

    Bin b covers ``[lo + (b-1) w, lo + b w)``; the last bin also holds the
    maximum, and when min = max every value lands in bin 1.
    """
    x = F.col(column)
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((x - F.col("lo")) / w).cast("int") + 1
    binned = (df.where(x.isNotNull()).crossJoin(F.broadcast(rng))
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))).alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.crossJoin(F.broadcast(rng)).join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))
