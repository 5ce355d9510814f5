"""Exact global row positions and running totals, without one-task windows.

An unpartitioned ``Window`` sends every row to a single task. Here rows are
range-partitioned on the ordering columns instead, each partition computes
local running totals in one pass, and per-partition totals (one small row
per partition and key) give the offsets that make those totals global. The
ranked rows are written to the shared checkpoint folder so that the
offsets and the rows always describe the same, deterministic partitioning,
even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.config import materialize

_PID = "_part_id"
_LOCAL = "_local_before"


def _local_totals(keys: Sequence[str], weight: str | None):
    """Per-partition pass: weight of earlier rows of the same key in this partition.

    Rows arrive sorted by (keys, order), so a key's rows are contiguous and
    only the last key of one Arrow batch can continue into the next.
    """

    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key, last_total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            w = pdf[weight].fillna(0).astype("int64") if weight else pd.Series(1, index=pdf.index, dtype="int64")
            if keys:
                grouped = w.groupby([pdf[k] for k in keys], sort=False, dropna=False)
                before = (grouped.cumsum() - w).to_numpy()
                first = grouped.ngroup().to_numpy() == 0
                head = tuple(pdf.loc[0, k] for k in keys)
                if last_key is not None and _same_tuple(head, last_key):
                    before = before + np.where(first, last_total, 0)
                tail_key = tuple(pdf.loc[len(pdf) - 1, k] for k in keys)
                tail_total = int(before[-1] + w.iloc[-1])
                last_key, last_total = tail_key, tail_total
            else:
                before = (w.cumsum() - w).to_numpy() + last_total
                last_total = int(before[-1] + w.iloc[-1])
            out = pdf.copy()
            out[_PID] = pid
            out[_LOCAL] = before.astype("int64")
            yield out

    return run


def _same_tuple(a: tuple, b: tuple) -> bool:
    return all((pd.isna(x) and pd.isna(y)) or (not pd.isna(x) and not pd.isna(y) and x == y)
               for x, y in zip(a, b))


def running_total(df: DataFrame, order_by: Sequence[str], *, keys: Sequence[str] = (),
                  weight: str | None = None, output: str = "before",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``output`` = total weight of the rows that precede each row.

    Rows are ordered by ``order_by`` within each combination of ``keys``;
    ``weight`` defaults to 1 per row, so the result is then the 0-based row
    position. The ordering should be unique within a key for positions to be
    well defined. The returned frame reads the written ranked rows.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order_by]
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(_PID, T.IntegerType()), T.StructField(_LOCAL, T.LongType())])
    local = materialize(ranged.mapInPandas(_local_totals(list(keys), weight), schema), "positions")

    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    totals = local.groupBy(_PID, *keys).agg(F.sum(F.coalesce(w, F.lit(0))).alias("_part_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_part_total").over(
            Window.partitionBy(*keys).orderBy(_PID)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_part_total")
    # Without keys there is one offset row per partition: a proven broadcast bound.
    offsets = offsets if keys else F.broadcast(offsets)
    return (local.join(offsets, [_PID, *keys], "left")
            .withColumn(output, F.col(_LOCAL) + F.col("_offset"))
            .drop(_PID, _LOCAL, "_offset"))


def with_positions(df: DataFrame, order_by: Sequence[str], *, keys: Sequence[str] = (),
                   output: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order_by`` order (per ``keys``)."""
    return running_total(df, order_by, keys=keys, output=output, num_partitions=num_partitions)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], *,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    Values are first reduced to (key, value, count) with a map-side combined
    aggregate, then ranked with :func:`running_total`; only the rows that
    hold the needed order statistics are kept. Returns one row per key with
    one column per entry of ``probs`` plus ``n`` (non-null count); keys with
    no non-null value are absent.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = running_total(counted, [value], keys=keys, weight="_cnt", output="_before")
    sizes = ranked.groupBy(*keys).agg(F.sum("_cnt").alias("n"))
    ranked = ranked.join(sizes, list(keys), "inner") if keys else ranked.crossJoin(F.broadcast(sizes))

    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_cnt"))
        covers_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_cnt"))
        aggs += [F.max(F.when(covers_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(covers_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    picked = ranked.groupBy(*keys).agg(F.first("n").alias("n"), *aggs)
    out = picked
    for name in probs:
        lo_v, hi_v, frac = (F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"),
                            F.col(f"_{name}_frac"))
        out = out.withColumn(name, F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)))
        out = out.drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_frac")
    return out
