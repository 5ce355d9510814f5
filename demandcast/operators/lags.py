"""Lag features.

* Calendar lags: the mean of a measure for the same key exactly ``k``
  periods earlier. Means are aggregated per (key, period) first, lagged with
  a ``rangeBetween(-k, -k)`` frame on that small aggregate (all lags of a key
  share one window and one exchange), then joined back once per key. Gaps are
  not skipped: a missing period gives a missing lag.
* Row lags: the value ``k`` observed rows earlier in an ordered group,
  whatever the gap. Short series (one row per period at most) use a window;
  groups of any size are range-partitioned on (group, order), shifted inside
  each sorted partition, and only the first rows of each partition are
  completed from the last rows of the partitions before it, so a hot group
  never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.config import materialize
from demandcast.operators.joins import written_join_side

PERIOD = "date_block_num"


def lagged_means(df: DataFrame, key: str | Sequence[str], measures: dict[str, str],
                 lags: dict[str, Sequence[int]], *, source: DataFrame | None = None,
                 period: str = PERIOD) -> DataFrame:
    """Per (key, period) of ``df``: the lagged means ``<stem>_<k>`` (NULL when missing).

    Means are taken over ``source`` (default ``df``). Periods of ``df`` that
    ``source`` lacks are added with NULL means so they still receive lags.
    """
    keys = [key] if isinstance(key, str) else list(key)
    src = df if source is None else source
    means = (src.where(_all_not_null(keys)).groupBy(*keys, period)
             .agg(*[F.avg(col).alias(f"_m_{stem}") for stem, col in measures.items()]))
    if source is not None:
        targets = df.where(_all_not_null(keys)).select(*keys, period).distinct()
        means = (targets.join(means, [*keys, period], "full"))
    w = Window.partitionBy(*keys).orderBy(period)
    lagged = [F.max(f"_m_{stem}").over(w.rangeBetween(-k, -k)).alias(f"{stem}_{k}")
              for stem in measures for k in lags[stem]]
    return means.select(*keys, period, *lagged)


def calendar_lags(df: DataFrame, key: str | Sequence[str], measures: dict[str, str],
                  lags: dict[str, Sequence[int]], *, flag_suffix: str | None = None,
                  flag_measures: Sequence[str] | None = None, source: DataFrame | None = None,
                  period: str = PERIOD) -> DataFrame:
    """Attach calendar lags of per-(key, period) means to every row of ``df``.

    ``measures`` maps an output stem to the column averaged, e.g.
    ``{"item_cnt_lag": "item_cnt_month"}``; ``lags`` maps the same stems to
    their lag list. Columns are named ``<stem>_<k>``. A missing lag (no row
    at that period, a NULL mean or a NULL key) becomes 0; with
    ``flag_suffix`` a 0/1 column ``<stem>_<k><flag_suffix>`` marks it, for the
    stems in ``flag_measures`` (all by default). Means come from ``source``
    (default ``df``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    lagged = lagged_means(df, keys, measures, lags, source=source, period=period)
    out = df.join(written_join_side(lagged, "calendar-lags"), [*keys, period], "left")
    flagged = set(measures if flag_measures is None else flag_measures)
    fills = {}
    for stem in measures:
        for k in lags[stem]:
            name = f"{stem}_{k}"
            if flag_suffix is not None and stem in flagged:
                fills[name + flag_suffix] = F.col(name).isNull().cast("int")
    out = out.withColumns(fills) if fills else out
    return out.withColumns({f"{stem}_{k}": F.coalesce(F.col(f"{stem}_{k}"), F.lit(0.0))
                            for stem in measures for k in lags[stem]})


def lags_within(df: DataFrame, key: str, measures: dict[str, str], lags: dict[str, Sequence[int]], *, period: str = PERIOD) -> DataFrame:
    """Add what ``lagged_means`` finds for each row's key to the rows themselves.

    All rows of a key meet in one task, so this is for keys with a bounded
    number of rows. It needs no table of means and no join.
    """
    w = Window.partitionBy(key).orderBy(period)
    return df.withColumns({f"{stem}_{k}": F.when(F.col(key).isNotNull(), F.avg(column).over(w.rangeBetween(-k, -k)))
                           for stem, column in measures.items() for k in lags[stem]})


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def series_row_lags(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
                    stem: str, lags: Sequence[int]) -> DataFrame:
    """Row lags inside short series (e.g. one shop-item series, one row per period).

    Uses a window, so each series is sorted in one task; only for groups
    whose size is bounded by the numbers of shops and periods. ``<stem>_<k>`` is 0 when
    there is no k-th earlier row, its value is NULL or the key has a NULL.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    has_group = _all_not_null(partition)
    return df.withColumns({
        f"{stem}_{k}": F.when(has_group, F.coalesce(F.lag(value, k).over(w), F.lit(0.0)))
        .otherwise(F.lit(0.0)) for k in lags})


_PID = "_lag_part"
_IDX = "_lag_idx"


def _same_key(frame: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """Row-wise: all key columns non-null and equal."""
    same = np.ones(len(frame), dtype=bool)
    for c in frame.columns:
        a, b = frame[c].to_numpy(), other[c].to_numpy()
        same &= pd.notna(a) & pd.notna(b) & (a == b)
    return same


def _shift_in_partition(keys: list[str], value: str, names: dict[int, str], depth: int):
    """Per sorted partition: local index and the lags found inside the partition.

    A lag of a row with local index ``i >= k`` is final (the earlier row's
    value, or 0 when it belongs to another group); rows with ``i < k`` get
    NULL and are completed from earlier partitions. The last ``depth`` rows of
    one Arrow batch are carried into the next. All other columns pass through
    as they are.
    """

    def run(batches):
        pid = TaskContext.get().partitionId()
        tail = None
        seen = 0
        for batch in batches:
            n_new = batch.num_rows
            if not n_new:
                continue
            new = batch.select([*keys, value]).to_pandas()
            work = new if tail is None else pd.concat([tail, new], ignore_index=True)
            offset = len(work) - n_new
            idx = np.arange(seen - offset, seen + n_new, dtype="int64")
            vals = pd.to_numeric(work[value], errors="coerce").astype("float64")
            grp = work[keys]
            found = []
            for k in names:
                same = _same_key(grp, grp.shift(k))
                lag = np.where(same, vals.shift(k).fillna(0.0).to_numpy(), 0.0)
                found.append(pa.array(np.where(idx < k, np.nan, lag)[offset:], from_pandas=True))
            found += [pa.array(np.full(n_new, pid, np.int32)), pa.array(idx[offset:])]
            seen += n_new
            tail = work.iloc[max(len(work) - depth, 0):].reset_index(drop=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *names.values(), _PID, _IDX])

    return run


def row_lags(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
             stem: str, lags: Sequence[int], *, num_partitions: int | None = None) -> DataFrame:
    """``<stem>_<k>`` = ``value`` of the k-th earlier row of the same group, 0 if none.

    Groups of any size: rows are range-partitioned and sorted on
    (``partition``, ``order``) -- a hot group spreads over many partitions --
    and shifted inside each partition. The first ``max(lags)`` rows of a
    partition read the last rows of the partitions before it: both sets hold
    at most ``max(lags)`` rows per partition, so the fix-up is broadcast with a
    proven bound. ``order`` should be unique within a group. Rows whose group
    key has a NULL, and NULL values of earlier rows, give 0. The shifted rows
    are written to the shared checkpoint folder so that partition indexes stay consistent if work is
    recomputed after an executor loss.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, depth = list(partition), max(lags)
    names = {k: f"{stem}_{k}" for k in lags}
    sort_cols = [*keys, *order]
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = T.StructType(list(df.schema.fields)
                          + [T.StructField(n, T.DoubleType()) for n in names.values()]
                          + [T.StructField(_PID, T.IntegerType()), T.StructField(_IDX, T.LongType())])
    local = materialize(ranged.mapInArrow(_shift_in_partition(keys, value, names, depth), schema), "row-lags")

    # One row per partition: its first global index.
    sizes = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    starts = F.broadcast(sizes.withColumn("_start", F.coalesce(F.sum("_n").over(
        Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    placed = local.join(starts, _PID).withColumn("_gpos", F.col("_start") + F.col(_IDX))
    # At most ``depth`` rows per partition on each side of a partition
    # boundary; each tail row is offered to the rows 1..depth after it.
    steps = F.explode(F.array(*[F.lit(k) for k in names])).alias("_k")
    tails = (placed.where(F.col(_IDX) >= F.col("_n") - depth)
             .select(*keys, "_gpos", F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_v"), steps)
             .select(*keys, (F.col("_gpos") + F.col("_k")).alias("_gpos"), "_k", "_v"))
    heads = placed.where(F.col(_IDX) < depth).select(_PID, _IDX, "_gpos", *keys)
    fixes = (heads.join(F.broadcast(tails), ["_gpos", *keys])
             .groupBy(_PID, _IDX)
             .agg(*[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(f"_fix_{k}") for k in names]))
    out = local.join(F.broadcast(fixes), [_PID, _IDX], "left")
    return out.withColumns({name: F.coalesce(F.col(name), F.col(f"_fix_{k}"), F.lit(0.0))
                            for k, name in names.items()}).drop(_PID, _IDX, *[f"_fix_{k}" for k in names])
