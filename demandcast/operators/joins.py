"""Join helpers: size-checked broadcasts and one-hop key remapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import materialize

# Largest dimension (in rows) that is ever shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are returned
    unhinted, so Spark plans a shuffle join (or broadcasts at run time under
    adaptive execution if the data proves small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def written_join_side(df: DataFrame, job: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A computed join side (e.g. an aggregate), written once and then size-checked.

    Counting an unwritten aggregate computes it, and the join would compute it
    again. Written as Parquet, it is computed once and the row count comes
    from file footers; it is broadcast only when the count allows.
    """
    return bounded_broadcast(materialize(df, job), max_rows)


def remap_keys(df: DataFrame, mapping: DataFrame, column: str,
               source: str = "wrong_id", target: str = "right_id") -> DataFrame:
    """Rewrite ``column`` one hop through a (source -> target) mapping.

    Unmapped keys pass through unchanged; a key mapped to a key that is
    itself mapped moves only one hop.
    """
    m = bounded_broadcast(mapping.select(F.col(source).alias("_from"), F.col(target).alias("_to")))
    return (df.join(m, df[column] == m["_from"], "left")
            .withColumn(column, F.coalesce(F.col("_to"), F.col(column)))
            .drop("_from", "_to"))
