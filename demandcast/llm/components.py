"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``m``: the smallest of ``a`` and all that it is paired with."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component`` for every node that is not itself the
    smallest of its component. Each round first moves larger neighbours, then
    smaller ones, to the smallest neighbour of a node, so that even long chains
    shrink to stars in few rounds. Written tables between rounds cut the lineage.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.where("a <> b").select(a, b).distinct(), "links")
    state = None
    while True:
        size, mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, mark) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = size, mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _with_least(larger)
        links = materialize(smaller.select("a", F.col("m").alias("b"))
                            .unionByName(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .distinct(), "links")
