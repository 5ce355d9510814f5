"""Duplicate-entity resolution: candidate pairs, reviewer verdicts, re-keying.

Candidates come from a similarity self-join. Instead of comparing all pairs,
each name is joined only to names whose length can still reach the
threshold (an equi-join on an exploded length band), then a Levenshtein
bound drops more pairs before the exact LCS similarity is computed.
Neither filter can lose a qualifying pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.similarity import may_reach, name_length, similarity
from demandcast.operators.joins import bounded_broadcast
from demandcast.operators.positions import with_positions

# Verdict codes given by a reviewer to a candidate pair (id_1 < id_2).
KEEP_FIRST, KEEP_SECOND, SKIP, STOP = 1, 2, 3, 4


def best_matches(names: DataFrame, id_col: str, name_col: str,
                 threshold: float = 80.0) -> DataFrame:
    """For each id, the most similar name with a larger id, if it reaches ``threshold``.

    Returns ``id_1, id_2, original_1, original_2, similarity``; ties go to the
    smallest ``id_2``.
    """
    t = float(threshold)
    base = names.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"),
                        name_length(F.col(name_col)).alias("_len"))
    if t > 0:
        # Allowed partner lengths, widened by a hair against rounding; the exact
        # test is in may_reach.
        lo = F.ceil(F.col("_len") * F.lit(t / (200.0 - t)) - F.lit(1e-9)).cast("int")
        hi = F.floor(F.col("_len") * F.lit((200.0 - t) / t) + F.lit(1e-9)).cast("int")
        left = base.withColumn("_partner_len", F.explode(F.sequence(lo, F.greatest(lo, hi))))
        left = left.where(F.col("_partner_len") <= F.greatest(hi, lo))
        right = base.select(F.col("_id").alias("_id2"), F.col("_name").alias("_name2"),
                            F.col("_len").alias("_partner_len"))
        pairs = left.join(right, "_partner_len").where(F.col("_id") < F.col("_id2"))
    else:
        right = base.select(F.col("_id").alias("_id2"), F.col("_name").alias("_name2"))
        pairs = base.join(right, F.col("_id") < F.col("_id2"))
    scored = (pairs.where(may_reach(F.col("_name"), F.col("_name2"), t))
              .withColumn("similarity", similarity(F.col("_name"), F.col("_name2")))
              .where(F.col("similarity") >= t))
    best = scored.groupBy("_id").agg(F.min(F.struct(
        (-F.col("similarity")).alias("neg"), F.col("_id2").alias("id_2"),
        F.col("_name").alias("original_1"), F.col("_name2").alias("original_2"),
        F.col("similarity").alias("similarity"))).alias("b"))
    return best.select(F.col("_id").alias("id_1"), "b.id_2", "b.original_1",
                       "b.original_2", "b.similarity")


def review_order(verdicts: DataFrame, shops: DataFrame) -> DataFrame:
    """Verdicts with the similarity of their two shop names and a review-order key.

    Review goes by similarity descending, then ``id_1``; pairs whose names are
    unknown come last.
    """
    names = bounded_broadcast(shops.select("shop_id", "shop_name"))
    n1 = names.select(F.col("shop_id").alias("id_1"), F.col("shop_name").alias("name_1"))
    n2 = names.select(F.col("shop_id").alias("id_2"), F.col("shop_name").alias("name_2"))
    scored = (verdicts.join(n1, "id_1", "left").join(n2, "id_2", "left")
              .withColumn("similarity", similarity(F.col("name_1"), F.col("name_2"))))
    return scored.withColumn("review_key", F.struct(
        F.coalesce(-F.col("similarity"), F.lit(math.inf)).alias("neg_similarity"),
        F.col("id_1").alias("id_1")))


def match_decisions(verdicts: DataFrame, shops: DataFrame) -> DataFrame:
    """Turn reviewed verdicts into a ``wrong_id -> right_id`` mapping.

    Reviewing stops before the first STOP verdict; KEEP_FIRST maps ``id_2`` to
    ``id_1``, KEEP_SECOND maps ``id_1`` to ``id_2``, anything else maps
    nothing. When one id is mapped twice the later verdict wins.
    """
    ordered = review_order(verdicts, shops)
    stop = ordered.where(F.col("choice") == STOP).agg(F.min("review_key").alias("stop_key"))
    reviewed = (ordered.crossJoin(F.broadcast(stop))
                .where(F.col("stop_key").isNull() | (F.col("review_key") < F.col("stop_key"))))
    pairs = reviewed.select(
        F.when(F.col("choice") == KEEP_FIRST, F.col("id_2"))
        .when(F.col("choice") == KEEP_SECOND, F.col("id_1")).alias("wrong_id"),
        F.when(F.col("choice") == KEEP_FIRST, F.col("id_1"))
        .when(F.col("choice") == KEEP_SECOND, F.col("id_2")).alias("right_id"),
        "review_key",
    ).where(F.col("wrong_id").isNotNull())
    return pairs.groupBy("wrong_id").agg(F.max_by("right_id", "review_key").alias("right_id"))


def fixed_mapping(spark, pairs: dict[int, int]) -> DataFrame:
    """A ``wrong_id -> right_id`` mapping given as a dict."""
    return spark.createDataFrame([(int(k), int(v)) for k, v in pairs.items()],
                                 "wrong_id bigint, right_id bigint")


class MappingChainError(ValueError):
    """A mapping target is itself mapped away (a chain or a cycle)."""


def check_no_chains(mapping: DataFrame) -> None:
    """Raise :class:`MappingChainError` if any target is itself a mapped id."""
    chained = (mapping.alias("a")
               .join(mapping.alias("b"), F.col("a.right_id") == F.col("b.wrong_id"))
               .select("a.wrong_id", "a.right_id", F.col("b.right_id").alias("next_id"))
               .limit(5).collect())
    if chained:
        hops = ", ".join(f"{r.wrong_id}->{r.right_id}->{r.next_id}" for r in chained)
        raise MappingChainError(f"mapping has chains or cycles: {hops}")


def rekey_dimension(shops: DataFrame, mapping: DataFrame) -> DataFrame:
    """Re-keyed shop dimension: ``old_shop_id, shop_id, shop_name, merged``.

    Surviving shops (not mapped away) get dense ids 0..n-1 in ascending old
    id; a mapped-away shop keeps its own name, takes its target's new id and
    is flagged ``merged``.
    """
    check_no_chains(mapping)
    m = bounded_broadcast(mapping)
    survivors = shops.join(m, shops["shop_id"] == m["wrong_id"], "left_anti")
    dense = with_positions(survivors.select("shop_id", "shop_name"), ["shop_id"], output="_new")
    kept = dense.select(F.col("shop_id").alias("old_shop_id"), F.col("_new").alias("shop_id"),
                        "shop_name", F.lit(False).alias("merged"))
    new_of = kept.select(F.col("old_shop_id").alias("right_id"), F.col("shop_id").alias("_target"))
    merged = (shops.join(m, shops["shop_id"] == m["wrong_id"])
              .join(new_of, "right_id", "left")
              .select(F.col("shop_id").alias("old_shop_id"), F.col("_target").alias("shop_id"),
                      "shop_name", F.lit(True).alias("merged")))
    return kept.unionByName(merged)


def apply_rekey(facts: DataFrame, rekeyed: DataFrame, column: str = "shop_id") -> DataFrame:
    """Move ``column`` of a fact table through the mapping and onto dense ids.

    Ids absent from the dimension pass through unchanged.
    """
    lookup = bounded_broadcast(rekeyed.select(F.col("old_shop_id").alias("_old"),
                                              F.col("shop_id").alias("_new")))
    return (facts.join(lookup, facts[column] == lookup["_old"], "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
            .drop("_old", "_new"))
