"""The names most similar to given ones, by longest common subsequence.

Given names and candidates meet block by block, so no task holds either side whole.
Within a block, the characters that two names share, in any order, bound what they can
have in common. Candidates are compared in the order of that bound, until none that is
left can be among the best: the result is exact, but few pairs are compared in full.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names and candidates of one block: their character counts fit easily into a task.
QUERY_BLOCK, NAME_BLOCK = 500, 10_000


def plain_name(name: Column) -> Column:
    """Lower case, no white space at the ends, single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence; the bits of one number stand for the places in ``a``."""
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    whole = (1 << len(a)) - 1
    free = whole
    for char in b:
        met = free & places.get(char, 0)
        free = (free + met | free - met) & whole
    return len(a) - free.bit_count()


def _character_counts(names: pd.Series, alphabet: dict[str, int]) -> np.ndarray:
    """How often each name has each character of ``alphabet``."""
    counts = np.zeros((len(names), len(alphabet)), np.int32)
    for row, name in enumerate(names):
        for char in name:
            if char in alphabet:
                counts[row, alphabet[char]] += 1
    return counts


def best_of_block(asked: pd.DataFrame, names: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar of ``names`` for each of ``asked``; ties go to the smaller id."""
    alphabet = {char: i for i, char in enumerate(sorted(set("".join(asked["name"]))))}
    counts, lengths = _character_counts(names["name"], alphabet), names["name"].str.len().to_numpy()
    ids, texts, found = names["id"].to_numpy(), names["name"].to_numpy(), []
    for asked_id, name, own in zip(asked["id"], asked["name"], _character_counts(asked["name"], alphabet)):
        total = lengths + len(name)
        bound = np.where(total > 0, 200.0 * np.minimum(counts, own).sum(axis=1) / np.maximum(total, 1), 100.0)
        best: list[tuple[float, int]] = []
        for i in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[i] < best[0][0]:
                break
            similarity = 200.0 * common_length(name, texts[i]) / int(total[i]) if total[i] else 100.0
            (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (similarity, -int(ids[i])))
        found += [(asked_id, -other, similarity) for similarity, other in best]
    return pd.DataFrame(found, columns=["id", "similar_id", "similarity"])


def most_similar(asked: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """``id, rank, similar_id, similarity``: the ``k`` most similar ``names`` for each of ``asked``, all if there are fewer.

    Both sides have a unique ``id`` and a ``name``; a null name counts as empty.
    """
    text = F.coalesce("name", F.lit("")).alias("name")
    n_asked = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    n_names = max(1, math.ceil(names.count() / NAME_BLOCK))

    def in_blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        return rows.select("id", text, place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    left = in_blocks(asked, "a", n_asked, "b", n_names).groupBy("a", "b")
    right = in_blocks(names, "b", n_names, "a", n_asked).groupBy("a", "b")
    found = left.cogroup(right).applyInPandas(lambda x, y: best_of_block(x, y, k), "id bigint, similar_id bigint, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("id", "rank", "similar_id", "similarity")
