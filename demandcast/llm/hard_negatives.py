"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

All rows lie in cover trees of bounded size, built once and stored. Blocks of anchors pass
through every tree, first for the positives, then for the windows of scores that the
positives open. A task keeps the best rows of its anchors over all trees that it reads, so
little is left to merge.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.llm import corpus
from demandcast.llm.cover_tree import NO_LIMIT, NOTHING, CoverTree, Wanted

# Rows of one tree, and queries of one block, on average.
TREE_ROWS = 8192
BLOCK_ROWS = 4096
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores at least and at most this share of the positive's score, in percent.
LOWEST, HIGHEST = 30, 90

MATCHES = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` (components times 256, rounded down) of the rows that take part.

    Rows without an id, label or vector, and those with a null or non-finite
    component, do not. Of rows that share an id, the first by label and vector does.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows gathered into lists (``rows``) of about ``size``, each ordered by its first field."""
    n = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.pmod(F.xxhash64(rows.columns[0]), F.lit(n)).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("rows")))


def _fields(rows: pa.Array) -> dict[str, np.ndarray]:
    """The fields of rows as arrays; ``vector`` as a matrix, in which shorter ones are filled up with zeros."""
    fields = dict(zip([x.name for x in rows.type], rows.flatten()))
    lists = fields.pop("vector")
    lengths = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), lengths.max(initial=1)), np.int32)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return {name: x.to_numpy() for name, x in fields.items()} | {"vector": vectors}


def _grow_trees(batches):
    for batch in batches:
        for rows in batch["rows"]:
            found = _fields(rows.values)
            first = np.diff(found["id"], prepend=found["id"][0] - 1) != 0
            tree = CoverTree(found["id"][first], found["label"][first], found["vector"][first])
            yield pa.RecordBatch.from_pydict({"tree": pa.array([pickle.dumps(tree)], pa.binary())})


def cover_trees(rows: DataFrame) -> DataFrame:
    """Every row of ``whole_vectors`` in one of many trees, written to the shared folder; one row for each tree."""
    return materialize(_blocks(rows, TREE_ROWS).select("rows").mapInArrow(_grow_trees, "tree binary"), "cover-trees")


def best_matches(queries: DataFrame, trees: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows for each query, as ``anchor_id, positive_id, positive_score, id, score, rank``.

    ``queries`` has ``anchor_id, positive_id, positive_score, label, low, high,
    vector``; only scores from ``low`` to ``high`` count. Higher scores come
    first, then smaller ids.
    """

    def search(batches):
        blocks = {}
        for batch in batches:
            for tree, block, rows in zip(batch["tree"], batch["block"].to_pylist(), batch["rows"]):
                if block not in blocks:
                    found = _fields(rows.values)
                    blocks[block] = found, Wanted(found["anchor_id"], found["label"], found["vector"], found["low"], found["high"], k, same_label)
                pickle.loads(tree.as_py()).search(blocks[block][1])
        for found, wanted in blocks.values():
            query, nth = np.nonzero(wanted.scores != NOTHING)
            yield corpus.table_of(**{x: found[x][query] for x in ("anchor_id", "positive_id", "positive_score")},
                                  id=wanted.found[query, nth], score=wanted.scores[query, nth])

    matches = trees.crossJoin(_blocks(queries, BLOCK_ROWS)).mapInArrow(search, MATCHES)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` says which
    of its rows are anchors. A row's score is its inner product with the
    anchor, both in whole 256ths. Positives are the best other rows of the
    anchor's label. A negative scores from ``lowest`` to ``highest`` percent of
    the positive. Rows that lack an id, a label or any component take no part
    (``whole_vectors``); missing components at the end of a shorter vector
    count as zero. An anchor without positives or negatives has no rows.
    Vectors longer than about 46,000 raise an error, since scores would no
    longer be exact.
    """
    rows = whole_vectors(vectors)
    trees = cover_trees(rows)
    first = F.min(F.struct("label", "vector")).alias("first")
    asked = materialize(whole_vectors(vectors.where(anchors)).groupBy(F.col("id").alias("anchor_id")).agg(first)
                        .select("anchor_id", "first.*"), "anchors")
    anyone = asked.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
                          "label", F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high"), "vector")
    best = best_matches(anyone, trees, positives, same_label=True)
    windows = best.where("score >= 0").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {lowest} + 99) div 100").alias("low"), F.expr(f"score * {highest} div 100").alias("high"))
    asked_again = materialize(windows.join(asked, "anchor_id").select(*anyone.columns), "windows")
    return best_matches(asked_again, trees, negatives, same_label=False).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
