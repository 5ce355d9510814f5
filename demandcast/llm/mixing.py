"""Mixing sources to target weights by pivotal rounding of copy numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandcast.config import materialize
from demandcast.llm import corpus

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
# Documents that one group of the reduction tree settles among themselves.
GROUP_ROWS = 10_000
# The last documents of each source and power of two of sizes, which are settled together.
KEPT_OPEN = 8
# Sums up to this many steps are told apart when the last documents are chosen.
SUMS = 2**24
WORDS = r"[^\x20\x09-\x0D]+"
SETTLED = "source string, tier int, part long, doc_id long, size long, share double"


def target_sizes(sizes: Sequence[int], weights: Sequence[float], limit: float = MAX_COPIES) -> list[float]:
    """Share out the sum of ``sizes`` by weight; what a source would get beyond ``limit`` times its size goes to the others."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in sorted(open_))
        full = {i for i in open_ if left * weights[i] / total > limit * sizes[i]}
        for i in full or open_:
            targets[i] = float(limit * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in sorted(full))
        open_ -= full
    return targets


def transfer(a: tuple, b: tuple) -> tuple[tuple, tuple]:
    """Move mass (size times share) between two documents until the share of one is 0 or 1; the first returned is settled.

    Chance, drawn from both ids, picks the direction such that no document's expected share changes.
    """
    (id_a, size_a, share_a), (id_b, size_b, share_b) = a, b
    up = min(size_a * (1 - share_a), size_b * share_b)
    down = min(size_a * share_a, size_b * (1 - share_b))
    if xxh64_intdigest(f"{id_a} {id_b}") / 2**64 * (up + down) < down:
        a_settles = size_a * (1 - share_a) <= size_b * share_b
        a = id_a, size_a, 1.0 if a_settles else share_a + up / size_a
        b = id_b, size_b, max(0.0, share_b - up / size_b) if a_settles else 0.0
    else:
        a_settles = size_a * share_a <= size_b * (1 - share_b)
        a = id_a, size_a, 0.0 if a_settles else share_a - down / size_a
        b = id_b, size_b, min(1.0, share_b + down / size_b) if a_settles else 1.0
    return (a, b) if a_settles else (b, a)


def _settle(batches):
    """Settle each group of rows, which come sorted by group, up to a few documents that keep a fractional share."""
    group, open_ = None, []
    for batch in batches:
        out = []
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            new, document = row[:3], row[3:]
            if new != group:
                out += [(*group, *x) for x in open_]
                group, open_ = new, []
            if document[2] not in (0, 1) and len(open_) == KEPT_OPEN:
                settled, document = transfer(open_.pop(0), document)
                out.append((*group, *settled))
            if document[2] in (0, 1):
                out.append((*group, *document))
            else:
                open_.append(document)
        if out:
            yield _settled(out)
    if open_:
        yield _settled([(*group, *x) for x in open_])


def _settled(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
    names = [field.split()[0] for field in SETTLED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def nearest_choice(sizes: Sequence[int], wanted: float) -> list[bool]:
    """Which of ``sizes`` to take so that their sum comes as near to ``wanted`` as it can.

    Every bit of a number stands for a sum that the sizes so far can reach. Very
    large sizes are counted in steps of more than one.
    """
    step = max(1, sum(sizes) // SUMS)
    steps, goal = [round(x / step) for x in sizes], int(wanted / step)
    reached = [1]
    for x in steps:
        reached.append(reached[-1] | reached[-1] << x)
    low = (reached[-1] & (2 << goal) - 1).bit_length() - 1
    above = reached[-1] >> goal + 1
    high = goal + (above & -above).bit_length()
    total = high if above and high - wanted / step < wanted / step - low else low
    taken = []
    for x, before in zip(reversed(steps), reversed(reached[:-1])):
        taken.append(not before >> total & 1)
        total -= x * taken[-1]
    return taken[::-1]


def _round_last(batches):
    """Settle the documents left of each source, such that their sum comes as near to their mass as it can."""
    for batch in batches:
        out = []
        for source in batch.to_pylist():
            left = sorted(source["left"], key=lambda x: (x["size"], x["doc_id"] is not None, x["doc_id"], x["share"]))
            taken = nearest_choice([x["size"] for x in left], sum(x["size"] * x["share"] for x in left))
            out += [(source["source"], x["tier"], 0, x["doc_id"], x["size"], float(take)) for x, take in zip(left, taken)]
        yield _settled(out)


def copy_numbers(docs: DataFrame, weights: Sequence[float] = WEIGHTS, limit: int = MAX_COPIES) -> DataFrame:
    """How often each document enters a mix in which sources have given weights.

    Sources, in the order of their names (null last), take the weights in turn
    and share as many words as the input has; none gets more than ``limit``
    times its own. Every document of a source is due the same number of
    copies. Whole copies are taken as they are. The fractional ones are settled
    in pairs within groups, and the groups' last documents again in larger
    groups, for each power of two of sizes on its own. The last few of each
    power are settled together, by the choice that brings the source nearest to
    its target. Chance depends on ids alone, so that a rerun gives the same mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` for each row; null texts have size 0.
    """
    spark = docs.sparkSession
    sizes = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
        .withColumn("tier", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")), "sizes")
    counts = sizes.groupBy("source", "tier").agg(F.count("*").alias("rows"), F.sum("size").alias("words")).collect()
    # One number for each source: the driver holds names and sums only.
    words: dict[str | None, int] = {}
    for row in counts:
        words[row.source] = words.get(row.source, 0) + row.words
    sources = sorted(words, key=lambda x: (x is None, x or ""))
    targets = target_sizes([words[x] for x in sources], [weights[i % len(weights)] for i in range(len(sources))], limit)
    goals = spark.createDataFrame([(x, words[x], t, t / words[x] if words[x] else 0.0)
                                   for x, t in zip(sources, targets)],
                                  "name string, source_size long, target double, due double")
    groups = spark.createDataFrame([(r.source, r.tier, math.ceil(r.rows / GROUP_ROWS)) for r in counts],
                                   "name string, level int, parts int")
    due = sizes.join(goals, sizes.source.eqNullSafe(goals.name)).drop("name")
    share = F.when(F.col("size") == 0, 0.0).otherwise(F.col("due") - F.floor("due"))
    level = (due.join(groups, due.source.eqNullSafe(groups.name) & (due.tier == groups.level))
             .select("source", "tier", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")).alias("part"), "doc_id", "size", share.alias("share")))
    done, parts = [], max([1, *(math.ceil(r.rows / GROUP_ROWS) for r in counts)])
    while True:
        order = ["source", "tier", "part", "doc_id", "size"]
        found = materialize(level.repartition("source", "tier", "part").sortWithinPartitions(*order)
                            .mapInArrow(_settle, SETTLED), "settled")
        done.append(found.where("share in (0, 1)"))
        level = found.where("share not in (0, 1)")
        if parts == 1:
            break
        together = max(2, GROUP_ROWS // KEPT_OPEN)
        parts = math.ceil(parts / together)
        level = level.withColumn("part", F.floor(F.col("part") / together))
    left = level.groupBy("source").agg(F.collect_list(F.struct("tier", "doc_id", "size", "share")).alias("left"))
    done.append(left.mapInArrow(_round_last, SETTLED))
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    return settled.join(goals, settled.source.eqNullSafe(goals.name)).select(
        "doc_id", "source", "size", "source_size", "target", (F.floor("due") + F.col("share")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, limit: int = MAX_COPIES) -> DataFrame:
    """Repeat or leave out documents, with all their columns, by their ``copy_numbers``.

    Rows that share an id are all repeated as often as the one with most copies.
    """
    numbers = copy_numbers(docs, weights, limit).where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("own_id"))
    taken = rows.join(numbers, F.col("own_id").eqNullSafe(F.col("id")))
    return taken.select(F.inline(F.array_repeat("row", F.col("copies"))))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, and the target of its source."""
    return copy_numbers(corpus.read_corpus(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
