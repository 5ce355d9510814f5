"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from covering tables. Every bit position has a code of ``d + 1``
binary digits, ``d`` being the largest distance, and each of the other non-zero
numbers of that length selects a mask: the positions whose code has an odd number
of digits in common with it. For any ``d`` positions some mask leaves out all of them,
so two fingerprints that differ only there agree under that mask.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandcast.config import materialize
from demandcast.llm import corpus
from demandcast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Fingerprints of one table entry that are compared directly; larger entries go by changed bits.
COMPARED_AT_ONCE = 1000

# The bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when more than half of the shingles' hashes have it set; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    octets = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` of every whole text; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield corpus.table_of(doc_id=batch["doc_id"], fingerprint=pa.array(found, pa.int64()))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(distance: int) -> list[int]:
    """Masks of which at least one leaves out any ``distance`` of the 64 bits (as signed numbers)."""
    codes = 2 ** (distance + 1)
    masks = [sum(1 << bit for bit in range(64) if (bit % (codes - 1) + 1 & mask).bit_count() % 2) for mask in range(1, codes)]
    return [mask - 2**64 if mask >> 63 else mask for mask in masks]


def _linked(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first one that it reaches over steps of at most ``distance`` bits."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    first = np.full(len(prints), -1)
    for i in range(len(prints)):
        if first[i] < 0:
            new = np.zeros(len(prints), bool)
            new[i] = True
            while new.any():
                first[new] = i
                new = near[new].any(axis=0) & (first < 0)
    return first


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints just as all pairs within ``distance`` bits would.

    ``prints`` has distinct ``fingerprint`` values and a ``head`` that names
    each. Table entries of bounded size are compared directly and give one link
    for each fingerprint at most. In larger entries every fingerprint is listed
    under all values that it turns into by changing half of ``distance`` bits:
    who meets there is near enough, and few can meet at one value.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("nth"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                                 for i, mask in enumerate(covering_masks(distance))]))
    entries = prints.select("fingerprint", "head", tables.alias("entry")).select("fingerprint", "head", "entry.*")
    sizes = entries.groupBy("nth", "key").count().where("count > 1")
    shared = materialize(entries.join(sizes, ["nth", "key"]), "table-entries")

    def compare(batches):
        for batch in batches:
            # Columns, not rows: a batch may hold millions of members.
            prints, heads = (x.to_numpy() for x in batch["members"].flatten().flatten())
            ends = np.cumsum(batch["members"].value_lengths().to_numpy())
            a, b = [heads[:0]], [heads[:0]]
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                own = heads[start:end]
                first = _linked(prints[start:end].view(np.uint64), distance)
                linked = first != np.arange(len(own))
                a.append(own[linked])
                b.append(own[first[linked]])
            yield corpus.table_of(a=np.concatenate(a), b=np.concatenate(b))

    direct = (shared.where(F.col("count") <= COMPARED_AT_ONCE).groupBy("nth", "key")
              .agg(F.collect_list(F.struct("fingerprint", "head")).alias("members")).select("members")
              .mapInArrow(compare, "a long, b long"))
    return direct.unionByName(_links_by_changed_bits(
        shared.where(F.col("count") > COMPARED_AT_ONCE).select("fingerprint", "head").distinct(), distance))


def _links_by_changed_bits(prints: DataFrame, distance: int) -> DataFrame:
    bits = [1 << bit if bit < 63 else -2**63 for bit in range(64)]
    values = F.array(F.col("fingerprint"))
    for _ in range((distance + 1) // 2):
        values = F.array_distinct(F.flatten(F.transform(values, lambda x: F.concat(
            F.array(x), F.transform(F.array(*map(F.lit, bits)), lambda bit: x.bitwiseXOR(bit))))))
    listed = prints.select("fingerprint", "head", F.explode(values).alias("value"))
    met = listed.groupBy("value").agg(F.collect_list(F.struct("fingerprint", "head")).alias("members")).where("size(members) > 1")
    pairs = met.select(F.col("members")[0].alias("one"), F.explode("members").alias("other"))
    if distance % 2:
        # An odd distance cannot be halved: what meets may be one bit too far apart.
        pairs = met.select(F.explode("members").alias("one"), "members").select("one", F.explode("members").alias("other"))
        pairs = pairs.where(F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= distance)
    return pairs.select(F.col("one.head").alias("a"), F.col("other.head").alias("b")).where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and ``component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over such links. Rows
    that share an id count as one document. A document without an id gets a
    fingerprint but belongs to no component. Equal fingerprints are reduced to
    one before any comparison, so copies add no work however many they are.
    """
    prints = materialize(with_fingerprints(docs, shingle_words), "simhash")
    heads = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("head")), "heads")
    # Rows that share an id but not a text tie their fingerprints together.
    several = prints.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high").select("doc_id")
    tied = prints.join(several, "doc_id").join(heads, "fingerprint").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    links = fingerprint_links(heads, distance).unionByName(tied)
    labels = connected_components(links).withColumnRenamed("node", "head")
    groups = heads.join(labels, "head", "left").select("fingerprint", F.coalesce("component", "head").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, with all its columns.

    Documents without an id all stay. Of rows that share an id one stays.
    """
    groups = materialize(near_duplicate_groups(docs, shingle_words, distance), "simhash-groups")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def documents_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicate_groups(corpus.read_corpus(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
