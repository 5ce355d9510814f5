"""MinHash fingerprints of documents, and how alike they make two texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.llm import corpus
from demandcast.llm.repeated_passages import window_hashes

SHINGLE_WORDS = 5
# Permutations of the shingle hashes; of each smallest value the lowest 16 bits are kept.
PERMUTATIONS = 128
AT_ONCE = 4096
# Marks in each band of a fingerprint, and the shared part of shingles from which texts count as similar.
BAND_ROWS, SIMILARITY = 4, 0.8


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(0)
    factors = random.integers(0, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], random.integers(0, 2**64, PERMUTATIONS, np.uint64)[:, None]


FACTORS, SHIFTS = _permutations()


def shingles(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of so many words, without regard to ASCII case; a shorter text is one run, an empty one has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return window_hashes(words, min(shingle_words, max(1, len(words))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each permutation, the mark of the smallest permuted hash (all zeros without hashes)."""
    if not len(hashes):
        return np.zeros(PERMUTATIONS, ">u2")
    least = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), AT_ONCE):
        least = np.minimum(least, (hashes[i:i + AT_ONCE] * FACTORS + SHIFTS).min(axis=1))
    # The highest bits of a smallest value are nearly always zero; the lower half tells values apart.
    return (least & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal marks estimates how many shingles two texts have in common (of all that either has)."""
    return float(np.mean(a == b))


def with_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``fingerprint`` of every document; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            marks = [signature(shingles(text.as_py())).tobytes() for text in batch["text"]]
            yield corpus.table_of(doc_id=batch["doc_id"], text=batch["text"], fingerprint=pa.array(marks, pa.binary()))

    return corpus.id_and_text(docs).mapInArrow(run, "doc_id long, text string, fingerprint binary")


def _verified(similarity: float):
    """Keep pairs of texts that have at least this share of their shingles in common."""

    def run(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                a, b = (np.unique(shingles(row[x])) for x in ("text", "other_text"))
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0)
            keep = np.array(found) >= similarity
            yield corpus.table_of(text_hash=batch["text_hash"], other_hash=batch["other_hash"], similarity=np.array(found, float)).filter(pa.array(keep))

    return run


def similar_documents(queries: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a query text and a different document text (``doc_id``, ``other_id``) with their exact ``similarity``.

    Equal texts are searched once, under their smallest id; ``doc_copies`` and
    ``other_copies`` list the ids of all queries and of all documents with that text.
    Fingerprints are cut into bands; texts meet when one band agrees, which
    texts of the given similarity miss about once in 10**7, and meeting pairs are verified
    on their shingles. Meant for a stated set of queries against all documents.
    """
    def heads(frame: DataFrame, name: str) -> DataFrame:
        # Long texts that differ in a few words often share a fingerprint, so only the whole text tells which are equal.
        marked = with_signatures(frame).withColumn("text_hash", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
        first = F.min(F.struct("doc_id", "text", "fingerprint")).alias("first")
        return materialize(marked.groupBy("text_hash").agg(first, F.sort_array(F.collect_list("doc_id")).alias("copies"))
                           .select("text_hash", "first.*", "copies"), name)

    def bands(frame: DataFrame, name: str) -> DataFrame:
        width = 2 * BAND_ROWS
        cut = [F.struct(F.lit(i).alias("band"), F.substring("fingerprint", 1 + i * width, width).alias("marks"))
               for i in range(PERMUTATIONS // BAND_ROWS)]
        return frame.select(F.col("text_hash").alias(name), F.explode(F.array(*cut)).alias("cut")).select(name, "cut.*")

    def named(frame: DataFrame, key: str, name: str) -> DataFrame:
        return frame.select(F.col("text_hash").alias(key), corpus.real_id().alias(f"{name}_id"),
                            F.transform("copies", lambda x: F.nullif(x, F.lit(corpus.NULL_ID))).alias(f"{name}_copies"))

    asked, known = heads(queries, "minhash-queries"), heads(docs, "minhash-documents")
    met = (bands(asked, "text_hash").join(bands(known, "other_hash"), ["band", "marks"]).where("text_hash <> other_hash")
           .select("text_hash", "other_hash").distinct())
    texts = met.join(asked.select("text_hash", "text"), "text_hash").join(
        known.select(F.col("text_hash").alias("other_hash"), F.col("text").alias("other_text")), "other_hash")
    pairs = texts.mapInArrow(_verified(similarity), "text_hash binary, other_hash binary, similarity double")
    return (pairs.join(named(asked, "text_hash", "doc"), "text_hash").join(named(known, "other_hash", "other"), "other_hash")
            .select("doc_id", "other_id", "similarity", "doc_copies", "other_copies"))


def _with_neighbours(batches):
    """Rows of a block come in order, after the document before the block; each is compared with the one before it."""
    before = marks_before = None
    for batch in batches:
        out = []
        for doc_id, text, lead in zip(batch["doc_id"].to_pylist(), batch["text"], batch["lead"].to_pylist()):
            text = text.as_py()
            marks = signature(shingles(text))
            if not lead:
                half = len(text) // 2
                edited = text[:len(text) - half] + before[:half]
                edited_marks = signature(shingles(edited))
                out.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), marks.tobytes().hex(),
                            edited_marks.tobytes().hex(), likeness(marks, edited_marks), likeness(marks, marks_before)))
            before, marks_before = text, marks
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], [x.split()[0] for x in NEIGHBOURS.split(", ")])


NEIGHBOURS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Test fingerprints on texts of known likeness: each document, an edited copy of it, and an unrelated text.

    The edited copy has its second half replaced by the start of the next
    document, in descending order of ids (after the last comes the first).
    ``near_edited`` and ``near_next`` say how alike the fingerprints are. A null
    text counts as empty. Documents without an id come last; those that share an
    id follow each other, ordered by text.
    """
    spark = docs.sparkSession
    rows = corpus.id_and_text(docs)
    bounds = corpus.block_bounds(rows, corpus.shuffle_partitions(spark))
    rows = corpus.with_block(rows, bounds)
    # The last document of each block also leads the next block: one id for each block.
    last = [(row.last, row.block) for row in rows.groupBy("block").agg(F.max("doc_id").alias("last")).orderBy("block").collect()]
    leads = spark.createDataFrame([(last[i - 1][0], block) for i, (_, block) in enumerate(last)], "doc_id long, leads int")
    own, ahead = F.struct("block", F.lit(False).alias("lead")), F.struct(F.col("leads").alias("block"), F.lit(True).alias("lead"))
    placed = (rows.join(F.broadcast(leads), "doc_id", "left")
              .withColumn("place", F.explode(F.when(F.col("leads").isNull(), F.array(own)).otherwise(F.array(own, ahead))))
              .select("doc_id", "text", "place.*"))
    return (placed.repartitionById(len(bounds) + 1, F.col("block")).sortWithinPartitions(F.col("lead").desc(), "doc_id", "text")
            .mapInArrow(_with_neighbours, NEIGHBOURS).withColumn("doc_id", corpus.real_id()))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(corpus.read_corpus(spark, data_dir))
