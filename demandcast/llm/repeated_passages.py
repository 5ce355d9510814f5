"""Removing passages that an earlier document already has.

Every run of ``window`` words has a Rabin-Karp hash. Documents lie in blocks of ascending
ids. Spark finds the hashes that a block shares with an earlier one; within a block they
are compared directly. Windows that occur in an earlier document merge into the longest
intervals to remove.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandcast.llm import corpus

WINDOW = 13
# Windows that a task gathers before it passes their distinct hashes on.
GATHERED = 4_000_000
# An odd base, so that it has an inverse among 64-bit numbers; it leaves 5 when divided by 8 for a long period.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


class _WordHashes(dict):
    """The 64-bit hash of each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


@lru_cache(maxsize=1)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, n), _powers(INVERSE, n)


def window_hashes(words: list[bytes], window: int = WINDOW) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of each run of ``window`` words.

    Differences of running sums give each hash in constant time, whatever the window.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64)
    up, down = _tables(1 << max(16, len(words).bit_length()))
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * down[:len(words)], dtype=np.uint64)])
    return (sums[window:] - sums[:-window]) * up[:len(words) - window + 1]


def _pack(ascending: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, the highest bytes first: as these hardly change, shuffles compress them well."""
    return ascending.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _distinct_hashes(window: int, parts: int):
    """The distinct hashes of each block, dealt into ``parts`` ranges of hashes."""
    limits = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def passed_on(gathered):
        for block, found in gathered.items():
            hashes = np.unique(np.concatenate(found))
            cuts = [0, *np.searchsorted(hashes, limits).tolist(), len(hashes)]
            full = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
            yield corpus.table_of(part=pa.array(full, pa.int32()), block=pa.array([block] * len(full), pa.int32()),
                                  hashes=pa.array([_pack(hashes[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()))

    def run(batches):
        gathered, n = {}, 0
        for batch in batches:
            for block, text in zip(batch["block"].to_pylist(), batch["text"]):
                hashes = window_hashes(text.as_py().encode("utf-8", "surrogatepass").split(), window)
                gathered.setdefault(block, []).append(hashes)
                n += len(hashes)
                if n > GATHERED:
                    yield from passed_on(gathered)
                    gathered, n = {}, 0
        yield from passed_on(gathered)

    return run


def _seen_before(batches):
    """Of one range of hashes: those that each block shares with an earlier block."""
    blocks, hashes = [], []
    for batch in batches:
        blocks += batch["block"].to_pylist()
        hashes += [_unpack(x.as_py()) for x in batch["hashes"]]
    if not blocks:
        return
    order = np.argsort(blocks, kind="stable")
    blocks = np.repeat(np.array(blocks, np.int32)[order], [len(hashes[i]) for i in order])
    hashes = np.concatenate([hashes[i] for i in order])
    order = np.argsort(hashes, kind="stable")
    hashes, blocks = hashes[order], blocks[order]
    # The first of equal hashes belongs to the earliest block; tasks may have listed a block twice.
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    later = blocks != np.repeat(blocks[first], np.diff(first, append=len(hashes)))
    hashes, blocks = hashes[later], blocks[later]
    for block in np.unique(blocks):
        yield corpus.table_of(block=pa.array([block], pa.int32()), hashes=pa.array([_pack(hashes[blocks == block])], pa.binary()))


def _remove(window: int, with_text: bool):
    def run(batches):
        ids, texts, seen = [], [], [np.zeros(0, np.uint64)]
        for batch in batches:
            for doc_id, text, hashes in zip(batch["doc_id"].to_pylist(), batch["text"], batch["hashes"]):
                if hashes.is_valid:
                    seen.append(_unpack(hashes.as_py()))
                else:
                    ids.append(doc_id)
                    texts.append(text.as_py().encode("utf-8", "surrogatepass"))
        if not ids:
            return
        order = np.argsort(ids, kind="stable")
        ids = np.array(ids)[order]
        found = [window_hashes(texts[i].split(), window) for i in order]
        owners = np.repeat(ids, [len(x) for x in found])
        hashes, first, which = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
        seen = np.sort(np.concatenate(seen))
        earlier = np.searchsorted(seen, hashes) < np.searchsorted(seen, hashes, side="right")
        repeated = earlier[which] | (owners[first][which] < owners)
        at, out = 0, []
        for doc_id, hashes, i in zip(ids.tolist(), found, order):
            words = texts[i].split()
            starts = np.flatnonzero(repeated[at:at + len(hashes)])
            at += len(hashes)
            breaks = np.flatnonzero(np.diff(starts) > window)
            spans = np.stack([starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [-1]])] + window], axis=1).tolist() if len(starts) else []
            for a, b in reversed(spans):
                del words[a:b]
            kept = b" ".join(words)
            out.append((doc_id, len(words) + sum(b - a for a, b in spans), spans, hashlib.sha256(kept).hexdigest(),
                        kept.decode("utf-8", "surrogatepass") if with_text else None))
            if len(out) == 1000:
                yield _removed(out)
                out = []
        if out:
            yield _removed(out)

    return run


def _removed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(pa.list_(pa.int32())), "kept_sha256": pa.string(), "kept_text": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Take out every word in a run of ``window`` words that also starts in a document with a smaller id.

    All runs are judged on the input. Returns ``doc_id``, ``n_words``, ``spans``
    (start and end of each removed interval, in words), ``kept_sha256`` and, if
    asked for, ``kept_text``: the words left, joined by single spaces. A null
    text has no words. Documents without an id come before all others; rows that
    share an id do not take anything from each other.
    """
    spark = docs.sparkSession
    parts = corpus.shuffle_partitions(spark)
    rows = corpus.id_and_text(docs)
    bounds = corpus.block_bounds(rows, parts)
    rows = corpus.with_block(rows, bounds)
    seen = (rows.select("block", "text").mapInArrow(_distinct_hashes(window, parts), "part int, block int, hashes binary")
            .repartitionById(parts, F.col("part")).mapInArrow(_seen_before, "block int, hashes binary"))
    together = rows.withColumn("hashes", F.lit(None).cast("binary")).unionByName(seen, allowMissingColumns=True)
    return together.repartitionById(len(bounds) + 1, F.col("block")).mapInArrow(
        _remove(window, with_text), "doc_id long, n_words long, spans array<array<int>>, kept_sha256 string, kept_text string"
    ).withColumn("doc_id", corpus.real_id())


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier documents already have, and a checksum of the rest."""
    found = remove_repeated_passages(corpus.read_corpus(spark, data_dir), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")
