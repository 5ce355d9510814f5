"""Removing passages of benchmark items from training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import corpus
from demandcast.llm.suffix_automaton import PassageMatcher

WINDOW = 10
# Documents of which passages make up more than this share are dropped whole.
MAX_COVERAGE = 0.5
# Words of benchmark items that are matched in one pass; further items take further passes.
WORDS_A_PASS = 500_000

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Lower-cases A-Z and turns every ASCII character that is not a letter or digit into a space.
NORMAL = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and any characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class _Items:
    """One pass of items: the words they use, as numbers, and their matcher."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        words = [(item, words_of(text)) for item, text in items]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for _, found in words for w in found), 1)}
        self.matcher = PassageMatcher([(item, [self.numbers[w] for w in found]) for item, found in words], window)

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Only runs of words that all occur in items are streamed through the automaton."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]])))
        spans, items = [], set()
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.matcher.shortest:
                self.matcher.find(numbers[start:end].tolist(), int(start), spans, items)
        return spans, items


@lru_cache(maxsize=1)
def _items(items: tuple[tuple[str, str], ...], window: int) -> _Items:
    return _Items(items, window)


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in groups of a bounded size; an item without an id has the id ''."""
    group, n = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        more = len(words_of(text))
        if group and n + more > WORDS_A_PASS:
            yield tuple(group)
            group, n = [], 0
        group.append((item, text or ""))
        n += more
    yield tuple(group)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of an item, or all words of a shorter one.

    Returns ``doc_id``, ``n_words``, ``spans`` (start and end word positions)
    and ``items`` (ids of the items). A null text has no words; without items
    nothing is found. Rows that share an id are searched one by one.
    """
    sc = docs.sparkSession.sparkContext

    def search(shared):
        def run(batches):
            items = _items(shared.value, window)
            for batch in batches:
                out = [[], [], []]
                for text in batch["text"]:
                    words = words_of(text.as_py())
                    spans, found = items.search(words)
                    for column, value in zip(out, (len(words), spans, sorted(found))):
                        column.append(value)
                yield corpus.table_of(row=batch["row"], doc_id=batch["doc_id"], n_words=pa.array(out[0], pa.int64()),
                                      spans=pa.array(out[1], pa.list_(pa.list_(pa.int32()))), items=pa.array(out[2], pa.list_(pa.string())))

        return run

    schema = "row long, doc_id long, n_words long, spans array<array<int>>, items array<string>"
    rows = corpus.id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    found = [rows.mapInArrow(search(sc.broadcast(items)), schema) for items in _passes(benchmark)]
    if len(found) > 1:
        # Spans of different passes may overlap: each word position counts once.
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more)
        found = [every.groupBy("row", "doc_id").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))]
    return found[0].drop("row").withColumn("doc_id", corpus.real_id())


def _replaced(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """The spans in order; those that overlap or touch become one."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut repeated passages of benchmark items out of ``text`` and drop documents that mostly consist of them.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    Documents without such a passage stay exactly as they are, null texts too.
    Every pass searches the original text; the last one judges and cuts what all have found.
    """
    sc = docs.sparkSession.sparkContext
    schema = docs.schema
    # Longer than any other column's name, so that it is none of them.
    earlier = "spans".ljust(1 + max(map(len, schema.names)), "_")

    def search(shared):
        def run(batches):
            items = _items(shared.value, window)
            for batch in batches:
                found = [before + items.search(words_of(text))[0] for before, text in zip(batch[earlier].to_pylist(), batch["text"].to_pylist())]
                yield _replaced(batch, earlier, found)

        return run

    def clean(shared):
        def run(batches):
            items = _items(shared.value, window)
            for batch in batches:
                before = repeat([])
                if earlier in batch.schema.names:
                    before, batch = batch[earlier].to_pylist(), batch.select(schema.names)
                texts, keep, cut = batch["text"].to_pylist(), [], []
                for i, (text, spans) in enumerate(zip(texts, before)):
                    words = words_of(text)
                    spans = _joined(spans + items.search(words)[0])
                    keep.append(sum(b - a for a, b in spans) <= max_coverage * len(words))
                    if spans and keep[-1]:
                        places = [m.span() for m in WORD.finditer(text)]
                        for a, b in reversed(spans):
                            text = text[:places[a][0]] + text[places[b - 1][1]:]
                        texts[i] = text
                        cut.append(i)
                if cut:
                    batch = _replaced(batch, "text", texts)
                    if "n_chars" in batch.schema.names:
                        counts = batch["n_chars"].to_pylist()
                        for i in cut:
                            counts[i] = len(texts[i])
                        batch = _replaced(batch, "n_chars", counts)
                yield batch.filter(pa.array(keep, pa.bool_()))

        return run

    *others, last = [sc.broadcast(items) for items in _passes(benchmark)]
    if others:
        docs = docs.withColumn(earlier, F.array().cast("array<array<int>>"))
    for items in others:
        docs = docs.mapInArrow(search(items), docs.schema)
    return docs.mapInArrow(clean(last), schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ``benchmark`` items, and which items these are."""
    found = find_passages(corpus.read_corpus(spark, data_dir), corpus.read_corpus(spark, data_dir, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s[0], s[1] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
