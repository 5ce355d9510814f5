"""Token counts of documents, without encoding each document.

A byte-pair model whose pieces never reach from a visible character over a space
encodes what lies between such places, a pre-token, alike everywhere. It is enough to
count the pieces of each distinct pre-token once and add up the counts by frequency.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from demandcast.llm import corpus
from demandcast.llm.tokenizers_folder import tokenizer_file

MAX_TOKENS = 4096
# Words that a task gathers before it passes pre-token frequencies on.
GATHERED = 5_000_000
# A pre-token in more of a task's documents than this is counted in place, so that none gathers in one task.
COMMON = 32
PRE_TOKEN = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts the pieces of pre-tokens, which are given without the space that starts them."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.splits = not any(re.search("[^▁]▁", piece) for piece in pieces) and [
            len(self.model.encode(x)) for x in ("", "a", " a", "a ")] == [0, 1, 2, 2]

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        found = self.model.encode(pre_tokens, num_threads=1)
        # The model sees no space in an empty text; in a document it is a piece.
        return np.fromiter((len(x) or 1 for x in found), np.int64, len(found))

    def pre_tokens(self, text: str) -> list[str]:
        """The model puts a space before each text, so that every pre-token starts with one."""
        if not text:
            return []
        text = text.replace("▁", " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [x[1:] for x in PRE_TOKEN.findall(" " + text)]
        return text.split(" ")


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


FREQUENCIES = "part int, pre_tokens array<string>, sizes array<int>, docs array<long>, times array<int>"


COLUMNS = [field.split()[0] for field in FREQUENCIES.split(", ")]


def _lists(flat: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat)


def _frequencies(model, parts: int):
    """For each pre-token, the documents that have it and how often, dealt into ``parts`` by its hash.

    Common pre-tokens come as counts of pieces, without a name. Every document
    is in such a row.
    """

    def passed_on(counter, names, codes, docs, sizes, known):
        codes, times = np.concatenate(codes), np.concatenate(known)
        owner = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(codes, kind="stable")
        codes, times, owner = codes[order], times[order], owner[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        lengths = np.diff(starts, append=len(codes))
        common = lengths > COMMON
        names = np.array(names, object)[codes[starts]]
        ids = np.array(docs, np.int64)
        pieces = np.zeros(len(starts), np.int64)
        if common.any():
            pieces[common] = counter.count(names[common].tolist())
        rare = np.repeat(~common, lengths)
        sums = np.bincount(owner, np.repeat(pieces, lengths) * times, len(docs))
        names, lengths, docs_of, times = names[~common], lengths[~common], ids[owner[rare]], times[rare]
        part = np.fromiter((xxh64_intdigest(x.encode("utf-8", "surrogatepass")) % parts for x in names), np.int32, len(names))
        by_name, by_doc = np.argsort(part, kind="stable"), np.argsort(np.repeat(part, lengths), kind="stable")
        n_names, n_docs = np.bincount(part, minlength=parts), np.bincount(part, lengths, parts).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(parts, dtype=np.int32)), _lists(pa.array(names[by_name], pa.string()), n_names),
            _lists(pa.array(lengths[by_name].astype(np.int32)), n_names), _lists(pa.array(docs_of[by_doc]), n_docs),
            _lists(pa.array(times[by_doc].astype(np.int32)), n_docs)], COLUMNS)
        yield pa.RecordBatch.from_arrays([
            pa.array([int(ids[0]) % parts], pa.int32()), pa.array([[None]], pa.list_(pa.string())), pa.array([[len(ids)]], pa.list_(pa.int32())),
            pa.array([ids]), pa.array([sums.astype(np.int32)])], COLUMNS)

    def run(batches):
        counter = _counter(model.value)
        numbers, codes, known, docs, sizes, words = {}, [], [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = counter.pre_tokens(text.as_py())
                for word in found:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                code, times = np.unique(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)), return_counts=True)
                codes.append(code)
                known.append(times)
                docs.append(doc_id)
                sizes.append(len(code))
                words += len(found)
                if words > GATHERED:
                    yield from passed_on(counter, list(numbers), codes, docs, sizes, known)
                    numbers, codes, known, docs, sizes, words = {}, [], [], [], [], 0
        if docs:
            yield from passed_on(counter, list(numbers), codes, docs, sizes, known)

    return run


def _counts(model, parts: int):
    """All rows of a pre-token are in one task: count its pieces once, and sum them up for its documents.

    The sums are dealt into ``parts`` by document.
    """

    def run(batches):
        counter, known = _counter(model.value), {}
        for batch in batches:
            names = batch["pre_tokens"].flatten().to_pylist()
            new = [x for x in dict.fromkeys(names) if x is not None and x not in known]
            known.update(zip(new, counter.count(new).tolist()))
            known[None] = 1
            pieces = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
            lengths = batch["sizes"].flatten().to_numpy()
            ids, owner = np.unique(batch["docs"].flatten().to_numpy(), return_inverse=True)
            sums = np.bincount(owner, batch["times"].flatten().to_numpy() * np.repeat(pieces, lengths), len(ids))
            part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts
            order, n = np.argsort(part, kind="stable"), np.bincount(part, minlength=parts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(parts, dtype=np.int32)), _lists(pa.array(ids[order]), n), _lists(pa.array(sums[order].astype(np.int64)), n)],
                ["part", "docs", "counts"])

    return run


def _sums(batches):
    """All counts of a document are in one task: add them up."""
    docs, counts = [], []
    for batch in batches:
        docs.append(batch["docs"].flatten().to_numpy())
        counts.append(batch["counts"].flatten().to_numpy())
    if docs:
        ids, owner = np.unique(np.concatenate(docs), return_inverse=True)
        yield corpus.table_of(doc_id=ids, n_tokens=np.bincount(owner, np.concatenate(counts), len(ids)).astype(np.int64))


def token_counts(docs: DataFrame, model: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each document, for a `sentencepiece` model.

    A null text counts as empty and has no tokens. Rows that share an id count
    as one document: their numbers add up. Texts are counted whole.
    """
    spark = docs.sparkSession
    definition = open(model or tokenizer_file("piece_bpe_32k.model"), "rb").read()
    if not PieceCounter(definition).splits:
        raise ValueError("this model has pieces that reach over spaces, so its counts do not add up by pre-token")
    shared = spark.sparkContext.broadcast(definition)
    rows = corpus.id_and_text(docs)
    parts = corpus.shuffle_partitions(spark)
    counted = (rows.mapInArrow(_frequencies(shared, parts), FREQUENCIES).repartitionById(parts, F.col("part"))
               .mapInArrow(_counts(shared, parts), "part int, docs array<long>, counts array<long>").repartitionById(parts, F.col("part"))
               .mapInArrow(_sums, "doc_id long, n_tokens long"))
    sizes = rows.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("n_bytes"))
    return sizes.join(counted, "doc_id").select(
        corpus.real_id().alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))


def documents_with_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than fit a context."""
    return token_counts(corpus.read_corpus(spark, data_dir))
