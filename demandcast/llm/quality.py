"""A text-quality classifier: random-indexing word vectors, pooled per document, and a small calibrated network."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandcast.config import materialize
from demandcast.llm import corpus

# Word vectors: rows (words share them by hash), numbers in each, and the words to either side that shape them.
ROWS, SIZE, REACH = 2**14, 32, 2
# Labelled documents that the network learns from at most, chosen by a hash of their ids.
LEARNED_FROM = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 256, 0.01
THRESHOLD = 0.7

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
# Rows of their own: words in capitals, numbers, and any token that repeats the one before it.
CAPITALS, NUMBER, AGAIN, FIRST_WORD = range(4)


class _Rows(dict):
    """The row of each token, worked out once."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        if token.isdigit():
            row = NUMBER
        elif len(token) > 1 and token.isupper():
            row = CAPITALS
        else:
            row = FIRST_WORD + xxh64_intdigest(token.lower().encode("utf-8", "surrogatepass")) % (ROWS - FIRST_WORD)
        self[token] = row
        return row


@lru_cache(maxsize=1)
def _rows() -> _Rows:
    return _Rows()


def token_rows(text: str) -> np.ndarray:
    """The vector row of each word, number and run of marks in a text."""
    tokens = TOKEN.findall(text)
    rows = np.fromiter(map(_rows().__getitem__, tokens), np.int64, len(tokens))
    same = rows[1:] == rows[:-1]
    rows[1:][same & (rows[1:] >= FIRST_WORD)] = AGAIN
    return rows


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each row, the place of the 1 and of the -1 in its otherwise empty random index vector."""
    random = np.random.default_rng(0)
    plus = random.integers(0, SIZE, ROWS)
    return plus, (plus + random.integers(1, SIZE, ROWS)) % SIZE


def _contexts(batches):
    """Sum up, for each row, the index vectors of the words around it."""
    plus, minus = index_vectors()
    sums = np.zeros(ROWS * SIZE, np.int64)
    for batch in batches:
        for text in batch["text"]:
            rows = token_rows(text.as_py())
            for step in range(1, REACH + 1):
                for here, there in ((rows[step:], rows[:-step]), (rows[:-step], rows[step:])):
                    np.add.at(sums, here * SIZE + plus[there], 1)
                    np.subtract.at(sums, here * SIZE + minus[there], 1)
    sums = sums.reshape(ROWS, SIZE)
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, i]) for i in range(SIZE))], ["row", *_COLUMNS])


_COLUMNS = [f"v{i}" for i in range(SIZE)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of unit length over the contexts of every word in all documents.

    The table has a fixed number of rows, whatever the corpus holds. Words
    without any neighbour keep their index vector.
    """
    schema = ", ".join(f"{name} long" for name in ["row", *_COLUMNS])
    parts = corpus.id_and_text(docs).select("text").mapInArrow(_contexts, schema)
    sums = parts.groupBy("row").agg(*[F.sum(name).alias(name) for name in _COLUMNS]).toPandas()
    plus, minus = index_vectors()
    vectors = np.zeros((ROWS, SIZE))
    vectors[np.arange(ROWS), plus] += 1
    vectors[np.arange(ROWS), minus] -= 1
    vectors[sums["row"]] += sums[_COLUMNS].to_numpy(float)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and the mean word vector of every whole text (all zeros for a text without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches):
        table = shared.value
        for batch in batches:
            found = np.zeros((len(batch), SIZE), np.float32)
            for i, text in enumerate(batch["text"]):
                rows, counts = np.unique(token_rows(text.as_py()), return_counts=True)
                if len(rows):
                    found[i] = counts @ table[rows] / counts.sum()
            yield corpus.table_of(doc_id=batch["doc_id"], vector=pa.FixedSizeListArray.from_arrays(found.ravel(), SIZE).cast(pa.list_(pa.float32())))

    return corpus.id_and_text(docs).mapInArrow(run, "doc_id long, vector array<float>")


@dataclass
class Network:
    """Two layers on standardised inputs; dividing its output by ``temperature`` makes it a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network to four fifths of the rows and its temperature to the rest.

    With labels of one kind only, or none, every score is their smoothed mean.
    """
    random = np.random.default_rng(0)
    order = random.permutation(len(x))
    late, early = np.split(order, [len(x) // 5])
    weights = [random.normal(0, SIZE**-0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    if len(set(y.tolist())) < 2:
        p = (y.sum() + 1) / (len(y) + 2)
        weights[2] *= 0
        return Network(np.zeros(SIZE), np.ones(SIZE), [*weights[:3], np.array([np.log(p / (1 - p))])])
    network = Network(x[early].mean(axis=0), x[early].std(axis=0) + 1e-6, weights)
    inputs = (x - network.mean) / network.scale
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(EPOCHS):
        for part in np.array_split(random.permutation(early), max(1, len(early) // BATCH)):
            step += 1
            hidden = np.tanh(inputs[part] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[part]) / len(part)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = inputs[part].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= RATE * (1 - epoch / EPOCHS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(late):
        logits = network.logits(x[late])
        network.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(logits / t, y[late]))
    return network


def held_out(column: str = "doc_id"):
    """Documents whose labels are only for testing: the crc32 of their id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every document, empty ones too.

    Word vectors come from all documents; the network learns from at most
    ``LEARNED_FROM`` rows of ``labels`` (``doc_id``, ``quality``) that are not
    ``held_out``. Only texts enter a score. Null labels are left out, and rows
    that share an id are scored one by one.
    """
    pooled = materialize(pooled_vectors(docs, word_vectors(docs)), "pooled")
    usable = labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    share = LEARNED_FROM / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < int(share * 2**30)) if share < 1 else usable
    known = pooled.join(chosen, "doc_id").orderBy("doc_id", "vector").limit(LEARNED_FROM).toPandas()
    x = np.array(known["vector"].tolist(), float).reshape(-1, SIZE)
    network = train(x, known["quality"].to_numpy(float))

    def run(batches):
        for batch in batches:
            x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield corpus.table_of(doc_id=batch["doc_id"], score=network.score(x))

    return pooled.mapInArrow(run, "doc_id long, score double").select(
        corpus.real_id().alias("doc_id"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop documents that the classifier rejects; all columns stay. Of rows that share an id, all go if one is rejected."""
    rejected = quality_scores(docs, labels, threshold).where("predicted = 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the ones whose labels were held out."""
    found = quality_scores(corpus.read_corpus(spark, data_dir), corpus.read_corpus(spark, data_dir, "labels"))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
