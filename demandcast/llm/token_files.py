"""Token files: flat unsigned ids with 64-bit document offsets, readable through a memory map.

A folder holds one shard for each block of ascending document ids:

* ``<shard>.ids``: the ids of all its documents, one after the other, little-endian,
  16 bits wide when the vocabulary fits and 32 bits otherwise;
* ``<shard>.docs``: two signed 64-bit numbers for each document: its id and where its
  ids end in the shard (a null document id is written as -2**63).

``manifest`` is a small Parquet table with one row for each shard. Its ``base``, the
prefix sum of the shards before it, turns a shard's offsets into offsets of the whole.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize, new_run_folder
from demandcast.llm import corpus
from demandcast.llm.tokenizers_folder import tokenizer_file
from demandcast.llm.word_encoder import encoder_for

SHARD = "block int, shard string, width int, n_docs long, n_tokens long"
END_ID = 1


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _write_shard(folder: str, definition, end_id: int):
    """Encode the documents of one block into a shard with a name of its own.

    A task that is run again writes another shard; only the one whose row
    reaches the manifest counts.
    """

    def run(batches):
        encoder, store, ends, ids, total = None, None, [], [], 0
        shard = uuid.uuid4().hex
        for batch in batches:
            if encoder is None:
                encoder = encoder_for(definition.value)
                end = np.array([end_id], encoder.type).tobytes()
                store, path = _open(folder)
                out = store.open_output_stream(f"{path}/{shard}.ids")
                block = batch["block"][0].as_py()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                encoded = encoder.encode(text.as_py())
                out.write(encoded)
                out.write(end)
                total += len(encoded) // len(end) + 1
                ids.append(doc_id)
                ends.append(total)
        if encoder is not None:
            out.close()
            with store.open_output_stream(f"{path}/{shard}.docs") as docs:
                docs.write(np.array([ids, ends], "<i8").T.tobytes())
            yield corpus.table_of(block=pa.array([block], pa.int32()), shard=[shard],
                                  width=pa.array([encoder.type.itemsize], pa.int32()), n_docs=[len(ids)], n_tokens=[total])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, in ascending order of ``doc_id``, into ``folder``; return the manifest.

    ``folder`` must be one that all executors share. ``tokenizer`` is the path
    of a `tokenizers` file. A null text counts as empty, and every document
    ends with ``end_id``. Documents without an id come first; those that share
    an id stand next to each other, ordered by text. Other columns are ignored.
    An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    rows = corpus.id_and_text(docs)
    bounds = corpus.block_bounds(rows, corpus.shuffle_partitions(spark))
    definition = spark.sparkContext.broadcast(open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())
    store, path = _open(folder)
    store.create_dir(path)
    shards = materialize(corpus.in_blocks(rows, bounds).sortWithinPartitions("doc_id", "text")
                         .mapInArrow(_write_shard(folder, definition, end_id), SHARD), "token-shards")
    # One row for each shard: their sums give every shard's place in the whole.
    found = sorted(shards.collect(), key=lambda row: row.block)
    bases = [0, *accumulate(row.n_tokens for row in found)]
    manifest = spark.createDataFrame([(*row, base) for row, base in zip(found, bases)], SHARD + ", base long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def open_shard(folder: str, shard: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's ids and its (document id, end) pairs; on a local or mounted folder both are memory-mapped."""
    store, path = _open(folder)
    parts = []
    for kind, dtype in (("ids", f"<u{width}"), ("docs", "<i8")):
        name = f"{path}/{shard}.{kind}"
        if isinstance(store, fs.LocalFileSystem):
            parts.append(np.memmap(name, dtype, "r"))
        else:
            with store.open_input_file(name) as file:
                parts.append(np.frombuffer(file.read_buffer(), dtype))
    return parts[0], parts[1].reshape(-1, 2)


def _read_documents(folder: str):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, docs = open_shard(folder, row["shard"], row["width"])
                starts = np.concatenate([[0], docs[:-1, 1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, docs[:, 1])]
                yield corpus.table_of(doc_id=docs[:, 0], start=starts + row["base"], n_tokens=docs[:, 1] - starts,
                                      ids_crc32=np.array(sums, np.int64))

    return run


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the token files and a checksum of its ids (as 32-bit numbers), read from the files."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    tasks = max(1, manifest.count())
    found = manifest.repartitionById(tasks, F.col("block") % tasks).mapInArrow(
        _read_documents(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", corpus.real_id())


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each document."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(corpus.read_corpus(spark, data_dir), folder)
    return read_documents(spark, folder)
