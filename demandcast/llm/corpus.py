"""Reading corpus tables and laying documents out in blocks of ascending ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import table_path

# Stands for a null id inside blocks and files; it sorts before every other id.
NULL_ID = -2**63


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions the cluster is set up for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` (null: ``NULL_ID``) and ``text`` (null: empty), without any other column."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def real_id(column: str = "doc_id"):
    """The id as the input had it: ``NULL_ID`` becomes null again."""
    return F.nullif(F.col(column), F.lit(NULL_ID))


def block_bounds(docs: DataFrame, blocks: int) -> list[float]:
    """Ids that cut the documents into at most ``blocks`` runs of about equal length; only ids are read."""
    if blocks < 2:
        return []
    probabilities = [i / blocks for i in range(1, blocks)]
    return sorted(set(docs.stat.approxQuantile("doc_id", probabilities, max(0.2 / blocks, 1e-5))))


def with_block(docs: DataFrame, bounds: list[float], output: str = "block") -> DataFrame:
    """Add the number of the block that each id falls into; blocks ascend as the ids do."""
    if not bounds:
        return docs.withColumn(output, F.lit(0))
    cut = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="doc_id", outputCol=output)
    return cut.transform(docs).withColumn(output, F.col(output).cast("int"))


def in_blocks(docs: DataFrame, bounds: list[float]) -> DataFrame:
    """One partition for each block, so that partitions ascend by id too."""
    return with_block(docs, bounds).repartitionById(len(bounds) + 1, F.col("block"))


def table_of(**columns) -> pa.RecordBatch:
    """An Arrow batch of numpy arrays, lists or Arrow arrays."""
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(np.asarray(v) if isinstance(v, np.ndarray) else v)
                                       for k, v in columns.items()})
