"""Sales lines as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.tables import SALES_TRAIN


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of sales lines landed as Parquet files under ``landing``.

    Files are taken oldest first; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SALES_TRAIN).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
