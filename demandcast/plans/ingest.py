"""Batch ingest of raw sales lines: validate, drop exact copies, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import new_run_folder
from demandcast.operators.validation_rules import LINE_COLUMNS, VALID_COLUMNS, with_checks
from demandcast.sources.tables import load_tables


def ingest_lines(spark: SparkSession, lines: DataFrame, shops: DataFrame, items: DataFrame,
                 folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate ``lines``; write distinct valid lines (by period), quarantine and a count report.

    Lines equal in every column, ``loaded_at`` included, are one line; lines
    that differ only in ``loaded_at`` are separate sales. Returns the valid
    lines, the quarantined lines and the one-row report, read back from
    storage.
    """
    # Lines are parsed and checked once; the valid set, the quarantine and the
    # counts all read the written result.
    with_checks(lines.select(*LINE_COLUMNS), shops, items).write.mode("overwrite").parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    valid_all = checked.where(F.col("reason").isNull())
    valid = valid_all.dropDuplicates(LINE_COLUMNS).select(*VALID_COLUMNS)
    valid.write.mode("overwrite").partitionBy("date_block_num").parquet(f"{folder}/valid")
    quarantine = checked.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    stored_valid = spark.read.parquet(f"{folder}/valid").select(*VALID_COLUMNS)
    stored_quarantine = spark.read.parquet(f"{folder}/quarantine")
    counts = checked.agg(F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                         F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"))
    report = (counts.crossJoin(stored_valid.agg(F.count(F.lit(1)).alias("distinct_valid_lines")))
              .select("distinct_valid_lines",
                      (F.col("valid_lines") - F.col("distinct_valid_lines")).alias("duplicate_lines"),
                      "quarantined_lines"))
    report.write.mode("overwrite").parquet(f"{folder}/report")
    return stored_valid, stored_quarantine, spark.read.parquet(f"{folder}/report")


def ingest_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sales lines with their parsed sale day."""
    t = load_tables(spark, data_dir)
    valid, _, _ = ingest_lines(spark, t.sales_train, t.shops, t.items, new_run_folder(spark, "ingest"))
    return valid
