"""Streaming ingest: validated, de-duplicated lines and a quarantine side output.

Exact copies of a line (all columns, ``loaded_at`` included) are kept once,
however far apart they arrive. The table of valid lines is itself the
memory of what was seen: each micro-batch is compared with the stored lines
of the same periods and landing times, and what is new is written to
partitions of its own. A replayed batch replaces those partitions, so a
stop and restart neither loses nor repeats a line. Invalid lines go, with
their reason, to a quarantine table in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.operators.validation_rules import LINE_COLUMNS, VALID_COLUMNS, with_checks
from demandcast.streaming.upsert import has_rows, overwrite_partitions, table_or_empty

PERIOD = "date_block_num"
VALID = ("sale_date date, date_block_num int, shop_id long, item_id long, item_price double, item_cnt_day double, "
         "loaded_at timestamp")


def _add_batch(shops: DataFrame, items: DataFrame, out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = F.lit(batch_id).cast("long").alias("batch")
        checked = with_checks(batch.select(*LINE_COLUMNS), shops, items).persist()
        overwrite_partitions(checked.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason", number),
                             f"{out}/quarantine", ["batch"])
        new = checked.where(F.col("reason").isNull()).dropDuplicates(LINE_COLUMNS)
        if has_rows(spark, f"{out}/valid"):
            # Copies share their landing time, so only files that cover the batch's times are read.
            first, last = checked.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            seen = spark.read.parquet(f"{out}/valid").where(
                (F.col("batch") != batch_id) & F.col("loaded_at").between(F.lit(first), F.lit(last)))
            new = new.join(seen, [new[c].eqNullSafe(seen[c]) for c in LINE_COLUMNS], "left_anti")
        # Written before the overwrite, which may replace files of an interrupted run of this batch.
        new = new.select(*dict.fromkeys([*LINE_COLUMNS, *VALID_COLUMNS]), number).checkpoint(eager=True)
        overwrite_partitions(new, f"{out}/valid", [PERIOD, "batch"])
        checked.unpersist()

    return run


def start_ingest(lines: DataFrame, shops: DataFrame, items: DataFrame, out: str, checkpoints: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest; the tables ``valid`` and ``quarantine`` are kept under ``out``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (lines.writeStream.foreachBatch(_add_batch(shops, items, out)).option("checkpointLocation", f"{checkpoints}/ingest")
            .trigger(**trigger).start())


def read_valid(spark, out: str) -> DataFrame:
    """The ingested valid lines."""
    return table_or_empty(spark, f"{out}/valid", VALID).select(*VALID_COLUMNS)
