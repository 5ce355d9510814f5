"""Daily units per shop from a line stream, with a seven-day lateness allowance.

A line counts when it lands less than eight days after its sale day's
midnight; later lines and lines whose day does not parse go to a side
table. Each micro-batch adds its own sums per (sale day, shop) to a table
partitioned by batch, so a replayed batch replaces itself. A day is
published once the newest landed line is eight days past it: from then on
no line can count. ``publish_rest`` publishes the last days when the stream
has ended.

Lines may carry a sale day after their landing time. They only delay the
publication of that day, and never make other lines late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.functions.calendar import parse_sale_day
from demandcast.streaming.upsert import overwrite_partitions, table_or_empty

# A line counts if it lands within this many days of its sale day's midnight.
ALLOWED_DAYS = 8

SUMS = "sale_date date, shop_id long, units double, n_lines long, sale_month string, batch long"
NEWEST = "newest timestamp, batch long"
# Batch number of what is published when the stream has ended.
END = 2**62


def _deadline(day):
    return F.to_timestamp(day) + F.make_dt_interval(F.lit(ALLOWED_DAYS))


def classify(lines: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``counted`` to each line."""
    day = parse_sale_day(F.col("date"))
    return (lines.withColumn("sale_date", day)
            .withColumn("counted", F.coalesce(F.col("loaded_at") < _deadline(day), F.lit(False))))


def _publish(spark: SparkSession, folder: str, batch_id: int, days: DataFrame) -> None:
    """Write the totals of ``days`` (``sale_date``) over all batches up to this one."""
    months = [r[0] for r in days.select(F.date_format("sale_date", "yyyy-MM")).distinct().collect()]
    if not months:
        return
    sums = table_or_empty(spark, f"{folder}/sums", SUMS).where(F.col("sale_month").isin(months) & (F.col("batch") <= batch_id))
    totals = (sums.join(days, "sale_date", "left_semi").groupBy("sale_date", "shop_id")
              .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.sum("n_lines").alias("n_lines"))
              .withColumn("batch", F.lit(batch_id).cast("long")))
    overwrite_partitions(totals, f"{folder}/daily", ["batch"])


def _add_batch(folder: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = classify(batch).persist()
        number = F.lit(batch_id).cast("long").alias("batch")
        sums = lines.where("counted").groupBy("sale_date", "shop_id").agg(
            F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("n_lines"))
        overwrite_partitions(sums.select("*", F.date_format("sale_date", "yyyy-MM").alias("sale_month"), number),
                             f"{folder}/sums", ["sale_month", "batch"])
        overwrite_partitions(lines.where(~F.col("counted")).drop("counted").select("*", number), f"{folder}/side", ["batch"])
        overwrite_partitions(lines.agg(F.max("loaded_at").alias("newest")).select("*", number), f"{folder}/newest", ["batch"])
        before, now = table_or_empty(spark, f"{folder}/newest", NEWEST).where(F.col("batch") <= batch_id).agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("newest"))), F.max("newest")).first()
        lines.unpersist()
        # Days that this batch completes, and complete days that it still adds to because lines came out of order.
        stored = table_or_empty(spark, f"{folder}/sums", SUMS).where(F.col("batch") <= batch_id)
        complete = _deadline(F.col("sale_date")) <= F.lit(now)
        new = F.lit(True) if before is None else (_deadline(F.col("sale_date")) > F.lit(before)) | (F.col("batch") == batch_id)
        _publish(spark, folder, batch_id, stored.where(complete & new).select("sale_date").distinct())

    return run


def start_daily_shop_units(lines: DataFrame, folder: str, checkpoints: str, available_now: bool = True) -> StreamingQuery:
    """Start counting; daily totals, the side table and the sums so far are kept under ``folder``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (lines.writeStream.foreachBatch(_add_batch(folder)).option("checkpointLocation", f"{checkpoints}/daily")
            .trigger(**trigger).start())


def publish_rest(spark: SparkSession, folder: str) -> None:
    """Publish the days that were still open when the stream ended."""
    days = table_or_empty(spark, f"{folder}/sums", SUMS).select("sale_date").distinct()
    published = table_or_empty(spark, f"{folder}/daily", "sale_date date, batch long").where(F.col("batch") < END)
    _publish(spark, folder, END, days.join(published, "sale_date", "left_anti"))


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Published totals; a day that was published again counts as last published."""
    daily = table_or_empty(spark, f"{folder}/daily", "sale_date date, shop_id long, units double, n_lines long, batch long")
    last = daily.groupBy("sale_date").agg(F.max("batch").alias("batch"))
    return daily.join(last, ["sale_date", "batch"]).select("sale_date", "shop_id", "units", "n_lines")
