"""Validation of raw sales lines: which lines are usable, and why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import parse_sale_day, period_of_day
from demandcast.operators.joins import bounded_broadcast

# Quarantine reasons, in the order they are checked.
BAD_DATE = "unparseable_date"
PERIOD_MISMATCH = "period_mismatch"
UNKNOWN_SHOP = "unknown_shop"
UNKNOWN_ITEM = "unknown_item"
MISSING_COUNT = "missing_count"

LINE_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "loaded_at"]
VALID_COLUMNS = ["sale_date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "loaded_at"]


def reason(sale_date: Column, period: Column, shop_known: Column, item_known: Column,
           count: Column) -> Column:
    """First failed check of a line, or NULL for a valid line."""
    return (F.when(sale_date.isNull(), F.lit(BAD_DATE))
            .when(period.isNull() | (period != period_of_day(sale_date)), F.lit(PERIOD_MISMATCH))
            .when(~shop_known, F.lit(UNKNOWN_SHOP))
            .when(~item_known, F.lit(UNKNOWN_ITEM))
            .when(count.isNull(), F.lit(MISSING_COUNT)))


def with_checks(lines: DataFrame, shops: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``reason`` (NULL when valid) to each line.

    Shop and item membership come from left joins to the distinct ids; each
    id list is broadcast only after a size check and joined by shuffle when
    it is larger.
    """
    shop_ids = bounded_broadcast(shops.select(F.col("shop_id").alias("_shop")).distinct())
    item_ids = bounded_broadcast(items.select(F.col("item_id").alias("_item")).distinct())
    joined = (lines.join(shop_ids, lines["shop_id"] == shop_ids["_shop"], "left")
              .join(item_ids, lines["item_id"] == item_ids["_item"], "left"))
    day = parse_sale_day(F.col("date"))
    return (joined.withColumn("sale_date", day)
            .withColumn("reason", reason(F.col("sale_date"), F.col("date_block_num"),
                                         F.col("_shop").isNotNull(), F.col("_item").isNotNull(),
                                         F.col("item_cnt_day")))
            .drop("_shop", "_item"))
