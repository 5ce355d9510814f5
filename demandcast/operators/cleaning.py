"""Price filtering and the monthly (period, shop, item) rollup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import month_of_period

PANEL_KEY = ["date_block_num", "shop_id", "item_id"]


@dataclass(frozen=True)
class CleaningProfile:
    """How one cleaning flow treats prices, shop merging and outliers.

    ``drop_zero_price``: drop lines priced at 0 as well as negative ones.
    ``keep_price``: keep the monthly mean price in the panel.
    ``outlier_rule``: name of the trimming rule (see ``operators.outliers``).
    """

    name: str
    drop_zero_price: bool
    keep_price: bool
    outlier_rule: str


# The script flow: negative prices go, the price is dropped, and outliers are
# trimmed around the mean of the totals other than one.
BASIC = CleaningProfile("basic", drop_zero_price=False, keep_price=False,
                        outlier_rule="excluding_ones")
# The feature flow: non-positive prices go, the monthly mean price is kept and
# outliers are trimmed around the median of all totals.
FEATURES = CleaningProfile("features", drop_zero_price=True, keep_price=True,
                           outlier_rule="median_centred")
PROFILES = {p.name: p for p in (BASIC, FEATURES)}


def invalid_price(price, drop_zero: bool):
    """True for prices a profile drops; NULL prices are never invalid."""
    return F.coalesce(price <= 0 if drop_zero else price < 0, F.lit(False))


def price_filter(sales: DataFrame, drop_zero: bool = False) -> DataFrame:
    """Drop lines with a negative (or, with ``drop_zero``, non-positive) price."""
    return sales.where(~invalid_price(F.col("item_price"), drop_zero))


def monthly_totals(sales: DataFrame, keys=None, with_price: bool = True) -> DataFrame:
    """Sum of units (and mean line price) per (period, shop, item).

    NULL counts are ignored and an all-NULL group sums to 0; the mean price
    is over non-NULL prices. Partial aggregation happens before the shuffle,
    so a hot item only ships one partial row per map task and key.
    """
    keys = keys or PANEL_KEY
    aggs = [F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("item_cnt_month")]
    if with_price:
        aggs.append(F.avg("item_price").alias("mean_month_price"))
    return sales.groupBy(*keys).agg(*aggs)


def valid_line_totals(sales: DataFrame, drop_zero_price: bool) -> DataFrame:
    """Totals of the valid lines of every (period, shop, item) that has any line, valid or not.

    These can be added up again under other shop ids, and their number is
    that of the uncleaned monthly rows, so raw lines are read only once.
    """
    valid = ~invalid_price(F.col("item_price"), drop_zero_price)
    price = F.when(valid, F.col("item_price"))
    return sales.groupBy(*PANEL_KEY).agg(
        F.count_if(valid).alias("valid_lines"), F.sum(F.when(valid, F.col("item_cnt_day"))).alias("units"),
        F.sum(price).alias("price_sum"), F.count(price).alias("priced_lines"))


def merged_totals(totals: DataFrame, with_price: bool) -> DataFrame:
    """Monthly units (and mean line price) from re-keyed ``valid_line_totals``."""
    aggs = [F.coalesce(F.sum("units"), F.lit(0.0)).alias("item_cnt_month")]
    if with_price:
        aggs.append(F.try_divide(F.sum("price_sum"), F.sum("priced_lines")).alias("mean_month_price"))
    return totals.where("valid_lines > 0").groupBy(*PANEL_KEY).agg(*aggs)


def add_category_and_month(panel: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``item_category_id`` (NULL for unknown items) and calendar ``month``."""
    cats = items.select("item_id", "item_category_id")
    return (panel.join(cats, "item_id", "left")
            .withColumn("month", month_of_period(F.col("date_block_num"))))


def monthly_rollup(sales: DataFrame, items: DataFrame, with_price: bool = True) -> DataFrame:
    """Raw monthly panel: units, mean price, category and month per (period, shop, item)."""
    panel = add_category_and_month(monthly_totals(sales, with_price=with_price), items)
    cols = ["date_block_num", "shop_id", "item_id", "item_cnt_month"]
    if with_price:
        cols.append("mean_month_price")
    return panel.select(*cols, "item_category_id", "month")
