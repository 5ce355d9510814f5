"""Monthly panels and lags shaped like the data a forecast will meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import period_of_day
from demandcast.operators.cleaning import PANEL_KEY
from demandcast.operators.joins import written_join_side
from demandcast.plans.features import HORIZON_PERIOD
from demandcast.sources.tables import load_tables

PERIOD = "date_block_num"
KNOWN_LAGS = (1, 2, 3, 12)


def dense_panel(sales: DataFrame) -> DataFrame:
    """Every combination of a period's shops and items, with the units and number of its lines.

    The forecast grid is such a cross of shops and items, most of which sell
    nothing; a panel of sold pairs alone would overstate demand. Sums are
    formed first, so a hot item is one row for each shop and period.
    """
    sold = sales.groupBy(*PANEL_KEY).agg(F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("lines"))
    sold = written_join_side(sold, "sold-pairs")
    shops = sold.groupBy(PERIOD).agg(F.collect_set("shop_id").alias("shops"))
    every = (sold.select(PERIOD, "item_id").distinct().join(shops, PERIOD)
             .select(PERIOD, F.explode("shops").alias("shop_id"), "item_id"))
    return every.join(sold, PANEL_KEY, "left").select(
        *PANEL_KEY, F.coalesce("units", F.lit(0.0)).alias("item_cnt_month"), F.coalesce("lines", F.lit(0)).cast("long").alias("n_lines"))


def dense_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units of all shops and items that traded in a period, pairs without a sale included."""
    return dense_panel(load_tables(spark, data_dir).sales_train)


def known_lags(sales: DataFrame, wanted: DataFrame) -> DataFrame:
    """Item lags from the lines that had landed when each wanted (``item_id``, period) began.

    Lines are first summed by item, shop, period and the period from whose start
    on they were known; each lag then adds up the sums that were known by then.
    """
    # The first period that began after the line had landed.
    known_from = (period_of_day(F.col("loaded_at")) + 1).alias("known_from")
    sums = written_join_side(
        sales.groupBy("item_id", "shop_id", PERIOD, known_from)
        .agg(F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"), F.count(F.lit(1)).alias("lines")), "known-sums")
    lags = F.explode(F.array(*map(F.lit, KNOWN_LAGS))).alias("lag")
    seen = sums.select("*", lags).withColumn("at", F.col(PERIOD) + F.col("lag"))
    known = F.col("known_from") <= F.col("at")
    shops = seen.groupBy("item_id", "at", "lag", "shop_id").agg(
        F.sum(F.when(known, F.col("units"))).alias("units"), F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("unknown"))
    items = shops.groupBy("item_id", F.col("at").alias(PERIOD)).agg(
        *[F.avg(F.when(F.col("lag") == k, F.col("units"))).alias(f"item_cnt_lag_{k}") for k in KNOWN_LAGS],
        F.sum("unknown").alias("unknown_lines"))
    names = [f"item_cnt_lag_{k}" for k in KNOWN_LAGS]
    return wanted.join(items, ["item_id", PERIOD], "left").select(
        "item_id", PERIOD, *[F.coalesce(name, F.lit(0.0)).alias(name) for name in names],
        F.coalesce("unknown_lines", F.lit(0)).cast("long").alias("unknown_lines"))


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lags as they were known when each month began, for history and the forecast month."""
    t = load_tables(spark, data_dir)
    future = t.forecast_grid.select("item_id", F.lit(HORIZON_PERIOD).cast("int").alias(PERIOD))
    return known_lags(t.sales_train, t.sales_train.select("item_id", PERIOD).unionByName(future).distinct())
