"""Data-quality and profiling jobs over the raw daily sales and the grid.

Each job returns the table that a chart or a printed check would show:
shapes and summaries, seasonality, histograms, invalid prices, key
coverage of the forecast grid, extreme lines and arrival delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions import calendar as cal
from demandcast.operators import profiling as prof
from demandcast.operators.cleaning import monthly_totals
from demandcast.sources.tables import load_tables

PROFILED_TABLES = ["sales_train", "item_catalog", "item_categories", "shops", "forecast_grid"]
NUMERIC_SALES_COLUMNS = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]
# A line counts as late when it lands more than this many days after the sale.
LATE_AFTER_DAYS = 3


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, type and non-null count of the five main tables."""
    t = load_tables(spark, data_dir)
    frames = [prof.table_profile(getattr(t, name), name) for name in PROFILED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric sales columns."""
    return prof.describe_numeric(load_tables(spark, data_dir).sales_train, NUMERIC_SALES_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct shops and items in the sales lines and in the forecast grid."""
    t = load_tables(spark, data_dir)
    frames = [prof.distinct_with_null(getattr(t, table), col)
              .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "n_distinct")
              for table in ("sales_train", "forecast_grid") for col in ("shop_id", "item_id")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = load_tables(spark, data_dir).sales_train
    return (sales.withColumn("sale_date", cal.parse_sale_day(F.col("date")))
            .where(F.col("sale_date").isNotNull()))


def daily_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per calendar year and day of year."""
    lines = _dated_lines(spark, data_dir)
    return (lines.groupBy(F.year("sale_date").alias("year"),
                          F.dayofyear("sale_date").alias("day_of_year"))
            .agg(F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units")))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per (year, weekday), from daily totals."""
    daily = (_dated_lines(spark, data_dir).groupBy("sale_date")
             .agg(F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units")))
    return (daily.groupBy(F.year("sale_date").alias("year"),
                          cal.weekday_name(F.col("sale_date")).alias("weekday"),
                          cal.weekday_order(F.col("sale_date")).alias("weekday_order"))
            .agg(F.avg("units").alias("mean_units"), F.count(F.lit(1)).alias("n_days")))


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per period."""
    sales = load_tables(spark, data_dir).sales_train
    return sales.groupBy("date_block_num").agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"))


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sum of line prices per period (a sum of prices, not revenue)."""
    sales = load_tables(spark, data_dir).sales_train
    return sales.groupBy("date_block_num").agg(F.avg("item_price").alias("mean_price"),
                                               F.sum("item_price").alias("price_sum"))


def _raw_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(load_tables(spark, data_dir).sales_train, with_price=False)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 equal-width bins of raw monthly (period, shop, item) unit totals."""
    return prof.equal_width_histogram(_raw_totals(spark, data_dir), "item_cnt_month", 100)


def value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of raw monthly totals equal to one unit."""
    totals = _raw_totals(spark, data_dir)
    return totals.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col("item_cnt_month") == 1).alias("n_equal")).select(
        F.col("n_rows").cast("long"), F.col("n_equal").cast("long"),
        (F.lit(100.0) * F.try_divide(F.col("n_equal").cast("double"), F.col("n_rows").cast("double")))
        .alias("share_pct"))


def invalid_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a price <= 0, tagged 'negative' or 'zero'."""
    sales = load_tables(spark, data_dir).sales_train
    return (sales.where(F.col("item_price") <= 0)
            .withColumn("rule", F.when(F.col("item_price") < 0, F.lit("negative")).otherwise(F.lit("zero"))))


def key_coverage_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many grid shops, items and categories never appear in the sales history."""
    t = load_tables(spark, data_dir)
    sales, grid, items = t.sales_train, t.forecast_grid, t.items
    rows = []
    for key in ("shop_id", "item_id"):
        g = grid.select(key).distinct()
        missing = g.join(sales.select(key).distinct(), key, "left_anti")
        rows.append(g.agg(F.count(F.lit(1)).alias("n_grid"))
                    .crossJoin(missing.agg(F.count(F.lit(1)).alias("n_missing")))
                    .select(F.lit(key).alias("key_name"), "n_grid", "n_missing"))
    cats = items.select("item_id", "item_category_id")
    grid_cats = grid.select("item_id").join(cats, "item_id").select("item_category_id").distinct()
    sold_cats = sales.select("item_id").distinct().join(cats, "item_id").select("item_category_id").distinct()
    missing = grid_cats.join(sold_cats, "item_category_id", "left_anti")
    rows.append(grid_cats.agg(F.count(F.lit(1)).alias("n_grid"))
                .crossJoin(missing.agg(F.count(F.lit(1)).alias("n_missing")))
                .select(F.lit("item_category_id").alias("key_name"), "n_grid", "n_missing"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("key_name", F.col("n_grid").cast("long"), F.col("n_missing").cast("long"))


def cold_start_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid items without any sales line, with their name, category and grid rows."""
    t = load_tables(spark, data_dir)
    grid_items = t.forecast_grid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_grid_shops"))
    unseen = grid_items.join(t.sales_train.select("item_id").distinct(), "item_id", "left_anti")
    return (unseen.join(t.items, "item_id", "left")
            .select("item_id", "item_name", "item_category_id", F.col("n_grid_shops").cast("long")))


def _extreme_lines(spark: SparkSession, data_dir: str, largest: bool, k: int = 5) -> DataFrame:
    t = load_tables(spark, data_dir)
    units = F.col("item_cnt_day")
    order = [units.desc() if largest else units.asc(), F.col("date_block_num").asc(),
             F.col("shop_id").asc(), F.col("item_id").asc(), F.col("item_price").asc_nulls_last(),
             F.col("date").asc_nulls_last(), F.col("loaded_at").asc()]
    top = t.sales_train.where(units.isNotNull()).orderBy(*order).limit(k)
    # The k rows are numbered in one small task; ties were already broken above.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = t.items.select("item_id", "item_name", "item_category_id")
    return (ranked.join(names, "item_id", "left").join(t.item_categories, "item_category_id", "left")
            .select("rank", "date", "date_block_num", "shop_id", "item_id", "item_price",
                    "item_cnt_day", "item_name", "item_category_name"))


def top_k_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest daily lines by units, with item and category names."""
    return _extreme_lines(spark, data_dir, largest=True)


def bottom_k_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest daily lines by units (largest returns), with names."""
    return _extreme_lines(spark, data_dir, largest=False)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each distinct, validly written sale day."""
    days = load_tables(spark, data_dir).sales_train.select("date").distinct()
    d = cal.parse_sale_day(F.col("date"))
    return (days.withColumn("sale_date", d).where(F.col("sale_date").isNotNull())
            .select("date", "sale_date", F.year("sale_date").alias("year"),
                    F.month("sale_date").alias("month"), F.dayofyear("sale_date").alias("day_of_year"),
                    cal.weekday_name(F.col("sale_date")).alias("weekday_name"),
                    cal.weekday_order(F.col("sale_date")).alias("weekday_order"),
                    cal.month_name(F.col("sale_date")).alias("month_name")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: lines, late lines (> 3 days), maximum delay and late share."""
    lines = _dated_lines(spark, data_dir)
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros(F.to_timestamp("sale_date")))
                    / F.lit(86_400_000_000)).cast("long")
    return (lines.withColumn("delay_days", delay).groupBy("date_block_num")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("n_late"),
                 F.max("delay_days").alias("max_delay_days"))
            .select("date_block_num", F.col("n_lines").cast("long"), F.col("n_late").cast("long"),
                    "max_delay_days", (F.col("n_late") / F.col("n_lines")).alias("share_late")))


# -- approximate statistics for very large inputs --------------------------

# Relative rank accuracy of percentile_approx: 1 / ACCURACY of the row count.
ACCURACY = 10_000


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and median per period (rank error <= n / 10,000)."""
    sales = load_tables(spark, data_dir).sales_train
    q = F.percentile_approx("item_price", [0.25, 0.5, 0.75], ACCURACY)
    return (sales.groupBy("date_block_num")
            .agg(F.count("item_price").cast("long").alias("n_prices"), q.alias("q"))
            .select("date_block_num", "n_prices", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def approx_distinct_items_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per (shop, period), 1% relative deviation."""
    sales = load_tables(spark, data_dir).sales_train
    return (sales.groupBy("shop_id", "date_block_num")
            .agg(F.approx_count_distinct("item_id", rsd=0.01).cast("long").alias("n_items")))


def heavy_hitter_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all lines, with their share in percent.

    Line counts per item are combined map-side, so only one partial count per
    item and task crosses the shuffle; a hot item costs no more than any other.
    """
    sales = load_tables(spark, data_dir).sales_train
    total = sales.agg(F.count(F.lit(1)).alias("total"))
    per_item = sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_item.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.lit(min_share) * F.col("total"))
            .select("item_id", (F.lit(100.0) * F.col("n") / F.col("total")).alias("share_pct")))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of raw monthly totals from approximate quartiles."""
    totals = _raw_totals(spark, data_dir)
    q = totals.agg(F.percentile_approx("item_cnt_month", [0.25, 0.75], ACCURACY).alias("q"))
    fences = q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")).select(
        "q1", "q3", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    outside = (totals.crossJoin(F.broadcast(fences))
               .agg(F.count_if(~F.col("item_cnt_month").between(F.col("lower"), F.col("upper")))
                    .cast("long").alias("n_outside")))
    return fences.crossJoin(outside)
