"""Feature jobs: dimension attributes, lags, trends, ratios and the feature table.

``feature_table_build`` is the full flow of the feature profile: clean the
sales (non-positive prices dropped, fixed shop aliases merged, median-centred
trimming), keep history of the shops in the forecast grid, append the grid
as the horizon period, attach shop and category attributes, and derive the
111 model features. It writes a training table (history) and a scoring table
(horizon) and returns both combined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize, new_run_folder
from demandcast.functions.calendar import month_of_period
from demandcast.operators import derived_features as D
from demandcast.operators import features as FT
from demandcast.operators import lags as L
from demandcast.operators.cleaning import FEATURES, monthly_rollup as rollup_panel
from demandcast.operators.dimensions import category_attributes as category_attrs
from demandcast.operators.dimensions import raw_shop_attributes
from demandcast.operators.dimensions import shop_attributes as shop_attrs
from demandcast.operators.joins import bounded_broadcast, written_join_side
from demandcast.operators.matching import rekey_dimension
from demandcast.plans.cleaning import _write, features_mapping, run_cleaning, verdict_mapping
from demandcast.sources.tables import Tables, load_tables

# First period after the history: the month to forecast.
HORIZON_PERIOD = 34
# ID of history rows in the combined history + horizon table.
HISTORY_ID = -1


def _raw_panel(t: Tables) -> DataFrame:
    return rollup_panel(t.sales_train, t.items)


# -- dimensions ------------------------------------------------------------

def shop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-keyed shops with manual name fixes, city and type tokens and their codes."""
    t = load_tables(spark, data_dir)
    return shop_attrs(rekey_dimension(t.shops, verdict_mapping(t)), t.shop_name_fixes)


def category_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's parent group (text before ' - ') and its dense code."""
    return category_attrs(load_tables(spark, data_dir).item_categories)


# -- history + horizon -----------------------------------------------------

def stack_horizon(history: DataFrame, grid: DataFrame, items: DataFrame,
                  horizon: int = HORIZON_PERIOD) -> DataFrame:
    """History of the grid's shops (ID = -1) stacked with the grid as horizon rows."""
    shops = grid.select("shop_id").distinct()
    hist = history.join(shops, "shop_id", "left_semi").withColumn("ID", F.lit(HISTORY_ID).cast("long"))
    cats = items.select("item_id", "item_category_id")
    future = (grid.join(cats, "item_id", "left")
              .select("ID", "shop_id", "item_id", "item_category_id",
                      F.lit(horizon).cast("int").alias("date_block_num"),
                      month_of_period(F.lit(horizon)).alias("month")))
    return hist.unionByName(future, allowMissingColumns=True)


def append_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned monthly history of forecast shops stacked with the forecast grid."""
    t = load_tables(spark, data_dir)
    out = stack_horizon(_raw_panel(t), t.forecast_grid, t.items)
    return out.select("ID", "date_block_num", "shop_id", "item_id", "item_category_id", "month",
                      "item_cnt_month", "mean_month_price")


# -- lags on the raw panel -------------------------------------------------

def _item_lags(panel: DataFrame) -> DataFrame:
    """Per (item, period): zero-filled calendar lags of mean units and price, with flags."""
    table = L.lagged_means(panel, "item_id",
                           {"item_cnt_lag": "item_cnt_month", "item_price_lag": "mean_month_price"},
                           {"item_cnt_lag": FT.COUNT_LAGS, "item_price_lag": FT.PRICE_LAGS})
    flags = {f"{s}_{k}_nan": F.col(f"{s}_{k}").isNull().cast("int")
             for s, ks in (("item_cnt_lag", FT.COUNT_LAGS), ("item_price_lag", FT.PRICE_LAGS)) for k in ks}
    fills = {f"{s}_{k}": F.coalesce(F.col(f"{s}_{k}"), F.lit(0.0))
             for s, ks in (("item_cnt_lag", FT.COUNT_LAGS), ("item_price_lag", FT.PRICE_LAGS)) for k in ks}
    return table.withColumns(flags).withColumns(fills)


def group_mean_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (item, period): calendar lags 1, 2, 3, 12 of mean units (with flags) and 1..3 of price."""
    lags = _item_lags(_raw_panel(load_tables(spark, data_dir)))
    cols = ["item_id", "date_block_num"]
    for k in FT.COUNT_LAGS:
        cols += [f"item_cnt_lag_{k}", f"item_cnt_lag_{k}_nan"]
    cols += [f"item_price_lag_{k}" for k in FT.PRICE_LAGS]
    return lags.select(*cols)


def lag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and yearly trends of an item's mean units, and the short price trend."""
    lags = _item_lags(_raw_panel(load_tables(spark, data_dir)))
    wanted = ["item_cnt_trend_1_2", "item_cnt_trend_1_12", "item_price_trend_1_2"]
    return D.with_features(lags, D.FROM_CALENDAR_LAGS, wanted).select("item_id", "date_block_num", *wanted)


def lag_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of an item's lags 1..3 and its ratio to lag 1."""
    lags = _item_lags(_raw_panel(load_tables(spark, data_dir)))
    wanted = ["item_cnt_lag_mean_1_3", "ratio_item_cnt_lag_mean_1_3_to_lag1"]
    return D.with_features(lags, D.FROM_CALENDAR_LAGS, wanted).select("item_id", "date_block_num", *wanted)


def _panel_with_attributes(t: Tables, shops: DataFrame) -> DataFrame:
    panel = _raw_panel(t)
    cats = category_attrs(t.item_categories).select("item_category_id", "sub_category_encoded")
    sh = shops.select("shop_id", "shop_city_encoded", "shop_type_encoded")
    return (panel.join(bounded_broadcast(cats), "item_category_id", "left")
            .join(bounded_broadcast(sh), "shop_id", "left"))


def lag_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar lags of price and units for six keys, for every raw panel row."""
    t = load_tables(spark, data_dir)
    rekeyed = materialize(rekey_dimension(t.shops, verdict_mapping(t)), "rekeyed-shops")
    # Attributes belong to the new ids; the panel has the raw ones.
    attributes = shop_attrs(rekeyed, t.shop_name_fixes)
    shops = (rekeyed.select(F.col("old_shop_id").alias("_old"), "shop_id").join(attributes, "shop_id")
             .drop("shop_id").withColumnRenamed("_old", "shop_id"))
    panel = _write(_panel_with_attributes(t, shops), f"{new_run_folder(spark, 'lag-bank')}/panel")
    out = FT.add_lag_bank(panel)
    cols = ["date_block_num", "shop_id", "item_id"]
    for prefix in FT.LAG_KEYS:
        cols += [f"{prefix}_price_lag_{k}" for k in FT.PRICE_LAGS]
        cols += [f"{prefix}_cnt_lag_{k}" for k in FT.COUNT_LAGS]
    return out.select(*cols)


def series_row_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the same (shop, item) series 1, 2 and 3 observed months earlier."""
    panel = _raw_panel(load_tables(spark, data_dir))
    out = L.series_row_lags(panel, ["shop_id", "item_id"], ["date_block_num"], "item_cnt_month",
                            "item_shop_cnt_month_lag", [1, 2, 3])
    return out.select("date_block_num", "shop_id", "item_id", "item_shop_cnt_month_lag_1",
                      "item_shop_cnt_month_lag_2", "item_shop_cnt_month_lag_3")


def pair_row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lags of monthly units in five coarse groups (shop x sub-category, city x item, ...)."""
    t = load_tables(spark, data_dir)
    panel = _panel_with_attributes(t, raw_shop_attributes(t.shops))
    out = FT.add_pair_lags(panel.withColumn("ID", F.lit(HISTORY_ID).cast("long")))
    cols = ["date_block_num", "shop_id", "item_id"]
    for stem in FT.PAIR_GROUPS:
        cols += [f"{stem}_{k}" for k in FT.PAIR_LAGS]
    return out.select(*cols)


def months_since_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods since each item's first sale, for history rows and grid items."""
    t = load_tables(spark, data_dir)
    rows = (t.sales_train.select("date_block_num", "item_id")
            .unionByName(t.forecast_grid.select(F.lit(HORIZON_PERIOD).cast("int").alias("date_block_num"),
                                                "item_id"))
            .distinct())
    first = t.sales_train.groupBy("item_id").agg(F.min("date_block_num").alias("_first"))
    return (rows.join(first, "item_id", "left")
            .select("date_block_num", "item_id",
                    F.coalesce(F.col("date_block_num") - F.col("_first"), F.lit(0))
                    .cast("int").alias("months_since_first_sale")))


def _item_shop_lags(panel: DataFrame) -> DataFrame:
    base = materialize(panel.select("date_block_num", "shop_id", "item_id", "item_cnt_month", "mean_month_price"),
                       "item-shop-panel")
    return FT.add_lag_bank(base, {"item": "item_id", "shop": "shop_id"})


def revenue_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lag x price lag for items and shops at lags 1 and 2, and their trend."""
    out = D.with_features(_item_shop_lags(_raw_panel(load_tables(spark, data_dir))), D.FROM_REVENUE)
    return out.select("date_block_num", "shop_id", "item_id", "item_revenue_lag_1", "item_revenue_lag_2",
                      "item_revenue_trend_1_2", "shop_revenue_lag_1", "shop_revenue_lag_2",
                      "shop_revenue_trend_1_2")


def item_shop_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """An item's previous-period mean units over its shop's previous-period mean units."""
    out = D.with_features(_item_shop_lags(_raw_panel(load_tables(spark, data_dir))), D.FROM_REVENUE)
    return out.select("date_block_num", "shop_id", "item_id", "item_percent_of_shop_cnt")


def daily_line_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with item and category mean price and units 1 and 6 periods earlier."""
    t = load_tables(spark, data_dir)
    lines = t.sales_train.join(t.items.select("item_id", "item_category_id"), "item_id", "left")
    base = lines.select("date_block_num", "item_id", "item_category_id", "item_price", "item_cnt_day")
    out = lines
    for prefix, key in (("item", "item_id"), ("category", "item_category_id")):
        measures = {f"{prefix}_price_lag": "item_price", f"{prefix}_cnt_lag": "item_cnt_day"}
        lags = {s: [1, 6] for s in measures}
        table = L.lagged_means(base, key, measures, lags)
        out = out.join(written_join_side(table, "lag-bank"), [key, "date_block_num"], "left")
        out = out.withColumns({f"{s}_{k}_nan": F.col(f"{s}_{k}").isNull().cast("int")
                               for s in measures for k in (1, 6)})
        out = out.withColumns({f"{s}_{k}": F.coalesce(F.col(f"{s}_{k}"), F.lit(0.0))
                               for s in measures for k in (1, 6)})
    cols = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "loaded_at"]
    for k in (1, 6):
        for measure in ("price", "cnt"):
            for prefix in ("item", "category"):
                cols += [f"{prefix}_{measure}_lag_{k}", f"{prefix}_{measure}_lag_{k}_nan"]
    return out.select(*cols)


# -- the feature table -----------------------------------------------------

@dataclass
class FeatureRun:
    """Tables written by one feature build."""

    folder: str
    combined: DataFrame
    training: DataFrame
    scoring: DataFrame


def run_feature_build(spark: SparkSession, t: Tables, folder: str | None = None,
                      mapping: DataFrame | None = None, horizon: int = HORIZON_PERIOD) -> FeatureRun:
    """Clean with the feature profile, stack the horizon, attach attributes, derive features."""
    folder = folder or new_run_folder(spark, "features")
    clean = run_cleaning(spark, t, FEATURES, features_mapping(spark) if mapping is None else mapping,
                         folder=f"{folder}/clean")
    return features_from_clean(t, clean.panel, clean.grid, clean.shops, folder, horizon)


def features_from_clean(t: Tables, history: DataFrame, grid: DataFrame, rekeyed_shops: DataFrame, folder: str,
                        horizon: int) -> FeatureRun:
    """Features of a clean history and of the grid's (shop, item) pairs at period ``horizon``."""
    stacked = stack_horizon(history, grid, t.items, horizon)
    shops = shop_attrs(rekeyed_shops, t.shop_name_fixes).select(
        "shop_id", "shop_city_encoded", "shop_type_encoded")
    cats = category_attrs(t.item_categories).select("item_category_id", "sub_category_encoded")
    panel = (stacked.join(bounded_broadcast(shops), "shop_id", "left")
             .join(bounded_broadcast(cats), "item_category_id", "left"))
    panel = _write(panel, f"{folder}/stacked")
    features = FT.build_features(_write(FT.add_item_features(panel), f"{folder}/item_features"))
    cols = ["ID", "date_block_num", "item_cnt_month"] + FT.feature_columns()
    features = features.select(*cols)
    # Wide rows are written once: the combined table is read from the other two.
    training = _write(features.where(F.col("ID") == HISTORY_ID).drop("ID"), f"{folder}/training")
    scoring = _write(features.where(F.col("date_block_num") == horizon).drop("item_cnt_month", "date_block_num"), f"{folder}/scoring")
    future = scoring.where(F.col("ID") != HISTORY_ID).withColumns(
        {"date_block_num": F.lit(horizon).cast("int"), "item_cnt_month": F.lit(None).cast("double")})
    combined = training.withColumn("ID", F.lit(HISTORY_ID).cast("long")).select(*cols).unionByName(future.select(*cols))
    return FeatureRun(folder, combined, training, scoring)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and horizon rows with the 111 model features (training and scoring are written)."""
    return run_feature_build(spark, load_tables(spark, data_dir)).combined
