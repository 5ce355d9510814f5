"""Encoding jobs on the uncleaned monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import materialize
from demandcast.operators import encoders as E
from demandcast.operators.cleaning import monthly_rollup as rollup_panel
from demandcast.sources.tables import load_tables

TARGET_KEYS = ["shop_id", "item_id", "item_category_id"]
KEY = ["date_block_num", "shop_id", "item_id"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncleaned monthly panel, written once: encoders read it several times."""
    t = load_tables(spark, data_dir)
    return materialize(rollup_panel(t.sales_train, t.items), "encoding-panel")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop, item and category replaced by their previous-period mean units, with flags."""
    panel = _panel(spark, data_dir)
    out = E.encode_dataset(panel, [lambda d, k=k: E.target_encode(d, k) for k in TARGET_KEYS])
    cols = list(KEY)
    for k in TARGET_KEYS:
        cols += [f"{k}_TE", f"{k}_TE_NAN"]
    return out.select(*cols)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel keys with the shop as a sparse 0/1 vector (``shop_id_onehot``), the first shop left out."""
    return E.one_hot_encode(_panel(spark, data_dir).select(*KEY), "shop_id").select(*KEY, "shop_id_onehot")


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month as ``month_sin`` and ``month_cos``."""
    panel = _panel(spark, data_dir).select(*KEY, "month")
    return E.cyclical_encode(panel, "month")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and mean price scaled to [0, 1]."""
    panel = _panel(spark, data_dir)
    out = E.min_max_scale(panel, ["item_cnt_month", "mean_month_price"])
    return out.select(*KEY, "item_cnt_month_scaled", "mean_month_price_scaled")
