"""First-month demand of items that were never sold, from the launches of similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.operators.cleaning import monthly_totals
from demandcast.operators.name_search import most_similar, plain_name
from demandcast.sources.tables import Tables, load_tables

# Similar launches that an estimate rests on.
LAUNCHES = 5


def launches(sales: DataFrame) -> DataFrame:
    """``item_id, first_period, launch_units``: mean monthly units per shop in the first period of each item sold."""
    means = monthly_totals(sales, with_price=False).groupBy("item_id", "date_block_num").agg(F.avg("item_cnt_month").alias("units"))
    return means.groupBy("item_id").agg(F.min("date_block_num").alias("first_period"), F.min_by("units", "date_block_num").alias("launch_units"))


def estimate_launches(t: Tables, k: int = LAUNCHES) -> DataFrame:
    """The ``k`` launches most similar to each new item, and the mean of their first months.

    Items already sold in the first period of all don't count as launches:
    they may be older than the history. An item without any launch to
    compare with has no row.
    """
    sold = materialize(launches(t.sales_train), "launches")
    names = t.items.select(F.col("item_id").alias("id"), plain_name(F.col("item_name")).alias("name"))
    known = sold.withColumnRenamed("item_id", "id")
    new = names.join(t.forecast_grid.select(F.col("item_id").alias("id")), "id", "left_semi").join(known, "id", "left_anti")
    launched = names.join(known.where("first_period > 0"), "id", "left_semi")
    similar = most_similar(materialize(new, "new-items"), materialize(launched, "launched-items"), k)
    rows = materialize(similar.join(known.select(F.col("id").alias("similar_id"), "launch_units"), "similar_id"), "similar-launches")
    expected = rows.groupBy("id").agg(F.avg("launch_units").alias("expected_units"))
    return rows.join(expected, "id").select(F.col("id").alias("item_id"), "rank", F.col("similar_id").alias("similar_item_id"), "similarity",
                                            "launch_units", "expected_units")


def new_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units in the first month of each forecast item that was never sold."""
    return estimate_launches(load_tables(spark, data_dir))
