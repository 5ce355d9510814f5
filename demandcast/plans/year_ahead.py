"""Forecasts for each of the next twelve months, so that a year's purchases can be planned.

A month further ahead can't use last month's sales: they are not known yet. So each
distance has a linear model of its own, which learns from means as old as those that
its forecast will rest on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.functions.calendar import month_of_period
from demandcast.operators import encoders as E
from demandcast.operators import linear as LIN
from demandcast.operators.lags import calendar_lags
from demandcast.plans.cleaning import run_cleaning
from demandcast.plans.features import HORIZON_PERIOD
from demandcast.plans.models import ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO
from demandcast.plans.validation import LABEL, TE_FEATURES
from demandcast.sources.tables import load_tables

MONTHS_AHEAD = 12
ENCODED_KEYS = ["shop_id", "item_id", "item_category_id"]


def rows_by_distance(panel: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Each row once for every distance ``ahead`` that history reaches back to, with mean units from so many periods before."""
    lags = range(1, months + 1)
    for key in ENCODED_KEYS:
        panel = calendar_lags(panel, key, {f"{key}_TE": LABEL}, {f"{key}_TE": lags}, flag_suffix="_NAN")
    means = [F.struct(F.lit(h).alias("ahead"), *[F.col(f"{key}_TE_{h}").alias(f"{key}_TE") for key in ENCODED_KEYS],
                      *[F.col(f"{key}_TE_{h}_NAN").alias(f"{key}_TE_NAN") for key in ENCODED_KEYS]) for h in lags]
    return (E.cyclical_encode(panel, "month").select("date_block_num", LABEL, "month_sin", "month_cos", F.inline(F.array(*means)))
            .where(F.col("date_block_num") >= F.col("ahead")))


def forecast_months(panel: DataFrame, grid: DataFrame, months: int = MONTHS_AHEAD, horizon: int = HORIZON_PERIOD) -> DataFrame:
    """Units of every row of ``grid`` in each of the ``months`` from period ``horizon`` on.

    ``grid`` has ``ID, shop_id, item_id, item_category_id``. All models are
    fitted from one pass over the panel. A distance that history does not
    reach back to has null forecasts.
    """
    moments = LIN.segment_moments(rows_by_distance(panel, months), TE_FEATURES, LABEL, range(1, months + 2), pos="ahead")
    unknown = (float("nan"), [float("nan")] * len(TE_FEATURES))
    fits = {(h, 0): LIN.solve_elastic_net(moments[h - 1], ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO) if moments[h - 1].n else unknown
            for h in range(1, months + 1)}
    # Whatever the distance, a forecast rests on the last period of history.
    rows = grid.withColumn("date_block_num", F.lit(horizon))
    for key in ENCODED_KEYS:
        rows = E.target_encode(rows, key, history=panel)
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(months))))
    rows = rows.withColumn("date_block_num", F.lit(horizon - 1) + F.col("fold"))
    rows = E.cyclical_encode(rows.withColumn("month", month_of_period(F.col("date_block_num"))), "month")
    return LIN.predict(rows, TE_FEATURES, fits).select(
        "ID", F.col("date_block_num").cast("int"), "shop_id", "item_id", F.nanvl("prediction", F.lit(None)).alias(LABEL))


def forecast_year_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units of every forecast row for each of the next twelve months."""
    t = load_tables(spark, data_dir)
    clean = run_cleaning(spark, t)
    grid = clean.grid.join(t.items.select("item_id", "item_category_id"), "item_id", "left")
    return forecast_months(clean.panel, materialize(grid, "forecast-rows"))
