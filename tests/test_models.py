"""Metrics, the metric log, linear and tree models, encoders and lags on inputs with known answers."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from demandcast.operators import encoders
from demandcast.plans import cleaning, features, models
from demandcast.plans.validation import LABEL


def test_fold_metrics_and_their_mean(spark):
    rows = [(1, 1.0, 2.0), (1, 3.0, 0.0), (2, 5.0, 5.0)]
    metrics = models.with_mean_fold(models.fold_metrics(spark.createDataFrame(rows, f"fold int, {LABEL} double, prediction double")))
    found = {(row.fold, row.metric): row.value for row in metrics.collect()}
    assert found == pytest.approx({(1, "MSE"): 5, (1, "RMSE"): 5**0.5, (1, "MAE"): 2, (2, "MSE"): 0, (2, "RMSE"): 0, (2, "MAE"): 0,
                                   (0, "MSE"): 2.5, (0, "RMSE"): 5**0.5 / 2, (0, "MAE"): 1})


def test_attributions_follow_the_coefficients(spark, sf0001):
    found = {row.feature: row.mean_abs_attribution for row in models.shapley_importance(spark, sf0001).collect()}
    assert len(found) == 8 and min(found.values()) >= 0 and max(found.values()) > 0


def test_one_hot_vectors_of_any_width(spark):
    frame = spark.range(1001).select(F.col("id").alias("k")).unionByName(spark.createDataFrame([(None,)], "k long"))
    found = {row.k: row.k_onehot for row in encoders.one_hot_encode(frame, "k").collect()}
    assert {vector.size for vector in found.values()} == {1000}
    assert found[0].numNonzeros() == found[None].numNonzeros() == 0
    assert all(found[k].indices.tolist() == [k - 1] and found[k].values.tolist() == [1.0] for k in (1, 2, 500, 1000))
    assert encoders.one_hot_encode(frame.where("k = 3"), "k").first().k_onehot.size == 0


def test_lag_bank_reads_means_of_earlier_periods(spark, sf0001):
    panel = cleaning.monthly_rollup(spark, sf0001).toPandas()
    shops = cleaning.merge_duplicate_shops(spark, sf0001).toPandas().merge(
        features.shop_attributes(spark, sf0001).toPandas()[["shop_id", "shop_city", "shop_type"]], on="shop_id", how="left")
    panel = panel.merge(shops.drop(columns=["shop_id", "shop_name"]).rename(columns={"old_shop_id": "shop_id"}), on="shop_id", how="left")
    panel = panel.merge(features.category_attributes(spark, sf0001).toPandas(), on="item_category_id", how="left")
    found = features.lag_bank(spark, sf0001).toPandas()
    key = ["date_block_num", "shop_id", "item_id"]
    rows = panel.merge(found, on=key)
    assert len(found) == len(panel) == len(rows)
    for name, column in (("shop_city", "shop_city"), ("shop_type", "shop_type"), ("sub_category", "sub_category"), ("item", "item_id"), ("shop", "shop_id")):
        for measure, value, lag in (("cnt", "item_cnt_month", 12), ("price", "mean_month_price", 1)):
            means = panel.groupby([column, "date_block_num"])[value].mean()
            wanted = [means.get((k, p - lag), 0.0) if pd.notna(k) else 0.0 for k, p in zip(rows[column], rows.date_block_num)]
            assert np.allclose(rows[f"{name}_{measure}_lag_{lag}"], np.nan_to_num(wanted))
