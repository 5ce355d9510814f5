"""The cleaning and feature flows on a tiny hand-built data set with known answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandcast.operators.cleaning import BASIC, FEATURES
from demandcast.operators.matching import fixed_mapping
from demandcast.plans.cleaning import run_cleaning
from demandcast.plans.features import run_feature_build
from demandcast.sources.tables import SCHEMAS, load_tables

# Made-up shops, items and sales for the test.
SHOPS = [('!Alder Mall "Central" fr', 0), ("Birch Store Main St, 5", 1), ('Alder Mall "Central"', 2),
         ("Cedar Mall Plaza", 3)]
CATEGORIES = [("Games - PC", 0), ("Games - Console", 1), ("Gift cards", 2)]
ITEMS = [("Chess", 0, 0), ("Racer", 1, 1), ("Voucher", 2, 2), ("Sequel", 3, 0)]
GRID = [(0, 1, 0), (1, 2, 0), (2, 3, 3)]
SALES = [("02.01.2013", 0, 0, 0, 100, 1), ("15.01.2013", 0, 2, 0, 120, 2), ("20.01.2013", 0, 1, 0, 110, 1),
         ("21.01.2013", 0, 1, 1, -1, 1), ("03.02.2013", 1, 2, 0, 100, 4), ("04.02.2013", 1, 2, 0, 100, -1),
         ("10.02.2013", 1, 1, 1, 0, 1), ("11.02.2013", 1, 3, 2, 50, 1), ("05.03.2013", 2, 1, 1, 200, 2),
         ("07.04.2013", 3, 2, 0, 90, 5), ("08.04.2013", 3, 1, 0, 95, 2), ("09.04.2013", 3, 3, 2, 50, 100)]


@pytest.fixture(scope="module")
def tiny_dir(spark):
    folder = tempfile.mkdtemp(prefix="demandcast-tiny-")
    loaded = dt.datetime(2013, 6, 1)
    rows = {
        "shops": SHOPS, "item_categories": CATEGORIES, "item_catalog": ITEMS, "forecast_grid": GRID,
        "sales_train": [(d, p, s, i, float(pr), float(c), loaded) for d, p, s, i, pr, c in SALES],
        "match_verdicts": [(0, 2, 2)], "shop_name_fixes": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_basic_panel_and_report(spark, tiny_dir):
    run = run_cleaning(spark, load_tables(spark, tiny_dir), BASIC)
    got = {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in run.panel.collect()}
    assert got == {(0, 0, 0): 1, (0, 1, 0): 3, (1, 0, 1): 1, (1, 1, 0): 3, (1, 2, 2): 1, (2, 0, 1): 2,
                   (3, 0, 0): 2, (3, 1, 0): 5, (3, 2, 2): 100}
    rep = run.report.first()
    assert rep.upper == pytest.approx(139.010167, abs=1e-6)
    assert rep.raw_rows == 11 and rep.loss == pytest.approx(2 / 11)
    assert sorted((r.ID, r.shop_id) for r in run.grid.collect()) == [(0, 0), (1, 1), (2, 2)]


def test_features_profile_panel(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    run = run_cleaning(spark, t, FEATURES, fixed_mapping(spark, {0: 2}))
    got = {(r.date_block_num, r.shop_id, r.item_id) for r in run.panel.collect()}
    assert (1, 0, 1) not in got and (3, 2, 2) not in got and len(got) == 7
    rep = run.report.first()
    assert rep.upper == pytest.approx(78.1126, abs=1e-4)
    assert rep.loss == pytest.approx(4 / 11)


def test_feature_values_for_one_series(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    run = run_feature_build(spark, t, mapping=fixed_mapping(spark, {0: 2}), horizon=4)
    rows = {r.date_block_num: r for r in run.combined.where((F.col("shop_id") == 1) & (F.col("item_id") == 0))
            .collect()}
    assert sorted(rows) == [0, 1, 3, 4]
    def col(name):
        return [rows[p][name] for p in (0, 1, 3, 4)]
    assert col("item_cnt_lag_1") == [0, 2, 0, 3.5]
    assert col("item_cnt_lag_2") == [0, 0, 3, 0]
    assert col("item_cnt_lag_3") == [0, 0, 2, 3]
    assert col("item_shop_cnt_month_lag_1") == [0, 3, 3, 5]
    assert col("sub-category_item_cnt_month_lag_2") == [2, 0, 3, 3]
    assert col("months_since_first_sale") == [0, 1, 3, 4]
    assert run.training.count() + run.scoring.count() == run.combined.count()
    assert len(run.scoring.columns) == 112 and len(run.training.columns) == 113
