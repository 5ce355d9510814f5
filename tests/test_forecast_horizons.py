"""Forecasts for months further ahead, and model errors on data as it was known at the time."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from demandcast.plans import year_ahead
from demandcast.sources.tables import SCHEMAS, Tables

PANEL = "date_block_num int, shop_id bigint, item_id bigint, item_cnt_month double, item_category_id bigint, month int"


def test_a_forecast_learns_from_means_as_old_as_its_own(spark):
    draw = random.Random(5)
    rows = [(p, s, i, float(draw.randint(1, 9) + 3 * s), i % 2 if i else None, p % 12 + 1)
            for p in range(10) for s in range(3) for i in range(4) if draw.random() < 0.8]
    found = {(x.ahead, *[round(v, 9) for v in x[2:]]) for x in year_ahead.rows_by_distance(spark.createDataFrame(rows, PANEL), 3).select(
        "ahead", "date_block_num", "item_cnt_month", "shop_id_TE", "item_id_TE", "item_category_id_TE", "item_id_TE_NAN", "item_category_id_TE_NAN").collect()}

    def mean(place: int, value, period: int) -> float | None:
        units = [x[3] for x in rows if x[0] == period and x[place] == value and value is not None]
        return float(np.mean(units)) if units else None

    expected = set()
    for p, s, i, units, category, _ in rows:
        for ahead in range(1, min(p, 3) + 1):
            means = [mean(place, value, p - ahead) for place, value in ((1, s), (2, i), (4, category))]
            expected.add((ahead, *[round(v, 9) for v in (units, *[m or 0.0 for m in means], int(means[1] is None), int(means[2] is None))]))
    assert found == expected


def test_every_row_has_a_forecast_for_each_month(spark):
    rows = [(p, s, 1, float(p + s), 1, p % 12 + 1) for p in range(4) for s in range(3)]
    grid = spark.createDataFrame([(0, 1, 1, 1), (1, 1, 1, 1), (2, 9, 8, None)], "ID bigint, shop_id bigint, item_id bigint, item_category_id bigint")
    found = {(x.ID, x.date_block_num): x.item_cnt_month for x in year_ahead.forecast_months(spark.createDataFrame(rows, PANEL), grid, 5, 4).collect()}
    assert sorted(found) == [(i, p) for i in range(3) for p in range(4, 9)]
    assert all(found[0, p] == found[1, p] for p in range(4, 9))
    # History has four periods, so nothing can be learnt about five months ahead or four.
    assert [found[0, p] is None for p in range(4, 9)] == [False, False, False, True, True]


def tables(spark, lines: list[tuple]) -> Tables:
    rows = {"sales_train": lines, "item_catalog": [(f"item {i}", i, i % 2) for i in range(4)], "shops": [(f"shop {s}", s) for s in range(3)]}
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


@pytest.fixture(scope="module")
def lines() -> list[tuple]:
    """Sales of five periods; some lines arrive up to two months late."""
    draw, found = random.Random(8), []
    for _ in range(260):
        p, late = draw.randrange(5), draw.choice([0, 0, 0, 1, 2])
        arrived = datetime.datetime(2013, 1 + p + late, draw.randint(1, 28), 23, 59)
        found.append((None, p, draw.randrange(3), draw.randrange(4), draw.choice([5.0, None, -1.0, 8.0]), float(draw.randint(-1, 6)), arrived))
    return found
