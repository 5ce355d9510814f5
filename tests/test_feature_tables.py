"""The feature table on small built panels."""

from __future__ import annotations

import pytest

from demandcast.config import materialize
from demandcast.operators import lags as L

PANEL = ("ID long, date_block_num int, shop_id long, item_id long, item_category_id long, month int, item_cnt_month double, "
         "mean_month_price double, shop_city_encoded int, shop_type_encoded int, sub_category_encoded int")


def _panel(spark):
    rows = [(-1, period, shop, item, item % 2, period + 1, float(period + shop * item), 10.0 * item + period, shop, 0, None if item == 3 else item % 2)
            for period in range(4) for shop in range(3) for item in range(5) if (period + shop + item) % 4]
    return materialize(spark.createDataFrame(rows, PANEL), "panel")


def test_item_lags_need_no_join(spark):
    panel = _panel(spark)
    measures, lags = {"units": "item_cnt_month", "price": "mean_month_price"}, {"units": [1, 3], "price": [2]}
    columns = ["item_id", "date_block_num", "units_1", "units_3", "price_2"]
    found = L.lags_within(panel, "item_id", measures, lags).select(*columns).distinct()
    wanted = L.lagged_means(panel, "item_id", measures, lags).select(*columns)
    rows = [sorted((tuple(x) for x in df.collect()), key=lambda x: x[:2]) for df in (found, wanted)]
    assert len(rows[0]) == len(rows[1])
    for one, other in zip(*rows):
        assert one == pytest.approx(other)
