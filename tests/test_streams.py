"""Streams and stores on small made-up lines: late, early, repeated and replayed ones."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from demandcast.config import new_run_folder
from demandcast.sources.tables import SALES_TRAIN
from demandcast.streaming import daily, ingest
from demandcast.streaming.lines import read_line_stream
from demandcast.streaming.store import ItemLagStore, LineStore

START = datetime(2013, 1, 1)


def line(sale_day: int, landed: float, item: int = 1, units: float | None = 1.0, text: str | None = None):
    """A line sold and landed so many days after the start."""
    day = START + timedelta(days=sale_day)
    return (text or day.strftime("%d.%m.%Y"), 12 * (day.year - 2013) + day.month - 1, 3, item, 10.0, units, START + timedelta(days=landed))


@pytest.fixture
def landing(spark):
    folder = new_run_folder(spark, "test-landing")

    def land(*rows):
        spark.createDataFrame(list(rows), SALES_TRAIN).coalesce(1).write.mode("append").parquet(folder)

    land(line(0, 0.5))
    return folder, land


def test_daily_units_count_lines_behind_future_dated_ones(spark, landing):
    folder, land = landing
    out = new_run_folder(spark, "test-daily")

    def run():
        daily.start_daily_shop_units(read_line_stream(spark, folder), out, f"{out}/checkpoints").awaitTermination()
        return {(row.sale_date.timetuple().tm_yday - 1): (row.units, row.n_lines) for row in daily.read_daily(spark, out).collect()}

    assert run() == {}
    # The second line is dated a year after it landed; the third counts nevertheless.
    land(line(1, 1.5), line(300, 2), line(0, 3, units=None), line(0, 7.9, units=2.0), line(0, 8), line(2, 8, text="2013-01-03"))
    assert run() == {0: (3.0, 3)}
    land(line(1, 8.5, units=5.0), line(20, 20.5))
    assert run() == {0: (3.0, 3), 1: (6.0, 2)}
    daily.publish_rest(spark, out)
    daily.publish_rest(spark, out)
    assert {(row.sale_date.timetuple().tm_yday - 1): row.units for row in daily.read_daily(spark, out).collect()} == {0: 3.0, 1: 6.0, 20: 1.0, 300: 1.0}
    assert spark.read.parquet(f"{out}/side").count() == 2


def test_ingest_keeps_late_lines_and_one_copy_of_each(spark, landing):
    folder, land = landing
    shops, items = spark.createDataFrame([(3,)], "shop_id long"), spark.createDataFrame([(1,), (2,)], "item_id long")
    out = new_run_folder(spark, "test-ingest")
    for rows in ([], [line(40, 40), line(40, 40), line(5, 5, item=9)], [line(0, 0.5), line(3, 4), line(40, 41)]):
        if rows:
            land(*rows)
        ingest.start_ingest(read_line_stream(spark, folder), shops, items, out, f"{out}/checkpoints").awaitTermination()
    found = sorted((row.loaded_at - START).total_seconds() / 86400 for row in ingest.read_valid(spark, out).collect())
    assert found == [0.5, 4, 40, 41]
    assert [row.reason for row in spark.read.parquet(f"{out}/quarantine").collect()] == ["unknown_item"]


def test_line_store_adds_only_new_lines_to_the_totals(spark):
    store = LineStore(spark, new_run_folder(spark, "test-lines"))
    first = spark.createDataFrame([line(0, 1), line(0, 1), line(0, 1, item=2, units=None)], SALES_TRAIN)
    late = spark.createDataFrame([line(0, 1), line(0, 50, units=3.0)], SALES_TRAIN)
    assert [store.merge(batch) for batch in (first, late, first, late)] == [2, 1, 0, 0]
    assert {(row.item_id, row.item_cnt_month, (row.last_loaded_at - START).days) for row in store.totals().collect()} == {(1, 4.0, 50), (2, 0.0, 1)}
    assert spark.read.parquet(store.totals_path).count() == 3 and store.lines().count() == 3


def test_lag_store_writes_only_touched_rows(spark):
    store = ItemLagStore(spark, new_run_folder(spark, "test-lags"))
    first = spark.createDataFrame([line(30 * month, 400, item, float(item)) for month in range(1, 6) for item in (1, 2)], SALES_TRAIN)
    late = spark.createDataFrame([line(60, 401, 1, 9.0)], SALES_TRAIN)
    assert store.apply("a", first) and store.apply("b", late) and not store.apply("b", late)
    written = spark.read.parquet(store.lags_path).where("version = 1")
    period = late.first().date_block_num
    assert {(row.item_id, row.date_block_num) for row in written.collect()} == {
        (1, p) for p in (r[0] for r in first.select("date_block_num").distinct().collect()) if p - period in (0, 1, 2, 3, 12)}
    lag = {(row.item_id, row.date_block_num): row.item_cnt_lag_1 for row in store.lags().collect()}
    assert lag[1, period + 1] == 10.0 and lag[2, period + 1] == 2.0
    assert store.lags().groupBy("item_id", "date_block_num").count().where(F.col("count") > 1).isEmpty()


def test_lag_store_keeps_sums_instead_of_lines(spark):
    """Later batches read a month's sums again, not all of its lines."""
    store = ItemLagStore(spark, new_run_folder(spark, "test-lag-sums"))
    store.apply("a", spark.createDataFrame([line(day, 40) for day in range(20)] + [line(40, 41)], SALES_TRAIN))
    store.apply("b", spark.createDataFrame([line(1, 42, units=None), line(2, 42)], SALES_TRAIN))
    assert spark.read.parquet(store.sums_path).count() == 3
    assert {row.date_block_num: row.item_cnt_lag_1 for row in store.lags().collect()} == {0: 0.0, 1: 21.0}
