"""Incremental stores fed by batches of sales lines.

``LineStore`` keeps a de-duplicated line table and monthly totals. A batch
adds only lines not already stored (a null-safe anti-join on every column,
restricted to the landing times of the batch) and what they add to the
totals. Both count once the merge is marked done, so an interrupted one
leaves no trace. Re-applying a batch adds nothing.

``ItemLagStore`` keeps item calendar lags current. Each batch stores the sums
of its own lines per (period, batch id), so re-applying a batch overwrites its
own files, and a line is read once however often its month changes. Means
and lags are stored in versions: a batch writes new rows only for the items
and periods that it touched, and for the later periods whose lags read them;
the newest version of a row counts. A batch is marked applied after all its
writes, so a restarted run skips finished batches and redoes an interrupted
one without double counting.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.operators import lags as L
from demandcast.operators.validation_rules import LINE_COLUMNS
from demandcast.sources.tables import SALES_TRAIN
from demandcast.streaming.upsert import overwrite_partitions, table_or_empty

PERIOD = "date_block_num"


TOTALS = "date_block_num int, shop_id long, item_id long, units double, last_loaded_at timestamp, merge string"


class LineStore:
    """De-duplicated sales lines and their monthly totals under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.lines_path, self.totals_path, self.done_path = f"{folder}/lines", f"{folder}/totals", f"{folder}/done"

    def _merged(self, path: str, schema: str) -> DataFrame:
        """Rows of the merges that were finished."""
        done = [r[0] for r in table_or_empty(self.spark, self.done_path, "merge string").collect()]
        return table_or_empty(self.spark, path, schema).where(F.col("merge").isin(done))

    def lines(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_TRAIN)
        return self._merged(self.lines_path, f"{columns}, merge string").select(*LINE_COLUMNS)

    def totals(self) -> DataFrame:
        return self._merged(self.totals_path, TOTALS).groupBy(PERIOD, "shop_id", "item_id").agg(
            F.coalesce(F.sum("units"), F.lit(0.0)).alias("item_cnt_month"), F.max("last_loaded_at").alias("last_loaded_at"))

    def merge(self, batch: DataFrame) -> int:
        """Upsert one batch; returns the number of lines added."""
        incoming = materialize(batch.select(*LINE_COLUMNS).dropDuplicates(LINE_COLUMNS), "incoming-lines")
        # Copies share their landing time, so only files that cover the batch's times are read.
        first, last = incoming.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        landed = F.col("loaded_at")
        stored = self.lines().where(landed.isNull() | landed.between(F.lit(first), F.lit(last)))
        new = materialize(incoming.join(stored, [incoming[c].eqNullSafe(stored[c]) for c in LINE_COLUMNS], "left_anti"), "new-lines")
        added = new.count()
        if added:
            merge = uuid.uuid4().hex
            new.withColumn("merge", F.lit(merge)).write.mode("append").partitionBy("merge").parquet(self.lines_path)
            totals = new.groupBy(PERIOD, "shop_id", "item_id").agg(F.sum("item_cnt_day").alias("units"), F.max("loaded_at").alias("last_loaded_at"))
            totals.withColumn("merge", F.lit(merge)).write.mode("append").partitionBy("merge").parquet(self.totals_path)
            self.spark.createDataFrame([(merge,)], "merge string").coalesce(1).write.mode("append").parquet(self.done_path)
        return added


COUNT_LAGS = [1, 2, 3, 12]
PRICE_LAGS = [1, 2, 3]
LAG_OFFSETS = sorted(set(COUNT_LAGS) | set(PRICE_LAGS))


class ItemLagStore:
    """Item calendar lags of mean monthly units and price, refreshed per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.sums_path = f"{folder}/sums"
        self.means_path = f"{folder}/item_means"
        self.lags_path = f"{folder}/item_lags"
        self.applied_path = f"{folder}/applied"

    def applied(self) -> set[str]:
        done = table_or_empty(self.spark, self.applied_path, "batch string")
        return {r[0] for r in done.select("batch").collect()}

    def apply(self, batch_id: str, batch: DataFrame) -> bool:
        """Apply one batch unless it was already applied; True if work was done."""
        done = self.applied()
        if batch_id in done:
            return False
        sums = materialize(batch.groupBy(PERIOD, "shop_id", "item_id").agg(
            F.sum("item_cnt_day").alias("units"), F.sum("item_price").alias("price_sum"), F.count("item_price").alias("priced_lines")), "batch-sums")
        touched = materialize(sums.select("item_id", PERIOD).distinct(), "touched-items")
        if not touched.isEmpty():
            overwrite_partitions(sums.withColumn("batch", F.lit(batch_id)), self.sums_path, [PERIOD, "batch"])
            # An interrupted batch is applied again under the same number and replaces what it wrote.
            self._refresh_means(touched, len(done))
            self._refresh_lags(touched, len(done))
        self.spark.createDataFrame([(batch_id,)], "batch string").write.mode("append").parquet(self.applied_path)
        return True

    def _latest(self, path: str, rows: DataFrame | None = None, version: int | None = None) -> DataFrame:
        """The newest version of each (item, period), of all items or of those in ``rows``."""
        stored = self.spark.read.parquet(path)
        if version is not None:
            stored = stored.where(F.col("version") <= version)
        if rows is not None:
            stored = stored.join(rows, ["item_id", PERIOD], "left_semi")
        values = [c for c in stored.columns if c not in ("item_id", PERIOD, "version")]
        return stored.groupBy("item_id", PERIOD).agg(F.max_by(F.struct(*values), "version").alias("row")).select("item_id", PERIOD, "row.*")

    def _refresh_means(self, touched: DataFrame, version: int) -> None:
        periods = [r[0] for r in touched.select(PERIOD).distinct().collect()]
        sums = self.spark.read.parquet(self.sums_path).where(F.col(PERIOD).isin(periods)).join(touched, ["item_id", PERIOD], "left_semi")
        cells = sums.groupBy(PERIOD, "shop_id", "item_id").agg(
            F.coalesce(F.sum("units"), F.lit(0.0)).alias("item_cnt_month"),
            F.try_divide(F.sum("price_sum"), F.sum("priced_lines")).alias("mean_month_price"))
        means = cells.groupBy("item_id", PERIOD).agg(F.avg("item_cnt_month").alias("cnt"), F.avg("mean_month_price").alias("price"))
        overwrite_partitions(means.withColumn("version", F.lit(version)), self.means_path, ["version"])

    def _refresh_lags(self, touched: DataFrame, version: int) -> None:
        def moved(rows: DataFrame, steps: Sequence[int]) -> DataFrame:
            return rows.select("item_id", F.explode(F.array(*[F.col(PERIOD) + k for k in steps])).alias(PERIOD)).distinct()

        affected = materialize(moved(touched, [0, *LAG_OFFSETS]), "affected-items")
        means = self._latest(self.means_path, moved(affected, [0, *[-k for k in LAG_OFFSETS]]), version)
        table = L.lagged_means(means, "item_id", {"item_cnt_lag": "cnt", "item_price_lag": "price"},
                               {"item_cnt_lag": COUNT_LAGS, "item_price_lag": PRICE_LAGS})
        table = table.join(affected, ["item_id", PERIOD], "left_semi")
        names = [f"item_cnt_lag_{k}" for k in COUNT_LAGS] + [f"item_price_lag_{k}" for k in PRICE_LAGS]
        table = table.withColumns({f"{name}_nan": F.col(name).isNull().cast("int") for name in names}).withColumns(
            {name: F.coalesce(name, F.lit(0.0)) for name in names})
        overwrite_partitions(table.withColumn("version", F.lit(version)), self.lags_path, ["version"])

    def lags(self) -> DataFrame:
        cols = ["item_id", PERIOD]
        for k in COUNT_LAGS:
            cols += [f"item_cnt_lag_{k}", f"item_cnt_lag_{k}_nan"]
        for k in PRICE_LAGS:
            cols += [f"item_price_lag_{k}", f"item_price_lag_{k}_nan"]
        return self._latest(self.lags_path).select(*cols)
