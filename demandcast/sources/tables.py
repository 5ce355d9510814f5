"""Declared schemas of the input tables and a loader for them.

Schemas are declared rather than inferred so that a job fails fast on a
changed input instead of silently re-typing a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.config import table_path

SALES_TRAIN = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_category_id", T.LongType()),
])

ITEM_CATEGORIES = T.StructType([
    T.StructField("item_category_name", T.StringType()),
    T.StructField("item_category_id", T.LongType()),
])

SHOPS = T.StructType([
    T.StructField("shop_name", T.StringType()),
    T.StructField("shop_id", T.LongType()),
])

FORECAST_GRID = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

MATCH_VERDICTS = T.StructType([
    T.StructField("id_1", T.LongType()),
    T.StructField("id_2", T.LongType()),
    T.StructField("choice", T.IntegerType()),
])

SHOP_NAME_FIXES = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
])

SCHEMAS = {
    "sales_train": SALES_TRAIN,
    "item_catalog": ITEM_CATALOG,
    "item_categories": ITEM_CATEGORIES,
    "shops": SHOPS,
    "forecast_grid": FORECAST_GRID,
    "match_verdicts": MATCH_VERDICTS,
    "shop_name_fixes": SHOP_NAME_FIXES,
}


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of ``name`` and cast its columns by name.

    Columns are matched by header name, not position, and cast to the
    declared types; declared columns the file lacks (such as the landing
    time of older exports) are NULL. Quoted names may contain commas and
    keep their surrounding spaces.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``<name>.parquet`` is preferred; a folder holding only ``<name>.csv``
    (the raw export format) is read as headed CSV.
    """
    path = table_path(data_dir, name)
    csv_path = path[: -len(".parquet")] + ".csv"
    if not _exists(spark, path) and _exists(spark, csv_path):
        return read_csv_table(spark, csv_path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def distinct_items(item_catalog: DataFrame) -> DataFrame:
    """One catalogue row per item id.

    Catalogue rows that share an item id are copies of one another, so
    keeping any one of them loses nothing.
    """
    return item_catalog.dropDuplicates(["item_id"])


@dataclass
class Tables:
    """The seven input tables of one data folder, read lazily."""

    sales_train: DataFrame
    item_catalog: DataFrame
    item_categories: DataFrame
    shops: DataFrame
    forecast_grid: DataFrame
    match_verdicts: DataFrame
    shop_name_fixes: DataFrame

    @property
    def items(self) -> DataFrame:
        """The catalogue with one row per item id."""
        return distinct_items(self.item_catalog)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read every input table of ``data_dir`` (``<name>.parquet`` or ``<name>.csv``)."""
    return Tables(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})
