"""Backtest inputs: the positioned model panel, fold tables and holdout split.

The clean panel of the basic profile is ordered by (period, shop, item) and
numbered 0..n-1 once; the numbered table is checkpointed and shared by all
folds. These feature encodings exist:

* ``raw``: the panel's own numeric columns (period, shop, item, category
  with NULL as 0, month);
* ``target_cyclical``: previous-period mean units of shop, item and category
  with their missing flags (fitted on the panel itself), plus the month as
  sine and cosine;
* ``target``: the same means of shop and category only; item and month stay numbers;
* ``shop_onehot`` and ``category_onehot``: as ``target_cyclical``, with
  each shop or category as a 0/1 column instead of their means.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import encoders as E
from demandcast.operators.folds import assign_roles, bounds_frame, fold_bounds, holdout_bounds
from demandcast.operators.joins import bounded_broadcast
from demandcast.operators.positions import with_positions
from demandcast.plans.cleaning import CleaningRun, run_cleaning
from demandcast.sources.tables import load_tables

LABEL = "item_cnt_month"
ORDER = ["date_block_num", "shop_id", "item_id"]
RAW_FEATURES = ["date_block_num", "shop_id", "item_id", "item_category_id", "month"]
TE_FEATURES = ["shop_id_TE", "item_id_TE", "item_category_id_TE", "shop_id_TE_NAN", "item_id_TE_NAN",
               "item_category_id_TE_NAN", "month_sin", "month_cos"]
# Encodings with a 0/1 column for each level of a key.
ONE_HOT = {"shop_onehot": "shop_id", "category_onehot": "item_category_id"}
ENCODINGS = {
    "raw": RAW_FEATURES,
    "target": ["shop_id_TE", "item_category_id_TE", "shop_id_TE_NAN", "item_category_id_TE_NAN", "item_id", "month"],
    "target_cyclical": TE_FEATURES,
    **{name: [c for c in TE_FEATURES if not c.startswith(f"{key}_TE")] for name, key in ONE_HOT.items()},
}
# Backtest defaults: number of ordered splits and sliding window size.
N_SPLITS = 33
SLIDING_TRAIN_SIZE = 2


@dataclass
class ModelPanel:
    """Positioned panel with label and feature columns, and its row count.

    With ``n_levels``, rows also have a ``level`` from 0 to that number, which
    models treat as so many 0/1 columns; level 0, the first or a missing one, has none.
    """

    rows: DataFrame
    n: int
    features: list[str]
    clean_folder: str
    n_levels: int = 0


def encode(panel: DataFrame, encoding: str, within: Sequence[str] = ()) -> DataFrame:
    """Add the feature columns of ``encoding`` to a clean panel, or to one panel for each value of ``within``."""
    if encoding == "raw":
        return panel.withColumn("item_category_id", F.coalesce("item_category_id", F.lit(0)))
    if encoding not in ENCODINGS:
        raise ValueError(f"unknown encoding {encoding!r}")
    features = ENCODINGS[encoding]
    out = E.encode_dataset(panel, [lambda d, k=k: E.target_encode(d, k, within=within)
                                   for k in ("shop_id", "item_id", "item_category_id") if f"{k}_TE" in features])
    if encoding in ONE_HOT:
        codes = E.label_codes(out, ONE_HOT[encoding], "level")
        out = out.join(bounded_broadcast(codes), ONE_HOT[encoding], "left").withColumn("level", F.coalesce("level", F.lit(0)))
    return out if "month" in features else E.cyclical_encode(out, "month")


def encoded_panel(clean: CleaningRun, encoding: str = "raw") -> ModelPanel:
    """Encode and number the rows of a clean panel."""
    features = ENCODINGS[encoding]
    level = ["level"] if encoding in ONE_HOT else []
    encoded = encode(clean.panel, encoding).select(*ORDER, LABEL, *[c for c in features if c not in ORDER], *level)
    rows = with_positions(encoded, ORDER)
    n = rows.count()
    n_levels = rows.agg(F.max("level")).first()[0] or 0 if level else 0
    return ModelPanel(rows, n, features, clean.folder, n_levels)


def model_panel(spark: SparkSession, data_dir: str, encoding: str = "raw") -> ModelPanel:
    """Clean (basic profile), encode and number the panel rows."""
    return encoded_panel(run_cleaning(spark, load_tables(spark, data_dir)), encoding)


def positioned_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The clean panel with its 0-based position in (period, shop, item) order."""
    mp = model_panel(spark, data_dir, "raw")
    return mp.rows, mp.n


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test membership of every panel row in 33 expanding folds."""
    rows, n = positioned_panel(spark, data_dir)
    tagged = assign_roles(rows.select("pos", *ORDER), fold_bounds(n, N_SPLITS, "expanding"))
    return tagged.select(F.col("fold").cast("int"), "pos", "role", *ORDER)


def sliding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the 33 sliding folds with a training window of two test blocks."""
    n = run_cleaning(spark, load_tables(spark, data_dir)).panel.count()
    return bounds_frame(spark, fold_bounds(n, N_SPLITS, "sliding", SLIDING_TRAIN_SIZE))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its position and role in a 3:1 ordered train/test split."""
    rows, n = positioned_panel(spark, data_dir)
    f = holdout_bounds(n, 2)
    return rows.select("pos", F.when(F.col("pos") >= f.test_start, F.lit("test"))
                       .otherwise(F.lit("train")).alias("role"), *ORDER)
