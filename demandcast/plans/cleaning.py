"""Cleaning jobs: duplicate shops, the monthly panel and outlier trimming.

``run_cleaning`` is the shared flow. It drops invalid prices, merges
duplicate shops and renumbers the rest densely, rolls daily lines up to a
monthly (period, shop, item) panel and trims outliers, writing the panel,
the re-keyed shop dimension, the re-keyed forecast grid and a one-row report
(trim bounds and share of panel rows lost) to a fresh folder under the
cluster's checkpoint root. Two profiles exist (see
``operators.cleaning.PROFILES``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import new_run_folder
from demandcast.operators import outliers
from demandcast.operators.cleaning import (BASIC, FEATURES, PANEL_KEY, CleaningProfile, add_category_and_month,
                                           merged_totals, monthly_totals, valid_line_totals)
from demandcast.operators.cleaning import monthly_rollup as rollup_panel
from demandcast.operators.matching import (apply_rekey, best_matches, fixed_mapping,
                                           match_decisions as decisions, rekey_dimension)
from demandcast.sources.tables import Tables, load_tables

# Alias shops the feature flow merges without review: alias id -> kept id.
FIXED_SHOP_ALIASES = {10: 11, 0: 57, 1: 58}


@dataclass
class CleaningRun:
    """Tables written by one cleaning run, read back from storage."""

    folder: str
    panel: DataFrame
    shops: DataFrame
    grid: DataFrame
    report: DataFrame


def verdict_mapping(tables: Tables) -> DataFrame:
    """``wrong_id -> right_id`` from the reviewer verdicts."""
    return decisions(tables.match_verdicts, tables.shops)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        # Rows of one partition meet in few tasks, which write few files; large partitions are split.
        writer = df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_cleaning(spark: SparkSession, tables: Tables, profile: CleaningProfile = BASIC,
                 mapping: DataFrame | None = None, folder: str | None = None) -> CleaningRun:
    """Clean the daily sales into the monthly panel of ``profile``.

    ``mapping`` defaults to the reviewer verdicts. The panel is written
    partitioned by period so later jobs prune periods at the scan.
    """
    folder = folder or new_run_folder(spark, f"clean-{profile.name}")
    # The mapping has at most one row per shop; it feeds the chain check, the
    # size check and two joins, so it is computed once.
    mapping = (verdict_mapping(tables) if mapping is None else mapping).cache()
    shops = _write(rekey_dimension(tables.shops, mapping), f"{folder}/shops")

    totals = _write(valid_line_totals(tables.sales_train, profile.drop_zero_price), f"{folder}/line_totals")
    raw_panel = add_category_and_month(merged_totals(apply_rekey(totals, shops), profile.keep_price), tables.items)
    raw_panel = _write(raw_panel, f"{folder}/untrimmed_panel")
    bounds = outliers.bounds(raw_panel, "item_cnt_month", profile.outlier_rule).cache()
    cols = ["date_block_num", "shop_id", "item_id", "item_cnt_month"]
    if profile.keep_price:
        cols.append("mean_month_price")
    cols += ["item_category_id", "month"]
    clean = outliers.keep_within(raw_panel, "item_cnt_month", bounds).select(*cols)
    panel = _write(clean, f"{folder}/panel", ["date_block_num"]).select(*cols)

    grid = _write(apply_rekey(tables.forecast_grid, shops).select("ID", "shop_id", "item_id"),
                  f"{folder}/grid")
    raw_rows = totals.count()
    clean_rows = panel.count()
    report = (bounds.select(
        F.lit(profile.name).alias("profile"), "lower", "upper",
        F.lit(raw_rows).cast("long").alias("raw_rows"),
        F.lit(clean_rows).cast("long").alias("clean_rows"),
        (F.lit(1.0) - F.try_divide(F.lit(float(clean_rows)), F.lit(float(raw_rows)))).alias("loss")))
    report = _write(report, f"{folder}/report")
    bounds.unpersist()
    return CleaningRun(folder, panel, shops, grid, report)


def basic_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean monthly panel of the basic profile (verdict-based shop merging)."""
    return run_cleaning(spark, load_tables(spark, data_dir), BASIC).panel


def clean_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines -> clean monthly units per (period, dense shop, item), basic profile."""
    return basic_panel(spark, data_dir).select(
        F.col("date_block_num").cast("int"), "shop_id", "item_id",
        F.col("item_cnt_month").cast("double"), "item_category_id", F.col("month").cast("int"))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned monthly units, mean price, category and month per (period, shop, item)."""
    t = load_tables(spark, data_dir)
    return rollup_panel(t.sales_train, t.items)


def data_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw monthly panel rows that each cleaning profile removes."""
    t = load_tables(spark, data_dir)
    mapping = verdict_mapping(t).cache()
    reports = [run_cleaning(spark, t, p, mapping).report for p in (BASIC, FEATURES)]
    out = reports[0].unionByName(reports[1])
    return out.select("profile", "raw_rows", "clean_rows", "loss")


# -- duplicate shops -------------------------------------------------------

def shop_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shop, the most similar later shop name scoring at least 80."""
    shops = load_tables(spark, data_dir).shops
    return best_matches(shops, "shop_id", "shop_name", 80.0)


def category_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the most similar later category name scoring at least 80."""
    cats = load_tables(spark, data_dir).item_categories
    return best_matches(cats, "item_category_id", "item_category_name", 80.0)


def match_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``wrong_id -> right_id`` shop mapping implied by the reviewer verdicts."""
    return verdict_mapping(load_tables(spark, data_dir))


def merge_duplicate_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-keyed shop dimension after applying the reviewed verdicts.

    Writes the dimension and the re-keyed sales and grid; fails when the
    mapping has chains or cycles.
    """
    t = load_tables(spark, data_dir)
    folder = new_run_folder(spark, "merge-shops")
    shops = _write(rekey_dimension(t.shops, verdict_mapping(t)), f"{folder}/shops")
    _write(apply_rekey(t.sales_train, shops), f"{folder}/sales_train", ["date_block_num"])
    _write(apply_rekey(t.forecast_grid, shops), f"{folder}/forecast_grid")
    return shops


def features_mapping(spark: SparkSession) -> DataFrame:
    """The fixed alias mapping of the feature flow."""
    return fixed_mapping(spark, FIXED_SHOP_ALIASES)


# -- outliers --------------------------------------------------------------

RULE_ORDER = ["sigma", "iqr", "mean_deviation", "excluding_ones", "median_centred"]


def raw_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned monthly unit totals per (period, shop, item), written once."""
    t = load_tables(spark, data_dir)
    totals = monthly_totals(t.sales_train, with_price=False)
    return _write(totals, f"{new_run_folder(spark, 'monthly-units')}/totals")


def _trim_query(rule: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        panel = raw_monthly_units(spark, data_dir)
        return outliers.trim(panel, "item_cnt_month", rule).select(*PANEL_KEY, "item_cnt_month")
    job.__name__ = f"outliers_{rule}"
    job.__doc__ = f"Raw monthly totals kept by the '{rule}' outlier rule."
    return job


outliers_sigma = _trim_query("sigma")
outliers_iqr = _trim_query("iqr")
outliers_mean_deviation = _trim_query("mean_deviation")
outliers_excluding_ones = _trim_query("excluding_ones")
outliers_median_centred = _trim_query("median_centred")


def _rule_bounds(df: DataFrame, column: str, rules: Sequence[str]) -> list[tuple[str, Column, Column]]:
    """Each rule with its two bounds as constants."""
    found = [(rule, *outliers.bounds(df, column, rule).select("lower", "upper").first()) for rule in rules]
    return [(rule, F.lit(lower).cast("double"), F.lit(upper).cast("double")) for rule, lower, upper in found]


def _inside(column: str, lower: Column, upper: Column) -> Column:
    """Whether a value is kept; null values and null bounds keep nothing."""
    return F.coalesce(F.col(column).between(lower, upper), F.lit(False))


def _total(column: str, kept: Column | None = None) -> Column:
    value = F.col(column) if kept is None else F.when(kept, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0.0)).cast("double")


def outlier_method_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, rows removed and share removed for each of the five rules, all in one pass over the totals."""
    panel = raw_monthly_units(spark, data_dir)
    rows = [F.struct(F.lit(rule).alias("rule"), lower.alias("lower"), upper.alias("upper"),
                     F.count_if(~_inside("item_cnt_month", lower, upper)).alias("removed"), F.count(F.lit(1)).alias("n"))
            for rule, lower, upper in _rule_bounds(panel, "item_cnt_month", RULE_ORDER)]
    return panel.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).where("n > 0").select(
        "rule", "lower", "upper", "removed", (F.col("removed") / F.col("n")).alias("share_removed"))


def outlier_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per period with no trimming and under each of the five rules, all in one pass over the totals."""
    panel = raw_monthly_units(spark, data_dir)
    rows = [F.struct(F.lit("none").alias("rule"), _total("item_cnt_month").alias("units"))]
    rows += [F.struct(F.lit(rule).alias("rule"), _total("item_cnt_month", _inside("item_cnt_month", lower, upper)).alias("units"))
             for rule, lower, upper in _rule_bounds(panel, "item_cnt_month", RULE_ORDER)]
    return panel.groupBy("date_block_num").agg(F.array(*rows).alias("rows")).select("date_block_num", F.inline("rows"))


# Rules that single lines are judged by, for each measure.
LINE_RULES = {"item_price": ["sigma", "iqr"], "item_cnt_day": ["sigma", "iqr", "mean_deviation"]}


def line_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: what outlier rules on line prices and daily units would remove, and the totals before and after."""
    sales = load_tables(spark, data_dir).sales_train
    rows = [F.struct(F.lit(measure).alias("measure"), F.lit(rule).alias("rule"), lower.alias("lower"), upper.alias("upper"),
                     F.count(F.lit(1)).alias("n_lines"), F.count_if(~_inside(measure, lower, upper)).alias("removed"),
                     _total(measure).alias("total_before"), _total(measure, _inside(measure, lower, upper)).alias("total_after"))
            for measure, rules in LINE_RULES.items() for rule, lower, upper in _rule_bounds(sales, measure, rules)]
    return sales.groupBy("date_block_num").agg(F.array(*rows).alias("rows")).select("date_block_num", F.inline("rows")).select(
        "measure", "rule", "date_block_num", "lower", "upper", "n_lines", "removed", "total_before", "total_after")
