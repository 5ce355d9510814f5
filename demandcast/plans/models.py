"""Model jobs: fits, backtests, explanations and the forecast.

Linear models are fitted from one pass of per-segment sufficient
statistics (``operators.linear``), k-NN is exact and blocked
(``operators.knn``), and the trees of all folds grow together
(``operators.trees``). The final forecast uses an MLlib forest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import materialize, new_run_folder
from demandcast.functions.metrics import METRICS
from demandcast.operators import knn as K
from demandcast.operators import linear as LIN
from demandcast.operators.cleaning import FEATURES, monthly_totals, price_filter
from demandcast.operators.features import feature_columns
from demandcast.operators.folds import Fold, assign_roles, fold_bounds, holdout_bounds, tested_rows
from demandcast.operators.matching import apply_rekey
from demandcast.operators.metric_log import append_metric_log
from demandcast.operators.outliers import keep_within
from demandcast.operators.positions import with_positions
from demandcast.operators.tree_growth import TreeModel
from demandcast.operators.trees import tree_backtest
from demandcast.plans.cleaning import features_mapping, run_cleaning
from demandcast.plans.features import features_from_clean, run_feature_build
from demandcast.plans.validation import LABEL, N_SPLITS, SLIDING_TRAIN_SIZE, ModelPanel, model_panel
from demandcast.sources.tables import load_tables

# Chosen elastic net: overall strength and share of the L1 penalty.
ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO = 0.004, 0.3
SEED = 42
# Settings that searches have chosen for the other models.
TUNED_KNN = {"k": 20, "weights": "distance", "p": 1}
TUNED_FOREST = TreeModel(120, 10, 40, "log2")
TUNED_BOOSTING = TreeModel(120, 4, 37, rate=0.14)


# -- metrics ---------------------------------------------------------------

def fold_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction",
                 by: Sequence[str] = ("fold",)) -> DataFrame:
    """MSE, RMSE and MAE per group, in long form ``(*by, metric, value)``."""
    p, y = F.col(prediction), F.col(label)
    wide = predictions.groupBy(*by).agg(*[fn(p, y).alias(name) for name, fn in METRICS.items()])
    return wide.unpivot(list(by), list(METRICS), "metric", "value")


def with_mean_fold(metrics: DataFrame) -> DataFrame:
    """Add fold 0 rows holding the unweighted mean of each metric over the folds."""
    mean = metrics.groupBy("metric").agg(F.avg("value").alias("value")).select(
        F.lit(0).alias("fold"), "metric", "value")
    return metrics.select(F.col("fold").cast("int"), "metric", "value").unionByName(mean)


# -- linear models from moments -----------------------------------------------

def _boundaries(folds: Sequence[Fold], n: int) -> list[int]:
    b = {0, n}
    for f in folds:
        b |= {f.train_start, f.train_end, f.test_start, f.test_end}
    return sorted(b)


def linear_backtest(mp: ModelPanel, folds: Sequence[Fold], solvers: Sequence[Callable]) -> DataFrame:
    """Fit every solver on every fold's training rows and predict its test rows, from one pass over the training rows.

    Returns ``model, fold, pos, item_cnt_month, prediction``; ``model`` is the place in ``solvers``.
    """
    d, level = len(mp.features), "level" if mp.n_levels else None
    bounds = _boundaries(folds, mp.n)
    segments = LIN.segment_moments(mp.rows, mp.features, LABEL, bounds, level=level, n_levels=mp.n_levels)
    fits = {}
    for f in folds:
        moments = LIN.range_moments(segments, bounds, f.train_start, f.train_end, d + mp.n_levels)
        fits |= {(f.fold, i): solver(moments) for i, solver in enumerate(solvers)}
    return LIN.predict(tested_rows(mp.rows, folds), mp.features, fits, level).select("model", "fold", "pos", LABEL, "prediction")


def ols(m):
    return LIN.solve_ols(m)


def elastic_net_solver(alpha: float, l1_ratio: float):
    return lambda m: LIN.solve_elastic_net(m, alpha, l1_ratio)


def _coefficients(spark: SparkSession, features: Sequence[str], fit) -> DataFrame:
    b0, coef = fit
    rows = [(name, float(c)) for name, c in zip(features, coef)] + [("intercept", float(b0))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _fit_all(mp: ModelPanel, solver) -> tuple[float, object]:
    segments = LIN.segment_moments(mp.rows, mp.features, LABEL, [0, mp.n])
    return solver(segments[0])


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of monthly units on the clean panel's numeric columns."""
    mp = model_panel(spark, data_dir, "raw")
    return _coefficients(spark, mp.features, _fit_all(mp, ols))


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients (alpha 0.004, L1 ratio 0.3) on target-encoded cyclical features."""
    mp = model_panel(spark, data_dir, "target_cyclical")
    return _coefficients(spark, mp.features, _fit_all(mp, elastic_net_solver(ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO)))


def clean_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on 33 expanding folds: per-fold MSE, RMSE, MAE and their means (fold 0).

    The clean panel is written by the cleaning step; the metrics are appended
    to a metric log stored by model.
    """
    mp = model_panel(spark, data_dir, "raw")
    folds = fold_bounds(mp.n, N_SPLITS, "expanding")
    metrics = with_mean_fold(fold_metrics(linear_backtest(mp, folds, [ols])))
    log = f"{mp.clean_folder}/metric_log"
    append_metric_log(metrics.where(F.col("fold") > 0).withColumn("model", F.lit("linear")), log)
    return metrics


# -- k-NN --------------------------------------------------------------------

def _knn_inputs(mp: ModelPanel, folds: Sequence[Fold]):
    tagged = assign_roles(mp.rows, folds)
    feats = [F.col(c).cast("double").alias(c) for c in [*mp.features, *(["level"] if mp.n_levels else [])]]
    queries = tagged.where(F.col("role") == "test").select(
        F.col("fold").cast("long").alias("grp"), F.col("pos").alias("qpos"), *feats)
    refs = tagged.where(F.col("role") == "train").select(
        F.col("fold").cast("long").alias("grp"), F.col("pos").alias("rpos"),
        F.col(LABEL).cast("double").alias("y"), *feats)
    labels = tagged.where(F.col("role") == "test").select(
        F.col("fold").cast("long").alias("grp"), F.col("pos").alias("qpos"), LABEL)
    return queries, refs, labels


def knn_backtest(mp: ModelPanel, folds: Sequence[Fold], ks: Sequence[int], weights: Sequence[str],
                 ps: Sequence[int]) -> DataFrame:
    """Predictions ``fold, p, n_neighbors, weights, pos, item_cnt_month, prediction``."""
    queries, refs, labels = _knn_inputs(mp, folds)
    preds = K.neighbour_predictions(queries, refs, mp.features, ks, weights, ps, level="level" if mp.n_levels else None)
    return (K.each_setting(preds.join(labels, ["grp", "qpos"]), ks, weights)
            .select(F.col("grp").cast("int").alias("fold"), "p", "n_neighbors", "weights",
                    F.col("qpos").alias("pos"), LABEL, "prediction"))


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-33 test rows predicted from their 20 nearest (Manhattan) training rows, 1/d weighted."""
    mp = model_panel(spark, data_dir, "target_cyclical")
    last = fold_bounds(mp.n, N_SPLITS, "sliding", SLIDING_TRAIN_SIZE)[-1:]
    preds = knn_backtest(mp, last, [TUNED_KNN["k"]], [TUNED_KNN["weights"]], [TUNED_KNN["p"]])
    return preds.select("pos", LABEL, "prediction")


# Settings searched for k-NN: neighbour counts, weightings and Minkowski p.
KNN_NEIGHBOURS = [2, 5, 8, 11, 14, 17, 20]
KNN_WEIGHTS = ["uniform", "distance"]
KNN_P = [1, 2, 3]


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold RMSE of all 42 k-NN settings over 33 sliding folds; the best is flagged."""
    mp = model_panel(spark, data_dir, "target_cyclical")
    folds = fold_bounds(mp.n, N_SPLITS, "sliding", SLIDING_TRAIN_SIZE)
    preds = knn_backtest(mp, folds, KNN_NEIGHBOURS, KNN_WEIGHTS, KNN_P)
    rmse = fold_metrics(preds, by=("fold", "p", "n_neighbors", "weights")).where(F.col("metric") == "RMSE")
    scores = rmse.groupBy("n_neighbors", "weights", "p").agg(F.avg("value").alias("score"))
    order = {(k, w, p): i for i, (k, w, p) in enumerate(
        (k, w, p) for k in KNN_NEIGHBOURS for w in KNN_WEIGHTS for p in KNN_P)}
    setting_rank = F.create_map(*[x for (k, w, p), i in order.items()
                                  for x in (F.lit(f"{k}|{w}|{p}"), F.lit(i))])
    keyed = scores.withColumn("_order", setting_rank[F.concat_ws("|", "n_neighbors", "weights", "p")])
    best = keyed.agg(F.min(F.struct("score", "_order")).alias("b"))
    return (keyed.crossJoin(F.broadcast(best))
            .select(F.col("n_neighbors").cast("int"), "weights", F.col("p").cast("int"), "score",
                    (F.col("_order") == F.col("b._order")).alias("best")))


# -- trees -------------------------------------------------------------------

def smallest_leaf(min_split: int) -> int:
    """Rows that a leaf needs so that no node with fewer than ``min_split`` rows can split."""
    return max(1, (min_split + 1) // 2)


def forest(num_trees: int, max_depth: int, subset: str, min_split: int, seed: int = SEED):
    """MLlib random forest; ``min_split`` (rows needed to split) maps to half of it, rounded up, as leaf size."""
    return RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy=subset,
                                 minInstancesPerNode=smallest_leaf(min_split), seed=seed,
                                 featuresCol="features", labelCol=LABEL)


def _last_fold_metrics(spark: SparkSession, data_dir: str, model: TreeModel) -> DataFrame:
    mp = model_panel(spark, data_dir, "target_cyclical")
    last = fold_bounds(mp.n, N_SPLITS, "sliding", SLIDING_TRAIN_SIZE)[-1:]
    return fold_metrics(tree_predictions(mp, last, [model])).select("metric", "value")


def tree_predictions(mp: ModelPanel, folds: Sequence[Fold], models: Sequence[TreeModel]) -> DataFrame:
    """Fit every tree model on every fold: ``model, fold, pos, item_cnt_month, prediction``."""
    found = tree_backtest(assign_roles(mp.rows, folds), mp.features, LABEL, models, "level" if mp.n_levels else None)
    return found.withColumnRenamed("label", LABEL)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the tuned forest (120 trees, depth 10, log2 features) on the last sliding fold."""
    return _last_fold_metrics(spark, data_dir, TUNED_FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the tuned boosted trees (120 trees, rate 0.14, depth 4) on the last sliding fold."""
    return _last_fold_metrics(spark, data_dir, TUNED_BOOSTING)


# -- explanation -------------------------------------------------------------

def shapley_importance(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """Mean |Shapley value| per feature of the elastic net for the first holdout test rows.

    For a linear model with independent features the exact Shapley value of
    feature j is ``b_j (x_j - mean of x_j over the background)``; the
    background is the holdout's training rows.
    """
    mp = model_panel(spark, data_dir, "target_cyclical")
    split = holdout_bounds(mp.n, 2)
    bounds = [0, split.train_end, mp.n]
    segments = LIN.segment_moments(mp.rows, mp.features, LABEL, bounds)
    train = LIN.range_moments(segments, bounds, 0, split.train_end, len(mp.features))
    b0, coef = LIN.solve_elastic_net(train, ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO)
    means = train.mean_x
    explained = mp.rows.where((F.col("pos") >= split.test_start) & (F.col("pos") < split.test_start + n_rows))
    attributions = explained.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (F.lit(float(w)) * (F.col(c).cast("double") - F.lit(float(mu)))).alias("a"))
        for c, w, mu in zip(mp.features, coef, means)])).alias("s")).select("s.feature", "s.a")
    return attributions.groupBy("feature").agg(F.avg(F.abs("a")).alias("mean_abs_attribution"))


# -- final forecast ----------------------------------------------------------

def fit_forecast_model(training: DataFrame) -> PipelineModel:
    """The forecasting forest on all features of the training rows; missing values count as 0."""
    feats = feature_columns()
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, forest(150, 10, "log2", 40)]).fit(training.na.fill(0, subset=feats))


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 150-tree forest on the feature history and write floored forecasts per grid ID."""
    run = run_feature_build(spark, load_tables(spark, data_dir))
    model = fit_forecast_model(run.training)
    model.write().overwrite().save(f"{run.folder}/forest_model")
    scored = model.transform(run.scoring.na.fill(0, subset=feature_columns()))
    forecast = scored.select(F.col("ID").cast("long"), F.floor("prediction").cast("double").alias(LABEL))
    path = f"{run.folder}/forecast"
    forecast.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    # The submission file: headed CSV of (ID, item_cnt_month).
    written.write.mode("overwrite").option("header", True).csv(f"{run.folder}/forecast_csv")
    return written


def forecast_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the forecasting forest per item category on the last known month.

    That month is hidden from cleaning bounds, features and training: its
    (shop, item) pairs take the place of the forecast grid. The baseline
    predicts the mean units of the training rows everywhere.
    """
    t = load_tables(spark, data_dir)
    folder = new_run_folder(spark, "holdout")
    last = t.sales_train.agg(F.max("date_block_num")).first()[0]
    history = replace(t, sales_train=t.sales_train.where(F.col("date_block_num") < last))
    clean = run_cleaning(spark, history, FEATURES, features_mapping(spark), folder=f"{folder}/clean")
    sold = price_filter(t.sales_train.where(F.col("date_block_num") == last), FEATURES.drop_zero_price)
    totals = monthly_totals(apply_rekey(sold, clean.shops), with_price=False).join(
        clean.grid.select("shop_id").distinct(), "shop_id", "left_semi")
    bounds = clean.report.select("lower", "upper")
    tested = materialize(with_positions(keep_within(totals, LABEL, bounds), ["shop_id", "item_id"], output="ID"), "holdout-rows")
    run = features_from_clean(history, clean.panel, tested.select("ID", "shop_id", "item_id"), clean.shops, folder, last)
    scored = fit_forecast_model(run.training).transform(run.scoring.na.fill(0, subset=feature_columns()))
    mean = run.training.agg(F.avg(LABEL)).first()[0]
    # A filled feature cannot tell a missing category from category 0.
    predicted = scored.select("ID", "prediction").join(tested.select("ID", "item_id", LABEL), "ID").join(
        t.items.select("item_id", "item_category_id"), "item_id", "left")
    rmse = METRICS["RMSE"]
    return predicted.groupBy("item_category_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(LABEL).alias("actual_units"), F.sum("prediction").alias("predicted_units"),
        rmse(F.col("prediction"), F.col(LABEL)).alias("model_rmse"), rmse(F.lit(mean), F.col(LABEL)).alias("baseline_rmse"))
