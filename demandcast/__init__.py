"""Spark-native monthly demand forecasting for a chain of retail shops.

The package turns raw daily sales lines into a clean monthly
(period, shop, item) panel, profiles and trims it, derives lag, trend and
encoded features, backtests regression models on ordered row-count folds,
explains them and scores a forecast grid. Every step is a DataFrame
transformation or an MLlib stage, so the work is planned by Catalyst and
runs distributed; the Spark driver only ever holds bounded values such as
bounds, counts, fold limits and model coefficients.

Modules:

* ``sources``   -- table schemas, readers, CSV stages, writers and sinks
* ``functions`` -- column-level helpers (dates, tokens, string similarity)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming and incremental batch jobs
"""

__version__ = "0.1.0"
