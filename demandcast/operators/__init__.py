"""DataFrame -> DataFrame building blocks of the forecasting jobs."""
