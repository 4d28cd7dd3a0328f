"""Retail demand forecasting on Spark DataFrames.

The library forecasts daily unit sales per (store, product family) series.
It enriches sales history with store, oil-price, holiday and calendar data,
derives category codes, target means and lag features, forecasts with
nested group means or recursively applied boosted trees, scores forecasts
on time-based holdouts, and writes forecast files and run logs.

Layout:

* ``sources``   -- declared-schema readers and writers (tables, forecasts, run log)
* ``functions`` -- column-level helpers (calendar, log scale, stamps, flooring)
* ``operators`` -- ``DataFrame -> DataFrame`` operators (enrichment, encodings,
  series features, mean forecasters, scoring, profiling, boosting)
* ``plans``     -- ready-made jobs of ``(spark, data_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming ingestion and incremental means
"""

__version__ = "0.1.0"
