"""layerline: bronze, silver and gold retail and passenger data jobs on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``functions``  - Column expressions (timestamp parsing, text cleanup, rounding, labels).
* ``operators``  - general DataFrame operators (cleaning, aggregates, exact quantiles,
  binning, windows, data quality, approximate sketches).
* ``sources``    - readers and writers (CSV, Parquet, catalog tables, JDBC, raw CSV lines).
* ``plans``      - the sales and passenger layers, marts and reports built from operators.
* ``streaming``  - incremental versions of the sales layers (Structured Streaming, upserts).
* ``jobs``       - runnable jobs taking ``(spark, data_dir)``, one per published query.
"""

__version__ = "0.1.0"
