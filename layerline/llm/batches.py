"""Session settings for jobs that hand whole texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from layerline.session import configure

ROWS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> SparkSession:
    """Few rows per Arrow batch, so that a batch of very long texts still fits a worker."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark
