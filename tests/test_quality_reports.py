import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from layerline.jobs.common import silver
from layerline.plans.lake import Lake
from layerline.plans.quality_reports import passenger_quality_check, sales_quality_report
from layerline.sources.files import read_table


def test_quality_reports_write_their_companions(spark, data_root):
    lake = Lake(tempfile.mkdtemp(prefix="run-"))
    data_dir = os.path.join(data_root, "sf0.001")
    missing = passenger_quality_check(spark, read_table(spark, data_dir, "passenger_manifest"), lake)
    assert {r.column_name for r in missing.collect()} >= {"age"}
    assert spark.read.parquet(lake.table("quality", "passengers_table_profile")).count() == 12
    assert spark.read.parquet(lake.table("quality", "passengers_describe_numeric")).count() == 7
    score = sales_quality_report(spark, silver(spark, data_dir), lake).first()
    assert score.columns == 11 and score.grade is not None
    assert spark.read.parquet(lake.table("quality", "sales_column_completeness")).count() == 11
    assert spark.read.parquet(lake.table("quality", "sales_numeric_summary")).count() == 3


def test_sales_quality_report_cleans_each_line_once(spark):
    lines = spark.createDataFrame([(i // 2, Decimal("1.5"), Decimal(i // 2), "France") for i in range(40)],
                                  "quantity bigint, unit_price decimal(18,3), amount decimal(38,3), country string")
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(country):
        cleaned.add(1)
        return country

    score = sales_quality_report(spark, lines.withColumn("country", counted("country")), Lake(tempfile.mkdtemp(prefix="run-")))
    assert (score.first().rows, score.first().duplicates, cleaned.value) == (40, 20, 40)
