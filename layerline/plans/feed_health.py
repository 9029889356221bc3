"""Health of the export feed: each landing day's data against the four weeks before it.

Every export file has a stored profile of counts and sums. Profiles add up, so the figures of a day
or of all days come from the profiles alone, and a later run only reads the lines of files that are
new or have grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.schemas import BUSINESS_COLUMNS
from layerline.sources.checked import write_checked

MEANS = {"mean_quantity": "quantity", "mean_unit_price": "unit_price"}
PROFILE = ("source_file string, landing_date date, lines bigint, "
           + ", ".join(f"null_{c} bigint" for c in BUSINESS_COLUMNS)
           + ", sum_quantity decimal(38,3), sum_unit_price decimal(38,3), run int")
TOLERANCE = 0.000001
DAYS = 28


def profile_files(lines: DataFrame) -> DataFrame:
    """Per source file and landing date: rows, nulls of each business column, and sums; all of them add up."""
    return lines.groupBy("source_file", F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in BUSINESS_COLUMNS],
        *[F.sum(c).cast("decimal(38,3)").alias(f"sum_{c}") for c in MEANS.values()])


def stored_profiles(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Profiles of all files of ``lines``, kept at ``path``; only new files and those with another row count are read."""
    spark.createDataFrame([], PROFILE).write.mode("append").partitionBy("run").parquet(path)
    kept = spark.read.schema(PROFILE).parquet(path)
    newest = kept.groupBy("source_file").agg(F.max("run").alias("run"))
    known = kept.join(newest, ["source_file", "run"])
    sizes = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("now"))
    held = known.groupBy("source_file").agg(F.sum("lines").alias("held"))
    changed = sizes.join(held, "source_file", "left").where(F.col("held").isNull() | (F.col("held") != F.col("now")))
    run = (kept.agg(F.max("run")).first()[0] or 0) + 1
    if not changed.isEmpty():
        found = profile_files(lines.join(changed.select("source_file"), "source_file", "left_semi"))
        write_checked(found.withColumn("run", F.lit(run)), path, ["run"], F.col("run") == run)
    stored = spark.read.schema(PROFILE).parquet(path)
    newest = stored.groupBy("source_file").agg(F.max("run").alias("run"))
    return stored.join(newest, ["source_file", "run"]).join(sizes, "source_file", "left_semi")


def feed_health(profiles: DataFrame) -> DataFrame:
    """Eleven metrics of each landing date, and how they compare with the dates 1 to 28 days before.

    ``usual``, ``lowest`` and ``highest`` are over the earlier dates' values, each date weighing the
    same. A value is unusual outside of lowest to highest. The windows run over one row per calendar
    date and metric, whatever the size of the feed.
    """
    columns = [c.split()[0] for c in PROFILE.replace("(38,3)", "").split(", ")][2:-1]
    days = profiles.groupBy("landing_date").agg(*[F.sum(c).alias(c) for c in columns])
    mean = lambda c: F.try_divide(F.col(f"sum_{c}").cast("double"), F.col("lines") - F.col(f"null_{c}"))
    values = days.select("landing_date", F.col("lines").cast("double").alias("lines"),
                         *[(F.col(f"null_{c}") / F.col("lines")).alias(f"null_{c}") for c in BUSINESS_COLUMNS],
                         *[mean(c).alias(name) for name, c in MEANS.items()]).unpivot("landing_date", None, "metric", "value")
    before = Window.partitionBy("metric").orderBy(F.unix_date("landing_date")).rangeBetween(-DAYS, -1)
    compared = values.withColumns({"usual": F.avg("value").over(before), "lowest": F.min("value").over(before),
                                   "highest": F.max("value").over(before)})
    outside = (F.col("value") < F.col("lowest") - TOLERANCE) | (F.col("value") > F.col("highest") + TOLERANCE)
    return compared.select("landing_date", "metric", "value", "usual", "lowest", "highest", outside.alias("unusual"))
