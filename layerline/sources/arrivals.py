"""Which input files a store has taken in, so that a later run only reads what is new."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"
COLUMNS = ["file_path", "file_size", "file_modification_time"]


def files_of(df: DataFrame) -> DataFrame:
    """Path, size and time of the files that rows of ``df`` lie in; none for rows that don't come from files."""
    if not df.inputFiles():
        return df.sparkSession.createDataFrame([], SCHEMA)
    return df.select(*[f"_metadata.{c}" for c in COLUMNS]).distinct()


@dataclass(frozen=True)
class TakenFiles:
    """A list of files kept at ``path``."""

    spark: SparkSession
    path: str

    def _listed(self) -> DataFrame:
        self.spark.createDataFrame([], SCHEMA).write.mode("append").parquet(self.path)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def replaced(self, df: DataFrame) -> bool:
        """Whether a file taken in earlier is gone or has changed."""
        return not self._listed().join(files_of(df), COLUMNS, "left_anti").isEmpty()

    def rows_of_new_files(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` in files that have not been taken in."""
        new = files_of(df).join(self._listed(), COLUMNS, "left_anti").select("file_path")
        if new.isEmpty():
            return df.limit(0)
        found = df.withColumn("__file", F.col("_metadata.file_path"))
        return found.join(new.withColumnRenamed("file_path", "__file"), "__file", "left_semi").drop("__file")

    def take(self, df: DataFrame) -> None:
        """Add the files of ``df`` that are not on the list."""
        files_of(df).join(self._listed(), COLUMNS, "left_anti").coalesce(1).write.mode("append").parquet(self.path)

    def forget(self) -> None:
        """Start the list anew."""
        self.spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(self.path)
