"""Where the layer jobs keep their tables, and how a stage records that it finished."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("layerline")


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


@dataclass(frozen=True)
class Lake:
    """Folder layout: ``<root>/<layer>/<table>``; finished stages under ``<root>/_stages``."""

    root: str

    def table(self, layer: str, name: str) -> str:
        return join_path(self.root, layer, name)

    def stage_marker(self, stage: str) -> str:
        return join_path(self.root, "_stages", stage)


def input_key(raw: DataFrame, source: str, run_ts) -> str:
    """Names a run by its source, run time and the paths, sizes and times of its input files."""
    files = raw.inputFiles()
    if not files:
        return f"{source}@{run_ts.isoformat()}"
    listed = raw.sparkSession.read.format("binaryFile").load(files)
    digest = listed.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first().h
    return f"{source}@{run_ts.isoformat()}#{digest}"


_MARKER_SCHEMA = "stage string, run_key string"


def stage_done(spark: SparkSession, lake: Lake, stage: str, run_key: str) -> bool:
    """Whether ``stage`` finished for the run identified by ``run_key``."""
    path = lake.stage_marker(stage)
    spark.createDataFrame([], _MARKER_SCHEMA).write.mode("append").parquet(path)
    rows = spark.read.schema(_MARKER_SCHEMA).parquet(path).where(F.col("run_key") == run_key).limit(1).collect()
    return bool(rows)


def mark_stage(spark: SparkSession, lake: Lake, stage: str, run_key: str) -> None:
    """Record that ``stage`` finished for ``run_key`` (replacing an older record)."""
    spark.createDataFrame([(stage, run_key)], "stage string, run_key string").coalesce(1).write.mode(
        "overwrite").parquet(lake.stage_marker(stage))


def clear_stage(spark: SparkSession, lake: Lake, stage: str) -> None:
    """Forget that a stage finished, before it rewrites its outputs."""
    spark.createDataFrame([], "stage string, run_key string").coalesce(1).write.mode("overwrite").parquet(
        lake.stage_marker(stage))


def observed_count(obs) -> int:
    """Row count captured by an ``Observation`` of ``count(1) AS rows``."""
    return int(obs.get.get("rows", 0))


def with_count(df: DataFrame, name: str):
    """Attach an observation counting rows as they are written (no extra pass)."""
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
