"""Token counts of the documents in flat token files.

A token file is one row of fixed-size ids. Documents follow each other, each ended by a
separator id; nothing tells where they start. Blocks of the files are searched for separators
in parallel. A document may span blocks, so a prefix scan over the blocks of a file hands each
block the place of the last separator before it and the number of documents that ended there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.batches import small_batches

BLOCK_TOKENS = 4_000_000
BLOCKS_PER_TASK = 8


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, bytes) of all files in a folder, without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("bytes"))


def open_uri(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a URI, also of Hadoop's short form ``file:/...``."""
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and "://" not in uri else uri)


def _find_separators(separator: int, kind: str):
    width = np.dtype(kind).itemsize

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, place = open_uri(path)
                with system.open_input_file(place) as file:
                    tokens = np.frombuffer(file.read_at(size * width, first * width), kind)
                places = pa.array([np.flatnonzero(tokens == separator) + first], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first], pa.int64()), pa.array([first + size], pa.int64()), places],
                    ["path", "first", "stop", "separators"])

    return find


def count_tokens(files: DataFrame, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, place, n_tokens) of every document, in the order of its file, from 0.

    ``files`` has the path and bytes of each file, ``kind`` is the numpy type of the ids. The
    separator is not counted; two separators in a row enclose an empty document. Tokens after
    the last separator are a document too. Empty files have none; a file listed twice is
    read once.
    """
    small_batches(files.sparkSession)
    width = np.dtype(kind).itemsize
    sized = files.select("path", F.floor(F.col("bytes") / width).alias("tokens")).where("tokens > 0").distinct()
    n_blocks = sized.agg(F.sum(F.ceil(F.col("tokens") / block_tokens)).alias("n")).first().n or 1
    step = F.lit(block_tokens).cast("bigint")
    blocks = sized.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, step)).alias("first")).select(
        "path", "first", F.least(step, F.col("tokens") - F.col("first")).alias("size"))
    found = blocks.repartition(math.ceil(n_blocks / BLOCKS_PER_TASK), "path", "first").mapInArrow(
        _find_separators(separator, kind), "path string, first bigint, stop bigint, separators array<bigint>")

    in_file = Window.partitionBy("path").orderBy("first")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path", "stop", "separators", F.lead("first").over(in_file).isNull().alias("is_last"),
        F.coalesce(F.sum(F.size("separators")).over(earlier), F.lit(0)).alias("ended"),
        F.coalesce(F.max(F.get("separators", F.size("separators") - 1)).over(earlier), F.lit(-1)).alias("before"))
    last = F.coalesce(F.get("separators", F.size("separators") - 1), F.col("before"))
    ends = F.when(F.col("is_last") & (last < F.col("stop") - 1), F.concat("separators", F.array("stop"))).otherwise(F.col("separators"))
    lengths = F.transform("ends", lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.col("before")) - 1)
    return stitched.withColumn("ends", ends).select("path", "ended", F.posexplode(lengths).alias("i", "n_tokens")).select(
        "path", (F.col("ended") + F.col("i")).alias("place"), "n_tokens")
