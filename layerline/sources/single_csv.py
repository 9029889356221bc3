"""One CSV file that holds a whole table: written in order, read by many tasks.

Fields may hold commas, quotes and line breaks (RFC 4180). A null is an empty field, an empty
text a quoted empty field, so that a file written here loads without loss.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.session import configure, materialize
from layerline.sources.checked import LoadValidationError, content_digest
from layerline.sources.csv_lines import EACH_FIELD, blank_to_null, unquote

SCAN_TASKS = "spark.sql.files.minPartitionNum"


def csv_field(value: Column) -> Column:
    """The text of one field; quoted if it is empty or holds a comma, a quote or a line break."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def write_single_csv(df: DataFrame, path: str, order: Sequence[str]) -> dict:
    """Write ``df`` to the one file ``path``, with a header, sorted by ``order``; an older file is replaced.

    Rows are sorted and put into compressed text by many tasks. One file has one writer, so the sorted
    parts are then unpacked into it one after the other, a buffer at a time. Returns the rows written and
    their digest.
    """
    spark, seen = df.sparkSession, Observation()
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    fields = [csv_field(F.col(f"`{c}`")) for c in df.columns]
    # Observed after the sort: drawing its ranges reads the rows before it once more.
    (df.orderBy(*order).observe(seen, *content_digest(df.columns)).select(F.concat_ws(",", *fields))
     .write.option("lineSep", "\n").option("compression", "gzip").text(parts))

    header = ",".join('"' + c.replace('"', '""') + '"' if re.search('[,"\r\n]', c) else c for c in df.columns)
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder, target = hadoop.fs.Path(parts), hadoop.fs.Path(path)
    files = folder.getFileSystem(conf)
    names = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")]
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hadoop.fs.Path("part.gz"))
    out = files.create(target, True)
    try:
        out.write(f"{header}\n".encode())
        for name in sorted(names, key=lambda p: int(p.getName().split("-")[1])):
            part = codec.createInputStream(files.open(name))
            try:
                hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            finally:
                part.close()
    finally:
        out.close()
    files.delete(folder, True)
    return seen.get


def _cut_points(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, int, int]]:
    """Each stretch of lines of one block in a batch: the lines, the quotes before each, and the lines
    before the stretch that have an even and an odd number of quotes before them."""
    block, quotes, even, odd = None, 0, 0, 0
    for batch in batches:
        of = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(of[1:] != of[:-1]) + 1).tolist(), len(of)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if of[start] != block:
                block, quotes, even, odd = of[start], 0, 0, 0
            part = batch.slice(start, end - start)
            upto = quotes + np.cumsum(part.column("quotes").to_numpy().astype(np.int64))
            before = np.append(quotes, upto[:-1])
            yield part, before, even, odd
            quotes, n_odd = int(upto[-1]), int((before % 2).sum())
            even, odd = even + len(before) - n_odd, odd + n_odd


def _count_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes, and lines with an even and an odd number of quotes before them, of each stretch."""
    for part, before, _, _ in _cut_points(batches):
        n_odd = int((before % 2).sum())
        yield pa.RecordBatch.from_pydict({
            "block": [part.column("block")[0].as_py()], "quotes": [int(part.column("quotes").to_numpy().sum())],
            "outside": [len(before) - n_odd], "inside": [n_odd]})


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each record as one text; a record that goes on beyond its stretch is ``cut``."""
    for part, before, even, odd in _cut_points(batches):
        begins, earlier = part.column("begins")[0].as_py(), part.column("earlier")[0].as_py()
        inside = (before + begins) % 2 == 1
        starts = np.flatnonzero(~inside)
        first = np.append(0, starts) if inside[0] else starts
        cut = np.zeros(len(first), bool)
        cut[0] = inside[0]
        cut[-1] |= bool((before[-1] + part.column("quotes")[-1].as_py() + begins) % 2)
        lines = pa.ListArray.from_arrays(pa.array(np.append(first, len(before)).astype(np.int32)), part.column("value"))
        number = earlier + (odd if begins else even) - int(inside[0]) + np.arange(len(first))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number.astype(np.int64)), pc.binary_join(lines, "\n"), pa.array(cut),
             pa.array(np.full(len(first), part.column("block")[0].as_py())), pa.array(np.full(len(first), even + odd))],
            ["record_no", "record", "cut", "block", "at"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record_no, record): the records of one CSV file, numbered from 0, the header.

    Tasks read blocks of the file line by line. A line break is part of a field if an odd number
    of quotes comes before it. So each block counts its quotes, and its records for both cases:
    that it begins inside a field, or outside. A running sum over the blocks then tells which case
    holds and how many records come before. With that, tasks read their blocks again and join the
    lines of each record; only records that go on beyond a batch of lines are shuffled.
    """
    if spark.conf.get(SCAN_TASKS, None) is None:  # else the blocks would follow the number of executors
        spark.conf.set(SCAN_TASKS, str(spark.sparkContext.defaultParallelism))
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("block"), value,
        (F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"))

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        lines.select("block", "quotes")
        .mapInArrow(_count_stretches, "block bigint, quotes bigint, outside bigint, inside bigint")
        .groupBy("block").agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")])
        .withColumn("begins", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
        .withColumn("records", F.when(F.col("begins") == 0, F.col("outside")).otherwise(F.col("inside")))
        .select("block", "begins", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("earlier")))
    # Some 30 bytes for each block of the file, which is a few millionths of its size at most.
    moved = F.raise_error(F.lit(f"{path}: cut into other blocks when read again")).cast("bigint")
    placed = lines.join(F.broadcast(blocks), "block", "left").select(
        "block", "value", "quotes", F.coalesce("begins", moved).alias("begins"), "earlier").mapInArrow(
        _join_lines, "record_no bigint, record string, cut boolean, block bigint, at bigint")
    joined = placed.where("cut").groupBy("record_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "record"))), lambda p: p["record"]), "\n")
        .alias("record"))
    return placed.where("NOT cut").select("record_no", "record").unionByName(joined)


def read_single_csv(spark: SparkSession, path: str, schema: T.StructType, number: str = "row_no") -> DataFrame:
    """The rows of one CSV file with a header, with their positions from 1 in the column ``number``.

    Fields are taken in the order of ``schema``. Quotes stand around whole fields only. The query
    fails on a record with stray quotes or another number of fields, and on a value that isn't of its type.
    """
    records = csv_records(configure(spark), path).where("record_no > 0").withColumn(
        "record", F.concat(F.lit(","), F.regexp_replace("record", "\r$", "")))
    # Taken apart once, then checked: the fields and a comma before each make up a sound record.
    fields = records.withColumn("__fields", F.regexp_extract_all("record", F.lit(EACH_FIELD), 1))
    sound = (F.size("__fields") == len(schema)) & (
        F.octet_length(F.array_join("__fields", ",")) + 1 == F.octet_length("record"))
    error = F.raise_error(F.concat(F.lit(f"{path}: cannot read record "), F.col("record_no").cast("string")))
    split = fields.select(F.col("record_no").alias(number), F.when(sound, F.col("__fields")).otherwise(error).alias("__fields"))
    return split.select(number, *[unquote(blank_to_null(F.get("__fields", F.lit(i)))).cast(f.dataType).alias(f.name)
                                  for i, f in enumerate(schema)])


def exchange_single_csv(df: DataFrame, path: str, order: Sequence[str], table: str) -> DataFrame:
    """Write ``df`` to one CSV file, load the file into the Parquet folder ``table``, and return that table.

    Fails if any loaded row differs from what was written.
    """
    spark, seen = df.sparkSession, Observation()
    written = write_single_csv(df, path, order)
    loaded = read_single_csv(spark, path, df.schema)
    loaded.observe(seen, *content_digest(df.columns)).write.mode("overwrite").parquet(table)
    if seen.get != written:
        raise LoadValidationError(f"{path}: {seen.get['rows']} loaded rows differ from the {written['rows']} written")
    return spark.read.schema(loaded.schema).parquet(table)
