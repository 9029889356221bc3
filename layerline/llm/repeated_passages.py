"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words of a text; each word shifts it on, so that it forgets words
further back than about half a passage. A passage of ``min_words`` words is a window of such
hashes, and a text is cut where the least hash of the window changes. So it is cut at the same
places wherever it stands, and text inserted before it shifts nothing. Windows that are equal have
the same least hash, so only chunks whose least hash is in two documents can hold a passage. Where
such chunks are equal everywhere, they are compared by one digest, else window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.batches import small_batches
from layerline.llm.similar_texts import IS_SPACE, MIX, _mixed, word_hashes
from layerline.session import materialize

SUMS = (1 << 62) - 1
PIECES = "doc_id bigint, digest bigint, at int, windows int, before bigint, start int, end int"
# All single windows of a text in one row, which takes a third of the space of a row for each.
WINDOWS = "doc_id bigint, digest array<bigint>, at array<int>, before array<bigint>, start array<int>, end array<int>"


def over_runs(values: np.ndarray, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Combine every run of ``width`` neighbours, from shorter runs that may overlap."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = combine(values[:-step], values[step:])
        size += step
    return values


def gear_hashes(words: np.ndarray, shift: int) -> np.ndarray:
    """The gear hash after each word: the one before, shifted left by ``shift`` bits, plus the word's own.

    Bits shifted out are lost, so a hash depends on the last 64 / ``shift`` words only. Hashes over
    1, 2, 4, ... words are put together until that many are covered.
    """
    hashes, covered = words, 1
    while covered * shift < 64 and covered < len(words):
        earlier = np.zeros_like(hashes)
        earlier[covered:] = hashes[:-covered] << np.uint64(covered * shift)
        hashes, covered = hashes + earlier, 2 * covered
    return hashes


def _join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mixed(left * MIX + right)


class _Windows:
    """All windows of a text: digest, least hash, and the sum of the digests before each."""

    def __init__(self, text: str, min_words: int):
        data = text.encode()
        words = word_hashes(data)
        shift = -(-64 // max(1, min_words // 2))
        reach = -(-64 // shift)
        self.n = max(0, len(words) - min_words + 1)
        if not self.n:
            return
        self.least = over_runs(gear_hashes(words, shift)[reach - 1:], min_words - reach + 1, np.minimum)
        self.digest = over_runs(words, min_words, _join_hashes)
        self.before = np.append(np.uint64(0), np.cumsum(self.digest, dtype=np.uint64))
        raw = np.frombuffer(data, np.uint8)
        edges = np.diff(np.concatenate([[True], IS_SPACE[raw], [True]]).astype(np.int8))
        chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32))
        self.starts = chars[np.flatnonzero(edges == -1)]
        self.ends = chars[np.flatnonzero(edges == 1)][min_words - 1:]

    def pieces(self, first: np.ndarray, last: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, ...]:
        """Columns of PIECES after doc_id, for the windows first..last of each piece."""
        return (digest.view(np.int64), first, last - first + 1, (self.before[first] & np.uint64(SUMS)).view(np.int64),
                self.starts[first], self.ends[last])


def _batch(columns: list[list[np.ndarray]], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": np.int64, "int": np.int32}
    names = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c).astype(kinds[kind])) for c, (_, kind) in zip(columns, names)], [name for name, _ in names])


def _chunks(min_words: int):
    """Chunks of each text; ``least`` is the hash that its windows have in common."""
    def chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                w = _Windows(text.as_py() or "", min_words)
                if w.n:
                    first = np.flatnonzero(np.append(True, w.least[1:] != w.least[:-1]))
                    last = np.append(first[1:], w.n) - 1
                    whole = _mixed(w.before[last + 1] - w.before[first])
                    rows.append((np.full(len(first), doc_id), *w.pieces(first, last, whole), w.least[first].view(np.int64)))
            if rows:
                yield _batch(list(zip(*rows)), f"{PIECES}, least bigint")

    return chunk


def _single_windows(min_words: int):
    """The windows of each text whose least hash is one of those given with it."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 64):
                batch, rows = whole.slice(at, 64), []
                for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    w = _Windows(text.as_py() or "", min_words)
                    if w.n:
                        least = wanted.values.to_numpy(zero_copy_only=False).view(np.uint64)
                        place = np.flatnonzero(np.isin(w.least, least))
                        digest, at, _, *rest = w.pieces(place, place, w.digest[place])
                        rows.append((doc_id, digest, at, *rest))
                if rows:
                    ids, *lists = zip(*rows)
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), *[pa.array(c, pa.list_(kind)) for c, kind in zip(lists, kinds)]],
                        ["doc_id", "digest", "at", "before", "start", "end"])

    return split


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents with passages of ``min_words`` words or more that other documents have too.

    Every such passage is found. Returns doc_id, passages (array of start and end in code points,
    words, first_doc), repeated_chars (that lie in any passage) and first_only: whether every
    passage appears here first, by doc_id, so that removing it elsewhere leaves one.

    One other document has each passage as a whole, and ``first_doc`` is the smaller doc_id of the
    two. The other document is the first that has the windows of the passage; in the first itself,
    the last. Where this changes within a repeated stretch, passages overlap; one inside another
    is left out.

    Words are cut at ASCII white space and compared as written. Null and short texts and rows
    without a doc_id have no passages. Repeated rows are one document. No rows give no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    chunks = texts.mapInArrow(_chunks(min_words), f"{PIECES}, least bigint")
    shared = (chunks.groupBy("least").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                          F.min("digest").alias("low"), F.max("digest").alias("high"))
              .where("first < last").select("least", (F.col("low") == F.col("high")).alias("equal")))
    members = materialize(chunks.join(shared, "least"))
    wanted = members.where("NOT equal").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("least").alias("wanted"))
    windows = materialize(
        texts.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted")
        .mapInArrow(_single_windows(min_words), WINDOWS))
    single = windows.select("doc_id", F.inline(F.arrays_zip("digest", "at", "before", "start", "end"))).withColumn("windows", F.lit(1))
    pieces = members.where("equal").drop("least", "equal").unionByName(single)

    place = F.struct("doc_id", "at", "before")
    holders = materialize(pieces.groupBy("digest").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n")).where("first.doc_id < last.doc_id"))
    # A digest with over a thousandth of the pieces is dealt to several tasks; there are under 1000 of them.
    total = F.broadcast(holders.agg(F.sum("n").alias("total")))
    common = F.broadcast(holders.crossJoin(total).where("n * 1000 > total").select(
        "digest", F.ceil(F.col("n") * 1000 / F.col("total")).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    split = pieces.join(common, "digest", "left").withColumn("part", F.pmod(F.xxhash64("doc_id", "at"), parts)).drop("parts")
    copied = holders.join(common, "digest", "left").select(
        "digest", "first", "last", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    found = split.join(copied, ["digest", "part"]).withColumn(
        "other", F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("last")).otherwise(F.col("first")))
    # Two pieces with equal distances, in words and in sums of digests, have equal text between them.
    passages = found.groupBy(
        "doc_id", F.col("other.doc_id").alias("other"), (F.col("other.at") - F.col("at")).alias("shift"),
        F.pmod(F.col("other.before") - F.col("before"), F.lit(SUMS + 1)).alias("sums")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("at") + F.col("windows")) - F.min("at") + min_words - 1).alias("words"))
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "other").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    passage = F.struct("start", "end", "words", F.least("doc_id", "other").alias("first_doc"))
    return passages.withColumn("covered", covered).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("end") > F.col("covered"), passage))).alias("passages"),
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "covered"))).alias("repeated_chars"),
        F.min(F.col("doc_id") < F.col("other")).alias("first_only"))
