"""Fingerprints of documents from closed syncmers.

A text is cut into units: words, long ones in pieces of eight characters. A run of six units
becomes an anchor if, of the five pairs of neighbouring units in it, the one with the least hash
comes first or last. Whether a run is an anchor depends on the run alone, so a passage has the
same anchors in every text. Two anchors are never more than four units apart where all runs
differ, so an edit changes only the anchors near it.

A fingerprint lists the anchors in order, each with its distance from the one before. Two
fingerprints match where both have an anchor at the same distance from its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.columns import bound
from layerline.session import configure, materialize

UNIT = r"[^\x20\x09-\x0D]{1,8}"
UNITS = 6
PAIRS = UNITS - 1
ROWS_PER_GROUP = 512
MOST_GROUPS = 1 << 16


def anchors(text: Column) -> Column:
    """The fingerprint of a text as numbers: distance from the last anchor, then 32 bits of hash.

    A text too short for an anchor, or without one, has a single anchor made of all its units; a
    null text and one without units have none.
    """
    def chosen(pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            inner = F.slice(pairs, i + 1, F.lit(PAIRS))
            least = F.array_min(inner)
            at_edge = (least == first) | (least == F.get(pairs, i + PAIRS - 1))
            return F.when((i + PAIRS <= F.size(pairs)) & at_edge, F.struct(i.alias("at"), F.hash(inner).alias("hash")))

        return F.filter(F.transform(pairs, anchor), lambda a: a.isNotNull())

    def placed(found: Column) -> Column:
        def entry(a: Column, i: Column) -> Column:
            distance = F.coalesce(a.at - F.get(found, i - 1).at, F.lit(0))
            return F.shiftleft(distance.cast("long"), 32) + F.pmod(a["hash"].cast("long"), F.lit(1 << 32))

        return F.transform(found, entry)

    def of_units(units: Column) -> Column:
        pairs = F.transform(units, lambda unit, i: F.xxhash64(unit, F.get(units, i + 1)))
        whole = F.when(F.size(units) > 0, F.array(F.pmod(F.hash(units).cast("long"), F.lit(1 << 32))))
        # The last unit has no neighbour, so its pair is left out.
        found = bound(bound(F.slice(pairs, F.lit(1), F.greatest(F.size(units) - 1, F.lit(0))), chosen), placed)
        return bound(found, lambda a: F.when(F.size(a) > 0, a).otherwise(F.coalesce(whole, F.array().cast("array<bigint>"))))

    return bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), of_units)


def as_text(found: Column) -> Column:
    """A fingerprint as text: distance and hash of each anchor in hexadecimal digits."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.hex(a))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Anchors at the same place in both fingerprints, as a share of the distinct anchors of each; 1 for two empty ones."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def _ranges(order: Column, cuts: Column) -> Column:
    """How many of the sorted ``cuts`` are at most ``order``, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(MOST_GROUPS.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.size(cuts)) & (F.get(cuts, at + step - 1) <= order), at + step).otherwise(at))


def with_next(docs: DataFrame, **more: Column) -> DataFrame:
    """Every document with the next one in falling order of doc_id; the last is followed by the first.

    Returns doc_id, text (null as empty), the columns ``more`` made from the text, and a struct
    ``next`` of the next document's text and ``more``. Texts are shuffled once: ids are cut into
    ranges of about equal size, and each range also gets a copy of the first document of the range
    below. There are at most ``MOST_GROUPS`` ranges, so their borders can be broadcast. Of rows with
    equal ids the lesser text comes first. Rows without a doc_id come last, in an order made from
    their texts.
    """
    n, known = docs.agg(F.count(F.lit(1)), F.count("doc_id")).first()
    groups = max(1, min(MOST_GROUPS, known // ROWS_PER_GROUP))
    # Texts are only hashed, and so only read for the ranges, if some row needs it.
    key = F.col("doc_id") if n == known else F.coalesce("doc_id", F.xxhash64("text"))
    fractions = [i / groups for i in range(1, groups)] or [0.5]
    # Kept, as approximate percentiles may differ when they are computed again.
    cuts = materialize(docs.agg(F.array_sort(F.array_distinct(F.coalesce(
        F.percentile_approx("doc_id", fractions, F.lit(20 * groups + 100)), F.array().cast("array<bigint>")))).alias("cuts")))
    placed = docs.select("doc_id", "text", key.alias("key")).crossJoin(F.broadcast(cuts)).select(
        "doc_id", "text", "key", F.when(F.col("doc_id").isNotNull(), _ranges(F.col("key"), F.col("cuts")))
        .otherwise(F.shiftright("key", 48) - (1 << 16)).cast("int").alias("range"))

    falling = Window.orderBy(F.desc("range"))
    borders = placed.groupBy("range").agg(F.max("key").alias("top"))
    lowest = F.min("range").over(falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    borders = borders.select(F.col("range").alias("of"), "top", F.coalesce(F.lag("range").over(falling), lowest).alias("above"))
    copies = F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("copy")),
                     F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(1).alias("copy"))))
    rows = (placed.join(F.broadcast(borders), (F.col("range") == F.col("of")) & (F.col("key") == F.col("top")), "left")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "key", F.explode(F.array_compact(copies)).alias("to"))
            .select("doc_id", "text", "key", "to.range", "to.copy").repartition("range").withColumns(more))
    following = F.lead(F.struct("text", *more)).over(Window.partitionBy("range").orderBy("copy", F.desc("key"), "text"))
    return rows.withColumn("next", following).where("copy = 0").select("doc_id", "text", *more, "next")


def replace_half(text: Column, other: Column) -> Column:
    """``text`` with its last half (of code points, rounded down) replaced by as many of ``other``'s first, or all."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and see how it holds against half an edit and against another document.

    The edited text keeps the first half of the document and goes on with the start of the next one
    (``with_next``). Returns doc_id, n_chars, edited (text), fingerprint and edited_fingerprint
    (text), near_edited (likeness of the document and its edited text) and near_next (likeness of
    the document and the next). Null texts count as empty. Repeated rows are documents of their own.
    A single document is its own next. No rows give no rows.
    """
    configure(docs.sparkSession)
    pairs = with_next(docs, found=anchors(F.col("text")))
    edited = pairs.withColumn("edited", replace_half(F.col("text"), F.col("next.text")))
    return edited.withColumn("edited_found", anchors(F.col("edited"))).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "edited", as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"), likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next.found")).alias("near_next"))
