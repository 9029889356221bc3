"""Mixing sources to target weights, dealt to output shards in exact quotas.

Documents of a source lie in a fixed random order, cut into blocks of equal word counts.
Each source draws as many blocks as its target asks for, whole passes first. A splitting tree
deals the drawn blocks to shards: each node halves its shards and splits every source's quota
by a multivariate hypergeometric draw, so every shard is a fair sample and all quotas add up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.session import configure, materialize

MAX_REPEATS = 3
BLOCKS = 1024
FINE_BUCKETS = 4096
LARGE = 0.03


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words wanted of each source, from (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. A target stops at three
    times its source's size and the others share the excess by weight. Adds source_no and target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(order)).withColumn(
        "weight", (F.col("source_no") - 1) % 3 + 1).withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    # Words per unit of weight if just the sources before this one stop at their caps; the true
    # level is the highest of these.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    leveled = numbered.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.select("source", "source_size", "source_no",
                          F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _uniform(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / float(1 << 53)


def deal_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split block quotas (source_no, quota) among shards: (source_no, shard, quota).

    Each tree level halves the shards of a node. Going through its blocks one by one, a block
    goes left with probability places left / blocks left, which is an exact multivariate
    hypergeometric draw.
    """
    nodes = quotas.where("quota > 0").agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(n_shards).alias("high"), "quotas")
    state = "struct<need:bigint,rest:bigint,dealt:array<struct<source_no:int,quota:bigint>>>"
    for level in range(math.ceil(math.log2(max(1, n_shards)))):
        if level == 6:
            nodes = nodes.repartition("low")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, q: n + q.quota)
        places = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("bigint")

        def split(s: Column, q: Column) -> Column:
            blocks = F.when(q.quota > 0, F.sequence(F.lit(1).cast("bigint"), q.quota)).otherwise(F.array().cast("array<bigint>"))

            def place(at: Column, i: Column) -> Column:
                left = _uniform(F.lit(seed), F.col("low"), F.col("high"), q.source_no, i) * at.rest < at.need
                return F.struct((at.need - left.cast("bigint")).alias("need"), (at.rest - 1).alias("rest"))

            after = F.aggregate(blocks, F.struct(s.need.alias("need"), s.rest.alias("rest")), place)
            dealt = F.array(F.struct(q.source_no.alias("source_no"), (s.need - after.need).alias("quota")))
            return F.struct(after.need.alias("need"), after.rest.alias("rest"), F.concat(s.dealt, dealt).alias("dealt")).cast(state)

        start = F.struct(places.alias("need"), total.alias("rest"), F.array().cast(
            "array<struct<source_no:int,quota:bigint>>").alias("dealt")).cast(state)
        halves = nodes.select("low", middle.alias("middle"), "high", "quotas",
                              F.aggregate("quotas", start, split, lambda s: s.dealt).alias("left"))
        rest = F.zip_with("quotas", "left", lambda q, x: F.struct(q.source_no.alias("source_no"), (q.quota - x.quota).alias("quota")))
        children = F.when(F.col("high") - F.col("low") > 1, F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("quotas")),
            F.struct(F.col("middle").alias("low"), "high", rest.alias("quotas")))).otherwise(
            F.array(F.struct("low", "high", "quotas")))
        nodes = halves.select(F.explode(children).alias("n")).select("n.*")
    return nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("q.source_no", "shard", "q.quota")


def mix(docs: DataFrame, shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """Decide how often, and in which shards, the mix takes each document.

    Returns doc_id, size (words), source_size, target and shards (array of shard numbers, one
    for each time the document is taken, at most three). The same input gives the same mix.

    A null text has no words; a null source is a source of its own. Documents without words
    lie in a block like others. Repeated rows are separate documents. No rows give no rows.
    """
    spark = configure(docs.sparkSession)
    bare = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    size = F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = materialize(docs.select("doc_id", "source", size.alias("size"), order.alias("key")))
    sources = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first().n
    n_shards = max(1, math.ceil(words / shard_words))
    n_blocks = BLOCKS * max(1, math.ceil(n_shards / (BLOCKS // 8)))  # eight or more for each shard

    # Where each document starts in its source's order: sums of fine buckets, then inside a bucket.
    # The last, partial pass takes the first part of the order. A document that is a large part
    # of its source joins it by a coin of the right chance, so that small ones lie at the cut.
    passes = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    joins = _uniform(F.lit(seed + 1), F.col("doc_id")) < passes - F.floor(passes)
    known = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "bucket", F.when(F.col("size") > F.col("source_size") * LARGE, F.when(joins, -1).otherwise(FINE_BUCKETS))
        .otherwise(F.pmod("key", F.lit(FINE_BUCKETS))))
    sums = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("bucket_start") + F.sum("size").over(inside) - F.col("size") / 2
    placed = known.join(starts, ["source_no", "bucket"]).withColumn("middle", middle).withColumn(
        "block", F.least(F.floor(F.coalesce(F.try_divide(F.col("middle"), F.col("source_size")), F.lit(0.0)) * n_blocks),
                         F.lit(n_blocks - 1)).cast("int"))

    quota = F.round(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)) * n_blocks).cast("bigint")
    quotas = sources.select("source_no", quota.alias("quota"))
    draws = quotas.where("quota > 0").select("source_no", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("quota") - 1)).alias("i")).select(
        "source_no", F.floor(F.col("i") / n_blocks).cast("int").alias("turn"), (F.col("i") % n_blocks).cast("int").alias("block"))
    permuted = Window.partitionBy("source_no", "turn").orderBy(F.xxhash64(F.lit(seed), "source_no", "turn", "block"), "block")
    draws = draws.withColumn("draw", F.col("turn").cast("bigint") * n_blocks + F.row_number().over(permuted) - 1)
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (deal_quotas(quotas, n_shards, seed).where("quota > 0")
             .withColumn("first", F.coalesce(F.sum("quota").over(before), F.lit(0)))
             .select("source_no", "shard", F.explode(F.expr("sequence(first, first + quota - 1)")).alias("draw")))
    shards = draws.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list("shard")).alias("shards"))
    return placed.join(materialize(shards), ["source_no", "block"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def write_order(docs: DataFrame, mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, gathered by shard, shuffled inside it."""
    taken = mixed.where(F.size("shards") > 0).select(F.col("doc_id").alias("__taken"), F.explode("shards").alias("__shard"))
    rows = docs.join(taken.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__taken")))
    return (rows.repartition("__shard").sortWithinPartitions("__shard", F.xxhash64(F.lit(seed), "doc_id", "__shard"))
            .select(*[rows[c] for c in docs.columns]))
