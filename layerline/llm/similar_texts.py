"""Jaccard join of near-duplicate texts over word shingles, with a MinHash LSH forest.

Each text has a signature of MinHash values in every tree of the forest. Sorted signatures are the
tree's prefix trie: texts below one node share a prefix. Matching starts at the longest prefixes,
which few unlike texts share. Neighbours in the sorted tries show how alike the linked texts are,
and the prefixes are shortened until the trees find the wanted share of such links. Texts below a
common node are then candidates; their whole shingle sets decide.

Texts of the same words are one class from the start. Large groups under a prefix are cut into
blocks and compared block by block inside tasks, which return link counts and a spanning
forest, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.batches import small_batches
from layerline.session import materialize

SHINGLE_WORDS = 5
TREES = 12
LONGEST_PREFIX = 6
VALUES = TREES * LONGEST_PREFIX
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 2_000_000
SLICE = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def id_or_text_id() -> Column:
    """doc_id; for a row without one, a number made from its text, from 2^62 up so that given ids come first."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)))


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix with which the trees find ``recall`` of the pairs of this similarity."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes data[start:end]."""
    powers = np.multiply.accumulate(np.full(len(data) + 1, BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    # Equal runs give equal sums once the power of their place is lifted to one place for all.
    lifted = powers[len(data) - starts] * np.uint64(pow(int(BASE), -len(data), 1 << 64))
    return _mixed((sums[ends] - sums[starts]) * lifted)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, slice by slice."""
    data, out, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        stop = min(len(data), at + SLICE)
        while stop < len(data) and not IS_SPACE[data[stop - 1]]:
            stop += 1
        part = data[at:stop]
        edges = np.diff(np.concatenate([[True], IS_SPACE[part], [True]]).astype(np.int8))
        out.append(run_hashes(part, np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)))
        at = stop
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1 if width else 0
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * MIX + words[i:i + n]
    return _mixed(out)


def _signature(shingle: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(shingle), 2048):
        np.minimum(least, (shingle[at:at + 2048, None] * factors).min(axis=0), out=least)
    return least


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's words, their number, and its signature: 16 bits a value, tree after tree."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        words, sizes, signatures = [], [], []
        for text in batch.column(1):
            hashes = word_hashes((text.as_py() or "").encode())
            words.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            sizes.append(len(hashes))
            signatures.append(_mixed(_signature(shingles(hashes), factors)).astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
             batch.column(2)], ["doc_id", "words", "n_words", "signature", "given_id"])


def _prefixes(length: int) -> Column:
    """A hash of the first ``length`` signature values in every tree."""
    return F.array(*[F.xxhash64(F.substring("signature", 2 * LONGEST_PREFIX * t + 1, 2 * length)) for t in range(TREES)])


def _neighbours(length: int, threshold: float):
    """Likeness of neighbours below one node of a sorted trie: how many may be links, and the least alike of them."""
    doubt = 2 * (threshold * (1 - threshold) / VALUES) ** 0.5

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, pairs, last = 1.0, 0, None
        for batch in batches:
            if not len(batch):
                continue
            nodes = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, VALUES)
            if last:
                nodes, values = np.concatenate([last[0], nodes]), np.concatenate([last[1], values])
            equal = (values[1:] == values[:-1]).sum(axis=1)[(nodes[1:] == nodes[:-1]).all(axis=1)]
            alike = (equal - length) / (VALUES - length)  # the shared prefix itself says nothing
            alike = alike[alike >= threshold - doubt]
            least, pairs, last = min([least, *alike]), pairs + len(alike), (nodes[-1:], values[-1:])
        yield pa.RecordBatch.from_arrays([pa.array([least]), pa.array([pairs], pa.int64())], ["least", "pairs"])

    return compare


def matched_prefixes(texts: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, int]:
    """(doc_id, n_words, tree, prefix) of all texts that share a prefix with another, and the prefixes' length.

    ``texts`` has doc_id, n_words and signature. The prefixes are shortened until the trees find
    ``recall`` of the links as unlike as the least alike neighbours seen, and at most until they
    find that share of links at ``threshold``. Only as many neighbours count as evidence as show
    that less alike links are rarer than the share that may be missed.
    """
    shortest, length = prefix_length(threshold, recall), LONGEST_PREFIX
    while True:
        leaves = texts.select("doc_id", "n_words", "signature", F.posexplode(_prefixes(length)).alias("tree", "prefix"))
        shared = leaves.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("tree", "prefix")
        if length == shortest:
            return materialize(leaves.drop("signature").join(shared, ["tree", "prefix"])), length
        matched = materialize(leaves.join(shared, ["tree", "prefix"]))
        # Ordered by doc_id last, so that many equal signatures are dealt to several tasks.
        order = ["tree", "prefix", F.substring("signature", F.col("tree") * 2 * LONGEST_PREFIX + 1, F.lit(2 * LONGEST_PREFIX)), "doc_id"]
        seen = (matched.repartitionByRange(*order).sortWithinPartitions(*order).select("tree", "prefix", "signature")
                .mapInArrow(_neighbours(length, threshold), "least double, pairs bigint")
                .agg(F.min("least").alias("least"), F.sum("pairs").alias("pairs")).first())
        enough = (seen.pairs or 0) * (1 - recall) >= 3
        needed = prefix_length(max(seen.least, threshold), recall) if enough else shortest
        if needed >= length:
            return matched.drop("signature"), length
        length = needed


def _links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (1 << 21) // len(sets)))
    for low in range(0, columns, width):
        a, b = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table @ table.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _verify(threshold: float):
    """Compare the texts of each cell: one block with itself, or two blocks with each other."""

    def compare(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        tree = rows[0]["tree"]
        linked = _links([np.frombuffer(r["shingles"], np.uint64) for r in rows], threshold)
        prefixes = np.array([r["prefixes"] for r in rows])
        for earlier in range(tree):  # a pair counts in the first tree that brings it together
            linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
        block = np.array([r["block"] for r in rows])
        if rows[0]["low"] != rows[0]["high"]:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        ids = np.array([r["doc_id"] for r in rows])
        root = np.arange(len(rows))
        while True:  # smallest row number reachable over links
            nearest = np.where(linked, root[None, :], len(rows)).min(axis=1)
            lower = np.minimum(root, nearest)
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        for i in np.flatnonzero(linked.any(axis=1)):
            yield int(ids[i]), int(ids[root[i]]), int(linked[i].sum())

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[list[dict]]:
            cell, at = {}, None  # repeated rows come once
            for batch in batches:
                for row in (r for part in range(0, len(batch), 64) for r in batch.slice(part, 64).to_pylist()):
                    key = (row["tree"], row["prefix"], row["low"], row["high"])
                    if key != at and cell:
                        yield list(cell.values())
                        cell = {}
                    cell.setdefault((row["doc_id"], row["shingles"]), row)
                    at = key
            if cell:
                yield list(cell.values())

        found = []
        for cell in cells():
            found += compare(cell) if len(cell) > 1 else []
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "root", "links"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "root", "links"])

    return verify


def _add_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their sorted shingle sets, in small batches."""
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            sets = [np.unique(shingles(word_hashes((t.as_py() or "").encode()))).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *batch.columns[1:]],
                                             ["shingles", *batch.schema.names[1:]])


def connect(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each node's connected component, from edges (a, b).

    Large-star and small-star steps in turn hang all nodes of a component below its smallest.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a"))) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        joined = both.join(least, F.col("a") == F.col("of"))
        moved = joined.where("b > a") if larger else joined
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    def summary(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()

    pairs = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (now := summary(pairs)) != before:
        before = now
        pairs = materialize(star(star(pairs, True), False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def similar_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Join all texts with a shingle Jaccard of ``threshold`` or more, as classes.

    Returns one row per document: doc_id, class_id (smallest doc_id that links lead to),
    n_links (other distinct texts linked with it), n_copies (documents with the same words)
    and first_copy (smallest doc_id of these).

    Words are cut at ASCII white space and compared as written. A text under five words is one
    shingle; null and wordless texts equal each other. Repeated rows are copies. A row without a
    doc_id counts under a number made from its text (``id_or_text_id``). No rows give no rows.
    """
    small_batches(docs.sparkSession)
    signed = materialize(docs.select(id_or_text_id().alias("id"), "text", "doc_id").mapInArrow(
        _sign, "doc_id bigint, words binary, n_words bigint, signature binary, given_id bigint"))
    copies = materialize(signed.groupBy("words").agg(
        F.min(F.struct("doc_id", "n_words", "signature")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
        .select("words", "n_copies", "first.*"))
    members, length = matched_prefixes(copies.select("doc_id", "n_words", "signature"), threshold, recall)
    firsts = copies.select("doc_id", _prefixes(length).alias("prefixes"))
    with_prefixes = members.join(firsts.select("doc_id", "prefixes"), "doc_id")
    # A group whose members all share an earlier prefix too holds no pair of its own.
    spread = [F.min(F.col("prefixes")[t]) == F.max(F.col("prefixes")[t]) for t in range(TREES)]
    groups = with_prefixes.groupBy("tree", "prefix").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words"), F.array(*spread).alias("same")).where(
        ~F.exists(F.slice("same", 1, F.col("tree")), lambda s: s)).select(
        "tree", "prefix", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("words") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = members.join(groups, ["tree", "prefix"]).withColumn("block", block).select(
        "doc_id", F.struct("tree", "prefix", "block", "blocks").alias("group"))
    wanted = cells.groupBy("doc_id").agg(F.collect_list("group").alias("groups")).join(
        firsts.select("doc_id", "prefixes"), "doc_id").withColumnRenamed("doc_id", "id")
    texts = docs.select(id_or_text_id().alias("doc_id"), "text").join(
        wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("text", "id", "groups", "prefixes")
    kinds = "id bigint, groups array<struct<tree:int,prefix:bigint,block:int,blocks:int>>, prefixes array<bigint>"
    sets = texts.mapInArrow(_add_shingles, f"shingles binary, {kinds}")
    others = F.explode(F.sequence(F.lit(0), F.col("g.blocks") - 1))
    key = ["tree", "prefix", "low", "high"]
    rows = (sets.select("shingles", "id", "prefixes", F.explode("groups").alias("g"))
            .select("shingles", "id", "prefixes", "g", others.alias("other"))
            .select(F.col("id").alias("doc_id"), "g.tree", "g.prefix", "g.block", F.least("g.block", "other").alias("low"),
                    F.greatest("g.block", "other").alias("high"), "prefixes", "shingles"))
    found = materialize(rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _verify(threshold), "doc_id bigint, root bigint, links bigint"))

    roots = connect(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    classes = materialize(copies.select("words", "n_copies", F.col("doc_id").alias("first_copy"))
                          .join(links.withColumnRenamed("doc_id", "linked"), F.col("first_copy") == F.col("linked"), "left")
                          .join(roots, F.col("first_copy") == F.col("node"), "left")
                          .select("words", "first_copy", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                  F.coalesce("root", "first_copy").alias("class_id")))
    return signed.select("given_id", "words").join(classes, "words").select(
        F.col("given_id").alias("doc_id"), "class_id", "n_links", "n_copies", "first_copy")
