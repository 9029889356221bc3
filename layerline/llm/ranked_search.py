"""Ranked search for many items at once over all documents, through trees of shared term paths.

Only terms that some item asks for matter. Each document becomes a vector of these, ordered from
the most frequent term to the rarest. Blocks of documents are held as a tree: documents whose
vectors start alike share a path. Every node knows, for all documents below it, the highest
frequency of each term and the lowest length norm m, which together bound any score below. Each
item walks the tree depth first, best bound first, and skips what can't reach its best ten.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from layerline.llm.batches import small_batches
from layerline.session import materialize

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^0-9a-z\x80-\xff]")
SLICE = 1 << 22
ITEMS_PER_PASS = 1000
BLOCK_DOCS, BLOCK_ENTRIES, BLOCK_CELLS = 8192, 1_000_000, 10_000_000
LEAF_DOCS = 32
MERGE_PARTS = 64


def term_slices(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, slice by slice: runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    data, at = text.lower(), 0  # bytes.lower changes A-Z alone
    while at < len(data):
        gap = NO_TERM.search(data, at + SLICE)
        stop = gap.start() if gap else len(data)
        yield TERM.findall(data[at:stop] if at or gap else data)
        at = stop


def _count_terms(vocabulary: dict[bytes, int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, terms, times = [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                found, n = Counter(), 0
                for part in term_slices(text.as_py() or b""):
                    n += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                if n:
                    rows.append(row)
                    sizes.append(n)
                    terms.append(list(found.keys()))
                    times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    return count


def gain(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight; grows with its frequency and falls with the length norm m."""
    return 1_000_000_000 * times // (1000 * times + 8 * m)


class TermTree:
    """A block of documents by shared paths of their term vectors.

    ``terms`` and ``times`` are flat; document i has the entries from ``starts[i]`` on, by rising
    term number, which is the terms' order by falling frequency. Every document has an entry.
    """

    def __init__(self, ids: list, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int):
        starts = np.concatenate([[0], np.cumsum(sizes)])
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts, starts[1:])]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        entries = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in order])
        self.ids, self.terms = [ids[i] for i in order], terms[entries]
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        m, times = m[order], times[entries]
        self.gains = gain(times, np.repeat(m, sizes[order]))

        self.children: list[list[int]] = []
        self.ranges: list[tuple[int, int]] = []
        self._grow([paths[i] for i in order])
        most = np.zeros((len(self.ranges), n_terms), np.int64)
        least = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):  # children have higher numbers than their parent
            low, high = self.ranges[node]
            if self.children[node]:
                most[node] = most[self.children[node]].max(axis=0)
                least[node] = least[self.children[node]].min()
            else:
                part = slice(self.starts[low], self.starts[high])
                np.maximum.at(most[node], self.terms[part], times[part])
                least[node] = m[low:high].min()
        self.highest = gain(most, least[:, None])

    def _grow(self, paths: list[bytes]) -> None:
        """Add nodes for ranges of the sorted paths that start alike; small neighbours share a leaf."""
        pending = [(0, len(paths), 0, None)]
        while pending:
            low, high, depth, parent = pending.pop()
            node = len(self.ranges)
            self.ranges.append((low, high))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if high - low <= LEAF_DOCS or paths[low] == paths[high - 1]:
                continue
            while paths[low][depth:depth + 4] == paths[high - 1][depth:depth + 4]:
                depth += 4
            at = low
            while at < high:
                stop = at
                while stop < high and (stop == at or stop - at < LEAF_DOCS):
                    branch, end = paths[stop][depth:depth + 4], stop + 1
                    while end < high and paths[end][depth:depth + 4] == branch:
                        end += 1
                    if stop > at and end - at > LEAF_DOCS:
                        break
                    stop = end
                pending.append((at, stop, depth, node))
                at = stop

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k highest (score, document) above 0 for terms with weights; equal scores by rising id, nulls last."""
        bounds = (self.highest[:, wanted] * weights).sum(axis=1)
        by_term = np.zeros(self.highest.shape[1], np.int64)
        by_term[wanted] = weights
        top: list[tuple[int, int, int]] = []
        stack = [0]
        while stack:
            node = stack.pop()
            least = top[0][0] if len(top) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                stack += sorted((c for c in self.children[node] if bounds[c] >= least), key=bounds.__getitem__)
                continue
            low, high = self.ranges[node]
            a, b = self.starts[low], self.starts[high]
            scores = np.add.reduceat(self.gains[a:b] * by_term[self.terms[a:b]], self.starts[low:high] - a)
            for i in np.flatnonzero(scores >= least):
                doc = low + int(i)
                entry = (int(scores[i]), -(1 << 63) if self.ids[doc] is None else -self.ids[doc], doc)
                if len(top) < k:
                    heapq.heappush(top, entry)
                else:
                    heapq.heappushpop(top, entry)
        return [(score, doc) for score, _, doc in top]


def _search(items: list[tuple], order: np.ndarray, k: int, n_docs: int, n_terms: int):
    """``items`` are (item key, term numbers, weights); ``order`` has each term's place by falling frequency."""
    # Nodes hold a value per term, so that many terms mean fewer documents in a tree.
    block_docs = min(BLOCK_DOCS, max(LEAF_DOCS, BLOCK_CELLS * LEAF_DOCS // max(1, len(order))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[TermTree]:
            held, docs, entries = [], 0, 0
            for batch in batches:
                held.append(batch)
                docs, entries = docs + len(batch), entries + len(batch.column(2).flatten())
                if docs >= block_docs or entries >= BLOCK_ENTRIES:
                    yield tree(held)
                    held, docs, entries = [], 0, 0
            if held:
                yield tree(held)

        def tree(held: list[pa.RecordBatch]) -> TermTree:
            table = pa.Table.from_batches(held).combine_chunks()
            terms, times = (table.column(c).combine_chunks() for c in (2, 3))
            sizes = terms.value_lengths().to_numpy()
            words = table.column(1).to_numpy()
            places, owner = order[terms.flatten().to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
            by_place = np.lexsort((places, owner))
            return TermTree(table.column(0).to_pylist(), 25 + 75 * words * n_docs // n_terms, sizes, places[by_place],
                            times.flatten().to_numpy()[by_place], len(order))

        for block in blocks():
            found = [(no, key, block.ids[doc], score) for no, (key, wanted, weights) in enumerate(items)
                     for score, doc in block.best(wanted, weights, k)]
            if found:
                columns = zip((pa.int32(), pa.int64(), pa.int64(), pa.int64()), zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for kind, c in columns], ["item", "item_id", "doc_id", "score"])

    return search


def _rank(found: DataFrame, k: int, *keys) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_pass(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    asked = [(key, Counter(t for part in term_slices(text) for t in part)) for key, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
    vectors = materialize(docs.select("doc_id", "text").mapInArrow(
        _count_terms(vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<bigint>"))
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term at most
        holders[row.term] = row["count"]
    order = np.empty(len(vocabulary), np.int64)
    order[np.argsort(-holders, kind="stable")] = np.arange(len(vocabulary))
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(holders[vocabulary[t]]) + 1)))
    wanted = [(key, order[[vocabulary[t] for t in terms]], np.array([times * weight(t) for t, times in terms.items()], np.int64))
              for key, terms in asked if terms]
    found = vectors.where(F.size("terms") > 0).mapInArrow(
        _search(wanted, order, k, n_docs, n_terms), "item int, item_id bigint, doc_id bigint, score bigint")
    # In two steps, so that no task ranks what all blocks found for an item.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    return _rank(_rank(found, k, "item", part), k, "item")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item, by the item's terms.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term weighs more the fewer documents
    have it, and adds less the longer a document is. With N documents that have a term, L terms in
    them all, n in a document, df documents with a term and tf its occurrences in the document:
    weight w = floor(1000 ln((2N + 2) / (2df + 1))), m = 25 + 75nN div L, and the score adds up
    w * (10^9 tf div (1000 tf + 8m)) over the item's terms, repeats included.

    Returns item_id, rank (from 1), doc_id and score, only with scores above 0; equal scores by
    rising doc_id. Null texts and texts without a term find nothing and are not found. Repeated
    documents are ranked each; items with equal id and text are one. Items are searched in passes of
    ``ITEMS_PER_PASS``, each over all documents.
    """
    spark = small_batches(docs.sparkSession)
    rows = [(r.item_id, r.text.encode()) for r in items.where("text IS NOT NULL").select("item_id", "text").distinct()
            .orderBy("item_id", "text").toLocalIterator()]
    out = spark.createDataFrame([], StructType([StructField("item_id", LongType()), StructField("rank", IntegerType()),
                                                StructField("doc_id", LongType()), StructField("score", LongType())]))
    for at in range(0, len(rows), ITEMS_PER_PASS):
        found = _search_pass(docs, rows[at:at + ITEMS_PER_PASS], k).select("item_id", "rank", "doc_id", "score")
        out = found if at == 0 else out.unionByName(found)
    return out
