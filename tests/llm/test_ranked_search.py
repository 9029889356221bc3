"""Ranked search against scores of all pairs on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from layerline.llm import ranked_search

SCHEMA = "doc_id bigint, text string, score int, item_id int"


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs, items, k=10):
    vectors = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, length = len(vectors), sum(sum(v.values()) for _, v in vectors)
    df = Counter(t for _, v in vectors for t in v)
    out = set()
    for item, text in items:
        found = []
        for doc_id, v in vectors:
            m = 25 + 75 * sum(v.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * v[t] // (1000 * v[t] + 8 * m))
                        for t in _terms(text))
            found += [(-score, doc_id)] * (score > 0)
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)}
    return out


def _text(rng, n):
    return " ".join(rng.choice(["The", "of", "a1", "É", "x-y", "ßa"]) if rng.random() < 0.4 else f"W{int(rng.paretovariate(0.5)) % 3000}"
                    for _ in range(n))


def test_equals_the_scores_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(i, _text(rng, rng.randint(1, 80))) for i in range(2500)]
    docs += [(3000 + i, docs[7][1]) for i in range(40)] + [(4000, None), (4001, ""), (4002, "-- !"), (4003, _text(rng, 40_000))]
    items = [(i, _text(rng, rng.randint(1, 30))) for i in range(30)] + [(90, docs[7][1]), (91, None), (92, "?"), (93, "nowhere else")]
    got = ranked_search.search(spark.createDataFrame([(*d, 1, 1) for d in docs], SCHEMA).repartition(3),
                               spark.createDataFrame(items + items[:2], "item_id bigint, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _ranked(docs, items)


def test_several_passes_small_slices_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 2)
    docs, items = [(i, f"a{i % 3} b{i % 5} c") for i in range(50)], [(i, f"a{i} b{i} b{i}") for i in range(5)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    assert {tuple(r) for r in ranked_search.search(frame, asked, 4).collect()} == _ranked(docs, items, 4)
    assert ranked_search.search(frame.limit(0), asked).count() == ranked_search.search(frame, asked.limit(0)).count() == 0
    monkeypatch.setattr(ranked_search, "SLICE", 5)
    text = "aB cde, fghijklmno é p-q " * 20
    assert [t.decode() for part in ranked_search.term_slices(text.encode()) for t in part] == _terms(text)


def test_tree_skips_documents_that_cannot_win():
    rng = np.random.default_rng(0)
    sizes = np.full(4000, 3)
    terms = np.sort(np.stack([rng.integers(0, 4, 4000), rng.integers(4, 40, 4000), rng.integers(40, 400, 4000)]).T).ravel()
    tree = ranked_search.TermTree(list(range(4000)), np.full(4000, 100), sizes, terms, np.ones(12_000, np.int64), 400)
    assert len(tree.ranges) > 4000 / ranked_search.LEAF_DOCS and tree.ranges[0] == (0, 4000)
    leaves = sorted(r for r, c in zip(tree.ranges, tree.children) if not c)
    assert [a for a, _ in leaves[1:]] == [b for _, b in leaves[:-1]] and leaves[-1][1] == 4000
    bounds = tree.highest[:, [1, 20, 300]] @ np.array([1, 10, 1000])
    scores = [s for s, _ in tree.best(np.array([1, 20, 300]), np.array([1, 10, 1000]), 3)]
    assert (bounds >= min(scores)).mean() < 0.5
