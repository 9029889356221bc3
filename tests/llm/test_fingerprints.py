"""Closed syncmers and neighbouring documents against plain versions on made-up texts."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from layerline.llm import fingerprints

SCHEMA = "doc_id bigint, text string, next string, range int"


def _text(rng, n):
    return " ".join(rng.choice("kalo minus peras tovu zeta ñandú".split()) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [_text(rng, rng.randint(1, 60)) for _ in range(1500)]
    texts[3:12] = [None, "", " \n ", "one", "a b c d e f", "longwordwithoutanyspaceinside" * 9, "la " * 300, "🎉 é\x0bx", texts[20]]
    texts.append(_text(rng, 60_000))
    ids = sorted(rng.sample(range(10 ** 6), len(texts) - 3)) + [-7, 1 << 60, -(1 << 62)]
    return list(zip(ids, texts))


def _places(text):
    """Anchor places by the definition: a run of pairs whose least hash is at an edge."""
    units = [u.encode() for u in re.findall(r"[^\x20\x09-\x0D]{1,8}", text)]
    pairs = [xxhash.xxh64_intdigest(b, seed=xxhash.xxh64_intdigest(a, seed=42)) for a, b in zip(units, units[1:])]
    pairs = [p - (1 << 64) if p >> 63 else p for p in pairs]
    runs = [pairs[i:i + 5] for i in range(len(pairs) - 4)]
    return [i for i, r in enumerate(runs) if min(r) in (r[0], r[-1])] or [0] * bool(units)


def test_fingerprints_and_next_documents(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    falling = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text), (next_id, following) in zip(falling, falling[1:] + falling[:1]):
        text, following, row = text or "", following or "", got[doc_id]
        half = len(text) // 2
        assert row.n_chars == len(text) and row.edited == text[:len(text) - half] + following[:half]
        distances = [int(a, 16) >> 32 for a in row.fingerprint.split()]
        places = _places(text)
        assert distances == [0] * bool(places) + [b - a for a, b in zip(places, places[1:])]
        a, b = set(row.fingerprint.split()), set(got[next_id].fingerprint.split())
        assert row.near_next == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
    long = [r for r in got.values() if r.n_chars > 400 and "la la" not in r.edited]
    assert min(r.near_edited for r in long) > 0.25 and max(r.near_next for r in long) < 0.1


def test_passages_keep_their_anchors(spark):
    rng = random.Random(2)
    passage, before = _text(rng, 80), _text(rng, 33)
    found = spark.createDataFrame([(passage,), (before + " " + passage,)], "text string").select(
        fingerprints.as_text(fingerprints.anchors(F.col("text")))).collect()
    alone, inside = (r[0].split() for r in found)
    assert inside[-len(alone) + 1:] == alone[1:]


def test_rows_without_ids_repeated_rows_and_none(spark):
    texts = ["a", "b", "c", None, "b"]
    docs = spark.createDataFrame([(None if t != "a" else 5, t) for t in texts], "doc_id bigint, text string")
    got = fingerprints.with_next(docs).select("doc_id", "text", "next.text").collect()
    assert sorted(r[1] for r in got) == sorted(r[2] for r in got) == ["", "a", "b", "b", "c"]
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0
    alone = fingerprints.fingerprint_edits(docs.where("doc_id = 5")).first()
    assert (alone.edited, alone.near_next) == ("a", 1.0)
    same = spark.createDataFrame([(1, "x y"), (1, "x y"), (1, "w")], "doc_id bigint, text string")
    assert sorted(r[0] for r in fingerprints.with_next(same).select("next.text").collect()) == ["w", "x y", "x y"]
