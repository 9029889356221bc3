"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram binds the vectors of its letters,
rotated by their places, by multiplication. The trigram vectors of a text are added up
(bundled) to its profile, those of all texts of a language to the language's prototype. A text
gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from layerline.llm.batches import small_batches

DIMENSIONS = 1024
CODES = 251  # letters share this many vectors; those of one alphabet rarely meet
SLICE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every code point: 0 for what is no letter, else by its lower-case letter."""
    codes = np.zeros(sys.maxunicode + 1, np.int32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0]) % CODES + 1
    return codes


class TrigramProfiles:
    """Counts trigrams by column and keeps the bound vector of each trigram met so far."""

    def __init__(self, dimensions: int = DIMENSIONS):
        rng = np.random.default_rng(7)
        self.letters = rng.choice(np.array([-1, 1], np.int8), (CODES + 1, dimensions))
        self.forget()

    def forget(self) -> None:
        self.column = np.zeros((CODES + 1) ** 3, np.int32)  # 0: not met; untouched pages take no memory
        self.met = 1
        self.space = np.zeros((4096, self.letters.shape[1]), np.float32)

    @property
    def vectors(self) -> np.ndarray:
        """Bound vectors by column; column 0 stands for no trigram."""
        return self.space[:self.met]

    def counts(self, text: str) -> np.ndarray:
        """Trigram counts of a whole text; runs of other characters count as one space."""
        total = np.zeros(self.met, np.int64)
        for at in range(0, len(text), SLICE):
            points = np.frombuffer(f" {text[at:at + SLICE]} ".encode("utf-32-le", "replace"), "<u4")
            codes = letter_codes()[points]
            codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)]
            if len(codes) < 3:
                continue
            keys = (codes[:-2] * (CODES + 1) + codes[1:-1]) * (CODES + 1) + codes[2:]
            columns = self.column[keys]
            if not columns.all():
                self._learn(np.unique(keys[columns == 0]))
                columns = self.column[keys]
            found = np.bincount(columns, minlength=self.met)
            found[:len(total)] += total
            total = found
        return total

    def _learn(self, keys: np.ndarray) -> None:
        self.column[keys] = np.arange(len(keys)) + self.met
        first, second, third = keys // (CODES + 1) ** 2, keys // (CODES + 1) % (CODES + 1), keys % (CODES + 1)
        bound = np.roll(self.letters[first], 2, axis=1) * np.roll(self.letters[second], 1, axis=1) * self.letters[third]
        if self.met + len(keys) > len(self.space):
            self.space = np.concatenate([self.vectors, np.zeros((self.met + len(keys), self.space.shape[1]), np.float32)])
        self.space[self.met:self.met + len(keys)] = bound
        self.met += len(keys)


@lru_cache(maxsize=1)
def profiles() -> TrigramProfiles:
    """One per worker process; starts anew when many scripts have filled it."""
    return TrigramProfiles()


def _fresh_profiles(limit: int = 60_000) -> TrigramProfiles:
    if profiles().met > limit:
        profiles().forget()
    return profiles()


def learn_prototypes(examples: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language from all rows of (text, lang).

    Each task bundles its texts; tasks' bundles are added up by language and dimension, so the
    driver gets one vector per language. Languages without any letter get none.
    """
    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, np.ndarray] = {}
            known = _fresh_profiles()
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = known.counts(text.as_py())
                old = by_lang.get(lang, np.zeros(0, np.int64))
                counts[:len(old)] += old
                by_lang[lang] = counts
            for lang, counts in by_lang.items():
                vector = counts.astype(np.float64) @ known.vectors[:len(counts)]
                bundles[lang] = bundles.get(lang, 0) + vector
        langs = [lang for lang, v in bundles.items() for _ in v]
        values = np.concatenate([*bundles.values(), np.zeros(0)])
        places = np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(bundles))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(places), pa.array(values)], ["lang", "place", "value"])

    rows = (examples.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")).collect())
    prototypes = {r.lang: np.array([x.value for x in r.vector]) for r in sorted(rows, key=lambda r: r.lang)}
    return {lang: v / np.linalg.norm(v) for lang, v in prototypes.items() if v.any()}


def _compare(prototypes: dict[str, np.ndarray], keep_text: bool = False, names: tuple[str, str] = ("lang_pred", "score"),
             ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    langs = list(prototypes)
    kept = None if keep_text else -1
    matrix = np.array([prototypes[x] for x in langs], np.float32).reshape(len(langs), DIMENSIONS).T

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, scores = batch.column(batch.num_columns - 1), [], []
            for at in range(0, len(texts), 64):
                known = _fresh_profiles()
                counts = [known.counts(text.as_py() or "") for text in texts[at:at + 64]]
                table = np.zeros((len(counts), known.met), np.float32)
                for row, c in zip(table, counts):
                    row[:len(c)] = c
                bundled = table @ known.vectors
                norms = np.linalg.norm(bundled, axis=1)
                cosines = bundled @ matrix / np.maximum(norms, 1e-9)[:, None]
                for norm, row in zip(norms, cosines):
                    best = int(row.argmax()) if len(langs) and norm else None
                    found.append(UNKNOWN if best is None else langs[best])
                    scores.append(0.0 if best is None else min(1.0, max(0.0, float(row[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[:kept], *names])

    return compare


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that prototypes never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its text alone.

    Learns from the rows with a lang that are not held out. Returns doc_id, held_out, lang_pred
    (a learned lang, or ``und`` for a text that is null or has no letter, and for all texts if
    there is nothing to learn from) and score, the cosine cut to 0..1. Equal cosines go to the
    first lang by name. Repeated rows get equal answers; no rows give no rows.
    """
    small_batches(docs.sparkSession)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return rows.mapInArrow(_compare(prototypes), "doc_id bigint, held_out boolean, lang_pred string, score double")


def with_languages(docs: DataFrame, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """The rows of ``docs`` and what ``identify`` finds for them, in columns named ``lang`` and ``score``; the text is last but these."""
    small_batches(docs.sparkSession)
    rows = docs.select(*[c for c in docs.columns if c != "text"], "text")
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    schema = StructType([*rows.schema.fields, StructField(lang, StringType()), StructField(score, DoubleType())])
    return rows.mapInArrow(_compare(prototypes, True, (lang, score)), schema)
