"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over the vocabulary
finds the longest token at every position in one pass. Encoding then goes left to right with
the longest match, takes a shorter one when two neighbouring tokens could not stand side by
side in a merged text, and steps back when none fits. Whether two tokens are compatible is
found once per pair by merging just their bytes. A sequence whose neighbours are all
compatible is the one that merging by rank gives, found in time linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.batches import small_batches

# The split pattern published with the vocabulary; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = float("inf")
REMEMBERED_PIECES = 400_000
REMEMBERED_PAIRS = 150_000
REMEMBERED_LENGTH = 64


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _Pieces(dict):
    """Ids of the pieces met so far; forgets all when full, so its memory is bounded."""

    def __init__(self, codec: BytePairCodec):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = self.codec.piece_ids(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes texts to ids and decodes ids, like merging by rank does."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=REMEMBERED_PAIRS)(self._compatible)
        self.halves = lru_cache(maxsize=None)(self._halves)  # one entry per token of the vocabulary
        self.split = regex.compile(PATTERN).findall
        self.pieces = _Pieces(self)

    def _halves(self, token: str) -> tuple[str, ...]:
        """The two parts of the last merge that makes a token; one part for a byte, three or more
        if merging never makes it."""
        parts = list(token)
        while len(parts) > 2:
            rank, i = min((self.ids.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring tokens apart.

        Follows the parts that touch the border while both tokens grow from bytes: the next
        merge on either side must come before one across the border. Of equal ranks, the
        leftmost merge comes first.
        """
        ends, begins = [left], [right]
        while len(ends[-1]) > 1:
            ends.append(self.halves(ends[-1])[-1])
        while len(begins[-1]) > 1:
            begins.append(self.halves(begins[-1])[0])
        while True:
            grow_left = self.ids[ends[-2]] if len(ends) > 1 else NEVER
            grow_right = self.ids[begins[-2]] if len(begins) > 1 else NEVER
            across = self.ids.get(ends[-1] + begins[-1], NEVER)
            if across < grow_left and across <= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            (ends if grow_left <= grow_right else begins).pop()

    def _tokens(self, piece: str) -> list[str]:
        if piece in self.ids:
            return [piece]
        longest = [1] * len(piece)
        for end, size in self.automaton.iter(piece):  # by end, so the last one at a start is the longest
            longest[end - size + 1] = size
        tokens: list[str] = []
        closed = bytearray(len(piece) + 1)  # positions from which no compatible rest was found
        at, size = 0, longest[0]
        while at < len(piece):
            while size:
                token = piece[at:at + size]
                if (not closed[at + size] and token in self.ids
                        and (self.compatible(tokens[-1], token) if tokens else len(self.halves(token)) < 3)):
                    break
                size -= 1
            if size:
                tokens.append(token)
                at += size
                size = longest[at] if at < len(piece) else 0
            else:
                closed[at] = 1
                size = len(tokens.pop())
                at -= size
        return tokens

    def piece_ids(self, piece: str) -> bytes:
        tokens = self._tokens(piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(tokens)}I", *map(self.ids.__getitem__, tokens))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text: doc_id, ids, n_tokens, ids_sha256, decoded_sha256.

    ``ids`` are little-endian unsigned 32-bit integers. They are decoded again, so that
    ``decoded_sha256`` equals the digest of the text if nothing is lost.

    ``ranks_path`` must be readable on every executor. A null text is an empty one and has no
    ids. Rows are encoded one by one, so repeated rows repeat; no rows give no rows.
    """
    small_batches(docs.sparkSession)
    path = ranks_path or default_ranks()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [codec(path).encode(text.as_py() or "") for text in batch.column(1)]
            decoded = [hashlib.sha256(codec(path).decode(i)).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "decoded_sha256"])

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary, decoded_sha256 string")
    return encoded.select("doc_id", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """What ``encode_texts`` returns without the ids: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return encode_texts(docs, ranks_path).drop("ids")
