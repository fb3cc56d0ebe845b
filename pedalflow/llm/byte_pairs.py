"""Byte-pair encoding of texts into token ids, and decoding of ids into bytes.

A text is split into pieces. A minimal perfect hash finds a piece that is a
token itself; the others are merged byte by byte, lowest rank first, with a
heap over a linked list of parts.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.words import pieces
from pedalflow.session import read_table

#: How texts are split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a task remembers; it starts anew beyond that.
REMEMBERED = 400_000

_MASK = (1 << 64) - 1


def _spread(h: int, seed: int, size: int) -> int:
    x = (h ^ (seed * 0x9E3779B97F4A7C15)) & _MASK
    return ((x ^ (x >> 31)) * 0xBF58476D1CE4E5B9 & _MASK) * size >> 64


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys take exactly n places.

    Keys are dealt to buckets. Starting with the fullest, each bucket gets the
    first seed that sends its keys to free places; one of a single key just
    stores a free place, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        import xxhash

        self.keys: list[bytes] = [b""] * len(keys)
        self.numbers = [0] * len(keys)
        self.seeds = [0] * max(1, len(keys) // 3)
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.seeds]
        for number, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append((h, number))
        taken, free = bytearray(len(keys)), 0
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            held = buckets[b]
            if len(held) > 1:
                seed = 1
                while len({p for h, _ in held if not taken[p := _spread(h, seed, len(keys))]}) < len(held):
                    seed += 1
                self.seeds[b], places = seed, [_spread(h, seed, len(keys)) for h, _ in held]
            elif held:
                while taken[free]:
                    free += 1
                self.seeds[b], places = -1 - free, [free]
            else:
                continue
            for place, (_, number) in zip(places, held, strict=True):
                taken[place], self.keys[place], self.numbers[place] = 1, keys[number], number

    def get(self, key: bytes) -> int | None:
        """The number of ``key`` in the list that the hash was made of."""
        import xxhash

        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % len(self.seeds)]
        place = -1 - seed if seed < 0 else _spread(h, seed, len(self.keys)) if self.keys else 0
        return self.numbers[place] if self.keys and self.keys[place] == key else None


class BytePairs:
    """A vocabulary of byte strings, in the order of their merge ranks."""

    def __init__(self, tokens: list[bytes], ids: list[int]):
        self.tokens = dict(zip(ids, tokens, strict=True))
        self.ids = ids
        self.hash = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """Read a rank file: a token in base64 and its id on each line."""
        with open(path, "rb") as lines:
            pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
        return cls([token for _, token in pairs], [rank for rank, _ in pairs])

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of a text."""
        whole = self.hash.get(piece)
        return [self.ids[whole]] if whole is not None else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts, lowest rank first; ``after`` and ``before`` link the parts."""
        rank_of, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, at, at + 2) for at in range(n - 1) if (rank := rank_of(piece[at : at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle >= end or after[middle] != end:
                continue  # a part has changed since
            after[start], after[middle], before[end] = end, n + 1, start
            if end < n and (rank := rank_of(piece[start : after[end]])) is not None:
                heapq.heappush(heap, (rank, start, after[end]))
            if start and (rank := rank_of(piece[before[start] : end])) is not None:
                heapq.heappush(heap, (rank, before[start], end))
        found, start = [], 0
        while start < n:
            found.append(self.ids[self.ranks[piece[start : after[start]]]])
            start = after[start]
        return found


def encode(documents: DataFrame, vocabulary: BytePairs, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text; special tokens count as ordinary text.

    Returns the id and ``tokens``, the ids as little-endian unsigned 32-bit
    integers in one binary value, for every row, in any order. A null text is
    encoded like an empty one. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        class Known(dict):
            def __missing__(self, piece: str) -> bytes:
                if len(self) >= REMEMBERED:
                    self.clear()
                ids = shared.value.encode_piece(piece.encode())
                packed = struct.pack(f"<{len(ids)}I", *ids)
                if len(piece) < 200:
                    self[piece] = packed
                return packed

        known, split = Known(), regex.compile(pattern).findall
        for batch in batches:
            for part in pieces(batch, "text"):
                tokens = [b"".join(map(known.__getitem__, split(text or ""))) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())], ["id", "tokens"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(apply, f"id {texts.schema['id'].dataType.simpleString()}, tokens binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary: BytePairs, tokens_column: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that each row's token ids stand for; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    at = encoded.columns.index(tokens_column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(apply, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of all documents.

    Without ``rank_file``, the folder in ``TOKENIZER_DIR`` has it.
    """
    vocabulary = BytePairs.read(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return rows.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
