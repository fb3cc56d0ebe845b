"""Numbers of word pieces in texts, by greedy longest match, without the pieces.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the
place reached after the longest matches so far have been taken off, and a
number computed beforehand says how many those are. So each byte of a word is
read once, however the pieces overlap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.words import pieces
from pedalflow.session import read_table

#: How lower-case text is split into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
WORD_END = 256
REMEMBERED = 400_000


class LongestMatch:
    """Automaton over sequences of bytes that end in ``WORD_END``."""

    def __init__(self, vocabulary: list[tuple[int, ...]]):
        self.next: dict[int, int] = {}
        self.links, self.popped, final = [-1], [0], {0: False}
        order: list[tuple[int, int, int]] = []
        for piece in vocabulary:
            node = 0
            for symbol in piece:
                key = node * 257 + symbol
                if key not in self.next:
                    self.next[key] = len(self.links)
                    self.links.append(-1)
                    self.popped.append(0)
                node = self.next[key]
            final[node] = node > 0
        depth = {0: 0}
        for key, node in self.next.items():  # parents come before their children
            depth[node] = depth[key // 257] + 1
            order.append((depth[node], key, node))
        for _, key, node in sorted(order):
            parent, symbol = divmod(key, 257)
            if final.get(node):
                self.links[node], self.popped[node] = 0, 1
                continue
            at, count = self.links[parent], self.popped[parent]
            while at >= 0 and at * 257 + symbol not in self.next:
                count += self.popped[at]
                at = self.links[at]
            if at >= 0:
                self.links[node], self.popped[node] = self.next[at * 257 + symbol], count

    @classmethod
    def read(cls, path: str) -> LongestMatch:
        """Read a tokenizer file with a vocabulary of byte characters and ``</w>`` at word ends."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(path, encoding="utf-8") as file:
            tokens = json.load(file)["model"]["vocab"]
        found = []
        for token in tokens:
            end = token.endswith("</w>") and token != "</w>"
            letters = token[: -4 if end else None]
            if letters and all(c in byte for c in letters) and not (letters.startswith("<|") and len(letters) > 4):
                found.append((*(byte[c] for c in letters), *[WORD_END] * end))
        return cls(found)

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell counts as one.

        A last piece without a word-end form leaves only the end mark, which is no piece.
        """
        step, links, popped = self.next, self.links, self.popped
        node = total = 0
        for symbol in (*word, WORD_END):
            while node * 257 + symbol not in step:
                total += popped[node]
                node = links[node]
                if node < 0:
                    return 1
                if node == 0 and symbol == WORD_END and WORD_END not in step:
                    return total
            node = step[node * 257 + symbol]
        while node:
            total += popped[node]
            node = links[node]
            if node < 0:
                return 1
        return total


def count_pieces(documents: DataFrame, automaton: LongestMatch, id_column: str = "doc_id", text_column: str = "text", pattern: str = WORD_PATTERN) -> DataFrame:
    """Count the words and word pieces of every text, in lower case.

    Returns the id, ``n_words`` and ``n_tokens`` for every row; a null text has
    none. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        class Known(dict):
            def __missing__(self, word: str) -> int:
                if len(self) >= REMEMBERED:
                    self.clear()
                self[word[:]] = number = shared.value.count(word.encode())
                return number

        known, split = Known(), regex.compile(pattern).findall
        for batch in batches:
            for part in pieces(batch, "text"):
                words, tokens = [], []
                for text in part.column(1).to_pylist():
                    found = split((text or "").lower())
                    words.append(len(found))
                    tokens.append(sum(map(known.__getitem__, found)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(apply, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_tokens long").withColumnRenamed("id", id_column)


def document_piece_counts(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Word and piece counts of all stored documents.

    Without ``vocabulary_file``, the folder in ``TOKENIZER_DIR`` has it.
    """
    automaton = LongestMatch.read(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return count_pieces(read_table(spark, tables_dir, "documents"), automaton)
