"""Removal of benchmark passages from training texts.

The benchmark's items form a generalised suffix automaton over words. The words
of a text run through it, which gives the longest passage of any item that ends
at each word. Passages of at least a window's length are marked and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.tables import saved
from pedalflow.llm.words import hash_words, letter_values, pieces
from pedalflow.session import read_table

#: Bytes between words of letters, digits and characters beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Texts of items that one automaton holds; more items take further passes.
BLOCK_BYTES = 1 << 20
#: Longer items are cut into parts that overlap, so that no window is lost.
PART_WORDS = 2000


class Passages:
    """Generalised suffix automaton of items given as arrays of word hashes.

    Each state stands for passages that end at the same places. ``items`` has
    the items of each window's state; ``window_state`` leads there from a longer
    passage, and ``short_state`` to the longest whole item below a window's length.
    """

    def __init__(self, names: list[str | None], texts: list[np.ndarray], window: int):
        self.window = window
        self.shortest = min([window, *map(len, texts)])
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
        numbers = [np.searchsorted(self.words, text) for text in texts]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(x[:-1] * len(self.words) + x[1:] for x in numbers)]))
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.sizes = [-1], [0]
        ends = []
        for text in numbers:
            state = 0
            for word in text.tolist():
                state = self._extend(state, word)
            ends.append(state)
        self.items: dict[int, set[str]] = {}
        short = set()
        for name, text, end in zip(names, numbers, ends, strict=True):
            held = [end] if len(text) < window else []
            short.update(held)
            state = 0
            for k, word in enumerate(text.tolist()):
                state = self.steps[state][word]
                if k + 1 >= window:
                    held.append(self._window_of(state))
            for state in held:
                self.items.setdefault(state, set()).update([] if name is None else [name])
        self.window_state, self.short_state = [0] * len(self.links), [0] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.sizes.__getitem__):
            above = self.links[state]
            self.window_state[state] = self.window_state[above] or (state if self.sizes[state] >= window else 0)
            self.short_state[state] = state if state in short else self.short_state[above]

    def _window_of(self, state: int) -> int:
        while self.sizes[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def _add(self, size: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.sizes.append(size)
        self.links.append(link)
        return len(self.links) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the passage that ends with ``word`` after that of ``last``."""
        new = -1 if word in self.steps[last] else self._add(self.sizes[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.links[at]
        if at < 0:
            return new
        target = self.steps[at][word]
        if self.sizes[target] > self.sizes[at] + 1:  # shorter passages get a state of their own
            part = self._add(self.sizes[at] + 1, dict(self.steps[target]), self.links[target])
            self.links[target] = part
            while at >= 0 and self.steps[at].get(word) == target:
                self.steps[at][word] = part
                at = self.links[at]
            target = part
        if new < 0:
            return target
        self.links[new] = target
        return new

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words that windows cover, and the states of those windows."""
        spans, found = [], set()
        steps, links, sizes = self.steps, self.links, self.sizes
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = links[state]
                length = sizes[state]
            state = steps[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                spans.append((end - length, end))
                found.add(self.window_state[state])
            below = state if length == sizes[state] else links[state]
            short = self.short_state[below] if below > 0 else 0
            if short:
                spans.append((end - sizes[short], end))
            while short:
                found.add(short)
                short = self.short_state[links[short]]
        return spans, found


def _item_parts(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Words of the items, joined by spaces, in parts of bounded length."""
    lower = F.translate(F.col(text_column).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select(F.col(id_column).cast("string").alias("item"), F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0).alias("words")).where("size(words) > 0")
    return words.select("item", F.explode(F.expr(f"transform(sequence(0, greatest(size(words) - {window}, 0), {PART_WORDS}), i -> array_join(slice(words, i + 1, {PART_WORDS + window - 1}), ' '))")).alias("text"))


def mark_passages(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = 10, cut: bool = True) -> DataFrame:
    """Find the windows of benchmark items in every text and cut them out.

    A window is a run of ``window`` words of an item, or a whole item of fewer
    words. Returns for every row the id (of any type, also a struct of all
    columns), ``n_words``, ``n_hit`` (words inside an occurring window),
    ``items`` (ids of the items with such windows, as sorted strings) and, with
    ``cut``, ``clean_text``: the text without the hit words and what stands
    between them. A null or empty text has no words; a null text stays null.
    Items without words match nothing; an item without an id marks words but
    isn't listed. Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    parts = saved(_item_parts(items, item_column, item_text_column, window), "benchmark-parts")
    total = parts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    now = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = now.schema["id"].dataType
    now = now.select("id", "text", F.lit(None).cast("long").alias("n_words"), F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        held = parts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        words = hash_words(held.column("text").combine_chunks(), letter_values(SEPARATORS)) if len(held) else None
        texts = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)] if words else []
        passages = spark.sparkContext.broadcast(Passages(held.column("item").to_pylist(), texts, window))
        last = block == blocks - 1
        found = _scan(now, passages, kind, last, cut)
        now = found if last else saved(found, "benchmark-marks")
    return now.withColumnRenamed("id", id_column)


def _scan(marked: DataFrame, passages, kind: T.DataType, last: bool, cut: bool) -> DataFrame:
    """One pass over the texts with one automaton; the last one sums up the marks."""
    output = "n_words long, n_hit long, items array<string>" + ", clean_text string" * cut if last else "text string, n_words long, hits binary, items array<string>"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: Passages = passages.value
        values = letter_values(SEPARATORS)
        for batch in batches:
            for part in pieces(batch, "text"):
                words = hash_words(part.column(1), values)
                number, counts = _hits(automaton, words)
                hits, items = number, [set(x or ()) | counts.get(i, set()) for i, x in enumerate(part.column(4).to_pylist())]
                for i, before in enumerate(part.column(3)):
                    if before.is_valid:
                        hits[words.first[i] : words.first[i + 1]] |= np.unpackbits(np.frombuffer(before.as_py(), np.uint8), count=words.first[i + 1] - words.first[i]).astype(bool)
                listed = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
                sizes = pa.array(np.diff(words.first), pa.int64())
                if last:
                    sums = np.concatenate([[0], np.cumsum(hits)])[words.first]
                    columns = {"id": part.column(0), "n_words": sizes, "n_hit": pa.array(np.diff(sums), pa.int64()), "items": listed}
                    if cut:
                        columns["clean_text"] = _without(part.column(1), words, hits, np.diff(sums))
                else:
                    bits = [np.packbits(hits[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                    columns = {"id": part.column(0), "text": part.column(1), "n_words": sizes, "hits": pa.array(bits, pa.binary()), "items": listed}
                yield pa.RecordBatch.from_pydict(columns)

    return marked.mapInArrow(apply, T.StructType([T.StructField("id", kind), *T.StructType.fromDDL(output).fields]))


def _hits(automaton: Passages, words) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Marks of the hit words, and the items found in each text.

    Only runs in which each pair of neighbours stands somewhere in an item go
    through the automaton.
    """
    hits = np.zeros(len(words.hashes), bool)
    found: dict[int, set[str]] = {}
    if not len(automaton.words) or not len(hits):
        return hits, found
    places = np.minimum(np.searchsorted(automaton.words, words.hashes), len(automaton.words) - 1)
    known = automaton.words[places] == words.hashes
    tied = np.zeros(len(hits), bool)
    tied[1:] = known[1:] & known[:-1]
    tied[words.first[:-1][words.first[:-1] < len(hits)]] = False
    near = np.flatnonzero(tied)
    keys = places[near - 1] * len(automaton.words) + places[near]
    tied[near] = np.isin(keys, automaton.pairs)
    starts = np.flatnonzero(~tied)
    ends = np.append(starts[1:], len(hits))
    long = known[starts] & (ends - starts >= automaton.shortest)
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        spans, states = automaton.find(places[start:end].tolist())
        for a, b in spans:
            hits[start + a : start + b] = True
        if states:
            text = int(np.searchsorted(words.first, start, "right")) - 1
            found.setdefault(text, set()).update(*(automaton.items[state] for state in states))
    return hits, found


def _without(texts: pa.Array, words, hits: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts without each run of hit words."""
    cleaned = texts.to_pylist()
    for i in np.flatnonzero(counts):
        first, end = words.first[i], words.first[i + 1]
        edges = np.diff(np.concatenate([[0], hits[first:end].astype(np.int8), [0]]))
        at, kept = words.offsets[i], []
        for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
            kept.append(words.raw[at : words.starts[first + a]].tobytes())
            at = words.ends[first + b - 1]
        kept.append(words.raw[at : words.offsets[i + 1]].tobytes())
        cleaned[i] = b"".join(kept).decode()
    return pa.array(cleaned, pa.string())


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words and found benchmark items of every stored document."""
    found = mark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), cut=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
