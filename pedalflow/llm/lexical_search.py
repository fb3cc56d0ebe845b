"""Ranked lexical search with blocks of similar texts for each term.

Texts are searched in shards. In a shard, every term's posting list is
clustered into blocks of similar texts. A block's summary has the greatest
weight of each term in it, so the sum over an item's terms bounds the score of
every text of the block. A block is passed over only if that bound lies below
the worst score still wanted; all others are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from pedalflow.llm.tables import saved
from pedalflow.llm.words import hash_words, letter_values, pieces
from pedalflow.session import read_table

#: Bytes between terms: ASCII characters that are neither letters nor digits.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Items and their terms that are searched in one pass over the texts.
PASS_ITEMS = 512
PASS_TERMS = 16_384
#: Weights that a shard's table holds; a shard has so many texts as fit.
SHARD_CELLS = 1 << 23
#: Texts in a block, about.
BLOCK_TEXTS = 32


#: The terms of the items of one pass: ascending hashes, and those of each item by number.
Terms = tuple[np.ndarray, list[np.ndarray]]


def item_terms(items: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """Distinct rows of ``item`` and ``term``, a 64-bit hash."""
    kind = items.schema[item_column].dataType

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), letter_values(SEPARATORS))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.texts())), pa.array(words.hashes.view(np.int64))], ["item", "term"])

    schema = T.StructType([T.StructField("item", kind), T.StructField("term", T.LongType())])
    return items.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).mapInArrow(apply, schema).distinct()


def _postings(texts: DataFrame, terms, kind: T.DataType) -> DataFrame:
    """Each text's length in terms, and which of the wanted terms it has how often."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value[0]
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = hash_words(piece.column(1), letter_values(SEPARATORS))
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                wanted = known[place] == words.hashes
                cells, counts = np.unique(words.texts()[wanted] * len(known) + place[wanted], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(piece) + 1) * len(known))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (cells % len(known), counts)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(words.first), pa.int64()), *lists], ["id", "n", "terms", "counts"])

    schema = T.StructType([T.StructField("id", kind), *T.StructType.fromDDL("n long, terms array<int>, counts array<int>").fields])
    return texts.mapInArrow(apply, schema)


def blocks(members: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster texts around some of them: the texts ordered by block, and where blocks start.

    ``places`` has a point for each text of the shard; each text goes to the
    centre that points most nearly the same way.
    """
    count = -(-len(members) // BLOCK_TEXTS)
    centres = places[members[np.arange(count) * len(members) // count]]
    nearest = np.argmax(places[members] @ centres.T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return members[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


class Search:
    """The best texts so far for each item, kept over the shards of a task."""

    def __init__(self, terms: Terms, weights: np.ndarray, most: int):
        self.items, self.weights, self.most = terms[1], weights.astype(np.float64), most
        self.best: list[list[tuple]] = [[] for _ in self.items]
        self.floor = np.ones(len(self.items))
        self.axes = np.random.default_rng(1).choice([-1.0, 1.0], (len(weights), 16))

    def add(self, ids: list, table: np.ndarray) -> None:
        """Search a shard; ``table`` has the part of each text's score that a unit of a term's weight gives.

        All sums are whole numbers below 2**53, so floats hold them exactly.
        """
        highest = table.max(0) * self.weights
        needed: dict[int, list[int]] = {}
        for item, own in enumerate(self.items):
            # Texts that have only the lightest terms can't reach the floor, so those lists aren't needed.
            order = own[np.argsort(highest[own], kind="stable")]
            for term in order[np.searchsorted(np.cumsum(highest[order]), self.floor[item]) :].tolist():
                needed.setdefault(term, []).append(item)
        places = (table * self.weights) @ self.axes
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        found: list[list[tuple[float, np.ndarray]]] = [[] for _ in self.items]
        for term, items in needed.items():
            members = np.flatnonzero(table[:, term])
            if not len(members):
                continue
            ordered, starts = blocks(members, places)
            columns = np.unique(np.concatenate([self.items[item] for item in items]))
            summary = np.maximum.reduceat(table[np.ix_(ordered, columns)], starts, axis=0)
            ends = np.append(starts[1:], len(ordered))
            for item in items:
                own = self.items[item]
                bounds = summary[:, np.searchsorted(columns, own)] @ self.weights[own]
                for block in np.flatnonzero(bounds >= self.floor[item]).tolist():
                    found[item].append((bounds[block], ordered[starts[block] : ends[block]]))
        for item, held in enumerate(found):
            held.sort(key=lambda x: -x[0])
            self._score(item, held, ids, table)

    def _score(self, item: int, held: list[tuple[float, np.ndarray]], ids: list, table: np.ndarray) -> None:
        own = self.items[item]
        seen = np.zeros(len(ids), bool)
        at = 0
        while at < len(held) and held[at][0] >= self.floor[item]:
            texts = np.unique(np.concatenate([x for _, x in held[at : at + 4]]))
            at += 4
            texts = texts[~seen[texts]]
            seen[texts] = True
            scores = table[np.ix_(texts, own)] @ self.weights[own]
            good = scores >= self.floor[item]
            if good.any():
                new = [(-score, ids[k] is not None, ids[k]) for score, k in zip(scores[good].tolist(), texts[good].tolist(), strict=True)]
                self.best[item] = sorted(self.best[item] + new, key=lambda x: x if x[1] else x[:2])[: self.most]
                if len(self.best[item]) == self.most:
                    self.floor[item] = max(1.0, -self.best[item][-1][0])


def _ranked(postings: DataFrame, terms, weights: np.ndarray, texts: int, length: int, most: int, kind: T.DataType) -> DataFrame:
    """The best texts of each task for each item, as ``number``, ``id`` and ``score``."""
    size = max(64, SHARD_CELLS // max(len(weights), 1))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), size):
                held.append(batch.slice(at, size))
                rows += len(held[-1])
                if rows >= size:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(terms.value, weights, most)
        for shard in shards(batches):
            shard = shard.combine_chunks()
            counts = shard.column("counts").combine_chunks()
            row = np.repeat(np.arange(len(shard)), counts.value_lengths().to_numpy())
            often = counts.flatten().to_numpy().astype(np.int64)
            spread = 50 + 50 * shard.column("n").to_numpy() * texts // length
            table = np.zeros((len(shard), len(weights)))
            table[row, shard.column("terms").combine_chunks().flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 20 * spread[row])
            search.add(shard.column("id").to_pylist(), table)
        rows = [(number, ident, int(-less)) for number, best in enumerate(search.best) for less, _, ident in best]
        numbers, ids, scores = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["number", "id", "score"])

    id_type = to_arrow_type(kind)
    schema = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("id", kind), T.StructField("score", T.LongType())])
    return postings.where("size(terms) > 0").mapInArrow(apply, schema)


def search_texts(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", most: int = 50) -> DataFrame:
    """Rank all texts for each item and return the ``most`` best ones.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. A term weighs more the fewer texts have it; repeats in a text count
    less and less, and less in long texts. Returns the item's id, ``rank`` (from
    1), the text's id and ``score``, which is above 0. Equal scores are ranked
    by ascending id, a null id first.

    Items under one id, or without one, count as one item with all their terms.
    Items or texts that are null or have no terms match nothing. Repeated texts
    are ranked each. Other columns are ignored. Many items take several passes,
    so the memory of a task stays bounded. A 64-bit hash stands for a term.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType
    wanted = saved(item_terms(items, item_column, item_text_column), "item-terms")
    sizes = wanted.agg(F.count_distinct(F.struct("item")), F.count(F.lit(1))).first()
    passes = max(1, -(-sizes[0] // PASS_ITEMS), -(-sizes[1] // PASS_TERMS))
    found = []
    for number in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).groupBy("item").agg(F.collect_set("term").alias("terms")).collect()
        if not rows:
            continue
        hashes = np.unique(np.concatenate([np.array(r["terms"], np.int64).view(np.uint64) for r in rows]))
        terms = spark.sparkContext.broadcast((hashes, [np.searchsorted(hashes, np.sort(np.array(r["terms"], np.int64).view(np.uint64))) for r in rows]))
        postings = saved(_postings(texts, terms, kind), "postings")
        count, length = postings.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not count:
            continue
        holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * holders.get(k, 0) + 1))) for k in range(len(hashes))], np.int64)
        names = spark.createDataFrame([(k, r["item"]) for k, r in enumerate(rows)], T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item", wanted.schema["item"].dataType)]))
        found.append(_ranked(postings, terms, weights, count, length, most, kind).join(F.broadcast(names), "number").select("item", "id", "score"))
    if not found:
        found = [spark.createDataFrame([], T.StructType([wanted.schema["item"], T.StructField("id", kind), T.StructField("score", T.LongType())]))]
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id"))
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 stored documents that match each benchmark item best."""
    return search_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
