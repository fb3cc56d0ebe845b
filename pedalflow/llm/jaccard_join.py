"""Similarity join of texts on the Jaccard index of their word n-grams.

Two sets of sizes a and b that reach the threshold differ in few shingles. A
hash deals all possible shingles out to more segments than that, so two such
sets must agree in at least one whole segment. Each text is therefore indexed
by the content of its segments, and only texts that share an entry are
compared, exactly. No pair at or above the threshold is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.linking import common_shingles, linked_sets, numbered_groups, repeated, shared_shingles, text_sets, totals
from pedalflow.llm.tables import discard, has_bit, key_bits, saved
from pedalflow.llm.words import mix, pieces
from pedalflow.session import read_table

#: Each band of set sizes reaches to this multiple of its least size.
BAND_GROWTH = 1.3
#: An exact comparison of two texts costs about as much as so many index entries.
PAIR_COST = 5
#: Sets over this size have no loose segments: those can't be left out where a
#: passage that many texts share fills them.
LOOSE_UP_TO = 100


@dataclass(frozen=True)
class Band:
    """How the pairs whose larger set has a size of ``low`` to ``high`` are indexed.

    Of the segments, ``exact`` must agree wholly, and ``loose`` ones, twice as
    wide, up to one shingle. A text whose thin segments (under two shingles
    that aren't common) number at most ``spare`` leaves them out of the index.
    """

    low: int
    high: int
    exact: int
    loose: int
    spare: int


def _tail(mean: float, most: int) -> float:
    """Chance that a Poisson count exceeds ``most``."""
    return max(0.0, 1 - sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(most + 1))) if mean > 0 else 0.0


def allocate(low: int, high: int, percent: int, texts: int) -> Band | None:
    """Choose the cheapest segments for a band of sizes in a corpus of ``texts``.

    Cost is the number of index entries of a text plus the expected
    comparisons with texts that agree only in segments with hardly a shingle.
    ``None`` if two different sets of these sizes can't reach the threshold.
    """
    differ = (100 - percent) * 2 * high // (100 + percent)
    if not differ:
        return None
    sizes, best = np.geomspace(max(1, low * percent / 100), high, 4), None
    for loose in range((differ + 2) // 2 + 1) if high <= LOOSE_UP_TO else [0]:
        for spare in sorted({0, 1, 2, 3, 4, 6, 8, *(differ * k // 20 for k in range(1, 11))}):
            exact = differ + 1 + spare - 2 * loose
            if exact < 0 or (exact == 0 and spare > 1):
                continue
            cost = 0.0
            for share in sizes / (exact + 2 * loose):
                shown = _tail(exact * math.exp(-share) * (1 + share), spare)
                alike = exact * (shown * math.exp(-share)) ** 2 + loose * (math.exp(-2 * share) * (1 + 2 * share)) ** 2
                cost += exact + loose * (1 + 2 * share) + PAIR_COST * texts * alike / 2
            if best is None or cost < best[0]:
                best = cost, Band(low, high, exact, loose, spare)
    return best[1]


def bands(percent: int, texts: int, largest: int) -> list[Band]:
    """Bands for all set sizes up to ``largest``."""
    found, low = [], 1
    while low <= largest:
        high = max(low, math.ceil(low * BAND_GROWTH) - 1)
        found.append(allocate(low, high, percent, texts))
        low = high + 1
    return [band for band in found if band]


def segment_entries(shingles: np.ndarray, first: np.ndarray, common: np.ndarray, band: Band, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of the sets that a band concerns, and the set each is of.

    ``common`` marks shingles that many texts have. Two sets with the same
    segment agree in what is thin, so both show it or neither needs it.
    """
    sizes = np.diff(first)
    own = np.flatnonzero((sizes <= band.high) & (100 * sizes >= percent * band.low) & (sizes > 0))
    if not len(own):
        return np.zeros(0, np.uint64), own
    sizes = sizes[own]
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(own)), sizes)
    at = np.arange(len(text)) - starts[text] + first[own][text]
    values = mix(shingles[at] + np.uint64(band.low))
    place = ((values >> np.uint64(32)) * np.uint64(band.exact + 2 * band.loose) >> np.uint64(32)).astype(np.int64)
    segment = np.where(place < band.exact, place, band.exact + (place - band.exact) // 2)
    count = band.exact + band.loose
    cell = text * count + segment
    held = np.bincount(cell[~common[at]], minlength=len(own) * count).reshape(len(own), count)
    sums = np.zeros(len(own) * count, np.uint64)
    np.add.at(sums, cell, mix(values))
    salt = mix(np.arange(count, dtype=np.uint64) + np.uint64(band.low << 20))
    thin = held < 2
    thin[:, band.exact :] = False
    hidden = thin & (thin.sum(1) <= band.spare)[:, None]
    entries = mix(sums.reshape(len(own), count) + salt)
    near = np.flatnonzero(segment >= band.exact)
    less = mix(sums[cell[near]] - mix(values[near]) + salt[segment[near]])
    return np.concatenate([entries[~hidden], less]), own[np.concatenate([np.nonzero(~hidden)[0], text[near]])]


def similar_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Group texts that are linked by similar n-grams of words.

    Words are runs without white space, A-Z in lower case; a text's set holds
    its distinct runs of ``size`` words, or its whole sequence if it is shorter.
    Two texts link when their sets share at least ``percent`` of their union.
    Returns a row for every row of ``documents``: the id, ``n_shingles`` and
    ``component_id``, the least id reachable over links. A text that is null or
    has no word has the size 0 and only itself. Repeated rows link like other
    copies. Other columns are ignored.

    Copies are merged before anything is compared. Texts that share an index
    entry are compared by :func:`pedalflow.llm.linking.linked_sets`, which
    misses no link. A 64-bit hash stands for a shingle and for a set.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    corpus = max(texts.count(), 1)
    made: dict[int, list[Band]] = {}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text; between them, rows that aren't texts: a shingle as ``node`` and in how many texts it is as ``n``."""
        rows: list[pa.RecordBatch] = []

        def sets() -> Iterator[np.ndarray]:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    shingles, first, keys = text_sets(piece, size)
                    sizes = np.diff(first)
                    columns = [piece.column(0), pa.array(sizes), pa.array(keys, mask=sizes == 0), pa.array(np.ones(len(sizes), bool))]
                    rows.append(pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "is_text"]))
                    yield shingles

        for shingles, counts in shared_shingles(sets()):
            kind = rows[0].column(0).type
            yield from rows
            rows.clear()
            columns = [pa.nulls(len(counts), kind), pa.array(counts), pa.array(shingles.view(np.int64)), pa.array(np.zeros(len(counts), bool))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "is_text"])

    def index(batches: Iterator[pa.RecordBatch], wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Index entries of each different set, by ``node``."""
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, first, keys = text_sets(piece, size)
                sizes = np.diff(first)
                fresh = np.zeros(len(keys), bool)
                for i, key in enumerate(keys.tolist()):
                    if key not in seen:
                        fresh[i] = True
                        seen.add(key)
                if len(seen) > 1_000_000:
                    seen.clear()
                reach = 1 << int(sizes.max(initial=0)).bit_length()
                if reach not in made:
                    made[reach] = bands(percent, corpus, 2 * reach)
                new = np.concatenate([[0], np.cumsum(np.where(fresh, sizes, 0))])
                mine = shingles[np.repeat(fresh, sizes)]
                usual = common_shared.value
                common = usual[np.minimum(np.searchsorted(usual, mine), len(usual) - 1)] == mine if len(usual) else np.zeros(len(mine), bool)
                for band in made[reach]:
                    entries, owners = segment_entries(mine, new, common, band, percent)
                    entries = entries.view(np.int64)
                    taken = wanted(entries)
                    if taken.any():
                        yield pa.RecordBatch.from_arrays([pa.array(entries[taken]), pa.array(keys[owners[taken]])], ["entry", "node"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The entries alone, counted among some texts at a time."""
        found = index(batches, lambda e: np.ones(len(e), bool))
        for entries, counts in totals(batch.column(0).to_numpy() for batch in found):
            yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts)], ["entry", "texts"])

    sizes = saved(texts.mapInArrow(measured, f"id {kind}, n long, node long, is_text boolean"), "text-sizes")
    indexed = sizes.where("is_text").drop("is_text")
    counts = sizes.where("NOT is_text").select(F.col("node").alias("shingle"), F.col("n").alias("texts"))
    common_shared = spark.sparkContext.broadcast(common_shingles(counts, corpus))
    found = texts.select("text").mapInArrow(listed, "entry long, texts long")
    frequent = spark.sparkContext.broadcast(key_bits(repeated(found), "entry"))
    entries = saved(texts.select("text").mapInArrow(lambda x: index(x, lambda e: has_bit(frequent.value, e)), "entry long, node long").distinct(), "entries")
    frequent.destroy()
    common_shared.destroy()
    roots = linked_sets(texts, entries, size, percent)
    discard(entries)
    return numbered_groups(indexed, roots, id_column)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all stored documents."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
