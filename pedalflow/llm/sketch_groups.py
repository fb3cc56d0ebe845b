"""Near-duplicate detection by fast similarity sketches and banding.

A sketch has a fixed number of coordinates. In each round every shingle of a
text throws one hash value into one coordinate; the least value stays. Later
rounds only fill what is still empty, and from some round on all shingles go to
one coordinate each time, so every coordinate fills. Two sketches agree in a
coordinate with a chance equal to the similarity of the sets. Coordinates are
joined into bands; texts that agree in a band are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.linking import linked_sets, long_lists, numbered_groups, text_sets
from pedalflow.llm.tables import saved
from pedalflow.llm.words import mix, pieces
from pedalflow.session import read_table

#: Coordinates that must all agree for two texts to share a band.
BAND_ROWS = 4
#: Chance of two texts at the threshold to share no band.
MISSED = 1e-9
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with a chance of ``MISSED`` at most."""
    agree = (percent / 100) ** BAND_ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))


def sketches(shingles: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Sketches of ``length`` coordinates, one row for each set ``shingles[first[i]:first[i + 1]]``.

    Values of a round are greater than all of earlier rounds. An empty set has
    an empty sketch.
    """
    sizes = np.diff(first)
    table = np.full((len(sizes), length), EMPTY, np.uint64)
    cells = table.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = shingles
    for turn in range(2 * length):
        if not len(left):
            break
        values = mix(left ^ mix(np.array([turn + 1], np.uint64)))
        place = ((values >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).astype(np.int64) if turn < length else turn - length
        np.minimum.at(cells, owner * length + place, (np.uint64(turn) << np.uint64(48)) | (mix(values) >> np.uint64(16)))
        open_ = (table == EMPTY).any(1)[owner]
        left, owner = left[open_], owner[open_]
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    parts = table.reshape(len(table), -1, BAND_ROWS)
    keys = np.arange(parts.shape[1], dtype=np.uint64)[None, :]
    for k in range(BAND_ROWS):
        keys = mix(keys + mix(parts[:, :, k]))
    return keys


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate texts and tell which one of each group to keep.

    Words are runs without white space, A-Z in lower case; a text's set holds
    its distinct runs of ``size`` words, or its whole sequence if it is shorter.
    Two texts link when their sets share at least ``percent`` of their union,
    which is confirmed on the full sets. Returns a row for every row of
    ``documents``: the id, ``n_shingles``, ``component_id`` (the least id
    reachable over links) and ``kept``, true where both are equal. A text that
    is null or has no word has the size 0 and is kept. Repeated rows link like
    other copies; if they share the kept id, all of them are marked. Other
    columns are ignored. A 64-bit hash stands for each shingle and each set.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    bands = band_count(percent)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, first, keys = text_sets(piece, size)
                sizes = np.diff(first)
                found = band_keys(sketches(shingles, first, bands * BAND_ROWS))[sizes > 0]
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sizes), pa.array(keys, mask=sizes == 0), long_lists(found.reshape(-1), ends)], ["id", "n", "node", "bands"])

    indexed = saved(texts.mapInArrow(sketched, f"id {kind}, n long, node long, bands array<long>"), "sketches")
    entries = indexed.dropDuplicates(["node"]).select(F.explode("bands").alias("entry"), "node")
    roots = linked_sets(texts, entries, size, percent)
    return numbered_groups(indexed, roots, id_column).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all stored documents: five words, 85 percent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
