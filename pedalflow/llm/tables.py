"""Intermediate tables, bounded key filters and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import work_dir

FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILTER_BITS = 1 << 27
_folders: dict[int, tuple[DataFrame, str]] = {}


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block when the query ends.

    Otherwise they stay until the memory of their plans is reclaimed, and a job
    of many steps keeps those of all its steps on disk.
    """
    before = spark.conf.get(FREE_SHUFFLES_KEY)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Later steps read the stored rows, also when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[id(stored)] = (stored, path)
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` wrote in this run, once later steps are stored."""
    for table in tables:
        _, path = _folders.pop(id(table))
        jvm = table.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Used words of a table of bits: their places, in ascending order, and their bits.
KeyBits = tuple[np.ndarray, np.ndarray]


def key_bits(keys: DataFrame, column: str) -> KeyBits:
    """The bits of every 64-bit key, gathered by Spark.

    Takes up to 32 MB for any number of keys, and less for few of them. A bit
    that is set may also stand for other keys.
    """
    place = F.col(column).bitwiseAND(FILTER_BITS - 1)
    bit = F.expr(f"shiftleft(1, cast({column} & 31 AS int))")
    with freed_shuffles(keys.sparkSession):
        rows = keys.where(F.col(column).isNotNull()).groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow().sort_by("word")
    return rows.column("word").to_numpy(), rows.column("bits").to_numpy().view(np.uint32)


def has_bit(chosen: KeyBits, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set by ``key_bits``."""
    places, bits = chosen
    if not len(places):
        return np.zeros(len(keys), bool)
    place = keys.astype(np.int64) & (FILTER_BITS - 1)
    word = (place >> 5).astype(np.int32)
    at = np.minimum(np.searchsorted(places, word), len(places) - 1)
    return (places[at] == word) & ((bits[at] >> (place & 31).astype(np.uint32)) & 1 == 1)


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the least node reachable.

    Takes the edges as columns ``a`` and ``b`` and returns ``node`` and
    ``root`` for every node of an edge between two different nodes. Alternates
    two steps until every node is tied to its root alone: every node's larger
    neighbours are tied to its least neighbour, then its smaller ones. The rounds
    grow with the logarithm of the number of nodes, and a node with many edges
    costs each task one partial minimum.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "components")
        # A node with several smaller neighbours, or with smaller and larger ones, isn't tied to its root alone.
        ends = now.select(F.col("a").alias("node"), F.lit(2).alias("ties")).unionByName(now.select(F.col("b").alias("node"), F.lit(0).alias("ties")))
        unsettled = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.min("ties").alias("least")).where("ties > 2 OR (ties = 2 AND least = 0)")
        if unsettled.isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
