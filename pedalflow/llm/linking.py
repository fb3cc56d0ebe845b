"""Exact links within candidate groups of texts, without comparing all pairs of a group.

A search for near-copies yields entries: keys that each stand for a group of
texts, such that any two texts at or above the threshold share a key. In each
group one text, the pivot, is compared with all others. Texts that remain apart are dealt out to smaller groups by rare shingles
that they would have to share, and each of those gets a pivot of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import components, discard, has_bit, key_bits, saved
from pedalflow.llm.words import WHITE_SPACE, hash_words, letter_values, mix, pieces, shingle_sets

#: A text's outline has a count for about every two to four of its shingles.
SHINGLES_PER_COUNT = 4
#: So many sets of a group may be compared with all others of it, and again so many in each further round.
FEW = 16
#: A shingle is common if at least one text in so many has it, and no fewer than ``COMMON_IN`` texts.
COMMON_SHARE = 1000
COMMON_IN = 10
#: A task adds up so many shingles at a time.
COUNTED = 1 << 20


def text_sets(piece: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets of a piece's texts (its last column) and a 64-bit key of each set."""
    shingles, first = shingle_sets(hash_words(piece.column(piece.num_columns - 1), letter_values(WHITE_SPACE)), size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])[first]
    return shingles, first, mix(np.diff(sums) + np.diff(first).astype(np.uint64)).astype(np.int64)


def long_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Arrow lists ``values[first[i]:first[i + 1]]`` of 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def outlines(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall into each of its buckets, a byte for each bucket."""
    found = []
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        buckets = 1 << max((stop - start) // SHINGLES_PER_COUNT, 4).bit_length()
        counts = np.bincount((shingles[start:stop] & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
        found.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
    return found


def may_link(left: bytes, right: bytes, n_left: int, n_right: int, percent: int) -> bool:
    """Whether two sets can reach the threshold, judged by their outlines."""
    if 100 * min(n_left, n_right) < percent * max(n_left, n_right):
        return False
    a, b = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    if max(a.max(), b.max()) == 255:  # a full counter may stand for more
        return True
    size = min(len(a), len(b))
    a, b = (x.reshape(-1, size).sum(0, dtype=np.int64) for x in (a, b))
    return (100 + percent) * int(np.minimum(a, b).sum()) >= percent * (n_left + n_right)


def totals(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different values and how often each occurs, for about ``COUNTED`` values at a time."""
    held, size = [], 0
    for values in chain(parts, [None]):
        if values is not None:
            held.append(values)
            size += len(values)
        if held and (values is None or size >= COUNTED):
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0


def shared_shingles(sets: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles that several of the given sets have, and how many do.

    About ``COUNTED`` shingles are added up at a time. One that stands alone
    among them is left out there: most shingles of a corpus are in no other text.
    """
    for values, counts in totals(sets):
        yield values[counts > 1], counts[counts > 1]


def repeated(counts: DataFrame) -> DataFrame:
    """The keys whose ``texts`` add up to several, and their sums.

    ``counts`` has a 64-bit key and ``texts``, for instance the :func:`totals` of
    all tasks. Nearly all keys of a corpus stand alone. Sorting them takes less
    memory than a table of all sums, and Spark can sort on disk.
    """
    key = counts.columns[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            keys, texts = (last[:0], held[:0]) if batch is None else (batch.column(i).to_numpy() for i in (0, 1))
            keys, texts = np.concatenate([last, keys]), np.concatenate([held, texts])
            if len(keys):
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                keys, texts = keys[starts], np.add.reduceat(texts, starts)
                if batch is not None:  # the next batch may go on with the last key
                    last, held, keys, texts = keys[-1:], texts[-1:], keys[:-1], texts[:-1]
            several = texts > 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[several]), pa.array(texts[several])], [key, "texts"])

    return counts.repartition(key).sortWithinPartitions(key).mapInArrow(add, f"{key} long, texts long")


def common_shingles(counts: DataFrame, total: int) -> np.ndarray:
    """The common shingles of ``total`` texts, in ascending order.

    ``counts`` has the ``shingle`` and ``texts`` of :func:`shared_shingles` from all tasks.
    """
    least = max(COMMON_IN, total / COMMON_SHARE)
    often = counts.groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least)
    return np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def shared_only(entries: DataFrame, *apart: str) -> DataFrame:
    """The entries whose rows differ in every column of ``apart``."""
    ends = [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in apart]
    mixed = entries.groupBy("entry").agg(*ends).where(" AND ".join(f"{c}.low != {c}.high" for c in apart)).select("entry")
    return entries.join(mixed, "entry", "left_semi")


def described(texts: DataFrame, size: int, nodes: DataFrame, outline: bool = False, among: DataFrame | None = None) -> DataFrame:
    """``node``, ``n`` and the shingles (or the outline) of the sets named in ``nodes``, stored.

    With ``among``, a table of shingles, most of the other ones are left out.
    """
    context = nodes.sparkSession.sparkContext
    chosen = context.broadcast(key_bits(nodes, "node"))
    listed = None if among is None else context.broadcast(key_bits(among, "shingle"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, first, keys = text_sets(piece, size)
                sizes = np.diff(first)
                taken = has_bit(chosen.value, keys) & (sizes > 0)
                held = np.repeat(taken, sizes)
                if listed is not None:
                    held[held] = has_bit(listed.value, shingles[held].view(np.int64))
                ends = np.concatenate([[0], np.cumsum(held)])[first]
                ends = np.concatenate([[0], ends[1:][taken]])
                shape = pa.array(outlines(shingles[held], ends), pa.binary()) if outline else long_lists(shingles[held], ends)
                yield pa.RecordBatch.from_arrays([pa.array(keys[taken]), pa.array(sizes[taken]), shape], ["node", "n", "shape"])

    rows = texts.select("text").mapInArrow(apply, "node long, n long, shape " + ("binary" if outline else "array<long>")).dropDuplicates(["node"])
    found = saved(rows, "outlines" if outline else "shingle-sets")
    chosen.destroy()
    if listed is not None:
        listed.destroy()
    return found


def repeated_shingles(texts: DataFrame, size: int, nodes: DataFrame) -> DataFrame:
    """``shingle`` and ``texts`` for the shingles that several texts of the sets in ``nodes`` have, stored.

    A task counts copies of a text once; those of other tasks count again.
    """
    chosen = nodes.sparkSession.sparkContext.broadcast(key_bits(nodes, "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, first, keys = text_sets(piece, size)
                sizes = np.diff(first)
                taken = has_bit(chosen.value, keys) & (sizes > 0)
                for i in np.flatnonzero(taken).tolist():
                    key = int(keys[i])
                    taken[i] = key not in seen
                    seen.add(key)
                if len(seen) > 1_000_000:
                    seen.clear()
                yield shingles[np.repeat(taken, sizes)].view(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, counts in totals(sets(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts)], ["shingle", "texts"])

    found = saved(repeated(texts.select("text").mapInArrow(counted, "shingle long, texts long")), "shingle-counts")
    chosen.destroy()
    return found


def _linked_pairs(texts: DataFrame, pairs: DataFrame, shapes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of ``node`` and ``pivot`` that reach the threshold, as ``a`` and ``b``.

    Outlines settle most pairs; the others are compared on their full sets.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("left", "right", "n_left", "n_right")), strict=True)
            yield batch.filter(pa.array([may_link(*row, percent) for row in rows], pa.bool_())).select(["node", "pivot"])

    outlined = pairs.join(shapes.toDF("node", "n_left", "left"), "node").join(shapes.toDF("pivot", "n_right", "right"), "pivot")
    left = saved(outlined.mapInArrow(possible, "node long, pivot long"), "pairs")
    nodes = left.select("node").unionByName(left.select(F.col("pivot").alias("node"))).distinct()
    sets = described(texts, size, nodes)
    both = left.join(sets.toDF("node", "n_left", "left"), "node").join(sets.toDF("pivot", "n_right", "right"), "pivot")
    shared = F.size(F.array_intersect("left", "right"))
    alike = 100 * shared >= percent * (F.col("n_left") + F.col("n_right") - shared)
    found = saved(both.where(alike).select(F.col("node").alias("a"), F.col("pivot").alias("b")), "links")
    discard(left, sets)
    return found


def rare_first(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The shingles that each of the given sets shares with others of them, rarest first.

    Returns ``node``, ``n``, ``lone`` (how many of its shingles stand in no
    other text; these would come before all others) and ``shingles``. Most
    shingles are lone, so they are counted first and never travel with a set.
    """
    counts = repeated_shingles(texts, size, nodes)
    held = described(texts, size, nodes, among=counts)
    order = F.transform(F.sort_array(F.collect_list(F.struct("texts", "shingle"))), lambda x: x["shingle"])
    shared = held.select("node", "n", F.explode("shape").alias("shingle")).join(counts, "shingle").groupBy("node", "n").agg(order.alias("shingles"))
    ranked = saved(shared.select("node", "n", (F.col("n") - F.size("shingles")).alias("lone"), "shingles"), "rare-shingles")
    discard(counts, held)
    return ranked


def _dealt_out(now: DataFrame, ranked: DataFrame, depth: int, percent: int) -> DataFrame:
    """Split entries by one more shingle that linked sets must have in common.

    Sets of sizes x and y that link share at least ``t = p (x + y) / (100 + p)``
    shingles. So, in any order, ``depth`` of the shared ones are among the first
    ``x - t + depth`` of one and ``y - t + depth`` of the other. A shingle at a
    given place therefore serves only for partners up to a certain size; where
    no set of the new entry is so small, it is left out.
    """
    rows = now.join(ranked, "node").withColumn("last", F.expr(f"cast(n - ceil({percent} * n / 100) + {depth} - 1 - lone AS int)"))
    rows = rows.where("last > place").select("entry", "node", "ties", "root", "n", "lone", F.expr("posexplode(slice(shingles, place + 2, last - place))").alias("at", "shingle"), "place")
    most = F.expr(f"(n - (lone + place + 1 + at) - 1 + {depth}) * {100 + percent} / {percent} - n + 1e-6")
    rows = rows.select(F.xxhash64("entry", "shingle").alias("entry"), "node", "ties", "root", "n", (F.col("place") + 1 + F.col("at")).cast("int").alias("place"), most.alias("most"))
    least = rows.groupBy("entry").agg(F.min("n").alias("least"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("entry", "least")
    return shared_only(rows.join(least, "entry").where("most >= least").select("entry", "node", "ties", "root", "place"), "root")


def linked_sets(texts: DataFrame, entries: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of shingle sets linked by ``percent`` of their union, as ``node`` and ``root``.

    ``texts`` has the texts as ``text``. ``entries`` has distinct rows of
    ``entry`` and ``node``, the key of a set by ``text_sets``; any two sets that
    link must share an entry. Sets without links aren't returned.

    Where all but ``FEW`` sets of an entry are linked already, those few are
    compared with all others. In any other entry only one, the pivot, is. Where sets of different groups remain, they are dealt out anew by
    their rarest shingles: two sets that link agree in one of those. Each
    further round asks for one more shingle in common, so groups of sets that
    don't link fall apart, and no round compares all pairs of a group.
    """
    spark = texts.sparkSession
    now = saved(shared_only(entries, "node"), "shared-entries")
    ties = now.groupBy("node").agg(F.count(F.lit(1)).alias("ties"))
    now = now.join(ties, "node").withColumn("root", F.col("node"))
    shapes = described(texts, size, now.select("node").distinct(), outline=True)
    roots, ranked, depth = None, None, 0
    while True:
        few = FEW * (1 + depth)
        groups = now.groupBy("entry", "root").agg(F.count(F.lit(1)).alias("sets"), F.max(F.struct("ties", "node", "root")).alias("first"))
        groups = groups.groupBy("entry").agg(F.max("first").alias("first"), F.sum("sets").alias("sets"), F.max(F.struct("sets", "root")).alias("main"))
        members = saved(now.join(groups, "entry"), "members")
        large = members.where(f"sets - main.sets > {few} AND node != first.node")
        some = members.where(f"sets - main.sets <= {few}")
        pairs = some.where("root != main.root").select("entry", F.col("node").alias("a"), "root").join(some.select("entry", F.col("node").alias("b"), F.col("root").alias("other")), "entry")
        pairs = pairs.where("root != other").select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("pivot"))
        pairs = pairs.unionByName(large.where("root != first.root").select("node", F.col("first.node").alias("pivot"))).distinct()
        found = _linked_pairs(texts, pairs, shapes, size, percent)
        if roots is None or not found.isEmpty():
            # Groups found before are tied to their roots; the links that made them aren't followed again.
            tied = None if roots is None else roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            roots = components(found if tied is None else found.unionByName(tied))
        now = large.drop("root", "first", "sets", "main").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        now = saved(shared_only(now, "root"), "apart")
        discard(members)
        if now.isEmpty():
            return roots
        if ranked is None:
            ranked = rare_first(texts, now.select("node").distinct(), size)
            now = now.select("node", "ties", "root").distinct().withColumns({"entry": F.lit(0).cast("long"), "place": F.lit(-1)})
        depth += 1
        now = saved(_dealt_out(now, ranked, depth, percent), "shared-entries")
        if now.isEmpty():
            return roots


def numbered_groups(indexed: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """A row for each text: the id, ``n_shingles`` and ``component_id``, the least id of its group.

    ``indexed`` has ``id``, ``n`` and ``node``, which is null for a text without words.
    """
    least = indexed.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first"))
    least = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    group = least.join(least.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
    return indexed.join(group, "node", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
