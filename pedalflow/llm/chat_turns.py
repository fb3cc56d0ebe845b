"""Chats repaired to legal turns and rendered for training.

A legal chat may start with a system turn; then user and assistant alternate,
starting with the user. A turn that doesn't fit is joined to the one before it,
gets another role, or is preceded by empty turns. Dynamic programming over the
roles finds the cheapest repair of each whole chat.

Turns are sorted over all tasks, so a chat of any length spreads over several.
Tasks sum up what a chat's part costs between any two roles; from these few
numbers follows the role at which each task takes over.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import saved
from pedalflow.session import read_table

ROLES = ("", "system", "user", "assistant")
#: Other names of roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
#: Roles that may follow each; a chat begins after the first.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Cost of joining a turn to the one before, of an empty turn and of another role; a role that isn't known costs little.
JOIN, EMPTY, RELABEL, NAME = 1, 2, 3, 1

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _steps() -> dict[tuple[int, int], list[tuple[int, int, tuple[int, ...]]]]:
    """For a state and a given role: each role to go on with, its cost and the empty turns before it."""
    steps = {}
    for state in FOLLOWS:
        ways = {role: (0, ()) for role in FOLLOWS[state]}
        for empty in FOLLOWS[state]:
            for role in FOLLOWS[empty]:
                ways.setdefault(role, (EMPTY, (empty,)))
        if state:
            ways[state] = (JOIN, ())
        for given in range(4):
            steps[state, given] = [(role, cost + (0 if role == given else RELABEL if given else NAME), empty) for role, (cost, empty) in sorted(ways.items())]
    return steps


STEPS = _steps()


def costs(roles: list[int], state: int) -> tuple[list[float], list[dict[int, tuple[int, tuple[int, ...]]]]]:
    """Least cost from ``state`` to each role after these turns, and the way back for each turn."""
    now, ways = [math.inf] * 4, []
    now[state] = 0
    for given in roles:
        after, back = [math.inf] * 4, {}
        for before in range(4):
            if now[before] < math.inf:
                for role, cost, empty in STEPS[before, given]:
                    if now[before] + cost < after[role]:
                        after[role], back[role] = now[before] + cost, (before, empty)
        now = after
        ways.append(back)
    return now, ways


def repair(roles: list[int], state: int = 0, end: int | None = None) -> list[tuple[int, int, tuple[int, ...]]]:
    """For each turn: the role before it, its own, and the empty turns put before it."""
    now, ways = costs(roles, state)
    at = min(range(4), key=now.__getitem__) if end is None else end
    found = []
    for back in reversed(ways):
        before, empty = back[at]
        found.append((before, at, empty))
        at = before
    return found[::-1]


def _chats(names: list[str | None]) -> list[tuple[int, int]]:
    """Runs of turns of the same chat; a turn without a chat is one of its own."""
    starts = [i for i, name in enumerate(names) if not i or name is None or name != names[i - 1]]
    return list(zip(starts, [*starts[1:], len(names)], strict=True))


def _meetings(parts: list[dict]) -> dict[int, tuple[int, int | None, bool]]:
    """For each part: the role it takes over, the role it hands on, and whether its last chat goes on."""
    found = {x["part"]: [0, None, False] for x in parts}
    chain: list[tuple[int, list[float]]] = []

    def settle() -> None:
        now, ways = [0, math.inf, math.inf, math.inf], []
        for _, table in chain:
            best = [min((now[a] + table[4 * a + b], a) for a in range(4)) for b in range(4)]
            now, ways = [cost for cost, _ in best], [*ways, [a for _, a in best]]
        at = min(range(4), key=now.__getitem__)
        for k in range(len(chain) - 1, 0, -1):
            at = ways[k][at]
            found[chain[k][0]][0] = at
            found[chain[k - 1][0]][1:] = [at, True]

    for before, x in zip([None, *parts], parts):
        goes_on = before is not None and x["first"] is not None and before["last"] == x["first"]
        if not goes_on:
            settle()
            chain = []
        elif before["chats"] > 1:
            chain = [(before["part"], before["tail"])]
        if goes_on or x["chats"] == 1:
            chain = [*chain, (x["part"], x["head"])]
        if goes_on and x["chats"] > 1:
            settle()
            chain = []
    settle()
    return {part: tuple(x) for part, x in found.items()}


def format_chats(turns: DataFrame, chat_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Repair the roles of every chat and render its turns.

    Returns for every row the chat, turn and given role, with ``place`` (the
    order of all turns), ``new_role``, ``joined`` (to the turn before),
    ``n_empty`` (empty turns put before it) and ``rendered``; the rendered
    pieces of a chat, put together by ``place``, are the whole formatted chat.
    A chat may end with any turn. A null text is empty, a turn without a chat
    is a chat of its own, turns without a number come last, and repeated rows
    are turns like others. Marks of the format within a text are taken apart.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col(chat_column).alias("chat"), F.col(turn_column).alias("turn"), F.col(role_column).cast("string").alias("role"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({"hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = [F.col("chat"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("hash"), F.col("row")]
    rows = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    given = F.lower(F.trim("role"))
    number = F.coalesce(*[F.when(given.isin(role, *(a for a, b in ALIASES.items() if b == role)), i) for i, role in enumerate(ROLES) if i], F.lit(0))
    rows = saved(rows.select("chat", "turn", "role", "text", number.alias("given"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "chat-turns")
    roles = rows.select("part", "place", F.col("chat").cast("string").alias("chat"), "given")

    def sum_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        names, given = table.column("chat").to_pylist(), table.column("given").to_pylist()
        chats = _chats(names)
        ends = [[cost for state in range(4) for cost in costs(given[a:b], state)[0]] for a, b in (chats[0], chats[-1])]
        return pa.Table.from_pylist([{"part": table.column("part")[0].as_py(), "first": names[0], "last": names[-1], "chats": len(chats), "head": ends[0], "tail": ends[1]}], pa.schema([("part", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("chats", pa.int64()), ("head", pa.list_(pa.float64())), ("tail", pa.list_(pa.float64()))]))

    parts = roles.groupBy("part").applyInArrow(sum_up, "part int, first string, last string, chats long, head array<double>, tail array<double>")
    meetings = spark.sparkContext.broadcast(_meetings(parts.toArrow().sort_by("part").to_pylist()))

    def decide(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        state, end, goes_on = meetings.value[table.column("part")[0].as_py()]
        given, chats = table.column("given").to_pylist(), _chats(table.column("chat").to_pylist())
        new, joined, empty, before, last = [], [], [], [], []
        for a, b in chats:
            ending = b == len(given)
            for was, role, added in repair(given[a:b], state if not a else 0, end if ending else None):
                new.append(ROLES[role])
                joined.append(was == role)
                empty.append(len(added))
                start = (CLOSE if was else "") + "".join(f"{OPEN}{ROLES[x]}\n{CLOSE}" for x in added) + f"{OPEN}{ROLES[role]}\n"
                before.append("\n\n" if was == role else start)
                last.append("")
            last[-1] = "" if ending and goes_on else CLOSE
        return pa.table({"place": table.column("place"), "new_role": new, "joined": joined, "n_empty": pa.array(empty, pa.int32()), "before": before, "after": last})

    decided = roles.groupBy("part").applyInArrow(decide, "place long, new_role string, joined boolean, n_empty int, before string, after string")
    text = F.replace("text", F.lit("<|"), F.lit("< |"))
    found = rows.join(decided, "place")
    return found.select(F.col("chat").alias(chat_column), F.col("turn").alias(turn_column), F.col("role").alias(role_column), "place", "new_role", "joined", "n_empty", F.concat("before", text, "after").alias("rendered"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations, repaired and rendered turn by turn."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
