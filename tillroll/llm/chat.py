"""Chat formatting with the cheapest repair of turns that break the order of roles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import global_row_number

#: What a repair costs: joining a turn to the one before, giving it another role, and putting an empty turn before it.
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Most turns that are repaired together; a longer conversation is many pieces of work.
CHUNK = 1024

ROLES = ("system", "user", "assistant")
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
#: Roles that may follow each state, a state being the last turn's role.
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(FOLLOWS)

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def _steps(role: str | None) -> dict[tuple[str, str], tuple[float, str, tuple[str, ...]]]:
    """For a turn of this role, the cheapest way from one state to another: cost, action, and empty turns put before it."""
    ways: dict[tuple[str, str], tuple[float, str, tuple[str, ...]]] = {}

    def offer(before: str, after: str, cost: float, action: str, empty: tuple[str, ...] = ()) -> None:
        if (before, after) not in ways or cost < ways[before, after][0]:
            ways[before, after] = (cost, action, empty)

    for after in ROLES:
        other = 0.0 if role == after else RELABEL
        for before in STATES:
            if after in FOLLOWS[before]:
                offer(before, after, other, "relabel" if other else "keep")
            if before == after:
                offer(before, after, MERGE + other, "merge")
            for between in FOLLOWS[before]:
                if after in FOLLOWS[between]:
                    offer(before, after, INSERT + other, "insert", (between,))
    return ways


_WAYS = {role: _steps(role) for role in (*ROLES, None)}
#: Empty turns that end a conversation properly, by the state it stopped in.
_ENDINGS = {"start": (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}


def known_role(role: str | None) -> str | None:
    """The role that a name stands for, or None."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return name if name in ROLES else None


def best_path(roles: Iterable[str | None], before: str) -> dict[str, tuple[float, list[tuple[str, str]]]]:
    """For each state reachable from `before`, the least cost and the (state before, state after) of each turn."""
    costs = [{before: 0.0}]
    origins: list[dict[str, str]] = []
    for role in roles:
        after: dict[str, float] = {}
        origin: dict[str, str] = {}
        for (a, b), (cost, _, _) in _WAYS[role].items():
            if a in costs[-1] and costs[-1][a] + cost < after.get(b, float("inf")):
                after[b], origin[b] = costs[-1][a] + cost, a
        costs.append(after)
        origins.append(origin)
    paths = {}
    for state, cost in costs[-1].items():
        path, at = [], state
        for origin in reversed(origins):
            path.append((origin[at], at))
            at = origin[at]
        paths[state] = (cost, path[::-1])
    return paths


def _clean(text: str | None) -> str:
    """The text with the markers of turns broken up, so that it cannot open or close one."""
    return (text or "").replace("<|im_", "<| im_")


def _conversations(turns: pa.Table) -> Iterator[tuple[int | None, list[dict]]]:
    """Each conversation's turns, in order."""
    rows = sorted(turns.to_pylist(), key=itemgetter("position"))
    yield from ((conv_id, list(part)) for conv_id, part in groupby(rows, key=itemgetter("conv_id")))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their `position` in the order of conversation, turn, role and text, and the `chunk` of CHUNK positions."""
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    # Nulls come first; the last key tells equal turns apart, so that they too are spread over many ranges.
    unique = turns.select(*columns, F.monotonically_increasing_id().alias("row"))
    keys = [F.col(name) for name in ("conv_id", "turn", "role", "text", "row")]
    numbered = global_row_number(unique, keys).drop("row")
    return numbered.withColumn("chunk", F.floor((F.col("position") - 1) / CHUNK).cast("long"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, action, rendered) for each row (conv_id, turn, role, text).

    Legal conversations have at most one system turn, first, then user and assistant in turn, and end
    with the assistant.  Dynamic programming over these states finds the cheapest set of
    merges, new roles and empty turns that makes each conversation legal.  `rendered` is what the row adds to
    the formatted conversation: joined in the order of turn, role and text they give all of it.

    All turns are numbered in order, and each CHUNK of numbers is a piece of work, however many turns share a
    conversation, a turn number or a null.  Each conversation's part of a chunk first gives its least cost from
    every state to every other; these small tables are joined up per conversation, and each chunk then
    repairs its turns between the states found.  An unknown or null role takes whichever
    fits; a null turn comes first; a null conv_id is a conversation of its own; null text is empty.
    """
    turns = numbered_turns(turns)
    pairs = [(a, b) for a in STATES for b in STATES]
    table_schema = pa.schema({"conv_id": pa.int64(), "chunk": pa.int64(), "costs": pa.list_(pa.float64())})
    state_schema = pa.schema({"conv_id": pa.int64(), "chunk": pa.int64(), "before": pa.string(), "after": pa.string(), "last": pa.bool_()})
    found_schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "action": pa.string(), "rendered": pa.string()})

    def cost_tables(turns: pa.Table) -> pa.Table:
        found = []
        for conv_id, rows in _conversations(turns):
            roles = [known_role(row["role"]) for row in rows]
            costs = dict.fromkeys(pairs, float("inf"))
            for before in STATES:
                costs |= {(before, after): cost for after, (cost, _) in best_path(roles, before).items()}
            found.append({"conv_id": conv_id, "chunk": rows[0]["chunk"], "costs": list(costs.values())})
        return pa.Table.from_pylist(found, table_schema)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conversation in batch.to_pylist():
                tables = sorted(((t["chunk"], t["costs"]) for t in conversation["tables"]), key=itemgetter(0))
                reached = [{"start": (0.0, "")}]
                for _, costs in tables:
                    after: dict[str, tuple[float, str]] = {}
                    for (a, b), cost in zip(pairs, costs, strict=True):
                        if a in reached[-1] and cost < float("inf"):
                            after[b] = min(after.get(b, (float("inf"), "")), (reached[-1][a][0] + cost, a))
                    reached.append(after)
                at = min(reached[-1], key=lambda s: (reached[-1][s][0] + INSERT * len(_ENDINGS[s]), s))
                last = True
                for (number, _), states in zip(reversed(tables), reversed(reached), strict=False):
                    before = states[at][1]
                    found.append({"conv_id": conversation["conv_id"], "chunk": number, "before": before, "after": at, "last": last})
                    at, last = before, False
            yield pa.RecordBatch.from_pylist(found, state_schema)

    def repair(turns: pa.Table, states: pa.Table) -> pa.Table:
        ways = {state["conv_id"]: state for state in states.to_pylist()}
        found = []
        for conv_id, rows in _conversations(turns):
            way = ways[conv_id]
            path = best_path([known_role(row["role"]) for row in rows], way["before"])[way["after"]][1]
            for row, (a, b) in zip(rows, path, strict=True):
                _, action, empty = _WAYS[known_role(row["role"])][a, b]
                if action == "merge":
                    rendered = "\n\n" + _clean(row["text"])
                else:
                    rendered = (_CLOSE if a != "start" else "") + "".join(f"{_OPEN}{role}\n{_CLOSE}" for role in empty)
                    rendered += f"{_OPEN}{b}\n{_clean(row['text'])}"
                found.append({"conv_id": conv_id, "turn": row["turn"], "role": b, "action": action, "rendered": rendered})
            if way["last"]:
                found[-1]["rendered"] += _CLOSE + "".join(f"{_OPEN}{role}\n{_CLOSE}" for role in _ENDINGS[way["after"]])
        return pa.Table.from_pylist(found, found_schema)

    roles = turns.select("conv_id", "chunk", "position", "role").groupBy("chunk")
    tables = roles.applyInArrow(cost_tables, "conv_id long, chunk long, costs array<double>")
    tables = tables.groupBy("conv_id").agg(F.collect_list(F.struct("chunk", "costs")).alias("tables"))
    states = tables.mapInArrow(join_up, "conv_id long, chunk long, before string, after string, last boolean")
    pieces = turns.groupBy("chunk").cogroup(states.groupBy("chunk"))
    return pieces.applyInArrow(repair, "conv_id long, turn long, role string, action string, rendered string")
