"""Chat formatting with least-cost repair of turn roles.

A legal conversation is an optional system turn followed by user and assistant turns
that alternate, beginning with the user. Where the recorded roles break this, dynamic
programming over the automaton of legal turns chooses the cheapest repair: merging a turn
into the one before it, relabelling it, or inserting an empty turn.

Turns are sorted over the whole table, so a conversation of any length spreads over many
tasks. Each task first sums up its part of a conversation as a matrix of costs from state
to state; the parts are joined by multiplying these matrices, and each task then repairs
its own turns between the states it was given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import shared_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
ALIASES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
           "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"


def turn_moves() -> dict[int | None, list[tuple[int, int, float, tuple[int, ...], bool]]]:
    """For each recorded role (None: unknown), all repairs: from, to, cost, roles of inserted turns, merged."""
    moves: dict = {}
    for role in (SYSTEM, USER, ASSISTANT, None):
        found = []
        for state in NEXT:
            if state != START:
                found.append((state, state, MERGE + RELABEL * (role not in (state, None)), (), True))
            for first in NEXT[state]:
                found.append((state, first, RELABEL * (role not in (first, None)), (), False))
                found += [(state, second, INSERT + RELABEL * (role not in (second, None)), (first,), False)
                          for second in NEXT[first]]
        moves[role] = found
    return moves


MOVES = turn_moves()


def _costs(role: int | None) -> np.ndarray:
    out = np.full((4, 4), np.inf)
    for a, b, cost, *_ in MOVES[role]:
        out[a, b] = min(out[a, b], cost)
    return out


COSTS = {role: _costs(role) for role in MOVES}


def join_costs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs from state to state over two parts in a row."""
    return (first[:, :, None] + second[None]).min(axis=1)


def repair(roles: list[int | None], start: int, end: int | None = None) -> list[tuple[int, tuple[int, ...], bool]]:
    """The cheapest repair of some turns from one state to another (any if None): state, inserted roles, merged."""
    cost, back = np.full(4, np.inf), []
    cost[start] = 0
    for role in roles:
        after, via = np.full(4, np.inf), [None] * 4
        for move in MOVES[role]:
            total = cost[move[0]] + move[2]
            if total < after[move[1]]:
                after[move[1]], via[move[1]] = total, move
        cost = after
        back.append(via)
    state = int(np.argmin(cost)) if end is None else end
    out = []
    for via in reversed(back):
        move = via[state]
        out.append((move[1], move[3], move[4]))
        state = move[0]
    return out[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int | None], list, list, list]]:
    """The turns of each conversation in a sorted part of the table: part and id, turns, roles, texts."""
    own, turns, roles, texts = None, [], [], []
    for batch in batches:
        part = batch.column(4)[0].as_py() if batch.num_rows else None
        for conv, turn, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if turns and (part, conv) != own:
                yield own, turns, roles, texts
                turns, roles, texts = [], [], []
            own = part, conv
            turns.append(turn)
            roles.append(ALIASES.get((role or "").strip().lower()))
            texts.append(text or "")
    if turns:
        yield own, turns, roles, texts


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs of a partition's first and last conversation, which may go on in other partitions."""
    ends = []
    for k, ((part, conv), _, roles, _) in enumerate(_conversations(batches)):
        total = COSTS[roles[0]]
        for role in roles[1:]:
            total = join_costs(total, COSTS[role])
        ends[min(k, 1):] = [(part, min(k, 1), conv, total.ravel().tolist())]
    if ends:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*ends), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64())))], ["part", "place", "conv", "costs"])


def _borders(edges: list) -> dict[tuple[int, int | None], tuple[int, int]]:
    """First and last state of each part of the conversations that cross partitions."""
    runs: dict = {}
    for edge in sorted(edges, key=lambda e: (e.part, e.place)):
        runs.setdefault(edge.conv, []).append((edge.part, np.array(edge.costs).reshape(4, 4)))
    out = {}
    for conv, parts in runs.items():
        cost, back = np.array([0, np.inf, np.inf, np.inf]), []
        for _, matrix in parts:
            total = cost[:, None] + matrix
            back.append(total.argmin(axis=0))
            cost = total.min(axis=0)
        state = int(cost.argmin())
        for (part, _), via in zip(reversed(parts), reversed(back)):
            out[part, conv] = (int(via[state]), state)
            state = int(via[state])
    return out


def render_turn(text: str, state: int, inserted: tuple[int, ...], merged: bool, before: int) -> str:
    """A turn's piece of the chat text; the piece of a turn that is not merged ends the turn before it."""
    if merged:
        return "\n" + text
    heads = CLOSE.join(OPEN.format(role=ROLES[r]) for r in (*inserted, state))
    return (CLOSE if before != START else "") + heads + text


def _render(borders: dict):
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (part, conv), turns, roles, texts in _conversations(batches):
            before, end = borders.get((part, conv), (START, None))
            for turn, role, text, (state, inserted, merged) in zip(turns, roles, texts, repair(roles, before, end)):
                action = "merge" if merged else "keep" if role == state else "relabel"
                rows.append((conv, turn, ROLES[state], action, len(inserted),
                             render_turn(text, state, inserted, merged, before)))
                before = state
            if len(rows) >= 5_000:
                yield _turns(rows)
                rows = []
        if rows:
            yield _turns(rows)
    return render


def _turns(rows: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      ["conv_id", "turn", "role", "action", "inserted", "rendered"])


def format_chats(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Repair and render every turn: conv_id, turn, role, action, inserted, rendered.

    action is keep, relabel or merge, inserted the number of empty turns put before this
    one. rendered is the turn's piece of the chat text: the pieces of a conversation in
    order, and one end marker after them, are its whole text.
    Unknown and null roles fit any state; a null text is empty. Turns are ordered by turn,
    then role and text, nulls first, so repeated turns stand together and merge. Rows
    with a null conv_id are one conversation. An empty table gives no rows.
    """
    shared_dir(spark)
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartitionByRange(width, *order).sortWithinPartitions(*order)
               # The part is stored with its rows, since later steps may run several parts in one task.
               .withColumn("part", F.spark_partition_id()).checkpoint())
    # At most two rows per partition.
    edges = ordered.mapInArrow(_edges, "part int, place int, conv long, costs array<double>").collect()
    return ordered.mapInArrow(_render(_borders(edges)), """
        conv_id long, turn long, role string, action string, inserted int, rendered string""")
