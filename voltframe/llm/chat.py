"""Repairing the roles of conversations at least cost, and rendering them as chat text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.session import shared_dir

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; the others are the role of the latest turn
FOLLOWERS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, GUESS, RELABEL = 1, 2, 1, 4  # costs; a guess gives a role to a turn without a known one
NEVER = 10**12

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _moves(role: int | None) -> list[list[tuple[int, int, str, int | None]]]:
    """Per state, the cheapest way to take a turn as each role: (role, cost, action, inserted role)."""
    out = []
    for state in range(4):
        ways = []
        for target in range(3):
            named = 0 if target == role else GUESS if role is None else RELABEL
            label = "keep" if target == role else "relabel"
            options = []
            if target in FOLLOWERS[state]:
                options.append((named, label, None))
            if target == state:
                options.append((named + MERGE, "merge", None))
            options += [(named + INSERT, label, between) for between in FOLLOWERS[state]
                        if target in FOLLOWERS[between]]
            if options:
                cost, action, inserted = min(options, key=lambda o: o[0])
                ways.append((target, cost, action, inserted))
        out.append(ways)
    return out


MOVES = {role: _moves(role) for role in (None, 0, 1, 2)}


def role_number(role: str | None) -> int | None:
    """The role's number, or None for a role that is missing or unknown."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else None


def transfer(roles: list[int | None]) -> list[list[int]]:
    """Least cost of a run of turns from each state to each state."""
    rows = []
    for begin in range(4):
        costs = [NEVER] * 4
        costs[begin] = 0
        for role in roles:
            following = [NEVER] * 4
            for state, so_far in enumerate(costs):
                if so_far < NEVER:
                    for target, cost, _, _ in MOVES[role][state]:
                        following[target] = min(following[target], so_far + cost)
            costs = following
        rows.append(costs)
    return rows


def repair(roles: list[int | None], begin: int = START, end: int | None = None) -> list[tuple[int, str, int | None]]:
    """(role, action, role of an empty turn inserted before) per turn, at least total cost.

    Legal are an optional system turn, then user and assistant in turns.  ``begin``
    and ``end`` fix the state around the turns when they are part of a longer run.
    """
    costs, steps = {begin: 0}, []
    for role in roles:
        best: dict[int, tuple] = {}
        for state, so_far in costs.items():
            for target, cost, action, inserted in MOVES[role][state]:
                if target not in best or so_far + cost < best[target][0]:
                    best[target] = (so_far + cost, state, action, inserted)
        steps.append(best)
        costs = {target: way[0] for target, way in best.items()}
    state = min(costs, key=lambda s: (costs[s], s)) if end is None else end
    out = []
    for best in reversed(steps):
        _, before, action, inserted = best[state]
        out.append((state, action, inserted))
        state = before
    return out[::-1]


def boundary_states(segments: list[list[list[int]]]) -> list[int]:
    """The states between the consecutive segments of one conversation, on a path of least cost, the last included."""
    costs, steps = [NEVER] * 3 + [0], []
    for matrix in segments:
        ways = [min((costs[s] + matrix[s][t], s) for s in range(4)) for t in range(4)]
        steps.append([s for _, s in ways])
        costs = [cost for cost, _ in ways]
    state, out = costs.index(min(costs)), []
    for before in reversed(steps):
        out.append(state)
        state = before[state]
    return out[::-1]


def rendered(turns: list[tuple[int, str, int | None]], texts: list[str | None], first: bool, last: bool) -> list[str]:
    """One piece of chat text per turn; joined, the pieces of a conversation are its text.

    A turn's closing mark stands at the start of the next turn's piece, since
    merged texts continue the turn.  Marks inside texts are parted by a space.
    """
    pieces = []
    for i, ((role, action, inserted), text) in enumerate(zip(turns, texts)):
        text = (text or "").replace("<|im_", "< |im_")
        closing = "" if first and i == 0 else CLOSE
        empty = f"{closing}{OPEN}{ROLES[inserted]}\n{CLOSE}" if inserted is not None else closing
        pieces.append(f"\n{text}" if action == "merge" else f"{empty}{OPEN}{ROLES[role]}\n{text}")
    if last and pieces:
        pieces[-1] += CLOSE
    return pieces


def _runs(batches) -> Iterator[tuple[object, int, list[tuple]]]:
    """(conversation, part, rows of (turn, role, text)) of each run of rows with one ``conv_id``."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for conversation, run in groupby(rows, key=lambda row: row[0]):
        turns = list(run)
        yield conversation, turns[0][4], [row[1:4] for row in turns]


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with its repaired role and its piece of chat text.

    ``conv_id``, ``turn``, ``place`` (the order within the conversation), ``role``,
    ``action`` (keep, relabel or merge), ``inserted`` (role of an empty turn put
    before, else null) and ``rendered``.  Turns are in order of ``turn`` (null
    last), then role and text hash; whole rows that repeat count once; null texts are
    empty; a null ``conv_id`` is a conversation.

    A conversation may be longer than a task should hold: rows are dealt out by
    ranges, and each task sums up its first and last conversation as a 4 x 4
    matrix of least costs.  These matrices join the parts of a conversation.
    """
    import pyarrow as pa

    shared_dir(conversations.sparkSession)
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text")]
    ranged = (conversations.select("conv_id", "turn", "role", "text").distinct()
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    kinds = dict(ranged.dtypes)

    def outline(batches):
        first = last = None
        for conversation, part, turns in _runs(batches):
            last = (part, conversation, [c for row in transfer([role_number(r) for _, r, _ in turns]) for c in row])
            first = first or last
        ends = [] if first is None else [first] if first is last else [first, last]
        yield pa.RecordBatch.from_arrays(
            [pa.array([e[0] for e in ends], pa.int32()), pa.array([e[1] for e in ends], conv_type),
             pa.array([e[2] for e in ends], pa.list_(pa.int64()))], names=["part", "conv_id", "costs"])

    conv_type = ranged.select("conv_id").limit(0).toArrow().schema.field(0).type
    turn_type = ranged.select("turn").limit(0).toArrow().schema.field(0).type
    # One or two rows per task, in order of the ranges.
    ends = ranged.mapInArrow(outline, f"part int, conv_id {kinds['conv_id']}, costs array<long>").toArrow().to_pylist()
    ends.sort(key=lambda e: e["part"])
    around: dict[tuple, tuple] = {}  # (part, conversation): states before and after, first and last segment
    for conversation, run in groupby(ends, key=lambda e: e["conv_id"]):
        segments = list(run)
        if len(segments) > 1:
            states = boundary_states([[s["costs"][i:i + 4] for i in range(0, 16, 4)] for s in segments])
            for i, segment in enumerate(segments):
                around[segment["part"], conversation] = (states[i - 1] if i else START, states[i], i == 0,
                                                         i == len(segments) - 1)

    def write(batches):
        place = 0
        for conversation, part, turns in _runs(batches):
            begin, end, first, last = around.get((part, conversation), (START, None, True, True))
            repaired = repair([role_number(r) for _, r, _ in turns], begin, end)
            pieces = rendered(repaired, [text for _, _, text in turns], first, last)
            n = len(turns)
            places = range((part << 40) + place, (part << 40) + place + n)
            place += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * n, conv_type), pa.array([t for t, _, _ in turns], turn_type),
                 pa.array(places, pa.int64()), pa.array([ROLES[r] for r, _, _ in repaired]),
                 pa.array([a for _, a, _ in repaired]),
                 pa.array([None if i is None else ROLES[i] for _, _, i in repaired], pa.string()), pa.array(pieces)],
                names=["conv_id", "turn", "place", "role", "action", "inserted", "rendered"])

    return ranged.mapInArrow(write, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, place long, role string, "
                                    "action string, inserted string, rendered string")
