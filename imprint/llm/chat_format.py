"""Repair the roles of conversations at minimum cost and render them as chat text.

Legal conversations follow an automaton: an optional system turn, then user and
assistant in turn, ending with the assistant. A turn may keep its role, be given
another, or be merged into the turn before it, and empty turns may be inserted; each
has a cost. Dynamic programming finds the cheapest way through the automaton.

The cost of going from one state to another over a stretch of turns is a small
matrix, and matrices of neighbouring stretches combine. So a conversation of any
length is dealt into parts: each part's matrix is made on its own, the states between
the parts are chosen from the matrices, and the parts are then repaired side by side.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm.stages import stored

PART_TURNS = 256
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (ASSISTANT,)
MERGE, INSERT = 1.0, 3.0
RELABEL = {("system", USER): 3.5, ("system", ASSISTANT): 6.0, ("user", ASSISTANT): 4.0, ("assistant", USER): 4.0,
           ("user", SYSTEM): 6.0, ("assistant", SYSTEM): 8.0}
UNKNOWN = 2.0  # any role for a turn whose role is missing or unknown; system costs INSERT more


class Move(NamedTuple):
    """From one state to the next turn's role: cost, empty turns before it, and whether it is merged."""

    cost: float
    inserted: tuple[int, ...]
    merged: bool


def fill(state: int, goal: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``goal`` legal after ``state``."""
    paths = [(state,)]
    for _ in range(len(ROLES)):
        for path in paths:
            if goal in NEXT[path[-1]]:
                return path[1:]
        paths = [(*path, step) for path in paths for step in NEXT[path[-1]] if step != SYSTEM]
    return None


def move(state: int, role: int) -> Move | None:
    if state == role:
        return Move(MERGE, (), True)
    inserted = fill(state, role)
    return None if inserted is None else Move(INSERT * len(inserted), inserted, False)


MOVES = {(s, r): m for s in range(4) for r in range(1, 4) if (m := move(s, r))}
CLOSING = {s: () if s in ENDS else min(((*f, e) for e in ENDS if (f := fill(s, e)) is not None), key=len) for s in range(4)}


def label_cost(role: str | None, given: int) -> float:
    if role == ROLES[given]:
        return 0.0
    return RELABEL.get((role, given), UNKNOWN + (INSERT if given == SYSTEM else 0))


def step_matrix(role: str | None) -> np.ndarray:
    """Costs from each state to each role of one turn."""
    costs = np.full((4, 4), np.inf)
    for (state, given), m in MOVES.items():
        costs[state, given] = m.cost + label_cost(role, given)
    return costs


STEPS = {role: step_matrix(role) for role in (*ROLES[1:], None)}


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).min(1)


def cheapest(matrices: list[np.ndarray], enter: int, leave: int | None) -> list[int]:
    """The states before, between and after the matrices; ties go to the first state."""
    costs, back = np.full(4, np.inf), []
    costs[enter] = 0
    for m in matrices:
        total = costs[:, None] + m
        back.append(total.argmin(0))
        costs = total.min(0)
    if leave is None:
        leave = int(np.argmin([c + INSERT * len(CLOSING[s]) for s, c in enumerate(costs)]))
    states = [leave]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def part_costs(roles: list[str | None]) -> np.ndarray:
    total = STEPS[roles[0] if roles[0] in STEPS else None]
    for role in roles[1:]:
        total = combine(total, STEPS.get(role, STEPS[None]))
    return total


def render(turns: list[dict], enter: int, leave: int, last: bool, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n",
           joint: str = "\n\n") -> dict:
    """One part's chat text and what was repaired. Parts' texts joined in order are the conversation's."""
    states = cheapest([STEPS.get(t["role"], STEPS[None]) for t in turns], enter, leave)
    text, counts = [], {"merged": 0, "relabelled": 0, "inserted": 0}

    def begin(role: int, before: int) -> None:
        text.append((closing if before != START else "") + opening.format(role=ROLES[role]))

    for turn, (before, after) in zip(turns, pairwise(states), strict=True):
        m = MOVES[before, after]
        for role in m.inserted:
            begin(role, before)
            before = role
        if m.merged:
            text.append(joint)
        else:
            begin(after, before)
        text.append(turn["text"] or "")
        counts["merged"] += m.merged
        counts["relabelled"] += turn["role"] != ROLES[after]
        counts["inserted"] += len(m.inserted)
    if last:
        state = states[-1]
        for role in CLOSING[state]:
            begin(role, state)
            state = role
            counts["inserted"] += 1
        text.append(closing)
    return {"text": "".join(text), **counts}


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the turns (conv_id, turn, role, text) of every conversation.

    Returns conv_id, part, text, n_turns, merged, relabelled and inserted. Nearly every
    conversation is one part; one with turn numbers past PART_TURNS has more, and their
    texts joined by part are the whole. Turns are taken by number, ties by role and text,
    turns without a number first; repeated rows are turns of their own. A null text is an
    empty turn, a null or unknown role takes the one that costs least, and rows with a
    null conv_id form one conversation. Other columns are ignored.
    """
    part = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / PART_TURNS)
    parts = stored(
        turns.select("conv_id", part.alias("part"), F.struct("turn", F.lower(F.trim("role")).alias("role"), "text").alias("turn"))
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns")), "parts")

    @F.arrow_udf("array<double>")
    def costs(roles: pa.Array) -> pa.Array:
        return pa.array([part_costs(r).ravel().tolist() for r in roles.to_pylist()], pa.list_(pa.float64()))

    @F.arrow_udf("array<struct<part: long, enter: int, leave: int, last: boolean>>")
    def choose(matrices: pa.Array) -> pa.Array:
        out = []
        for conversation in matrices.to_pylist():
            states = cheapest([np.array(p["costs"]).reshape(4, 4) for p in conversation], START, None)
            out.append([{"part": p["part"], "enter": a, "leave": b, "last": p is conversation[-1]}
                        for p, (a, b) in zip(conversation, pairwise(states), strict=True)])
        return pa.array(out, pa.list_(pa.struct({"part": pa.int64(), "enter": pa.int32(), "leave": pa.int32(), "last": pa.bool_()})))

    @F.arrow_udf("struct<text: string, merged: int, relabelled: int, inserted: int>")
    def rendered(turns: pa.Array, states: pa.Array) -> pa.Array:
        return pa.array([render(t, s["enter"], s["leave"], s["last"]) for t, s in zip(turns.to_pylist(), states.to_pylist(), strict=True)],
                        pa.struct({"text": pa.string(), "merged": pa.int32(), "relabelled": pa.int32(), "inserted": pa.int32()}))

    chosen = (
        parts.select("conv_id", F.struct("part", costs(F.col("turns.role")).alias("costs")).alias("cost"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("cost")).alias("matrices"))
        .select(F.col("conv_id").alias("conversation"), F.explode(choose("matrices")).alias("states")))
    both = parts.join(chosen, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("part") == F.col("states.part")))
    return both.select("conv_id", "part", F.size("turns").alias("n_turns"), rendered("turns", "states").alias("chat")).select(
        "conv_id", "part", "chat.text", "n_turns", "chat.merged", "chat.relabelled", "chat.inserted")
