"""Repairing the order of roles in conversations, and rendering them.

A legal conversation has an optional system turn, then user and assistant
turns in alternation, starting with the user.  Dynamic programming over that
automaton finds the cheapest way to make a conversation legal by merging a
turn into the one before, relabelling it, or inserting an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of

# Which roles may follow which; None is the start of a conversation.
FOLLOWS = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
OPEN, CLOSE = "<|", "|>"


class Costs(NamedTuple):
    merge: int = 1
    insert: int = 2
    relabel: int = 3


class Turn(NamedTuple):
    role: str
    text: str


def repair(turns: Sequence[tuple[str | None, str | None]], costs: Costs = Costs()) -> tuple[list[Turn], int]:
    """The cheapest legal sequence of turns and its cost.

    A turn whose role is none of system, user and assistant must be
    relabelled.  Of equally cheap repairs the one that keeps most turns
    apart wins: keeping before inserting before merging.  Texts are never
    lost; merged ones are joined by a line break.
    """
    best: dict[str | None, int] = {None: 0}
    steps: list[dict[str, tuple[str | None, tuple[str, ...]]]] = []
    for role, _ in turns:
        reached: dict[str, tuple[int, int, str | None, tuple[str, ...]]] = {}

        def offer(cost: int, order: int, state: str | None, added: tuple[str, ...], new: str, reached=reached) -> None:
            if new not in reached or (cost, order) < reached[new][:2]:
                reached[new] = (cost, order, state, added)

        for state, cost in best.items():
            for new in FOLLOWS[state]:
                offer(cost + costs.relabel * (new != role), 0, state, (new,), new)
                for after in FOLLOWS[new]:
                    offer(cost + costs.insert + costs.relabel * (after != role), 1, state, (new, after), after)
            if state is not None:
                offer(cost + costs.merge + costs.relabel * (state != role), 2, state, (), state)
        best = {new: found[0] for new, found in reached.items()}
        steps.append({new: found[2:] for new, found in reached.items()})

    state = min(best, key=lambda s: (best[s], s != "assistant", s or ""))
    cost, path = best[state], []
    for step in reversed(steps):
        state, added = step[state]
        path.append(added)
    out: list[Turn] = []
    for (_, text), added in zip(turns, reversed(path)):
        text = text or ""
        if added:
            out += [*(Turn(role, "") for role in added[:-1]), Turn(added[-1], text)]
        else:
            out[-1] = Turn(out[-1].role, "\n".join(filter(None, (out[-1].text, text))))
    return out, cost


def render(turns: Sequence[Turn]) -> str:
    """Each turn as ``<|role|>``, a line break, its text and ``<|end|>``; marks within a text are broken up."""
    return "".join(f"{OPEN}{t.role}{CLOSE}\n{t.text.replace(OPEN, '< |')}{OPEN}end{CLOSE}\n" for t in turns)


def format_conversations(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: ``n_turns`` before and after, the repair's ``cost``,
    the repaired ``roles`` and the ``rendered`` text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn`` (NULL first), ties by role and text; exact repeats of a turn
    count once.  A turn without ``conv_id`` is a conversation of its own.
    """
    # Turns without a conversation are spread by content, not gathered under NULL.
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = (
        conversations.select("conv_id", "turn", "role", "text")
        .withColumn("alone", alone)
        .repartition("conv_id", "alone")
        .sortWithinPartitions("conv_id", "alone", "turn", "role", "text")
        .select("conv_id", "turn", "role", "text")
    )
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("n_repaired", pa.int64()), ("cost", pa.int64()),
         ("roles", pa.list_(pa.string())), ("rendered", pa.string())]
    )

    def made(conv_id: int | None, turns: list[tuple]) -> tuple:
        repaired, cost = repair([t[1:] for t in turns], costs)
        return conv_id, len(turns), len(repaired), cost, [t.role for t in repaired], render(repaired)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_out() -> Iterator[tuple]:
            held: list[tuple] = []
            current = None
            for batch in batches:
                for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                    turn = tuple(turn)
                    if held and (conv_id is None or conv_id != current):
                        yield made(current, held)
                        held = []
                    current = conv_id
                    if not held or held[-1] != turn:
                        held.append(turn)
            if held:
                yield made(current, held)

        yield from batches_of(rows_out(), schema, 512)

    kinds = "conv_id long, n_turns long, n_repaired long, cost long, roles array<string>, rendered string"
    return rows.mapInArrow(run, kinds)
