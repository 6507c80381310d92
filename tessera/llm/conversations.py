"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A repaired conversation alternates between user and assistant, ends with the assistant and may begin
with one system message. The cheapest edits that lead there are found turn by turn. Every partial
repair is a node that links to the one it extends, so that repairs share their beginnings, and equal
costs are settled by the first edit in which two of them differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
#: What may follow: nothing yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that a new or renamed message takes in each state.
WANTED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"
PRIME = (1 << 61) - 1

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role:string,text:string>>"


class Audits:
    """Strings of edits as linked nodes. A node knows the one before its last edit, an earlier one to
    jump to, and a hash of its whole string. Node 0 is the empty string."""

    def __init__(self):
        self.before, self.jump, self.length, self.hash, self.edit = [0], [0], [0], [0], [""]

    def add(self, node: int, edit: str) -> int:
        near = self.jump[node]
        far = self.jump[near]
        equal_steps = self.length[node] - self.length[near] == self.length[near] - self.length[far]
        self.before.append(node)
        self.jump.append(far if equal_steps else node)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(edit)) % PRIME)
        self.edit.append(edit)
        return len(self.edit) - 1

    def shorten(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.jump[node] if self.length[self.jump[node]] >= length else self.before[node]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        common = min(self.length[a], self.length[b])
        x, y = self.shorten(a, common), self.shorten(b, common)
        if x == y:
            return self.length[a] < self.length[b]
        while self.hash[self.before[x]] != self.hash[self.before[y]]:
            far = self.hash[self.jump[x]] != self.hash[self.jump[y]]
            x, y = (self.jump[x], self.jump[y]) if far else (self.before[x], self.before[y])
        if self.before[x] == self.before[y] and self.edit[x] != self.edit[y]:
            return self.edit[x] < self.edit[y]
        return self.text(a) < self.text(b)  # equal hashes of different nodes: compare in full

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.before[node]
        return "".join(reversed(edits))


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: without visible text, seen before, or without a sentence end."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else TRUNCATED if text[-1] not in ".!?" else None)
        seen.add(turn)
    return faults


def cheapest_edits(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; among equal costs the first in alphabetical order."""
    audits = Audits()
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(states: dict, state: int, cost: int, node: int, edit: str) -> None:
        held = states.get(state)
        if held is None or cost <= held[0]:
            new = audits.add(node, edit)
            if held is None or cost < held[0] or audits.less(new, held[1]):
                states[state] = (cost, new)

    def insert(states: dict) -> None:
        # Two new messages lead back to the same state, so each state is left once at most.
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in states:
                cost, node = states[state]
                offer(states, NEXT[state, WANTED[state][0]], cost + COSTS[INSERT], node, INSERT)

    for (role, _), fault in zip(turns, faults, strict=True):
        insert(best)
        after: dict[int, tuple[int, int]] = {}
        extra = CUT_OFF_COST if fault == TRUNCATED else 0
        for state, (cost, node) in best.items():
            offer(after, state, cost + COSTS[DELETE], node, DELETE)
            if fault not in (BLANK, DUPLICATE):
                offer(after, NEXT[state, WANTED[state][0]], cost + COSTS[REROLE] + extra, node, REROLE)
                if (state, role[:1]) in NEXT:
                    offer(after, NEXT[state, role[:1]], cost + COSTS[KEEP] + extra, node, KEEP)
        best = after
    insert(best)
    cost, node = best[START] if START in best else best[ASSISTANT]
    other = best.get(ASSISTANT, (cost, node))
    if other[0] < cost or other[0] == cost and audits.less(other[1], node):
        cost, node = other
    return cost, audits.text(node)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The messages that the edits leave."""
    state, rest, messages = START, iter(turns), []
    for edit in edits:
        role, text = (WANTED[state], "") if edit == INSERT else next(rest)
        if edit != DELETE:
            role = WANTED[state] if edit == REROLE else role
            messages.append({"role": role, "text": text})
            state = NEXT[state, role[0]]
    return messages


def examine(turns: list[dict]) -> dict:
    """Faults and repair of one conversation, whose turns come in order."""
    numbers = {t["turn"] for t in turns} - {None}
    said = [(t["role"], t["text"]) for t in turns]
    faults = find_faults(said)
    cost, audit = cheapest_edits(said, faults)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost, "audit": audit, "messages": apply_edits(said, audit),
    }


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row for each conversation with its faults, its cheapest repair and the repaired messages.

    ``turns`` has ``turn``, ``role`` and ``text``. Turns go by number, null first, then by role and
    text. ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has one letter for each edit: keep, rerole, delete, insert. Empty and repeated messages
    always go; a message that is cut off may stay at a price.

    A null role or text counts as a space; rows with a null id form one conversation. An empty table
    gives no rows. A conversation is one row of the result, so all of its text must fit in a task.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([examine(x) for x in batch["turns"].to_pylist()], RESULT_TYPE)
            yield pa.RecordBatch.from_arrays([batch["id"], *found.flatten()], ["id", *(f.name for f in RESULT_TYPE)])

    return whole.mapInArrow(repaired, f"id {turns.schema[id_column].dataType.simpleString()}, {RESULT}").withColumnRenamed("id", id_column)


RESULT_TYPE = pa.struct([
    *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), ("audit", pa.string()),
    ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
