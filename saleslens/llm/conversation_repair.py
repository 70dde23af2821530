"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in turn. The
edits, with their letters and costs, are: delete a turn (D, 3), insert an empty one (I, 2), keep
one (K, 0) and change a turn's role (R, 2). Blank and repeated turns must go; one that breaks off
costs 1 more if it stays. The cheapest edits are found by iterative-deepening A*: a depth-first
search in order of the edits' letters under a growing bound on the cost, with a table of states
that have failed. So its first sound conversation is the cheapest, and of equally cheap ones the
first by its letters.

Long conversations are repaired as they are read. Amid turns that alternate soundly every cheapest
repair agrees on where it stands, so the search can finish there and start anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.storage import stored

DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# Which role may follow, by the initial of the last turn's role; a conversation starts with "".
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_PAIRS = {"su", "ua", "au"}
# Turns that must alternate on either side of a place where the search can stop.
CALM = 3

AUDIT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)
REPAIRED = "conv_id bigint, position bigint, role string, text string, edit string"


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def stay(self) -> int:
        return BROKEN_OFF if self.fault == "truncated" else 0


def least_costs(turns: list[Turn], goals: str) -> list[tuple[int, int]]:
    """For the rest from each turn on, the least cost if a user turn comes next, and if an assistant
    turn does. No system turn may stay, so the true cost is lower by a deletion at most."""
    costs = [(0, INSERT) if "a" in goals else (INSERT, 0)]
    for turn in reversed(turns):
        user, assistant = costs[-1]
        before = [DELETE + user, DELETE + assistant]
        if not turn.must_go:
            initial = turn.role[:1]
            before[0] = min(before[0], turn.stay + REROLE * (initial != "u") + assistant)
            before[1] = min(before[1], turn.stay + REROLE * (initial != "a") + user)
        costs.append((min(before[0], before[1] + INSERT), min(before[1], before[0] + INSERT)))
    return costs[::-1]


def cheapest_edits(turns: list[Turn], state: str, goals: tuple[str, ...]) -> list[tuple[str, str]]:
    """The first cheapest edits, each with the state after it, that lead from ``state`` to a goal."""
    rest = least_costs(turns, "".join(goals))
    system = [False]
    for turn in reversed(turns):
        system.append(system[-1] or (turn.role[:1] == "s" and not turn.must_go))
    system.reverse()

    def at_least(i: int, state: str) -> int:
        cost = rest[i][NEXT[state] == "a"]
        return max(cost - DELETE, 0) if state == "" and system[i] else cost

    def edits(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        follows = NEXT[state]
        if i < len(turns):
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, follows
        if i < len(turns) and not turns[i].must_go:
            initial, stay = turns[i].role[:1], turns[i].stay
            if initial == follows or (initial == "s" and state == ""):
                yield "K", stay, i + 1, initial
            yield "R", REROLE + stay, i + 1, follows

    if not turns and state in goals:
        return []
    bound = at_least(0, state)
    while True:
        failed: dict[tuple[int, str], int] = {}
        path: list[tuple[str, str]] = []
        stack = [(0, state, bound, edits(0, state))]
        while stack:
            i, now, budget, choices = stack[-1]
            for letter, cost, j, then in choices:
                left = budget - cost
                if left < at_least(j, then) or failed.get((j, then), -1) >= left:
                    continue
                path.append((letter, then))
                if j == len(turns) and then in goals:
                    return path
                stack.append((j, then, left, edits(j, then)))
                break
            else:
                stack.pop()
                failed[i, now] = max(budget, failed.get((i, now), -1))
                if path:
                    path.pop()
        bound += 1


@dataclass
class Repair:
    """One conversation under repair, read turn by turn. ``write`` gets each edit with the turn's new
    role and text, which are None for deleted turns."""

    write: Callable[[str, str | None, str | None], None]
    at_once: int = 50
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0))
    pending: list[Turn] = field(default_factory=list)
    state: str = ""
    calm: int = 0
    turns: tuple[int, int, int] | None = None  # smallest, largest, distinct
    last: tuple[int | None, str, str] | None = None

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        """Take the next turn. Turns come in order of number, role and text."""
        repeated = seen or self.last == (number, role, text)
        stripped = text.rstrip(SPACES)
        fault = "blank" if not stripped else "duplicate" if repeated else None if stripped[-1] in ".!?" else "truncated"
        if number is not None:
            low, high, distinct = self.turns or (number, number, 0)
            self.turns = low, number, distinct + (distinct == 0 or number != high)
        if fault:
            self.counts[fault] += 1
        before = self.last[1][:1] if self.last else None
        if before is not None and before + role[:1] not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.last = number, role, text
        turn = Turn(role, text, fault)
        alternates = self.pending and self.pending[-1].role[:1] + role[:1] in ("ua", "au")
        self.calm = 0 if turn.must_go or role[:1] not in ROLES else self.calm + 1 if alternates else 1
        self.pending.append(turn)
        if self.calm >= 2 * CALM and len(self.pending) >= self.at_once:
            now, self.pending = self.pending[:-CALM], self.pending[-CALM:]
            self.settle(now, (now[-1].role[:1],))

    def settle(self, turns: list[Turn], goals: tuple[str, ...]) -> None:
        i = 0
        for letter, state in cheapest_edits(turns, self.state, goals):
            self.state = state
            turn = None if letter == "I" else turns[i]
            i += letter != "I"
            stay = turn.stay if turn else 0
            self.counts["cost"] += {"D": DELETE, "I": INSERT, "K": stay, "R": REROLE + stay}[letter]
            if letter == "D":
                self.write(letter, None, None)
            else:
                self.write(letter, turn.role if letter == "K" else ROLES[state], turn.text if turn else "")

    def finish(self) -> dict[str, int]:
        """Repair what is left and return the counts."""
        self.settle(self.pending, ("", "a"))
        low, high, distinct = self.turns or (0, -1, 0)
        return {"gaps": high - low + 1 - distinct} | self.counts


def _conversations(batches: Iterator[pa.RecordBatch], begin: Callable[[int | None], Repair]) -> Iterator[tuple[Repair | None, int | None]]:
    """Feed each conversation to a repair of its own; yields after every batch and conversation."""
    repair, current = None, None
    for batch in batches:
        for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conversation != current:
                if repair is not None:
                    yield repair, current
                repair, current = begin(conversation), conversation
            repair.add(*turn)
        yield None, None
    if repair is not None:
        yield repair, current


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters: list[str] = []
    digest = hashlib.sha256()
    first = True

    def write(letter: str, role: str | None, text: str | None) -> None:
        nonlocal first
        letters.append(letter)
        if role is not None:
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False

    def begin(_: int | None) -> Repair:
        nonlocal letters, digest, first
        letters, digest, first = [], hashlib.sha256(), True
        return Repair(write)

    rows: list[dict] = []
    for repair, conversation in _conversations(batches, begin):
        if repair is not None:
            counts = repair.finish()
            rows.append({"conv_id": conversation} | counts | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()})
        elif rows:
            yield pa.RecordBatch.from_pylist(rows)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    )

    def begin(conversation: int | None) -> Repair:
        position = 0

        def write(letter: str, role: str | None, text: str | None) -> None:
            nonlocal position
            if role is not None:
                rows.append((conversation, position, role, text, letter))
                position += 1

        return Repair(write)

    for repair, _ in _conversations(batches, begin):
        if repair is not None:
            repair.finish()
        elif rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
            rows.clear()
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, marked if an earlier turn says the same."""
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    )
    keys = [F.xxhash64(F.lit(seed), "conv_id", "role", "text").alias(f"key{seed}") for seed in (1, 2)]
    rows = rows.select("*", *keys)
    # Only the few repeated texts are looked up, so the rest needs no place in any one task.
    repeated = rows.groupBy("key1", "key2").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-turns")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    marked = rows.join(repeated, ["key1", "key2"], "left").select("conv_id", "turn", "role", "text", later.alias("seen"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and their cost.

    Takes conv_id, turn, role and text. Turns are ordered by number (null first), role and text; a null
    role or text counts as one space. ``gaps`` counts missing turn numbers. Each turn has at most one
    fault: blank, duplicate (role and text seen earlier) or truncated (no closing mark at its end).
    ``illegal`` counts neighbouring roles that may not follow each other. ``repaired_sha256`` is that
    of the repaired turns as ``role:text``, one below the other.

    The digest must be fed in order, so each conversation is read by one task, but only as a stream:
    turns are held until their edits are certain. A null conv_id is a conversation of its own, and an
    empty table gives no rows. Other columns are not used.
    """
    return _in_order(turns).mapInArrow(_audit, AUDIT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, role, text, and the edit that each turn
    comes from (K kept, R with another role, I inserted).

    Turns are read as in ``audit_conversations``.
    """
    return _in_order(turns).mapInArrow(_repaired, REPAIRED)
