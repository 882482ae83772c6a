"""Repair of chat conversations at the lowest cost.

A sound conversation is empty, or an optional system turn and then user and assistant in
turns, ending with the assistant.  Turns may be kept, given another role or deleted, and
empty turns may be inserted.  The cheapest way is a shortest path over four states, one
for each role that came last.

Turns are read one after another.  Each state has one survivor: the cheapest edits that
lead to it.  The survivors are the leaves of a tree that points back to earlier edits.  As
soon as all of them go back to the same edit, everything up to it is settled and leaves
memory, so that a conversation of any length needs no more room than its open part.  That
part is a few turns, but for rare conversations in which two ways cost the same to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn of a role leads to, by the state before it.
NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
# The role that the next turn must have; a system turn is never made up.
NEEDED = {START: ("user", USER), SYSTEM: ("user", USER), ASSISTANT: ("user", USER), USER: ("assistant", ASSISTANT)}
# DETOUR[a][b]: what it costs at most to finish from state a instead of state b.  Beyond it, b can't win.
DETOUR = {
    ASSISTANT: {START: DELETE_COST, SYSTEM: 0, USER: INSERT_COST},
    USER: {START: INSERT_COST + DELETE_COST, SYSTEM: INSERT_COST, ASSISTANT: INSERT_COST},
}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROWS_AT_ONCE = 1000


class _Edit:
    """One edit of a path, held by the edits that follow it and by the survivor that ends with it.

    ``far`` is an edit further back; the distances grow so that any earlier edit is a few steps away.
    """

    __slots__ = ("before", "far", "kind", "role", "text", "length", "uses", "after")

    def __init__(self, before: _Edit | None, kind: str, role: str, text: str):
        self.before, self.kind, self.role, self.text = before, kind, role, text
        self.length = before.length + 1 if before else 0
        self.uses = 1
        self.after: set[_Edit] = set()
        self.far = self
        if before:
            before.uses += 1
            before.after.add(self)
            far = before.far
            self.far = far.far if before.length - far.length == far.length - far.far.length else before

    def release(self) -> None:
        """Give up one use; edits that nothing uses any more leave the tree."""
        edit = self
        edit.uses -= 1
        while edit.uses == 0 and edit.before:
            before = edit.before
            before.after.discard(edit)
            before.uses -= 1
            edit = before

    def precedes(self, other: _Edit) -> bool:
        """Whether the letters of this path come first in ASCII order.

        Paths of equal cost to the same state differ somewhere before the shorter one ends: one that only
        went on would have more insertions, and cost more.
        """
        a, b = self._back_to(other.length), other._back_to(self.length)
        while a.before is not b.before:
            a, b = (a.before, b.before) if a.far is b.far else (a.far, b.far)
        return a.kind < b.kind

    def _back_to(self, length: int) -> _Edit:
        """The edit on this path that has at most ``length`` edits before it."""
        edit = self
        while edit.length > length:
            edit = edit.far if edit.far.length >= length else edit.before
        return edit


class Repair:
    """The cheapest repair of one conversation; settled edits go to ``emit`` (kind, role, text) in order."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.emit = emit
        self.root = _Edit(None, "", "", "")
        self.survivors: dict[int, tuple[int, _Edit]] = {START: (0, self.root)}

    @staticmethod
    def _offer(states: dict[int, tuple[int, _Edit]], state: int, cost: int, edit: _Edit) -> None:
        """Let ``edit`` survive in ``state`` if it beats the one there; the loser is released."""
        if state in states:
            held_cost, held = states[state]
            if cost > held_cost or (cost == held_cost and not edit.precedes(held)):
                edit.release()
                return
            held.release()
        states[state] = (cost, edit)

    def _insert(self) -> None:
        """Offer an empty turn of the needed role after each survivor, up to a user and an assistant turn."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.survivors:
                cost, edit = self.survivors[state]
                role, then = NEEDED[state]
                if then not in self.survivors or self.survivors[then][0] >= cost + INSERT_COST:
                    self._offer(self.survivors, then, cost + INSERT_COST, _Edit(edit, INSERT, role, ""))

    def add(self, role: str, text: str, fault: str) -> None:
        """Take the next turn; ``fault`` is blank, duplicate, truncated or empty."""
        self._insert()
        after: dict[int, tuple[int, _Edit]] = {}
        for state, (cost, edit) in self.survivors.items():
            self._offer(after, state, cost + DELETE_COST, _Edit(edit, DELETE, role, text))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault == "truncated" else 0
            then = NEXT.get(role[:1], {}).get(state)
            if then is not None:
                self._offer(after, then, cost, _Edit(edit, KEEP, role, text))
            needed, then = NEEDED[state]
            self._offer(after, then, cost + REROLE_COST, _Edit(edit, REROLE, needed, text))
        for _, edit in self.survivors.values():
            edit.release()
        for better, detours in DETOUR.items():
            for state, detour in detours.items():
                if better in after and state in after and after[better][0] + detour < after[state][0]:
                    after.pop(state)[1].release()
        self.survivors = after
        self._settle()

    def _settle(self) -> None:
        """Emit the edits that all survivors share."""
        while self.root.uses == 1 and self.root.after:
            (edit,) = self.root.after
            self.emit(edit.kind, edit.role, edit.text)
            # Nothing may lead from an edit still within reach of ``far`` to all later ones.
            self.root.after.clear()
            edit.before, edit.text, self.root = None, "", edit

    def finish(self) -> int:
        """End the conversation, emit the rest and return the cost."""
        self._insert()
        best: dict[int, tuple[int, _Edit]] = {}
        for state, (cost, edit) in self.survivors.items():
            if state in (START, ASSISTANT):
                self._offer(best, START, cost, edit)
            else:
                edit.release()
        self._settle()
        return best[START][0]


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) of all turns; a null role or text counts as an empty one.

    The first fault that applies is named: ``blank`` (nothing but blanks), ``duplicate`` (role and text came
    earlier in the conversation) or ``truncated`` (the last character isn't one of ``.!?``); sound turns have ''.
    """
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    return turns.withColumn("fault", fault)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their faults, each conversation whole in one partition and sorted by turn (nulls first), role and text.

    A conversation is streamed through one task, since every edit depends on all turns around it; nothing of
    it is collected.
    """
    return with_faults(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")))


def _id_type(conversations: DataFrame) -> str:
    return conversations.schema["conv_id"].dataType.simpleString()


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of every edit of every conversation, deletions included.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted).  The rows without D, in the order of
    ``place``, are the repaired conversation.  Turns with the same number go by role and text.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        current, process, place = None, None, 0

        def emit(kind: str, role: str, text: str) -> None:
            nonlocal place
            rows.append({"conv_id": current, "place": place, "edit": kind, "role": role, "text": text})
            place += 1

        for conv_id, _, role, text, fault in _turns(batches):
            if process is None or conv_id != current:
                if process:
                    process.finish()
                current, process, place = conv_id, Repair(emit), 0
            process.add(role, text, fault)
            if len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows)
                rows.clear()
        if process:
            process.finish()
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    schema = f"conv_id {_id_type(conversations)}, place bigint, edit string, role string, text string"
    return _in_order(conversations).mapInArrow(repair, schema)


class _Report:
    """What is told of one conversation; the repaired turns are only hashed."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal = 0
        self.first_turn = self.last_turn = None
        self.different_turns = 0
        self.last_role: str | None = None
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.lines = 0
        self.repair = Repair(self.emit)

    def emit(self, kind: str, role: str, text: str) -> None:
        self.edits.append(kind)
        if kind != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        self.counts[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.different_turns += 1
        if self.last_role is not None and self.last_role + role[:1] not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.last_role = role[:1]
        self.repair.add(role, text, fault)

    def row(self) -> dict:
        cost = self.repair.finish()
        gaps = self.last_turn - self.first_turn + 1 - self.different_turns if self.different_turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **{k: n for k, n in self.counts.items() if k}, "illegal": self.illegal,
            "cost": cost, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest(),
        }


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row for each conversation in ``conversations`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, and ``illegal`` neighbours whose roles don't follow each other.  ``cost`` and ``audit`` are the price
    and the letters of the edits (see ``repaired_turns``), the first in ASCII order among the cheapest.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.  Turns without conv_id are one conversation.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        current: _Report | None = None
        for conv_id, turn, role, text, fault in _turns(batches):
            if current is None or conv_id != current.conv_id:
                if current:
                    rows.append(current.row())
                current = _Report(conv_id)
            current.add(turn, role, text, fault)
            if len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows)
                rows.clear()
        if current:
            rows.append(current.row())
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = f"conv_id {_id_type(conversations)}, {counts}, audit string, repaired_sha256 string"
    return _in_order(conversations).mapInArrow(report, schema)
