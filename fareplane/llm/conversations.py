"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns by
turns, none blank, repeated or cut off.  The cheapest edits are found by iterative
deepening: a depth-first search under a cost bound that grows until a path is found,
with a table of how much every failed state needs at least.  Edits are tried in the order
of their letters, so the first path found is also the first in that order.

Long conversations are solved in stretches of turns from the end, so the work grows with
their length.  Their texts stream through the task; only a letter per turn is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
#: Costs of edits: a turn that is cut off also costs CUT_OFF unless it is deleted.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5
#: What has been read so far: nothing, a system turn, a user turn, or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM} | {(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
#: Turns still missing at the end of a conversation, by state.
MISSING = (0, 2, 1, 0)
#: Turns of one stretch, and conversations whose edits a worker remembers if they are no longer than that.
STRETCH, REMEMBERED = 16, 1 << 16

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, place long, edit string, role string, text string"


def wanted(state: int) -> str:
    """The role that may follow, apart from a system turn at the start."""
    return "assistant" if state == USER else "user"


class Search:
    """Cheapest edits of the turns from ``start`` to ``stop``, where going on from ``stop`` costs ``after`` by state.

    Turns are letters: the role's first letter, in upper case if the turn is cut off; ``-`` if it must go.
    """

    def __init__(self, turns: str, start: int, stop: int, after: tuple[int, ...]):
        self.turns, self.stop, self.after = turns, stop, after
        self.needed: dict[tuple[int, int], int] = {}
        # Every turn that is cut off or must go costs a deletion at least.
        self.least = [min(after)] * (stop + 1 - start)
        self.start = start
        for i in range(stop - 1, start - 1, -1):
            self.least[i - start] = self.least[i + 1 - start] + (DELETE if turns[i] == "-" or turns[i].isupper() else 0)

    def need(self, i: int, state: int) -> int:
        if i == self.stop:
            return self.after[state]
        return self.needed.get((i, state), self.least[i - self.start])

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in the order of their letters: letter, cost, and the place and state after it."""
        turn, follower = self.turns[i], NEXT[state, wanted(state)[0]]
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, follower
        if turn != "-":
            more = CUT_OFF if turn.isupper() else 0
            if (state, turn.lower()) in NEXT:
                yield "K", KEEP + more, i + 1, NEXT[state, turn.lower()]
            yield "R", REROLE + more, i + 1, follower

    def within(self, i: int, state: int, bound: int) -> tuple[str, int] | None:
        """The first edits that cost at most ``bound``, with the state they lead to; else note what the state needs."""
        if i == self.stop:
            return ("", state) if self.after[state] <= bound else None
        over = []
        for letter, cost, j, then in self.edits(i, state):
            if cost + self.need(j, then) <= bound:
                found = self.within(j, then, bound - cost)
                if found:
                    return letter + found[0], found[1]
            over.append(cost + self.need(j, then))
        self.needed[i, state] = min(over)
        return None

    def solve(self, state: int) -> tuple[int, str, int]:
        """Raise the bound to what the state needs until edits are found: their cost and letters, and the state after them."""
        while True:
            bound = self.need(self.start, state)
            found = self.within(self.start, state, bound)
            if found:
                return bound, *found


def _cheapest(turns: str) -> tuple[int, str]:
    if not turns:
        return 0, ""
    stretches = [(start, min(start + STRETCH, len(turns))) for start in range(0, len(turns), STRETCH)]
    after = [tuple(INSERT * n for n in MISSING)]
    for start, stop in reversed(stretches[1:]):
        search = Search(turns, start, stop, after[-1])
        after.append(tuple(search.solve(state)[0] for state in range(4)))
    state, path, costs = START, [], []
    for start, stop in stretches:
        cost, letters, state = Search(turns, start, stop, after.pop()).solve(state)
        path.append(letters)
        costs.append(cost)
    return costs[0], "".join(path) + "I" * MISSING[state]


_remembered = lru_cache(REMEMBERED)(_cheapest)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (ties: the first in text order) of turns given as letters (see Search)."""
    return (_remembered if len(turns) <= STRETCH else _cheapest)(turns)


def _edited(rows: Iterable[tuple], audit: str) -> Iterator[tuple[str, str, str]]:
    """The turns that edits leave: edit, role and text."""
    state, edits = START, iter(audit)
    for _, _, _, _, role, text, _ in rows:
        for edit in edits:
            if edit == "K":
                state = NEXT[state, role[0]]
                yield edit, role, text
            elif edit != "D":
                new, state = wanted(state), NEXT[state, wanted(state)[0]]
                yield edit, new, text if edit == "R" else ""
            if edit != "I":
                break
    for edit in edits:
        new, state = wanted(state), NEXT[state, wanted(state)[0]]
        yield edit, new, ""


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's report and edited turns, from rows sorted so that its letters come before its texts."""
    rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
    report = {}
    for (conv_id, whole), own in groupby(rows, itemgetter(0, 1)):
        if whole:
            yield conv_id, report, _edited(own, report["audit"])
            continue
        report = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        turns, before, last = bytearray(), None, None
        for _, _, _, turn, initial, _, fault in own:
            report["gaps"] += turn - last - 1 if last is not None and turn > last else 0
            report["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            if fault:
                report[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "x"
            turns += b"-" if fault in ("blank", "duplicate") else (letter.upper() if fault else letter).encode()
            before, last = initial, turn
        report["cost"], report["audit"] = cheapest_edits(turns.decode())


def _prepared(turns: DataFrame) -> DataFrame:
    """Every turn twice, first with its role's first letter and fault, then with its text; by conversation, in order."""
    text, role = (F.coalesce(x, F.lit(" ")) for x in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    tidy = F.rtrim("text", F.lit(WHITE))
    fault = F.when(tidy == "", "blank").when(F.col("again"), "duplicate").when(~F.right(tidy, F.lit(1)).isin(".", "!", "?"), "truncated")
    judged = placed.withColumn("again", again).select("*", fault.alias("fault"), F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"))
    role = F.when(F.col("whole"), F.col("role")).otherwise(F.left("role", F.lit(1)))
    columns = "conv_id", "whole", "place", "turn", role.alias("role"), F.when(F.col("whole"), F.col("text")).alias("text"), "fault"
    return judged.select(*columns).sortWithinPartitions("conv_id", "whole", "place")


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` characters."""
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += 100 + len(row.get("text") or row.get("audit") or "")
        if held >= size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, held = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in columns.split(","))])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in order of ``turn`` (null first; equal ones by role and text).  Per conversation: ``gaps`` in turn
    numbers; turns that are ``blank``, ``duplicate`` (same role and text as an earlier one) or ``truncated`` (not ended
    by ``.``, ``!`` or ``?``), each by its first fault; ``illegal`` neighbours by role; ``cost`` and ``audit`` of the
    edits (Delete, Insert an empty turn, Keep, Rerole); SHA-256 of the repaired ``role:text`` lines.

    A null role or text counts as a space.  Rows with a null conv_id are one conversation; other columns
    are ignored; an empty table gives no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for _, found, edited in _conversations(batches):
                digest, between = hashlib.sha256(), ""
                for _, role, text in edited:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield found | {"repaired_sha256": digest.hexdigest()}

        return _batches(rows(), _schema(REPORT))

    return _prepared(turns).mapInArrow(report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``place`` from 0, the ``edit`` that made it, ``role`` and ``text``.

    Input and cases as in ``repair_report``; a conversation that loses all turns has no rows.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text}
            for conv_id, _, edited in _conversations(batches)
            for place, (edit, role, text) in enumerate(edited)
        )
        return _batches(rows, _schema(TURNS))

    return _prepared(turns).mapInArrow(repaired, TURNS)
