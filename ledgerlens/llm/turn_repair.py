"""Cheapest repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Rows are kept, given another role or deleted, and empty
turns are inserted, at the least total cost; of equally cheap repairs the one whose
edits, written as letters, come first in ASCII order is taken.

The search is a Viterbi pass over the states of that pattern.  Each state's survivor
is a path in a tree of backpointers.  A node counts the nodes that refer to it and is
freed when none does.  As soon as all survivors share an ancestor, the edits up to it
are final and leave the tree, so memory follows the undecided turns and not the
length of the conversation.  Survivors that tie are told apart by all their undecided
edits; the order of these is carried from turn to turn, so that no path is walked
twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.arrow_rows import read_rows, write_rows

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: A kept or re-labelled turn that is cut short costs CUT more.
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT = 3
#: What is wrong with a turn; blank and duplicate turns can only be deleted.
SOUND, BLANK, TRUNCATED, DUPLICATE = range(4)
SPACE = " \t\n\x0b\x0c\r"

#: States of the pattern, by what has been read; START and ANSWERED may end it.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The role that an inserted or re-labelled turn has in each state.
ROLE = {START: "user", SYSTEM: "user", ASKED: "assistant", ANSWERED: "user"}
#: Inserts that complete the pattern.
ENDING = {START: "", SYSTEM: INSERT * 2, ASKED: INSERT, ANSWERED: ""}
#: A survivor this much dearer than another can't win: from any state, two inserts, or
#: an insert and a deletion, make up for what another state would have allowed.
SPREAD = max(2 * PRICE[INSERT], PRICE[INSERT] + PRICE[DELETE])


class Turn(NamedTuple):
    """One turn to repair."""

    role: str
    text: str
    fault: int


class Edit(NamedTuple):
    """One step of a repair, with the turn's role and text afterwards (None if deleted)."""

    letter: str
    role: str | None
    text: str | None
    cost: int


class _Node:
    """The edits of one turn (inserts before it, then its own) after those of ``parent``."""

    __slots__ = ("parent", "letters", "turn", "children")

    def __init__(self, parent: _Node | None, letters: str, turn: Turn | None):
        self.parent, self.letters, self.turn, self.children = parent, letters, turn, []
        if parent:
            parent.children.append(self)

    def free(self) -> None:
        """Leave the tree, with all ancestors that nothing else refers to."""
        node = self
        while node.parent and not node.children:
            node.parent.children.remove(node)
            node = node.parent


def _with_inserts(state: int) -> dict[int, str]:
    """States that inserts lead to, and those inserts."""
    reached, inserts = {state: ""}, ""
    while (state := NEXT[state, ROLE[state][0]]) not in reached:
        inserts += INSERT
        reached[state] = inserts
    return reached


@lru_cache(maxsize=100_000)
def _advance(survivors: tuple[tuple[int, int], ...], initial: str, fault: int):
    """Survivors after one more turn.

    ``survivors`` holds (state, cost above the cheapest) in the order of their edits.
    Returns the new ones in that form, and for each the place of its parent and its
    letters.  Letters of one turn end with its own edit, so none is the beginning
    of another, and comparing (parent's place, letters) compares the whole edits.
    """
    best: dict[int, tuple[int, int, str]] = {}
    cut = CUT if fault == TRUNCATED else 0
    for place, (state, cost) in enumerate(survivors):
        for at, inserts in _with_inserts(state).items():
            options = [(at, DELETE, 0)]
            if fault not in (BLANK, DUPLICATE):
                options.append((NEXT[at, ROLE[at][0]], REROLE, cut))
                if (at, initial) in NEXT:
                    options.append((NEXT[at, initial], KEEP, cut))
            for to, letter, more in options:
                path = cost + len(inserts) * PRICE[INSERT] + PRICE[letter] + more, place, inserts + letter
                best[to] = min(best.get(to, path), path)
    low = min(cost for cost, _, _ in best.values())
    kept = sorted((place, letters, to, cost - low) for to, (cost, place, letters) in best.items() if cost - low <= SPREAD)
    return tuple((to, cost) for _, _, to, cost in kept), tuple((place, letters) for place, letters, _, _ in kept)


def _apply(letters: str, turn: Turn | None, state: int) -> tuple[list[Edit], int]:
    edits = []
    for letter in letters:
        cost = PRICE[letter] + (CUT if letter in (KEEP, REROLE) and turn.fault == TRUNCATED else 0)
        if letter == DELETE:
            edits.append(Edit(letter, None, None, cost))
            continue
        role = turn.role if letter == KEEP else ROLE[state]
        edits.append(Edit(letter, role, "" if letter == INSERT else turn.text, cost))
        state = NEXT[state, role[0]]
    return edits, state


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest repair of one conversation, each edit as soon as it is certain."""
    root = _Node(None, "", None)
    ends, survivors, state = [root], ((START, 0),), START
    for turn in turns:
        survivors, steps = _advance(survivors, turn.role[:1], turn.fault)
        grown = [_Node(ends[place], letters, turn) for place, letters in steps]
        for end in ends:
            end.free()
        ends = grown
        while len(root.children) == 1:
            root = root.children[0]
            root.parent = None
            edits, state = _apply(root.letters, root.turn, state)
            yield from edits
    _, place, ending = min((cost + len(ENDING[at]) * PRICE[INSERT], i, ENDING[at]) for i, (at, cost) in enumerate(survivors))
    path, node = [], ends[place]
    while node is not root:
        path.append(node)
        node = node.parent
    for node in reversed(path):
        edits, state = _apply(node.letters, node.turn, state)
        yield from edits
    yield from _apply(ending, None, state)[0]


def _ordered_turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with their fault, each conversation in one partition and in order.

    Finding earlier equal turns and ordering both sort within the same partitions,
    which spill to disk, so rows move once.
    """
    rows = conversations.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                                F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    same = Window.partitionBy("conv", "role", "text").orderBy("turn")
    words = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(words == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return rows.repartition("conv").withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text", "fault")


def repaired_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Every edit of every conversation: the id, ``step`` (from 0), ``edit`` (K kept,
    R other role, D deleted, I inserted), ``role`` and ``text`` (null if deleted).

    Turns are taken in the order of ``turn``, null first; on ties by role and text.
    A null role or text counts as empty; null ids form one conversation.  Other columns
    are ignored.  No rows give no edits.  A conversation is read as a stream by one
    task, since each repair depends on the turns before it.
    """
    ids = conversations.select(conv)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                            ("text", pa.string())])
        edits = ((key, step, edit.letter, edit.role, edit.text)
                 for key, rows in groupby(read_rows(batches), lambda r: r[0])
                 for step, edit in enumerate(repair(Turn(*r[2:]) for r in rows)))
        yield from write_rows(edits, schema)

    found = _ordered_turns(conversations, conv, turn, role, text).withColumn("conv", F.col("conv").cast("long")).mapInArrow(
        run, "id long, step long, edit string, role string, text string")
    return found.withColumnRenamed("id", conv).withColumn(conv, F.col(conv).cast(ids.schema[conv].dataType))


class _Report:
    """Counts over the turns of one conversation and a hash of its repair."""

    ADJACENT = {"su", "ua", "au"}

    def __init__(self):
        self.faults, self.illegal, self.turns, self.first, self.last, self.role = [0] * 4, 0, 0, None, None, None

    def seen(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        for _, turn, role, text, fault in rows:
            self.faults[fault] += 1
            if self.role is not None and self.role + role[:1] not in self.ADJACENT:
                self.illegal += 1
            self.role = role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            yield Turn(role, text, fault)

    def of(self, key, rows: Iterable[tuple]) -> tuple:
        digest, letters, cost, joint = hashlib.sha256(), [], 0, ""
        for edit in repair(self.seen(rows)):
            letters.append(edit.letter)
            cost += edit.cost
            if edit.role is not None:
                digest.update(f"{joint}{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                joint = "\n"
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        found = self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED]
        return (key, gaps, *found, self.illegal, cost, "".join(letters), digest.hexdigest())


def repair_report(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it and how it is repaired.

    Returns the id, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns (the first that applies counts),
    ``illegal`` (neighbouring turns whose roles can't follow each other), ``cost``,
    ``audit`` (the letters of all edits) and ``repaired_sha256`` (of the repaired turns as
    ``role:text``, joined by line feeds).  Odd input is treated as in :func:`repaired_turns`.
    """
    ids = conversations.select(conv)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                            ("repaired_sha256", pa.string())])
        reports = (_Report().of(key, rows) for key, rows in groupby(read_rows(batches), lambda r: r[0]))
        yield from write_rows(reports, schema)

    found = _ordered_turns(conversations, conv, turn, role, text).withColumn("conv", F.col("conv").cast("long")).mapInArrow(
        run, f"id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("id", conv).withColumn(conv, F.col(conv).cast(ids.schema[conv].dataType))
