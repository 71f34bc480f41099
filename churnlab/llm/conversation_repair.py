"""Repair of conversations whose turns are empty, repeated, cut short or out of turn.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant.
Four edits lead there: Keep a turn (0), Rerole it to user or assistant (1), Delete it (2) and Insert an
empty one (5). Blank and repeated turns must be deleted; a kept turn that breaks off costs 5 more.

The edits form a lattice: its nodes are the places between turns, times the role that came last. The auction
algorithm for shortest paths runs on it. A path grows from a node along its cheapest arc while prices allow
(extension); where they do not, it raises the price of its last node and steps back (contraction). Starting
from the last turn, every path soon meets nodes with final prices. Final prices are the costs to the end, so
exactly the arcs of cheapest repairs are tight, and following the alphabetically first one gives the first
of all cheapest repairs.

Turns are ordered by ``turn`` (nulls first), then role, then a digest of the text. Null roles and texts read
as one space. Texts may have any length: prices need a few bytes per turn, texts only pass through. Other
columns of the input are ignored. An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.corpus import stream_rows

START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last; START also stands for unknown roles
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWER = (USER, USER, ASSISTANT, USER)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
END = -1
SPACES = " \t\n\x0b\x0c\r"


class Arc(NamedTuple):
    letter: str
    cost: int
    passes: bool  # leads past the turn
    state: int


@lru_cache(maxsize=None)
def arcs(turn: int, state: int) -> tuple[Arc, ...]:
    """The edits possible before a turn (its role + 4 * fault, or END) after the role ``state``."""
    follower = FOLLOWER[state]
    insert = Arc("I", 5, False, follower)
    if turn == END:
        return (insert, Arc("", 0, True, state)) if state in (START, ASSISTANT) else (insert,)
    fault, role = divmod(turn, 4)
    found = [insert, Arc("D", 2, True, state)]
    if fault in (SOUND, TRUNCATED):
        extra = 5 * (fault == TRUNCATED)
        found.append(Arc("R", 1 + extra, True, follower))
        if role == follower or (role, state) == (SYSTEM, START):
            found.append(Arc("K", extra, True, role))
    return tuple(found)


@lru_cache(maxsize=1 << 16)
def auction(turn: int, later: tuple[int, ...]) -> tuple[int, ...]:
    """Final prices of the four nodes before a turn, given those behind it."""
    prices, final = [0] * 4, [False] * 4
    for origin in range(4):
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            value, arc = min((a.cost + (later if a.passes else prices)[a.state], a) for a in arcs(turn, node))
            if prices[node] < value:
                prices[node] = value
                if len(path) > 1:
                    path.pop()
            elif arc.passes:
                break
            else:
                path.append(arc.state)
        for node in path:
            final[node] = True
    return tuple(prices)


@lru_cache(maxsize=1 << 16)
def tight_edits(turn: int, later: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first letters, in ASCII order, that lead past a turn on tight arcs, and the role then last."""
    prices, letters = auction(turn, later), ""
    while True:
        tight = (a for a in arcs(turn, state) if prices[state] == a.cost + (later if a.passes else prices)[a.state])
        arc = min(tight)
        letters, state = letters + arc.letter, arc.state
        if arc.passes:
            return letters, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns, each given as its role + 4 * fault."""
    cost, later, behind = 0, (0, 0, 0, 0), []
    for turn in (END, *reversed(turns)):
        behind.append(later)
        prices = auction(turn, later)
        least = min(prices)
        cost += least
        later = tuple(p - least for p in prices)
    letters, state = [], START
    for turn in (*turns, END):
        some, state = tight_edits(turn, behind.pop(), state)
        letters.append(some)
    return cost + later[START], "".join(letters)


def _ordered(conversations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Turns without nulls in role and text, and the columns that order them."""
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    return rows.withColumn("mark", F.unhex(F.md5("text"))), ["turn", "role", "mark"]


def audit(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault, ``illegal`` the neighbours whose roles do not follow each other. ``audit`` has the first letter of
    each edit, ``cost`` their sum.
    """
    rows, order = _ordered(conversations)
    visible = F.rtrim("text", F.lit(SPACES))
    broken = ~F.right(visible, F.lit(1)).isin(".", "!", "?")
    looks = F.when(visible == "", BLANK).when(broken, TRUNCATED).otherwise(SOUND)
    small = rows.select("conv_id", *order, looks.alias("fault")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn"))
    repeated = (F.col("fault") != BLANK) & (copy > 1)
    small = small.withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault")))

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        turns = (row for columns in batches for row in zip(*columns))
        for conv_id, members in groupby(turns, key=lambda row: row[0]):
            kinds, numbers, first, last, illegal = bytearray(), 0, None, None, 0
            for _, turn, role, fault in members:
                role = INITIALS.get(role[:1], START)
                illegal += bool(kinds) and (kinds[-1] % 4, role) not in LEGAL
                kinds.append(role + 4 * fault)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            faults = [sum(kinds.count(role + 4 * fault) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults, illegal, *cheapest_edits(bytes(kinds))

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    key = conversations.schema["conv_id"].dataType.simpleString()
    sorted_rows = small.sortWithinPartitions("conv_id", *order)
    return stream_rows(
        sorted_rows, ["conv_id", "turn", "role", "fault"], f"conv_id {key}, {counts}, audit string", run, 2000
    )


def apply_edits(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role, text and edit.

    Turns of a conversation follow each other in one partition, in order.
    """
    rows, order = _ordered(conversations)
    letters = audits.select("conv_id", F.col("audit").alias("edits"))
    both = letters.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("edits").desc_nulls_last(), *order)

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        edits, at, place, state = "", 0, 0, START
        for columns in batches:
            for conv_id, given, role, text in zip(*columns):
                if given is not None:
                    edits, at, place, state = given, 0, 0, START
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        role = role if edit == "K" else NAMES[FOLLOWER[state]]
                        yield conv_id, place, role, text, edit
                        place, state = place + 1, INITIALS[role[:1]]
                while edits[at : at + 1] == "I":
                    state = FOLLOWER[state]
                    yield conv_id, place, NAMES[state], "", "I"
                    place, at = place + 1, at + 1

    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, place long, role string, text string, edit string"
    return stream_rows(both, ["conv_id", "edits", "role", "text"], schema, run, 2000)


def fingerprints(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns in the order of ``apply_edits``."""

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        turns = (row for columns in batches for row in zip(*columns))
        for conv_id, members in groupby(turns, key=lambda row: row[0]):
            digest, line = hashlib.sha256(), ""
            for _, role, text in members:
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
            yield conv_id, digest.hexdigest()

    key = repaired.schema["conv_id"].dataType.simpleString()
    return stream_rows(repaired, ["conv_id", "role", "text"], f"conv_id {key}, repaired_sha256 string", run, 20_000)
