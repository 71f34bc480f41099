"""Conversation repair and the trie of shared beginnings, against plain searches. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from churnlab.llm import conversation_repair as repair
from churnlab.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Dijkstra over (cost, letters) for turns given as (initial, fault)."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        follower = FOLLOWER[last]
        heapq.heappush(queue, (cost + 5, letters + "I", at, follower))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, last))
            if fault not in "bd":
                late = 5 * (fault == "t")
                heapq.heappush(queue, (cost + 1 + late, letters + "R", at + 1, follower))
                if initial == follower or (initial, last) == ("s", ""):
                    heapq.heappush(queue, (cost + late, letters + "K", at + 1, initial))


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(1)
    roles, faults = {"s": 1, "u": 2, "a": 3, "x": 0}, {"o": 0, "t": 1, "d": 2, "b": 3}
    for _ in range(3000):
        turns = [(draw.choice("suax"), draw.choice("oootdb")) for _ in range(draw.randrange(9))]
        codes = bytes(roles[role] + 4 * faults[fault] for role, fault in turns)
        assert repair.cheapest_edits(codes) == cheapest(turns), turns


def test_long_conversation_is_repaired():
    assert repair.cheapest_edits(bytes([2, 3] * 200_000 + [2])) == (2, "K" * 400_000 + "D")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hello there."), (1, 1, "user", " \n"), (1, 4, "assistant", "Hi."),
        (1, 4, "assistant", "Hi."), (1, 5, "user", "and then"), (2, 7, None, None), (3, 0, "user", "x" * 300_000 + "."),
        (3, 1, "user", "Sure."),
    ]
    turns = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA + ", cost string")
    audits = repair.audit(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (2, 1, 1, 1, 2, 6, "KKDKDD"),
        2: (0, 1, 0, 0, 0, 2, "D"),
        3: (0, 0, 0, 0, 1, 1, "KR"),
    }
    repaired = repair.apply_edits(turns, audits)
    kept = [(r["conv_id"], r["place"], r["role"]) for r in repaired.collect()]
    assert sorted(kept) == [(1, 0, "system"), (1, 1, "user"), (1, 2, "assistant"), (3, 0, "user"), (3, 1, "assistant")]
    digests = dict(map(tuple, repair.fingerprints(repaired).collect()))
    assert digests[1] == hashlib.sha256(b"system:Be brief.\nuser:Hello there.\nassistant:Hi.").hexdigest()


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = set()
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if not any(len(o) > len(other) and o[: len(other)] == other for o in below)]
        words = sum((len(members[o]) - 1) * len(re.findall(r"[^ \t\n\x0b\f\r]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        children = sum(len(other) == len(node) + 1 for other in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(node), above, len(inside), children, len(leaves), words, digest))
    return rows


@pytest.mark.parametrize("range_bytes", [4 << 20, 200])
def test_trie_counts_every_shared_beginning(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(trie, "RANGE_BYTES", range_bytes)
    draw = random.Random(2)
    conversations = {c: tuple((draw.choice(["user", ""]), "a b " * draw.randrange(3)) for _ in range(draw.randrange(5))) for c in range(60)}
    conversations |= {c: (("user", "long"),) * 30 for c in range(60, 75)}
    rows = [(c, None if turn == 0 else turn, role or None, text or None, 1) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA + ", depth int"), every).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_node_layouts_keep_their_order():
    draw = random.Random(3)
    keys = {bytes(draw.randrange(256) for _ in range(draw.choice([0, 1, 1, 2, 5]))) for _ in range(3000)}
    root = trie.Node(b"")
    for key in draw.sample(sorted(keys), len(keys)):
        trie.insert(root, key, (key,))
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found += [node.value[0]] if node.value else []
        stack += reversed(node.ordered())
    assert found == sorted(keys)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(empty).isEmpty()
    assert repair.audit(empty).isEmpty() and repair.apply_edits(empty, repair.audit(empty)).isEmpty()
