"""Trie of the beginnings that conversations share, to see what a prefix cache would save.

Every distinct turn gets a 16-byte big-endian id, so a conversation is a byte string. Equal conversations
become one string with a count. The strings are dealt in ranges, and each task keeps its range in an adaptive
radix tree: bytes that do not branch are compressed into edges, and nodes change their layout as they fill.
Only depths at a whole number of turns become nodes of the trie.

A range shares nodes with its neighbours only along its first and last string. It needs to know how many turns
those have in common with the strings next to them: then every count is a plain sum over the ranges, and only
these few nodes are added up again.

Turns are ordered by ``turn`` (nulls first), then role and turn id. Null roles and texts are empty. A task holds
16 bytes per turn of its range, never texts. Other columns are ignored. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_groups, saved, stream_rows

WIDTH = 16
RANGE_BYTES = 4 << 20  # string bytes in one tree
WORD = r"[^ \t\n\x0B\f\r]+"
NONE_SHA256 = hashlib.sha256().hexdigest()


class Node:
    """Node of an adaptive radix tree, reached over the bytes ``edge``.

    Up to 16 children stand beside their sorted first bytes. Up to 48 are found over an index of 256 places.
    More have one place per byte.
    """

    __slots__ = ("edge", "value", "labels", "children")

    def __init__(self, edge: bytes, value: tuple | None = None):
        self.edge, self.value = edge, value
        self.labels, self.children = bytearray(), []

    def place(self, byte: int) -> int:
        if len(self.children) == 256:
            return byte
        if len(self.labels) == 256:
            return self.labels[byte] - 1
        return self.labels.find(byte)

    def child(self, byte: int) -> Node | None:
        place = self.place(byte)
        return self.children[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child or replace the one under the same byte."""
        place = self.place(byte)
        if place >= 0:
            self.children[place] = node
        elif len(self.labels) == 256:
            self.children.append(node)
            self.labels[byte] = len(self.children)
            if len(self.children) > 48:
                self.children = [self.children[at - 1] if at else None for at in self.labels]
        else:
            place = sum(label < byte for label in self.labels)
            self.labels.insert(place, byte)
            self.children.insert(place, node)
            if len(self.children) > 16:
                index = bytearray(256)
                for at, label in enumerate(self.labels, 1):
                    index[label] = at
                self.labels = index

    def ordered(self) -> list[Node]:
        if len(self.labels) == 256 and len(self.children) < 256:
            return [self.children[at - 1] for at in self.labels if at]
        return [child for child in self.children if child]


def common(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the beginning."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: tuple) -> None:
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(key[at], Node(key[at:], value))
            return
        shared = len(child.edge) if key.startswith(child.edge, at) else common(child.edge, key[at : at + len(child.edge)])
        if shared < len(child.edge):
            upper = Node(child.edge[:shared])
            child.edge = child.edge[shared:]
            upper.put(child.edge[0], child)
            node.put(key[at], upper)
            child = upper
        node, at = child, at + shared
    node.value = value


class Below:
    """Sums over the strings below a place of the tree."""

    __slots__ = ("n", "conv_id", "words", "leaves", "saved", "children", "nodes")

    def __init__(self):
        self.n = self.leaves = self.saved = self.children = 0
        self.conv_id = self.words = None
        self.nodes = []

    def add(self, other: Below) -> None:
        self.n += other.n
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.nodes += other.nodes
        self.meet(other.conv_id, other.words)

    def meet(self, conv_id: int, words: list[int]) -> None:
        if self.conv_id is None or conv_id < self.conv_id:
            self.conv_id = conv_id
        self.words = words


def names(key: bytes, turns: int) -> list[bytes]:
    """A digest for each beginning of ``key`` with up to ``turns`` turns."""
    digest, found = hashlib.md5(), []
    for depth in range(turns + 1):
        digest.update(key[(depth - 1) * WIDTH : depth * WIDTH] if depth else b"")
        found.append(digest.digest())
    return found


def trie_nodes(root: Node, first: list[bytes], last: list[bytes]) -> Iterator[list]:
    """The trie's nodes in one tree, children before parents.

    ``first`` and ``last`` name the nodes shared with the range before and behind. What a node shared with the
    range before counts once (its own words, itself as a child) was counted there.
    """
    stack = [(root, -1, 0, True, True, Below(), iter(()), None)]
    stack[0] = (*stack[0][:6], _down(root, 0, True, True), None)
    while stack:
        node, above, end, is_first, is_last, below, children, parent = stack[-1]
        step = next(children, None)
        if step is not None:
            child, child_first, child_last = step
            depth = end + len(child.edge)
            stack.append((child, end, depth, child_first, child_last, Below(), _down(child, depth, child_first, child_last), below))
            continue
        stack.pop()
        ends = None
        if node.value:
            n, conv_id, words, ends = node.value
            below.n += n
            below.meet(conv_id, words)
        for depth in range(end // WIDTH, above // WIDTH, -1):
            before, behind = is_first and depth < len(first), is_last and depth < len(last)
            name = first[depth] if before else last[depth] if behind else None
            words = below.words[depth - 1] if depth else 0
            below.leaves += not below.nodes and not behind
            below.saved += (below.n - (not before)) * words
            row = [below.conv_id, depth, None, below.n, below.children, below.leaves, below.saved, ends, name, None]
            for child in below.nodes:
                child[2], child[9] = (None, name) if name else (below.conv_id, None)
                yield child
            below.nodes, below.children, ends = [row], int(not before), None
        if parent:
            parent.add(below)
        else:
            yield from below.nodes


def _down(node: Node, depth: int, is_first: bool, is_last: bool) -> Iterator[tuple[Node, bool, bool]]:
    """Children with whether they lead to the first and the last string."""
    children = node.ordered()
    for at, child in enumerate(children):
        yield child, is_first and at == 0 and not node.value, is_last and at == len(children) - 1


def sequences(conversations: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Per conversation the ids of its turns as one byte string, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id"), words.alias("words")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if every is not None:
        grouped = every.select("conv_id").distinct().join(grouped, "conv_id", "left")
    key = F.coalesce(F.unhex(F.array_join("t.id", "")), F.lit(b""))
    return grouped.select("conv_id", key.alias("key"), F.coalesce("t.words", F.array().cast("array<int>")).alias("words"))


def _copies(rows: DataFrame) -> DataFrame:
    """Per distinct conversation the number of copies, the smallest id and a digest of all ids in order."""

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        pairs = (row for columns in batches for row in zip(*columns))
        for _, members in groupby(pairs, key=lambda row: row[0]):
            n, first, digest = 0, None, hashlib.sha256()
            for _, conv_id in members:
                digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
                n, first = n + 1, conv_id if n == 0 else first
            yield first, n, digest.hexdigest()

    marked = rows.select(F.unhex(F.md5("key")).alias("mark"), "conv_id")
    ordered = marked.repartition("mark").sortWithinPartitions("mark", "conv_id")
    return stream_rows(ordered, ["mark", "conv_id"], "conv_id long, n long, ends string", run, 20_000)


def prefix_trie(conversations: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one.

    ``conv_id`` is the smallest member and ``depth`` the number of turns, so the node ends with turn ``depth`` of
    that conversation; ``parent_conv_id`` names the node above in the same way. ``n_convs`` counts members,
    ``n_children`` and ``n_leaves`` nodes below. ``saved_tokens`` are the words below and in the node that need not be
    read again. ``ends_sha256`` digests the ids of the conversations that end here. ``every`` may list conversations
    that have no turns.
    """
    rows = saved(sequences(conversations, every), "sequences")
    distinct = _copies(rows).join(rows, "conv_id")
    size = rows.agg(F.sum(F.length("key") + WIDTH)).first()[0] or 0
    ranged = distinct.repartitionByRange(size // RANGE_BYTES + 1, "key").withColumn("part", F.spark_partition_id())
    ranged = saved(ranged, "ranges")
    shared, previous = {}, None
    borders = ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part")
    for part, low, high in borders.toLocalIterator():
        shared[part] = [-1, -1]
        if previous:
            turns = common(previous[1], low) // WIDTH
            shared[previous[0]][1] = shared[part][0] = turns
        previous = part, high

    def grow(group: tuple, columns: dict[str, list]) -> Iterator[tuple]:
        root = Node(b"")
        for key, *value in zip(columns["key"], columns["n"], columns["conv_id"], columns["words"], columns["ends"]):
            insert(root, key, tuple(value))
        before, behind = shared[group[0]]
        first, last = names(min(columns["key"]), before), names(max(columns["key"]), behind)
        yield from map(tuple, trie_nodes(root, first, last))

    counts = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    schema = f"conv_id long, depth long, parent_conv_id long, {counts}, name binary, parent binary"
    nodes = saved(map_groups(ranged, ["part"], schema, grow), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("name IS NOT NULL").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *sums,
        F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = saved(merged, "merged")
    inner = nodes.where("name IS NULL").drop("name")
    open_rows = inner.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(merged.drop("name"))
    above = merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = inner.where("parent IS NULL").drop("parent").unionByName(open_rows.join(above, "parent", "left").drop("parent"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NONE_SHA256)).alias("ends_sha256"),
    )
