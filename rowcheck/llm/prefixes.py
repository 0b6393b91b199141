"""The tree of openings that conversations share, built with z-fast tries.

Conversations that branch off one another repeat their first turns. Every distinct
sequence of first turns is a node of a tree; its members are the conversations that
start with it. The tree says which openings can be encoded or cached once, and how
much text that saves.

A sequence of first turns is identified by 128 bits that combine the hash of every turn
with its place, so equal openings are found without comparing texts. Each task inserts
its conversations, some at a time, into a compacted trie and passes on one row per node
and trie; these rows are then added up. An opening that most conversations share thus
costs a row per trie, not one per conversation. Conversations are cut into segments, so
that a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.sources.tables import materialize

SEGMENT = 4096  # turns of a conversation that are handled together
TRIE_TURNS = 200_000  # turns that a task inserts before it passes its trie on

NODE = ["a", "b"]  # the two halves of an opening's identity


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Edge:
    """A node of the compacted trie and the edge above it: the openings of ``top`` + 1 to ``end`` turns.

    Row ``at`` + k - 1 of the inserted rows holds its opening of k turns.
    """

    at: int
    top: int
    end: int
    parent: Edge | None
    members: int = 0
    total: int = 0
    first: tuple[int, int] | None = None

    def count(self, members: int, total: int, first: tuple[int, int]) -> None:
        self.members += members
        self.total += total
        self.first = first if self.first is None else min(self.first, first)


class OpeningTrie:
    """A z-fast trie: edges are found by the opening at their fattest depth, their handle."""

    def __init__(self, openings: Sequence) -> None:
        self.openings = openings
        self.root = Edge(0, 0, 0, None)
        self.handles: dict = {}
        self.starts: dict = {}  # edges by their shortest opening
        self.edges: list[Edge] = []

    def _place(self, edge: Edge) -> None:
        self.handles[self.openings[edge.at + fattest(edge.top, edge.end) - 1]] = edge
        self.starts[self.openings[edge.at + edge.top]] = edge

    def _add(self, at: int, top: int, end: int, parent: Edge) -> Edge:
        edge = Edge(at, top, end, parent)
        self.edges.append(edge)
        self._place(edge)
        return edge

    def exit_edge(self, at: int, length: int) -> tuple[Edge, int]:
        """The edge on which the sequence at ``at`` leaves the trie, and how many of its turns are in the trie.

        Fat binary search tries one handle per halving of the range of depths.
        """
        edge, low, high = self.root, 0, length
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(self.openings[at + depth - 1])
            if found is None:
                high = depth - 1
            else:
                edge, low = found, found.end
        shared = self._shared(edge, at, length)
        if shared == edge.end and shared < length:
            below = self.starts.get(self.openings[at + shared])
            if below is not None:
                edge, shared = below, self._shared(below, at, length)
        return edge, shared

    def _shared(self, edge: Edge, at: int, length: int) -> int:
        low, high = edge.top, min(edge.end, length)
        while low < high:
            middle = (low + high + 1) // 2
            if self.openings[edge.at + middle - 1] == self.openings[at + middle - 1]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, at: int, length: int, member: int, total: int) -> None:
        """Insert the sequence of ``length`` turns that starts at row ``at``."""
        edge, shared = self.exit_edge(at, length)
        if shared < edge.end:
            del self.handles[self.openings[edge.at + fattest(edge.top, edge.end) - 1]]
            upper = self._add(edge.at, edge.top, shared, edge.parent)
            edge.top, edge.parent = shared, upper
            self._place(edge)
            edge = upper
        if shared < length:
            edge = self._add(at, shared, length, edge)
        edge.count(1, total, (member, total))

    def expand(self) -> tuple[np.ndarray, np.ndarray, list[Edge]]:
        """One entry per opening: its row and its edge, whose counts now include all edges below."""
        for edge in sorted(self.edges, key=lambda e: -e.end):
            if edge.parent is not self.root:
                edge.parent.count(edge.members, edge.total, edge.first)
        sizes = [edge.end - edge.top for edge in self.edges]
        rows = np.concatenate([np.arange(edge.at + edge.top, edge.at + edge.end) for edge in self.edges])
        return rows, np.repeat(np.arange(len(self.edges)), sizes), self.edges


TRIE_ROW = "a long, b long, up_a long, up_b long, depth long, chars long, before long"
TRIE_SUMS = "conv_id long, own_total long, n_convs long, total long"


def trie_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The distinct openings among ``rows``, whole segments in order, with their members' counts."""
    openings = list(zip(rows["a"].tolist(), rows["b"].tolist()))
    new = (rows["conv_id"].to_numpy()[1:] != rows["conv_id"].to_numpy()[:-1]) | (np.diff(rows["segment"].to_numpy()) != 0)
    starts = np.concatenate(([0], np.flatnonzero(new) + 1))
    trie = OpeningTrie(openings)
    lengths = np.diff(np.append(starts, len(rows)))
    members, totals = (rows[c].to_numpy()[starts].tolist() for c in ("conv_id", "total"))
    for at, length, member, total in zip(starts.tolist(), lengths.tolist(), members, totals):
        trie.insert(at, length, member, total)
    places, owners, edges = trie.expand()
    nodes = rows[["a", "b", "up_a", "up_b", "depth", "chars", "before"]].iloc[places].reset_index(drop=True)
    sums = np.array([(*e.first, e.members, e.total) for e in edges], np.int64)[owners]
    for k, name in enumerate(["conv_id", "own_total", "n_convs", "total"]):
        nodes[name] = sums[:, k]
    return nodes


def _tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the sorted rows of a task between segments and pass on one trie after the other."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TRIE_TURNS:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows[["conv_id", "segment"]].iloc[-1]
            whole = int(((rows["conv_id"] != last["conv_id"]) | (rows["segment"] != last["segment"])).sum())
            waiting = [rows[whole:]]
            if whole:
                yield trie_nodes(rows[:whole])
    rows = pd.concat(waiting, ignore_index=True) if waiting else pd.DataFrame()
    if len(rows):
        yield trie_nodes(rows)


def _digests_of_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the sorted ids of each node's members as they pass, however many there are."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for (own, ids) in batch.groupby(NODE, sort=False)["conv_id"]:
            joined = ",".join(map(str, ids.tolist())).encode()
            if own == node:
                digest.update(b"," + joined)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(joined)
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, two content hashes ``x``, ``y`` and ``chars`` of every turn.

    Turns without a number come first; turns of equal number are ordered by
    their content, so reruns agree.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.col("turn").cast("long")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        number.alias("turn"),
        F.coalesce(F.floor(number / SEGMENT), F.lit(-(1 << 62))).alias("part"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.length(text).cast("long").alias("chars"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).withColumn("skipped", F.sum("n").over(earlier))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "x", "y"))
    depth = (place + F.coalesce("skipped", F.lit(0))).alias("depth")
    return rows.join(skipped, ["conv_id", "part"]).select("conv_id", depth, "x", "y", "chars")


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All openings of every conversation: a row per turn, and one for the opening without a turn.

    ``a`` and ``b`` identify the opening, ``up_a`` and ``up_b`` that of one turn less (-1 if there is
    none; a null would turn the others into inexact numbers in pandas). ``chars`` is
    the length of its last text, ``before`` that of all texts before, and ``total`` that of all texts
    of the conversation. ``is_whole`` marks the opening that is the whole conversation.
    """
    at = lambda x, y: F.xxhash64("depth", x, y)
    own = numbered_turns(turns).select("conv_id", "depth", at("x", "y").alias("x"), at("y", "x").alias("y"), "chars")
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id"))
    roots = ids.distinct().selectExpr("conv_id", "0L AS depth", "0L AS x", "0L AS y", "0L AS chars")
    rows = own.union(roots).withColumn("segment", F.floor(F.col("depth") / SEGMENT))

    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "segment").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("chars").alias("chars"), F.max("depth").alias("depth")
    )
    segments = sums.select(
        "conv_id",
        "segment",
        *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"old_{c}") for f, c in ((F.bit_xor, "x"), (F.bit_xor, "y"), (F.sum, "chars"))],
        F.sum("chars").over(whole).alias("total"),
        F.max("depth").over(whole).alias("turns"),
    )
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    with_last = lambda f, c: f(c).over(so_far).bitwiseXOR(F.col(f"old_{c}"))
    found = rows.join(segments, ["conv_id", "segment"]).select(
        "conv_id", "segment", "depth", "x", "y", "chars", "total",
        with_last(F.bit_xor, "x").alias("a"), with_last(F.bit_xor, "y").alias("b"),
        (F.sum("chars").over(so_far) + F.col("old_chars") - F.col("chars")).alias("before"),
        (F.col("depth") == F.col("turns")).alias("is_whole"),
    )
    shorter = lambda own, last: F.when(F.col("depth") > 0, F.col(own).bitwiseXOR(F.col(last))).otherwise(F.lit(-1))
    up = [shorter("a", "x").alias("up_a"), shorter("b", "y").alias("up_b")]
    return found.select("conv_id", "segment", "depth", "a", "b", *up, "chars", "before", "total", "is_whole")


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest member, ``depth`` the number of turns and
    ``parent_conv_id`` the smallest member of the opening of one turn less (null
    for the opening without a turn). ``n_convs`` counts members, ``n_children`` the
    openings of one turn more and ``n_leaves`` those below that nothing continues.
    ``saved_tokens`` is the text, in characters, that need not be encoded again if
    each opening from here on is encoded once. ``ends_sha256`` sums up the members
    that end here: the hash of their ids, in order, with commas between.

    Missing roles and texts are empty; rows without ``conv_id`` are left out.
    ``conversations`` may list further ids, so that conversations without a turn are
    members of the first opening. Other columns are ignored. Without a
    conversation the result is empty.
    """
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    paths = materialize(openings(turns, conversations), "openings")
    tries = (
        paths.repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "depth")
        .mapInPandas(_tries, f"{TRIE_ROW}, {TRIE_SUMS}")
    )
    fixed = [F.first(c).alias(c) for c in ("up_a", "up_b", "depth", "chars", "before")]
    first = F.min(F.struct("conv_id", "own_total")).alias("first")
    nodes = tries.groupBy(NODE).agg(*fixed, first, F.sum("n_convs").alias("n_convs"), F.sum("total").alias("total"))
    nodes = materialize(nodes.select("*", "first.*").drop("first"), "opening-nodes")

    # A conversation is the smallest member of its openings from some depth on: its own ones.
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"),
        (F.max("own_total") - F.min("before")).alias("own_chars"),
        F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("own_leaves"),
    )
    joined = paths.select("conv_id", "depth", *NODE).join(own, "conv_id").filter("depth < own_from")
    below = joined.groupBy(NODE).agg(F.sum("own_chars").alias("chars_below"), F.sum("own_leaves").alias("leaves_below"))
    ends = (
        paths.filter("is_whole").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
        .mapInPandas(_digests_of_ends, "a long, b long, ends_sha256 string")
    )
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    distinct_chars = F.coalesce("chars_below", F.lit(0)) + F.col("own_total") - F.col("before")
    return (
        nodes.join(below, NODE, "left")
        .join(ends, NODE, "left")
        .join(parents, ["up_a", "up_b"], "left")
        .join(own.select("conv_id", "own_leaves"), "conv_id")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.coalesce("leaves_below", F.lit(0)) + F.col("own_leaves")).cast("long").alias("n_leaves"),
            (F.col("total") - F.col("n_convs") * F.col("before") - distinct_chars).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
