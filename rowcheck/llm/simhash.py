"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two 64-bit fingerprints that differ in at most 3 bits agree on at least two of
five blocks of bits. Fingerprints are therefore dealt into one shard per pair of
blocks and the bits they hold there; every link lies inside some shard. Each
shard is searched with its own BK-tree where its rows are, so no tree of the
whole corpus is ever built or sent around.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm.components import smallest_reachable
from rowcheck.llm.text import own_columns
from rowcheck.sources.tables import materialize, read_table, with_row_numbers

SHINGLE_WORDS = 3
MAX_BITS = 3


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 if it has no word.

    Repeated shingles count each time. A text of fewer than ``width`` words is
    one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - width + 1)
    stops = ends[len(words) - n :] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), stops.tolist())])
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = np.frombuffer(hashes, np.uint8, min(n - at, 1 << 16) * 8, at * 8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


class HammingTree:
    """A BK-tree: the child under edge ``d`` and all below it lie ``d`` bits from their parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert ``value`` and return its position."""
        at, position = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while position:
            edges = self.children[at]
            nearer = edges.setdefault((self.values[at] ^ value).bit_count(), position)
            if nearer == position:
                break
            at = nearer
        return position

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all values at most ``radius`` bits from ``value``; other edges are not followed."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            away = (self.values[at] ^ value).bit_count()
            if away <= radius:
                yield at
            open_nodes += [child for edge, child in self.children[at].items() if abs(edge - away) <= radius]


def shard_links(values: list[int], ids: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits in one shard: each id with its group's smallest."""
    tree, group = HammingTree(), []

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    for k, value in enumerate(values):
        group.append(k)
        for near in tree.within(value, radius):
            a, b = root(near), root(k)
            low, high = (a, b) if ids[a] < ids[b] else (b, a)
            group[high] = low
        tree.add(value)
    for k, own in enumerate(ids):
        if root(k) != k:
            yield own, ids[root(k)]


def block_masks(max_bits: int) -> list[int]:
    """Masks of the bits on which fingerprints must agree: any two of ``max_bits`` + 2 blocks."""
    n = max_bits + 2
    cuts = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the ids of ``prints`` (``id``, distinct ``fingerprint``) within ``max_bits``.

    Each fingerprint becomes one short row per pair of blocks; a task holds the
    rows of one shard at a time. Every id of a group found in a shard is linked
    to the group's smallest, so links stay as few as rows.
    """

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        shards, prints_, ids = (rows[c].to_numpy() for c in ("shard", "fingerprint", "id"))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]))
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(np.diff(cuts) > 1):
            own = slice(cuts[k], cuts[k + 1])
            found += shard_links(prints_[own].astype("uint64").tolist(), ids[own].tolist(), max_bits)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []  # rows of the last shard seen, which may go on in the next batch
        for rows in batches:
            if rows.empty:
                continue
            new = int(np.searchsorted(rows["shard"].to_numpy(), rows["shard"].iloc[-1]))
            if waiting and (new or waiting[0]["shard"].iloc[0] != rows["shard"].iloc[0]):
                yield links_of(pd.concat([*waiting, rows[:new]]))
                waiting = []
            elif new:
                yield links_of(rows[:new])
            waiting.append(rows[new:])
        if waiting:
            yield links_of(pd.concat(waiting))

    keys = []
    for k, mask in enumerate(block_masks(max_bits)):
        signed = int(np.uint64(mask).astype(np.int64))
        keys.append(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    dealt = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("shard"))
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "a long, b long")


def near_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    others: Sequence[str] = (),
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component``, the smallest id reachable over near fingerprints, and ``others``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits.
    Missing and empty texts have fingerprint 0 and link like any other. Repeated
    rows give repeated results; rows without an id are left out. Ids must be
    integers. Exact copies are combined before the search, so a group that
    holds a large part of the corpus costs no more than one fingerprint.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    own = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col)).alias("fingerprint"), *others
    )
    own = materialize(own, "fingerprints")
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    reached = smallest_reachable(near_links(distinct, max_bits))
    named = distinct.join(reached, distinct["id"] == reached["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return own.join(named, "fingerprint").select("id", "fingerprint", "component", *others)


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id.

    Rows are told apart by numbers of their own, so rows that repeat an id or
    have none are compared like all others.
    """
    row, numbered = with_row_numbers(docs)
    own = numbered.select(F.col(row).alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    groups = near_groups(own, "row", "text", others=["doc"])
    first = F.min(F.struct(F.col("doc").isNull(), "doc", F.col("id").alias("row")))
    kept = groups.groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(own_columns(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group, to keep one copy of repeated content."""
    groups = near_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
