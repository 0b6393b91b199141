"""A training mix that takes whole documents so that each source comes near its target of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.llm.text import free_name, own_columns
from rowcheck.sources.tables import materialize, read_table, with_row_numbers

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
SEED = 17
#: Documents of one source and length are dealt into so many cells, which are ranked apart.
CELLS = 256
#: The dynamic programme over single words fills what is left of a budget below this many.
DP_WORDS = 1 << 16
#: Documents of more words are chosen before all others, over the whole budget.
LONG_WORDS = DP_WORDS // 2
#: So many documents or fewer are chosen together, without fixing any beforehand.
FEW = 64
#: Reachable sums of long documents that are kept over all steps of their dynamic programme.
KEPT_SUMS = 1 << 22


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for sized documents.

    Sources in order of their names, missing last, get the weights in turn. They
    share ``budget_share`` of all words by weight. No target exceeds
    ``max_copies`` times its source; what a source cannot take is shared anew
    by weight among the others. The window runs over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    sources = sources.withColumn("most", F.col("source_size") * float(max_copies))
    # Sources fill up in order of most / weight; the common level is the highest that any of them sees.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(budget_share)
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (budget - filled) / open_weight)
    level = F.max("level").over(everything)
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes as near below ``budget`` as possible.

    Bounded knapsack over a bit set of reachable sums: counts are split into
    powers of two, and each sum remembers the bundle that first reached it.
    """
    taken = np.zeros(len(sizes), np.int64)
    if budget <= 0:
        return taken
    sums, mask = 1, (1 << (budget + 1)) - 1
    bundles: list[tuple[int, int]] = []
    first = np.full(budget + 1, -1, np.int64)
    for k, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        count, bundle = min(count, budget // size), 1
        while count > 0 and not sums >> budget & 1:
            bundle = min(bundle, count)
            new = (sums << size * bundle) & mask & ~sums
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                first[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(bundles)
                bundles.append((k, bundle))
                sums |= new
            count, bundle = count - bundle, bundle * 2
    left = sums.bit_length() - 1
    while left:
        k, bundle = bundles[first[left]]
        taken[k] += bundle
        left -= int(sizes[k]) * bundle
    return taken


def sparse_subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int, spare: int = 0) -> np.ndarray:
    """As :func:`subset_sum` for few large items; the sum comes as near as possible to ``spare`` below ``budget``.

    Only reachable sums are kept, in a sorted list per step, so the budget may be of any size. If
    there are too many, the largest of each of many equal ranges stays: then some sum lies near every value.
    """
    bundles: list[tuple[int, int]] = []
    for k, count in enumerate(np.minimum(counts, budget // sizes).tolist()):
        bundle = 1
        while count > 0:
            bundles.append((k, min(bundle, count)))
            count, bundle = count - bundles[-1][1], bundle * 2
    kept, steps = max(1024, KEPT_SUMS // max(1, len(bundles))), [np.zeros(1, np.int64)]
    for k, bundle in bundles:
        sums = np.union1d(steps[-1], steps[-1] + int(sizes[k]) * bundle)
        sums = sums[sums <= budget]
        if len(sums) > kept:
            ranges = (sums / (budget + 1) * kept).astype(np.int64)
            sums = sums[np.append(np.diff(ranges) > 0, True)]
        steps.append(sums)
    taken = np.zeros(len(sizes), np.int64)
    left = int(steps[-1][np.abs(budget - spare - steps[-1]).argmin()])
    for (k, bundle), before in zip(reversed(bundles), reversed(steps[:-1])):
        at = np.searchsorted(before, left)
        if at == len(before) or before[at] != left:
            taken[k] += bundle
            left -= int(sizes[k]) * bundle
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, once each, to come near ``budget`` words.

    A few documents are chosen together. Of many, every size first gives its proportional share, rounded
    down, so that the mix keeps the source's lengths. Of the documents left over, the long ones are chosen
    first, by the sums that they reach, with room for the others. The longest of these follow until
    little of the budget is left, which the dynamic programme fills.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    if counts.sum() <= FEW:
        return sparse_subset_sum(sizes, counts, budget)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    long = sizes > LONG_WORDS
    room = min(DP_WORDS, int((sizes * (counts - taken))[~long].sum()) // 2)
    taken[long] += sparse_subset_sum(sizes[long], (counts - taken)[long], left, room)
    left = budget - int((sizes * taken).sum())
    for k in np.flatnonzero(~long)[np.argsort(-sizes[~long])]:
        if left < DP_WORDS:
            break
        more = min(int(counts[k] - taken[k]), (left - DP_WORDS // 2) // int(sizes[k]))
        taken[k] += max(0, more)
        left -= max(0, more) * int(sizes[k])
    small = np.flatnonzero((sizes <= left) & (counts > taken) & ~long)
    taken[small] += subset_sum(sizes[small], (counts - taken)[small], min(left, 2 * DP_WORDS))
    return taken


def plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source's counts by length: ``whole`` copies of every document, and how many get one ``more``."""
    lengths = lengths.sort_values("size")
    sizes, counts = lengths["size"].to_numpy("int64"), lengths["n"].to_numpy("int64")
    total, target = int((sizes * counts).sum()), round(lengths["target"].iloc[0])
    whole, more = (target // total if total else 0), np.zeros(len(sizes), np.int64)
    words = sizes > 0
    more[words] = fit_budget(sizes[words], counts[words], target - whole * total)
    return lengths.assign(whole=whole, more=more)


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
    others: Sequence[str] = (),
) -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``others`` for every document.

    ``size`` counts the words between ASCII white space; missing and empty texts
    have none and are never taken. ``copies`` says how often the mix holds the
    document, from 0 to ``max_copies``. A missing source is a source of its own.
    Which documents of a length are taken depends on ``seed`` and their ids
    alone, or their texts if they have no id, so reruns agree; repeated rows
    count as documents of their own and ties among them are interchangeable. An
    empty table gives an empty result.

    One task plans a source from its counts by length, never from its documents.
    """
    own = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))).alias("draw"),
        *others,
    ).withColumn("cell", F.pmod("draw", F.lit(CELLS)))
    own = materialize(own, "document-sizes")
    key = F.struct("source").alias("key")  # a struct compares missing sources as equal
    cells = own.groupBy(key, "size", "cell").agg(F.count("*").alias("n"))
    targets = source_targets(own, weights, budget_share, max_copies).select(key, "source_size", "target")
    lengths = cells.groupBy("key", "size").agg(F.sum("n").alias("n")).join(targets, "key")
    planned = lengths.select("key.source", "size", "n", "source_size", "target").groupBy("source").applyInPandas(
        plan_source, "source string, size long, n long, source_size long, target double, whole long, more long"
    )
    planned = planned.select(key, "size", "source_size", "target", "whole", "more")
    # The cells of a length give their documents in turn, each by the order of its draws.
    earlier = Window.partitionBy("key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    quotas = cells.withColumn("before", before).join(planned, ["key", "size"]).drop("n")
    place = F.row_number().over(Window.partitionBy("key", "size", "cell").orderBy("draw", "id", *others))
    ranked = own.withColumn("key", F.struct("source")).withColumn("place", place)
    chosen = ranked.join(quotas, ["key", "size", "cell"])
    copies = F.col("whole") + F.when(F.col("before") + F.col("place") <= F.col("more"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")
    return chosen.select("id", "source", "size", "source_size", "target", copies, *others)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that the mix takes, each once, with a column that says how many ``copies`` it holds."""
    name = free_name(docs, "copies")
    row, numbered = with_row_numbers(docs)
    taken = mix(numbered, id_col, others=[row]).filter("copies > 0").select(row, F.col("copies").alias(name))
    return numbered.join(taken, row).select(*own_columns(docs), name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, to assemble a training set."""
    planned = mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )
