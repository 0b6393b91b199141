"""Benchmark passages in training documents, found by an exact join of word windows.

A document can only contain a window of an item if it contains the window's
rarest word, so that word alone is looked up. Where it stands fixes where the
window would have to start; only there, and only if the document reaches far
enough, are the words compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm.text import document_frequencies, free_name, own_columns, plain_words
from rowcheck.sources.tables import materialize, read_table, with_row_numbers

WINDOW_WORDS = 10
#: Windows that one pass over the documents looks for; more windows take more passes.
WINDOWS_PER_PASS = 200_000

MATCHES = "n_words long, starts array<long>, ends array<long>, items array<string>"


def item_windows(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """Distinct ``item`` and ``window``: each run of ``width`` words, or all words of a shorter item that has any."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for item, text in zip(batch["item"], batch["text"]):
                words = plain_words(text)
                found += {(item, b" ".join(words[k : k + width])) for k in range(max(1, len(words) - width + 1)) if words}
            yield pd.DataFrame(found, columns=["item", "window"])

    named = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return named.mapInPandas(cut, "item string, window binary").distinct()


class WindowIndex:
    """Windows by their rarest word and its place in them."""

    def __init__(self, windows: dict[bytes, list[str | None]], frequencies: dict[bytes, int]) -> None:
        self.windows = windows
        self.places: dict[bytes, set[tuple[int, int]]] = {}
        for window in windows:
            words = window.split()
            place = min(range(len(words)), key=lambda k: (frequencies.get(words[k], 0), words[k], k))
            self.places.setdefault(words[place], set()).add((place, len(words)))

    def find(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, starts and ends of the stretches covered by windows, and the items these come from."""
        words, found, items = plain_words(text), [], set()
        places, windows = self.places, self.windows
        if places.keys().isdisjoint(words):
            return len(words), [], [], []
        for at, word in enumerate(words):
            if word in places:
                for place, width in places[word]:
                    start = at - place
                    if start >= 0 and start + width <= len(words):
                        window = b" ".join(words[start : start + width])
                        if window in windows:
                            found.append((start, start + width))
                            items.update(windows[window])
        starts, ends = merged(found)
        return len(words), starts, ends, sorted(items - {None})


def merged(stretches: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the union of some stretches, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(stretches):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _search(index: Broadcast, text: Column) -> Column:
    @F.pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.find(t) for t in texts], columns=["n_words", "starts", "ends", "items"])

    return find.asNondeterministic()(text)  # so that several uses of the result search once


def _joined(text: Column, matches: Column) -> Column:
    """The matches of several passes, missing where none found any, as those of one."""

    @F.pandas_udf(MATCHES)
    def join(texts: pd.Series, starts: pd.Series, ends: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, s, e, i in zip(texts, starts, ends, items):
            stretches = [] if s is None else list(zip(s, e))
            rows.append((len(plain_words(text)), *merged(stretches), [] if i is None else sorted(set(i))))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return join.asNondeterministic()(text, matches.starts, matches.ends, matches["items"])


def _shared_index(docs: DataFrame, text_col: str, windows: DataFrame) -> Broadcast:
    """An index of ``windows`` by the words that are rarest in ``docs``, sent to the tasks."""
    known: dict[bytes, list[str | None]] = {}
    for row in windows.toLocalIterator():
        known.setdefault(bytes(row.window), []).append(row.item)
    vocabulary = {word for window in known for word in window.split()}
    frequencies = document_frequencies(docs, text_col, vocabulary) if known else {}
    return docs.sparkSession.sparkContext.broadcast(WindowIndex(known, frequencies))


def with_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", width: int = WINDOW_WORDS
) -> tuple[DataFrame, str]:
    """``docs`` with one more struct column, and that column's name.

    It holds the number of words, the starts and ends (in words) of the
    stretches that occur in ``items``, and the ids of those items. Missing and
    empty texts have no words and match nothing, as documents and as items;
    items without an id match but are not named. Repeated items count once.

    Windows are sent to the tasks in passes of bounded size, and the matches of
    one pass are stored before the next begins. A larger benchmark therefore
    costs more passes over the documents, not more memory.
    """
    windows = materialize(item_windows(items, item_col, width=width), "benchmark-windows")
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    name, text = free_name(docs, "matches"), F.col(text_col)
    if passes == 1:
        return docs.withColumn(name, _search(_shared_index(docs, text_col, windows), text)), name
    row, docs = with_row_numbers(docs)
    parts = []
    for k in range(passes):
        index = _shared_index(docs, text_col, windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == k))
        found = docs.select(row, _search(index, text).alias("found")).filter(F.size("found.starts") > 0)
        parts.append(materialize(found.select(row, "found.starts", "found.ends", "found.items"), "pass-matches"))
        index.destroy()
    gathered = [F.flatten(F.collect_list(field)).alias(field) for field in ("starts", "ends", "items")]
    matches = reduce(DataFrame.union, parts).groupBy(row).agg(*gathered)
    matches = matches.select(row, F.struct("starts", "ends", "items").alias(name))
    return docs.join(matches, row, "left").drop(row).withColumn(name, _joined(text, F.col(name))), name


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window of words with any item."""
    found, name = with_matches(docs, items, text_col)
    return found.filter(F.size(F.col(name).starts) == 0).select(own_columns(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, to keep test answers out of training data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, name = with_matches(docs, read_table(spark, data_dir, "benchmark"))
    m = F.col(name)
    covered = F.aggregate(F.zip_with(m.starts, m.ends, lambda s, e: e - s), F.lit(0).cast("long"), lambda a, n: a + n)
    return found.select(
        "doc_id",
        m.n_words.alias("n_words"),
        covered.alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        (F.size(m.starts) > 0).alias("contaminated"),
    )
