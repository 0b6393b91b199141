"""Word splitting, scratch column names and vocabulary statistics shared by the text operators.

Words are cut from the UTF-8 bytes of a text: ``bytes.split`` and
``bytes.translate`` treat exactly the ASCII characters named here and leave
every other character alone, at a fraction of the cost of a pattern.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z, keeps 0-9, a-z and everything outside ASCII, and blanks the rest.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space, tab, line feed, vertical tab, form feed, return)."""
    return (text or "").encode().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first ``wanted_2``, ``wanted_3``… that is no column of ``df``."""
    taken, name, k = {c.lower() for c in df.columns}, wanted, 1
    while name.lower() in taken:
        k += 1
        name = f"{wanted}_{k}"
    return name


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of ``df`` whatever their names, dots included, to select them from a frame with more columns."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: Iterable[bytes]) -> dict[bytes, int]:
    """In how many texts of ``docs`` each word of ``vocabulary`` occurs.

    Every task counts its own texts, so the shuffle and the result hold at
    most one row per vocabulary word and task; the vocabulary is the caller's
    bounded list, not the corpus's.
    """
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found.update(wanted.intersection(plain_words(text)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    counts = docs.select(F.col(text_col)).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000


def word_counts(
    docs: DataFrame, text_col: str, words_of: Callable[[str | None], Iterable], word_type: str = "binary"
) -> DataFrame:
    """``word`` and ``n``, how often ``words_of`` finds it in all texts together; every word has its row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found.update(words_of(text))
                if len(found) >= COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    counts = docs.select(F.col(text_col)).mapInPandas(count, f"word {word_type}, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))
