"""Document fingerprints from the words that follow common words.

Common words ("the", "of") stand all over natural prose, but hardly in menus and lists. Each of
them anchors a signature: itself and the next content words. The set of a text's signatures is its
fingerprint; texts are alike in the share of signatures that they have in common. An edit changes only
the signatures near it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text import COUNTED_WORDS, plain_words, spaced_words

ANCHORS = 100
ONE_IN = 1000  # how rare a common word may be among all words
CHAIN = 2  # content words in a signature


def common_words(docs: DataFrame, text_col: str = "text", n: int = ANCHORS) -> list[bytes]:
    """The most frequent words of all texts, ``n`` at most, that make up a thousandth of all words or more.

    They are the anchors of fingerprints that are to be compared. A word that is so
    frequent overall is so in the texts of some task, so only such words are counted everywhere.
    """

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found.update(plain_words(text))
                if len(found) >= COUNTED_WORDS:
                    yield common(found)
                    found.clear()
        yield common(found)

    def common(found: Counter) -> pd.DataFrame:
        total = found.total()
        return pd.DataFrame({"word": [w for w, k in found.items() if ONE_IN * k >= total]}, dtype="object")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = Counter(), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                words = plain_words(text)
                total += len(words)
                found.update(filter(candidates.__contains__, words))
        yield pd.DataFrame({"word": [b"", *found.keys()], "n": [total, *found.values()]})

    texts = docs.select(F.col(text_col))
    candidates = frozenset(bytes(r.word) for r in texts.mapInPandas(frequent, "word binary").distinct().collect())
    counts = texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r.word): r.n for r in counts}
    total = found.pop(b"", 0)
    return sorted((w for w, k in found.items() if ONE_IN * k >= total), key=lambda w: (-found[w], w))[:n]


def signatures(text: str | None, anchors: Collection[bytes], chain: int = CHAIN) -> np.ndarray:
    """The sorted distinct hashes of a text's signatures.

    The start of the text is an anchor too, so a text without common words has one
    signature. Towards the end chains are shorter. A text of common words only has one of them
    all, and one without letters and digits is taken by its symbols. An empty text has none.
    """
    words = plain_words(text) or spaced_words(text)
    content: list[bytes] = []
    spots = [(b"", 0)]
    for word in words:
        if word in anchors:
            spots.append((word, len(content)))
        else:
            content.append(word)
    if not content:
        spots, content, chain = spots[: bool(words)], words, len(words)
    hashed = xxhash.xxh32_intdigest
    found = {hashed(b" ".join((anchor, *content[at : at + chain]))) for anchor, at in spots if at < len(content)}
    return np.sort(np.fromiter(found, np.uint32, len(found)))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """The share of signatures in common, from 0 to 1; 0 if it is below ``least``.

    The lengths alone rule out most unlike sets: the share cannot exceed the shorter
    length by the longer. Two empty sets are alike.
    """
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if not short or short < least * long or a[-1] < b[0] or b[-1] < a[0]:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    share = common / (short + long - common)
    return share if share >= least else 0.0


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text: eight hex digits per signature."""
    return hashes.astype(">u4").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def compare_texts(
    rows: DataFrame, anchors: Sequence[bytes], text_col: str, others: Sequence[str], least: float = 0.0, chain: int = CHAIN
) -> DataFrame:
    """Fingerprint the texts of each row and compare the one in ``text_col`` with those in ``others``.

    Every text column is replaced by its fingerprint, and ``near_<column>`` is added for each of
    ``others``. Missing texts count as empty. Further columns pass through, unless
    one is already named so: then the call is refused.
    """
    added = [f"near_{c}" for c in others]
    clash = {c.lower() for c in added} & {c.lower() for c in rows.columns}
    if clash:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    known = frozenset(anchors)
    names = rows.columns
    numbered = rows.toDF(*[str(k) for k in range(len(names))])  # mapInPandas fails on dots in names

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch.columns = names
            found: dict = {}  # neighbouring rows often hold the same texts
            for column in (text_col, *others):
                for text in batch[column]:
                    if text not in found:
                        found[text] = signatures(text, known, chain)
            own = [found[t] for t in batch[text_col]]
            near = {f"near_{c}": [likeness(a, found[t], least) for a, t in zip(own, batch[c])] for c in others}
            prints = {c: [written(found[t]) for t in batch[c]] for c in (text_col, *others)}
            yield batch.assign(**prints, **near)

    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    kinds = [f"{quoted(f.name)} {'string' if f.name in (text_col, *others) else f.dataType.simpleString()}" for f in rows.schema]
    return numbered.mapInPandas(compare, ", ".join([*kinds, *[f"{quoted(c)} double" for c in added]]))
