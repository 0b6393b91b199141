"""Groups spelling variants: words of a corpus that are one letter away from a far more frequent word.

Of two words that differ by one inserted, deleted or replaced letter, one half stays as it
is. So each word is searched twice: its second half is matched exactly and the first half with
one error, then the same with the halves exchanged on reversed words. Both searches run on an
FM-index of the words with delimiters between them, from a delimiter towards the front, so
each needs only one of the two directions.

Words are dealt into shards by the three letters at the matched end. Tasks index the words of
their shards, some at a time. A shard with very many words is cut into blocks, each of which is
searched for the words of every other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text import word_counts
from rowcheck.sources.tables import materialize

MIN_LETTERS = 7  # a half of the shortest word still holds the letters that name its shard
MIN_COUNT = 2
TIMES_MORE = 10  # how much more frequent than a variant its form is
SHARD_LETTERS = 3
INDEX_WORDS = 50_000  # words that are indexed at a time
SEARCHED_WORDS = 5_000  # words that are searched side by side


class WordIndex:
    """An FM-index over distinct words: rows are the suffixes of the delimited text, in order."""

    def __init__(self, words: list[str]) -> None:
        codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(codes, return_inverse=True)
        self.size = len(text)
        order = self._suffix_order(text, max(map(len, words)) + 2)
        self.before = text[order - 1]
        self.marks = np.sort(self.before * self.size + np.arange(self.size))
        self.word = np.cumsum(text == 0)[order] - 1  # of the rows that start with a delimiter: the word after it

    def _suffix_order(self, text: np.ndarray, longest: int) -> np.ndarray:
        """Positions in the order of what follows them, compared over ``longest`` letters, which every search obeys."""
        known, rank = 1, text + 1
        while True:
            while known < longest and rank.max() < 2**62 // (rank.max() + 1):
                following = np.zeros_like(rank)
                following[:-known] = rank[known:]
                rank, known = rank * (int(rank.max()) + 1) + following, 2 * known
            order = np.argsort(rank, kind="stable")
            if known >= longest:
                return order
            rank_in_order = np.cumsum(np.concatenate(([1], np.diff(rank[order]) > 0)))
            rank = np.empty_like(rank)
            rank[order] = rank_in_order

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of ``words`` in one array, and where each word ends; unknown letters match nothing."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, len(self.alphabet)), np.cumsum([len(w) for w in words])

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the rows ``low`` to ``high`` of some text to those of the text with a letter put before it."""
        at = letters * self.size
        return np.searchsorted(self.marks, at + low), np.searchsorted(self.marks, at + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter found before each row range: the range's number, the letter and the new row range."""
        ranges, own = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(ranges, self.size + 1)
        sizes = last - first
        owner = np.repeat(np.arange(len(ranges)), sizes)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
        width = len(self.alphabet)
        owner, letter = np.divmod(np.unique(owner * width + self.before[rows]), width)
        owner, letter = owner[letter > 0], letter[letter > 0]
        new_low, new_high = self.extend(letter, first[owner], last[owner])
        starts = np.searchsorted(owner, np.arange(len(ranges) + 1))
        counts = np.diff(starts)[own]
        number = np.repeat(np.arange(len(own)), counts)
        at = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[own][number]
        return number, letter[at], new_low[at], new_high[at]

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, indexed word) one letter apart whose last ``exact`` letters agree."""
        letters, ends = self.encode(words)
        starts = np.concatenate(([0], ends[:-1]))
        word, at = np.arange(len(words)), ends.copy()
        low, high = np.zeros_like(at), np.full_like(at, np.searchsorted(self.marks, self.size))
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def step(state: tuple[np.ndarray, ...], where: np.ndarray) -> tuple[np.ndarray, ...]:
            """Match the next letter where ``where`` holds, and drop what has no match."""
            word, at, low, high = (a.copy() for a in state)
            low[where], high[where] = self.extend(letters[at[where] - 1], low[where], high[where])
            at[where] -= 1
            return tuple(a[low < high] for a in (word, at, low, high))

        def finish(*state: np.ndarray) -> None:
            """Match the rest of each word and the delimiter before it."""
            while len(state[0]):
                word, at, low, high = state
                done = at == starts[word]
                last_low, last_high = self.extend(np.zeros_like(at[done]), low[done], high[done])
                whole = last_low < last_high
                found.append((word[done][whole], self.word[last_low[whole]]))
                state = tuple(a[~done] for a in state)
                state = step(state, np.ones(len(state[0]), bool))

        state = word, at, low, high
        while len(state[0]) and (more := ends[state[0]] - state[1] < exact[state[0]]).any():
            state = step(state, more)
        while len(state[0]):
            word, at, low, high = state
            left = at > starts[word]
            next_letter = np.where(left, letters[at - 1], -1)
            # In a run of equal letters, only the first is deleted, and one is inserted only before the run.
            first_of_run = left & ((at - 1 == starts[word]) | (letters[at - 2] != next_letter))
            finish(word[first_of_run], at[first_of_run] - 1, low[first_of_run], high[first_of_run])
            number, letter, new_low, new_high = self.branches(low, high)
            other = letter != next_letter[number]
            number, new_low, new_high = number[other], new_low[other], new_high[other]
            finish(word[number], at[number], new_low, new_high)
            replaced = left[number]
            number = number[replaced]
            finish(word[number], at[number] - 1, new_low[replaced], new_high[replaced])
            state = tuple(a[left] for a in state)
            state = step(state, np.ones(len(state[0]), bool))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


NEAR_SCHEMA = "word string, n_near long, near_n long, near string"


def near_words(rows: pd.DataFrame, backwards: bool) -> Iterator[pd.DataFrame]:
    """For the searched words of ``rows``: how many indexed ones are near, and the most frequent of these.

    Forwards, the second half must agree and pairs whose first halves agree as well are left to the search backwards.
    """
    turned = lambda words: [w[::-1] for w in words] if backwards else list(words)
    indexed, searched = rows[rows["indexed"]], rows[rows["searched"]]
    names, counts = indexed["word"].to_numpy(), indexed["n"].to_numpy()
    if not len(names) or not len(searched):
        return
    index = WordIndex(turned(names))
    place = np.empty(len(names), int)
    place[np.lexsort((names, -counts))] = np.arange(len(names))  # the most frequent first, then by code point
    by_place = np.argsort(place)
    for at in range(0, len(searched), SEARCHED_WORDS):
        words = searched["word"].to_numpy()[at : at + SEARCHED_WORDS]
        half = np.array([len(w) // 2 for w in words])
        lengths = np.array([len(w) for w in words])
        own, near = index.one_error(turned(words), half if backwards else lengths - half)
        if not backwards:
            halves = [w[:h] for w, h in zip(words, half)]
            twice = np.fromiter((names[v].startswith(halves[w]) for w, v in zip(own.tolist(), near.tolist())), bool, len(own))
            own, near = own[~twice], near[~twice]
        if len(own):
            best = np.full(len(words), len(names))
            np.minimum.at(best, own, place[near])
            n_near = np.bincount(own, minlength=len(words))
            some = n_near > 0
            top = by_place[best[some]]
            yield pd.DataFrame({"word": words[some], "n_near": n_near[some], "near_n": counts[top], "near": names[top]})


def _search_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the sorted cells of a task, several small ones with one index."""
    waiting: list[pd.DataFrame] = []

    def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for backwards, part in rows.groupby("backwards"):
            yield from near_words(part, bool(backwards))

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= INDEX_WORDS:
            rows = pd.concat(waiting, ignore_index=True)
            cell = rows[["backwards", "shard", "cell"]]
            whole = int((cell != cell.iloc[-1]).any(axis=1).sum())
            waiting = [rows[whole:]]
            if whole:
                yield from search(rows[:whole])
    if waiting:
        yield from search(pd.concat(waiting, ignore_index=True))


def long_words(text: str | None, min_letters: int = MIN_LETTERS) -> list[str]:
    """Runs of at least ``min_letters`` letters from A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased."""
    return re.findall(f"[a-z\u00c0-\u00ff]{{{min_letters},}}", (text or "").encode().lower().decode())


def nearest(words: DataFrame) -> DataFrame:
    """For the words with others one letter away: their number and the most frequent, ``near`` with ``near_n``.

    ``words`` holds distinct ``word`` of at least seven letters and ``n``. Ties go to the first by code point.
    """
    ends = F.array(
        F.struct(F.lit(False).alias("backwards"), F.expr(f"right(word, {SHARD_LETTERS})").alias("shard")),
        F.struct(F.lit(True).alias("backwards"), F.expr(f"left(word, {SHARD_LETTERS})").alias("shard")),
    )
    dealt = words.select("word", "n", F.inline(ends))
    blocks = dealt.groupBy("backwards", "shard").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("blocks"))
    sized = dealt.join(blocks, ["backwards", "shard"]).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    # Cell (i, k) searches block i for the words of block k.
    cells = F.expr("""
        transform(sequence(0L, blocks - 1), k -> struct(own * blocks + k AS cell, true AS indexed, k = own AS searched))
        || transform(filter(sequence(0L, blocks - 1), i -> i <> own),
                     i -> struct(i * blocks + own AS cell, false AS indexed, true AS searched))
    """)
    cell = ["backwards", "shard", "cell"]
    rows = sized.select("word", "n", "backwards", "shard", F.inline(cells))
    near = rows.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_search_shards, NEAR_SCHEMA)
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    return found.select("word", "n_near", "first.near", (-F.col("first.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", times_more: int = TIMES_MORE) -> DataFrame:
    """Every word of at least seven letters that occurs twice or more, with the word it is a variant of.

    ``form`` is the most frequent word one letter away, if it occurs at least
    ``times_more`` times as often (``form_n``), or else null. ``root`` is where the forms of forms
    end: the word itself without a form. ``n`` counts the word, ``n_near`` the words one letter away.

    Missing and empty texts have no words; other columns are ignored. Without a word the result is empty.
    """
    words = materialize(word_counts(docs, text_col, long_words, "string").filter(F.col("n") >= MIN_COUNT), "words")
    known = words.join(nearest(words), "word", "left")
    is_form = F.col("near_n") >= times_more * F.col("n")
    known = known.select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    known = materialize(known, "word-forms")
    roots = known.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow at every step, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
