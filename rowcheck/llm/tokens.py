"""Token counts of texts and of all their prefixes, for a byte-level BPE vocabulary.

The tokens of a piece of text are found by dynamic programming over its
prefixes: the last token of a prefix is the one that may follow the last token
of what precedes it, so every prefix's count is one more than a shorter one's.
With these counts, how much of a text fits a budget is read off without encoding
anything again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcheck.sources.tables import read_table

#: Distinct pieces whose counts a task remembers.
REMEMBERED = 500_000

# Letters, numbers and white space among the characters of the quick pattern.
_L = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_N = "0-9²³¹¼-¾"
_S = "\t-\r \u0085 "
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_OTHER_SCRIPTS = re.compile("[^\x00-ɏ‐-‧‰-⁞]")


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts as the tokenizer of ``definition`` (the text of its JSON file) gives them.

    Strings of added tokens inside a text count as those tokens. Only byte-level
    BPE without a normalizer is read; other files are refused.
    """

    def __init__(self, definition: str) -> None:
        file = json.loads(definition)
        splitter = file["pre_tokenizer"] or {}
        byte_level = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
        if file["model"]["type"] != "BPE" or file["normalizer"] or not byte_level:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        added = [token["content"] for token in file["added_tokens"]]
        any_added = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.added = re.compile(f"({any_added})") if added else None
        self.split_any = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {raw(t) for t in file["model"]["vocab"] if t not in added}
        self.endings = {token[k:] for token in self.tokens for k in range(len(token))}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, Sequence[int]] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """The tokens of a few bytes, by joining the best-ranked neighbours until none can be joined."""
        parts = [word[k : k + 1] for k in range(len(word))]
        rank_of, none = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        stays = self.merge(before + token) == ([before, token] if before else [token])
        self.follows[before, token] = stays
        return stays

    def of_piece(self, piece: str) -> Sequence[int]:
        """Token counts of the prefixes of one piece, by their length in bytes."""
        counts = self.known.get(piece)
        if counts is None:
            raw, tokens, endings, follows = piece.encode(), self.tokens, self.endings, self.follows
            last, found = [b""], [0]
            for end in range(1, len(raw) + 1):
                start, ending_here = end - 1, []
                while start >= 0 and (token := raw[start:end]) in endings:
                    if token in tokens:
                        ending_here.append((start, token))
                    start -= 1
                for start, token in reversed(ending_here):
                    stays = follows.get((last[start], token))
                    if stays or stays is None and self.may_follow(last[start], token):
                        last.append(token)
                        found.append(found[start] + 1)
                        break
            if len(self.known) > REMEMBERED:
                self.known.clear()
            counts = self.known[piece] = bytes(found) if found[-1] < 256 else found
        return counts

    def split(self, text: str) -> list[str]:
        """The pieces of a text without added tokens; no token crosses from one to the next."""
        if _OTHER_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in self.split_any(text)]
        return _PIECES.findall(text)

    def pieces(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a whole text and the number of tokens in each; an added token is a piece of one."""
        parts = self.added.split(text) if self.added and self.added.search(text) else [text]
        pieces: list[str] = []
        sizes: list[int] = []
        for k, part in enumerate(parts):
            own = [part] if k % 2 else self.split(part)
            pieces += own
            sizes += [1] if k % 2 else [self.of_piece(p)[-1] for p in own]
        return pieces, sizes

    def count(self, text: str | None) -> int:
        return sum(self.pieces(text or "")[1])

    def prefixes(self, text: str) -> list[int]:
        """The exact token count of every prefix of ``text``, from the empty one to the whole."""
        pieces, sizes = self.pieces(text)
        before = [0, *accumulate(sizes)]
        counts, start = [0], 0
        for k, piece in enumerate(pieces):
            special = bool(self.added and self.added.fullmatch(piece))
            after_space = k > 0 and pieces[k - 1].isspace()
            own = None if special else self.of_piece(piece)
            size = 0
            for n, letter in enumerate(piece, 1):
                size += len(letter.encode())
                if n == len(piece) and not (after_space and n == 1):
                    counts.append(before[k + 1])
                elif special or piece[0] == "'" or after_space and n == 1:
                    # A cut here divides the text differently, but never before the previous piece.
                    back = len(pieces[k - 1]) if k else 0
                    counts.append(before[max(0, k - 1)] + self.count(text[start - back : start + n]))
                else:
                    counts.append(before[k] + own[size])
            start += len(piece)
        return counts

    def fitting(self, text: str | None, budget: int) -> tuple[int, int]:
        """Tokens of the text, and how many of its first characters to keep so that they come to ``budget`` tokens at most.

        The cut lies between pieces, or inside one that exceeds the budget by itself.
        """
        pieces, sizes = self.pieces(text or "")
        total = sum(sizes)
        if total <= budget:
            return total, len(text or "")
        fit = int(np.searchsorted(np.cumsum(sizes), budget, "right"))
        whole = sum(map(len, pieces[:fit]))
        if sizes[fit] <= budget:
            return total, whole
        piece, spare = pieces[fit], budget - sum(sizes[:fit])
        ends = np.cumsum([len(letter.encode()) for letter in piece])
        inside = np.flatnonzero(np.asarray(list(self.of_piece(piece)))[ends] <= spare)
        return total, whole + (int(inside[-1]) + 1 if len(inside) else 0)


@lru_cache(maxsize=1)
def counter_of(definition: str) -> PrefixCounter:
    """The counter of a vocabulary file, which later tasks of the same Python process use again."""
    return PrefixCounter(definition)


def token_counts(spark: SparkSession, text: Column, tokenizer: str, budget: int) -> Column:
    """A struct column: ``n_tokens`` of each text and ``fits``, the characters to keep for ``budget`` tokens.

    ``tokenizer`` is the path of a JSON vocabulary file that the driver can
    read; its text is sent to the tasks. ``fits`` ends between pieces, so no word
    is cut, unless a single one exceeds the budget. Missing and empty texts have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, fits long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = counter_of(definition.value)
        return pd.DataFrame([counter.fitting(t, budget) for t in texts], columns=["n_tokens", "fits"])

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document and how much of it fits a context of ``limit`` tokens, to plan training batches.

    ``tokenizer`` is a JSON vocabulary file; by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(spark, F.col("text"), path, limit).alias("found"),
    )
    over = (F.col("found.n_tokens") > limit).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "found.n_tokens", over, "found.fits")
