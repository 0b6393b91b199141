"""Language identification of whole and mixed-language texts.

A word's script narrows the languages it can belong to, and letter trigrams
score it for each of them. Viterbi decoding over the words, with a penalty for
changing the language, then labels spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.llm.text import free_name, own_columns
from rowcheck.sources.tables import read_table

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
#: Texts of more than LONG_WORDS words are decoded in stretches, side by side. For shorter ones that costs more than it saves.
LONG_WORDS, STRETCH_WORDS = 65_536, 4096
BUCKETS = 1 << 16
#: Log chance that a text is forgiven before it counts as foreign to a language: about that of a 40-digit key and more.
FORGIVEN = 200.0
#: Characters that one step of the scoring holds in memory, a longer single text aside.
STEP_CHARS = 1 << 22

#: First code point of each run of scripts; a run ends where the next begins. "" stands for other characters.
SCRIPT_STARTS = (
    (0x0000, "Latin"), (0x0250, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, ""), (0x0750, "Arabic"), (0x0780, ""),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, ""), (0x0B80, "Tamil"), (0x0C00, "Telugu"),
    (0x0C80, ""), (0x0E00, "Thai"), (0x0E80, ""), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x1380, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
    (0xF900, "Han"), (0xFB00, ""), (0x20000, "Han"), (0x323B0, ""),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


@dataclass
class Words:
    """The letter trigrams and words of some texts, as flat arrays."""

    trigrams: np.ndarray  # bucket of the trigram that ends at each letter, and of the one that ends each word
    first: np.ndarray  # position in ``trigrams`` of each word's first
    starts: np.ndarray  # character offset of each word in its text
    lengths: np.ndarray  # letters in each word
    scripts: np.ndarray  # index into SCRIPTS of each word's first letter
    per_text: np.ndarray  # words in each text


def cut_words(texts: list[str]) -> Words:
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    none = np.zeros(1, np.uint32)
    small = np.concatenate((none, _letters()[codes]))
    is_letter = small > 0
    begins = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1  # the character after each word
    before = np.concatenate((none, small[:-1]))
    before2 = np.where(before > 0, np.concatenate((none, none, small[:-2])), none)
    mixed = (small * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (before2 * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    keep = is_letter | (before > 0)
    position = np.cumsum(keep) - 1
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    owner = np.searchsorted(text_starts, begins - 1, "right") - 1
    bounds = [start for start, _ in SCRIPT_STARTS]
    script_of = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])
    return Words(
        trigrams=(mixed[keep] * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64),
        first=position[begins],
        starts=begins - 1 - text_starts[owner],
        lengths=ends - begins,
        scripts=script_of[np.searchsorted(bounds, small[begins], "right") - 1],
        per_text=np.bincount(owner, minlength=len(texts)),
    )


def in_steps(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about STEP_CHARS characters each."""
    low, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= STEP_CHARS:
            yield low, k + 1
            low, held = k + 1, 0
    if low < len(texts):
        yield low, len(texts)


@dataclass
class LanguageModel:
    """Log chance of each trigram, its mean over learned texts, and the scripts in use, for each learned language."""

    languages: list[str]
    trigram_scores: np.ndarray  # BUCKETS x languages
    typical: np.ndarray  # languages
    uses_script: np.ndarray  # SCRIPTS x languages


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages named in ``lang_col`` from all rows with a text and a language.

    Tasks count trigrams into a fixed number of buckets, so the model's size
    depends on the number of languages only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, own in batch.groupby("lang", sort=False):
                texts = own["text"].tolist()
                seen = total.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for low, high in in_steps(texts):
                    words = cut_words(texts[low:high])
                    seen[:BUCKETS] += np.bincount(words.trigrams, minlength=BUCKETS)
                    seen[BUCKETS:] += np.bincount(words.scripts, minlength=len(SCRIPTS))
        for lang, seen in total.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": seen[used]})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = labelled.mapInPandas(count, "lang string, bucket int, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], np.searchsorted(np.array(languages, object), counts["lang"])] = counts["n"]
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(0)).astype(np.float32) if languages else trigrams
    # Each trigram is judged by the others, so that a small sample does not seem to fit itself better than new texts.
    seen = trigrams - 0.5
    others = np.log((trigrams - (seen > 0)) / trigrams.sum(0))
    typical = (seen * others).sum(0) / seen.sum(0).clip(1)
    return LanguageModel(languages, scores, typical, scripts >= 0.01 * scripts.sum(0).clip(1))


def advance(
    scores: np.ndarray, first: np.ndarray, active: Iterable[int], best: np.ndarray, penalty: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Move all texts on word by word and keep in ``best`` the score of the best path to each language.

    Step t moves the first ``active[t]`` texts, which begin at ``first``. Each yields the words' numbers, the language
    that leads before them, and for which languages it pays to come from there.
    """
    for t, n in enumerate(active):
        at, now = first[:n] + t, best[:n]
        leader = now.argmax(1)
        changed = now[np.arange(n), leader][:, None] - penalty
        yield at, leader, changed > now
        now[:] = np.maximum(now, changed) + scores[at]


def decode(
    scores: np.ndarray,
    per_text: np.ndarray,
    penalty: float = SWITCH_PENALTY,
    begin: np.ndarray | None = None,
    end: np.ndarray | None = None,
) -> np.ndarray:
    """The language of each word on the best path through each text; a change of language costs ``penalty``.

    All texts advance together, word by word, the longest first. ``begin`` has what each language is ahead before a
    text, ``end`` the language in which the text must end, or -1.
    """
    order = np.argsort(-per_text, kind="stable")
    first = (np.cumsum(per_text) - per_text)[order]
    active = np.searchsorted(-per_text[order], -np.arange(per_text.max(initial=0)), "left")
    best = np.zeros((len(per_text), scores.shape[1]), np.float32) if begin is None else begin[order]
    from_other = np.zeros(scores.shape, bool)
    other = np.zeros(len(scores), np.int16)
    for at, leader, changed in advance(scores, first, active, best, penalty):
        other[at], from_other[at] = leader, changed
    path = np.zeros(len(scores), np.int16)
    current = best.argmax(1)
    if end is not None:
        current = np.where(end[order] < 0, current, end[order])
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, current[:n]
        path[at] = now
        current[:n] = np.where(from_other[at, now], other[at], now)
    return path


def ends_of_stretches(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The languages before and at the end of each stretch on the best path through one long text.

    All stretches have the same size but the last, which may be shorter. They are tried side by side from every
    language; then the best way from stretch to stretch is chosen.
    """
    count, langs = len(sizes), scores.shape[1]
    best = np.tile(only(np.arange(langs), langs), (count, 1))
    active = langs * (count - (np.arange(sizes[0]) >= sizes[-1]))
    for _ in advance(scores, np.repeat(np.cumsum(sizes) - sizes, langs), active, best, penalty):
        pass
    total, came = np.zeros(langs), np.zeros((count, langs), np.int64)
    for k, gains in enumerate(best.reshape(count, langs, langs)):
        ways = total[:, None] + gains
        came[k], total = ways.argmax(0), ways.max(0)
    ends = np.zeros(count + 1, np.int64)
    ends[count] = total.argmax()
    for k in range(count - 1, -1, -1):
        ends[k] = came[k, ends[k + 1]]
    return ends[:-1], ends[1:]


def only(languages: np.ndarray, count: int) -> np.ndarray:
    """For each of ``languages``, a row that rules out all others."""
    return np.where(languages[:, None] == np.arange(count), 0, -np.inf).astype(np.float32)


def best_paths(scores: np.ndarray, per_text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """As :func:`decode`, but stretches of long texts advance side by side, so that these take no longer than short ones."""
    if per_text.max(initial=0) <= LONG_WORDS:
        return decode(scores, per_text, penalty)
    pieces = np.where(per_text > LONG_WORDS, -(-per_text // STRETCH_WORDS), 1)
    last = np.cumsum(pieces) - 1
    sizes = np.full(pieces.sum(), STRETCH_WORDS)
    sizes[last] = per_text - (pieces - 1) * STRETCH_WORDS
    begin, end = np.zeros((len(sizes), scores.shape[1]), np.float32), np.full(len(sizes), -1)
    stops = np.cumsum(per_text)
    for k in np.flatnonzero(pieces > 1):
        own = slice(last[k] + 1 - pieces[k], last[k] + 1)
        before, end[own] = ends_of_stretches(scores[stops[k] - per_text[k] : stops[k]], sizes[own], penalty)
        begin[own] = only(before, scores.shape[1])
    return decode(scores, sizes, penalty, begin, end)


def identify(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple]:
    """For each text: its main language, the share of its letters in it, its spans' languages and starts, and its fit."""
    if not model.languages:
        return [(UNKNOWN, 0.0, [], [], None) for _ in texts]
    words = cut_words(texts)
    n_langs = len(model.languages)
    scores = np.zeros((0, n_langs))
    if len(words.first):
        scores = np.add.reduceat(model.trigram_scores[words.trigrams], words.first)
    allowed = model.uses_script[words.scripts]
    known = allowed.any(1)
    scores = np.where(allowed, scores, np.where(known, -1e4, 0.0)[:, None]).astype(np.float32)
    path = best_paths(scores, words.per_text, penalty)
    owner = np.repeat(np.arange(len(texts)), words.per_text)

    def per_language(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner * n_langs + path, values * known, len(texts) * n_langs).reshape(len(texts), n_langs)

    letters, all_letters = per_language(words.lengths), np.bincount(owner, words.lengths, len(texts))
    likelihood = per_language(scores[np.arange(len(path)), path])
    trigrams = per_language(np.diff(words.first, append=len(words.trigrams)))
    fresh = np.ones(len(path), bool)
    fresh[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
    spans = np.flatnonzero(fresh)
    cuts = np.searchsorted(owner[spans], np.arange(len(texts) + 1))
    names = np.array(model.languages, object)
    result = []
    for k, own in enumerate(letters):
        at = spans[cuts[k] : cuts[k + 1]]
        if not own.any():
            result.append((UNKNOWN, 0.0, [], [], None))
            continue
        main = own.argmax()
        fit = (likelihood[k, main] + FORGIVEN) / trigrams[k, main] - model.typical[main]
        result.append((names[main], own[main] / all_letters[k], names[path[at]].tolist(), words.starts[at].tolist(), fit))
    return result


def languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> Column:
    """A struct column for ``docs``: ``lang``, ``score``, ``span_langs``, ``span_starts`` and ``fit``.

    ``lang`` is the language of most letters and ``score`` their share. Spans
    follow each other from the first word on; starts are character offsets.
    Words in a script of no learned language count for none and stay in the
    span around them. ``fit`` is the mean log chance of the trigrams in ``lang``,
    less that of learned texts: far below 0 if the text is in another language.
    FORGIVEN is added to the text's sum, so that a key or a name does not condemn a short text.
    Texts without a letter of a learned script are ``und`` with score 0, no
    spans and no fit, as are missing texts, and all texts if nothing was
    learned. Ties go to the language whose name comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, span_langs array<string>, span_starts array<long>, fit double")
    def label(texts: pd.Series) -> pd.DataFrame:
        whole = [t or "" for t in texts]
        rows = [row for low, high in in_steps(whole) for row in identify(whole[low:high], shared.value, penalty)]
        return pd.DataFrame(rows, columns=["lang", "score", "span_langs", "span_starts", "fit"])

    return label.asNondeterministic()(F.col(text_col))  # so that a filter on the result does not label twice


def in_known_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.3, least_fit: float = -1.0
) -> DataFrame:
    """The rows of ``docs`` that have ``least`` of their letters in one learned language and fit it by ``least_fit``.

    Both are defined at :func:`languages`.
    """
    name = free_name(docs, "language")
    found = docs.withColumn(name, languages(docs, model, text_col))
    return found.filter((F.col(name).score >= least) & (F.col(name).fit >= least_fit)).select(own_columns(docs))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, on which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds, with the share of text in it.

    Every text with a letter gets one of the learned languages: with score 0 if it has no letter in their scripts.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", "text", languages(docs, model).alias("found"))
    lang, guess = F.col("found.lang"), F.lit(next(iter(model.languages), UNKNOWN))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when((lang == UNKNOWN) & F.col("text").rlike(r"\p{L}"), guess).otherwise(lang).alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.size("found.span_langs").alias("n_spans"),
    )
