"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one measure of a text and votes good, bad, or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule is right for good and for bad documents, without any labels. A
document is then judged by its posterior probability of being good, so one
unlucky rule cannot reject it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck.llm.text import free_name, own_columns
from rowcheck.sources.tables import materialize, read_table

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))

MEASURES = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_lines",
            "n_dup_lines",
            "n_repeat_words",
            "n_capitals",
            "n_small",
            "n_shouts",
        )
    ]
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` consecutive words that occur at least twice, first ones included."""
    n = len(words)
    if n <= window:
        return 0
    ids: dict[bytes, int] = {}
    numbered = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    if len(ids) > n - 2:
        return 0
    key = numbered[: n - window + 1]
    for k in range(1, window):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(ids) + numbered[k : n - window + 1 + k]
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    again = size[group] > 1
    covered = np.zeros(n, bool)
    for k in range(window):
        covered[k : n - window + 1 + k] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text; all zero for a missing or empty one."""
    text = text or ""
    raw = text.encode()
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - without(_SPACES),
        without(_SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        without(_CAPITALS),
        without(_SMALL),
        raw.count(b"!"),
    )


@F.pandas_udf(MEASURES)
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES.names)


@dataclass(frozen=True)
class VotingRule:
    """Votes bad where ``bad`` holds for the struct of measures, good where ``good`` holds, else abstains."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]


RULES = (
    VotingRule(
        "symbols",
        lambda m: m.n_symbols > 0.1 * m.n_words,
        lambda m: (m.n_words > 0) & (m.n_symbols <= 0.02 * m.n_words),
    ),
    VotingRule(
        "repeated lines",
        lambda m: m.n_dup_lines > 0.3 * m.n_lines,
        lambda m: (m.n_lines > 1) & (m.n_dup_lines == 0),
    ),
    VotingRule(
        "repeated words",
        lambda m: m.n_repeat_words > 0.3 * m.n_words,
        lambda m: m.n_repeat_words < 0.1 * m.n_words,
    ),
    VotingRule(
        "word length",
        lambda m: ~m.word_chars.between(2.5 * m.n_words, 12 * m.n_words),
        lambda m: (m.n_words > 0) & m.word_chars.between(3.5 * m.n_words, 9 * m.n_words),
    ),
    VotingRule(
        "capitals",
        lambda m: m.n_capitals > 0.5 * (m.n_capitals + m.n_small),
        lambda m: m.n_capitals < 0.2 * m.n_small,
    ),
    VotingRule(
        "shouting",
        lambda m: m.n_shouts > 0.2 * m.n_words,
        lambda m: (m.n_words > 0) & (m.n_shouts <= 0.05 * m.n_words),
    ),
)


def vote_pattern(m: Column, rules: Sequence[VotingRule] = RULES) -> Column:
    """All votes on a document as one number: a base-3 digit per rule, 0 bad, 1 abstains, 2 good."""
    pattern = F.lit(0)
    for rule in rules:
        pattern = pattern * 3 + F.when(rule.bad(m), 0).when(rule.good(m), 2).otherwise(1)
    return pattern


def estimate(
    patterns: np.ndarray, counts: np.ndarray, n_rules: int, rounds: int = 200, false_alarms: float = 0.01
) -> np.ndarray:
    """Posterior probability of a good document for each vote pattern, by expectation-maximisation.

    Bad documents come in kinds that share little but being bad, such as lists
    of symbols and text in capitals, so each rule starts a kind of its own from
    the documents that it rejects; the rest start as good. How often each rule is
    right is estimated for each class from the documents on which it votes; an
    abstention says nothing. A rule is trusted to reject at most ``false_alarms``
    of the good documents on which it votes: whatever it rejects beyond that is
    a kind of bad documents, not a weakness of the rule.
    """
    votes = np.stack([patterns // 3**k % 3 for k in reversed(range(n_rules))], axis=1)
    cast = np.eye(3)[votes][:, :, [0, 2]]
    rejected = (votes == 0).astype(float)
    member = np.concatenate([np.where(rejected.any(1), 0.05, 1.0)[:, None], rejected], axis=1) + 1e-3
    member /= member.sum(1, keepdims=True)
    for _ in range(rounds):
        weight = (member * counts[:, None]).T
        share = (weight.sum(1) + 1) / (counts.sum() + n_rules + 1)
        chance = np.einsum("cp,prv->crv", weight, cast) + 0.5
        chance /= chance.sum(2, keepdims=True)
        chance[0, :, 0] = np.minimum(chance[0, :, 0], false_alarms)
        likely = np.log(share) + np.einsum("prv,crv->pc", cast, np.log(chance))
        updated = np.exp(likely - likely.max(1, keepdims=True))
        updated /= updated.sum(1, keepdims=True)
        change, member = np.abs(updated - member).max(), updated
        if change < 1e-6:
            break
    return member[:, 0]


def judge(
    docs: DataFrame, text_col: str = "text", keep_text: bool = True, rules: Sequence[VotingRule] = RULES
) -> tuple[DataFrame, str]:
    """``docs`` with one more struct column, and that column's name.

    The struct holds the :data:`MEASURES`, ``failed`` and ``posterior``, the
    probability that the document is good. ``failed`` marks texts of fewer than
    50 words, or with more than half of their words in repeated windows: they
    are bad whatever the rules say. Missing and empty texts have no words and
    fail. Repeated rows are judged alike, and an empty table gives an empty
    result. Other columns pass through under their own names, whatever these
    are; without ``keep_text`` the text does not.

    Each text is measured once and the measured rows are stored. Then the vote
    patterns are counted, fitted on the driver and joined back by broadcast;
    there are at most 3 to the number of rules of them, whatever the corpus.
    """
    spark = docs.sparkSession
    name = free_name(docs, "quality")
    measured = docs.withColumn(name, measures(F.col(text_col)))
    stored = materialize(measured if keep_text else measured.drop(text_col), "quality-measures")
    pattern = free_name(stored, "pattern")
    voted = stored.withColumn(pattern, vote_pattern(F.col(name), rules))
    counted = voted.groupBy(pattern).count().toArrow().to_pandas().sort_values(pattern)
    codes, counts = counted[pattern].to_numpy("int64"), counted["count"].to_numpy("float64")
    good = estimate(codes, counts, len(rules)) if len(codes) else counts
    posterior = free_name(voted, "posterior")
    fitted = spark.createDataFrame(pd.DataFrame({pattern: codes, posterior: good}), f"{pattern} int, {posterior} double")
    m = F.col(name)
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    judged = voted.join(F.broadcast(fitted), pattern).withColumn(
        name, m.withField("failed", failed).withField("posterior", F.col(posterior))
    )
    return judged.drop(pattern, posterior), name


def good_documents(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that do not fail outright and are good with probability ``least`` or more."""
    judged, name = judge(docs, text_col)
    return judged.filter(~F.col(name).failed & (F.col(name).posterior >= least)).select(own_columns(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, to decide what enters a training corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged, name = judge(docs, keep_text=False)
    m = F.col(name)
    return judged.select(
        "doc_id",
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        m.failed.alias("base_failed"),
        (~m.failed & (m.posterior >= 0.5)).alias("kept"),
        m.posterior.alias("posterior"),
    )
