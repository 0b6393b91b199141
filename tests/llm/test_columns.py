"""Operators that return documents keep all further columns, whatever their names."""

import random

import pytest

from rowcheck.llm import decontamination, language, mixing, quality, simhash

WORDS = "the house and a garden were quiet but nobody knew why so they waited for others until evening came with rain".split()


def prose(seed):
    """Made-up text of a hundred words."""
    draw = random.Random(seed)
    return ". ".join(" ".join(draw.choices(WORDS, k=10)).capitalize() for _ in range(10)) + "."


def known_language(docs):
    return language.in_known_language(docs, language.learn(docs))


def no_benchmark_text(docs):
    return decontamination.without_benchmark(docs, docs.sparkSession.createDataFrame([("i", "w " * 12)], "item_id string, text string"))


@pytest.mark.parametrize(
    "stage", [known_language, quality.good_documents, simhash.one_of_each, no_benchmark_text, mixing.mixed_documents]
)
def test_any_column_names_pass_through(spark, stage):
    rows = [(k, prose(k), "en", "x", 0.5, k, f"u{k}", "v") for k in range(12)]
    names = ["doc_id", "text", "lang", "source", "score", "gain", "meta.url", "a`b"]
    kept = stage(spark.createDataFrame(rows, names))
    assert kept.columns[:8] == names
    found = [tuple(r)[:8] for r in kept.collect()]
    assert found and set(found) <= set(rows)
