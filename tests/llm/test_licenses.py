import random

import pytest

from rowcheck.llm import licenses
from rowcheck.llm.text import plain_words


def plain_places(text):
    words, found = plain_words(text), []
    for name, label in licenses.NAMES.items():
        own = plain_words(name)
        found += [(k, label) for k in range(len(words)) if words[k : k + len(own)] == own]
    return len(words), sorted(k for k, _ in found), sorted({label for _, label in found})


def test_names_are_found_at_every_place(spark, texts):
    more = ["cc cc by by cc by", "mit mit license license", "GNU\nGeneral, Public License; gnu general public", "apache license mit license " * 300]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, *more])], "doc_id long, text string")
    for r in docs.select("text", licenses.licences(docs).alias("f")).collect():
        assert (r.f.n_words, r.f.starts, r.f.names) == plain_places(r.text)
        assert 0 <= r.f.score <= 1 and set(r.f.names) <= set(r.f.labels)


@pytest.fixture(scope="module")
def labels_of():
    index = licenses.LicenceIndex({})
    return lambda text: index.scan(text)[3]


@pytest.mark.parametrize("notice", licenses.NOTICES, ids=lambda n: n.label)
def test_notices_are_told_apart_with_words_added_or_left_out(labels_of, notice):
    words, key = plain_words(notice.text), plain_words(notice.key)
    at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
    text = lambda own: "/* Copyright someone. " + b" ".join(own).decode() + " and so on */"
    assert labels_of(text(words)) == [notice.label]
    for k in range(len(words) + 1):
        if not at < k < at + len(key):
            assert labels_of(text([*words[:k], b"really", *words[k:]])) == [notice.label]
        if k < at or k >= at + len(key):
            assert labels_of(text(words[:k] + words[k + 1 :])) == [notice.label]


def test_names_and_notices_together(labels_of):
    text = {n.label: n.text for n in licenses.NOTICES}
    assert labels_of(text["bsd-2-clause"] + ": one, two. " + text["bsd-3-clause"]) == ["bsd-3-clause"]
    assert labels_of("Licensed under CC BY-NC-SA 4.0") == ["cc-by", "cc-by-nc-sa"]
    assert labels_of("a Creative Commons Attribution-ShareAlike 4.0 International License") == ["cc-by-sa"]
    assert labels_of("// SPDX-License-Identifier: LGPL-2.1-only") == ["lgpl"]
    assert labels_of("permission to any person who got a copy of this, free of charge") == []
    assert labels_of("you may not use this file except in compliance with the License. You may obtain a copy of the License at") == []


def test_common_words_in_order_equal_the_plain_recurrence():
    draw = random.Random(5)
    for _ in range(300):
        one, two = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(9))] for _ in range(2))
        best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for k, b in enumerate(two):
                best[i + 1][k + 1] = best[i][k] + 1 if a == b else max(best[i][k + 1], best[i + 1][k])
        places = {w: sum(1 << k for k, own in enumerate(one) if own == w) for w in one}
        assert licenses.common_in_order(places, len(one), two) == best[-1][-1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(licenses.licences(docs)).count() == 0
