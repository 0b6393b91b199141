import random
from collections import Counter

import pytest

from rowcheck.llm import spots
from rowcheck.llm.text import plain_words

ANCHORS = [b"the", b"of", b"and"]


def plain_signatures(text, chain=2):
    """Signatures as tuples, found by looking ahead from every common word."""
    words = [b""] + plain_words(text)
    found = set()
    for k, word in enumerate(words):
        if not word or word in ANCHORS:
            after = [w for w in words[k + 1 :] if w not in ANCHORS][:chain]
            found |= {(word, *after)} if after else set()
    return found


def test_likeness_equals_comparing_plain_signatures(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["the", "of", "And", "x", "y", "zed", "é", "w2"], k=draw.randint(1, 30))) + " x" for _ in range(60)]
    rows = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(zip(texts, texts[1:]))], "id int, a string, b string")
    for r in spots.compare_texts(rows, ANCHORS, "a", ["b"]).collect():
        a, b = plain_signatures(texts[r.id]), plain_signatures(texts[r.id + 1])
        assert r.near_b == pytest.approx(len(a & b) / len(a | b))
        assert len(r.a) == 8 * len(a)
        assert spots.likeness(spots.read(r.a), spots.read(r.b), 0.5) == (r.near_b if r.near_b >= 0.5 else 0)


def test_texts_without_content_or_anchors():
    of = lambda text: spots.written(spots.signatures(text, ANCHORS))
    assert of(None) == of("") == of(" \n") == ""
    assert len({of("the"), of("the of"), of("***"), of("!!! ###"), of("one two"), of("日本語")}) == 6
    empty, one = spots.signatures("", ANCHORS), spots.signatures("one", ANCHORS)
    assert (spots.likeness(empty, empty), spots.likeness(empty, one), spots.likeness(one, one)) == (1, 0, 1)


def test_common_words_are_the_most_frequent_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spots, "ONE_IN", 20)
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randint(0, 80))) for _ in range(90)]
    counts = Counter(w.encode() for t in texts for w in t.split())
    common = sorted((w for w, n in counts.items() if 20 * n >= counts.total()), key=lambda w: (-counts[w], w))
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(7)
    assert len(common) > 2 and spots.common_words(docs) == common
    assert spots.common_words(docs, n=2) == common[:2]
    assert spots.common_words(docs.limit(0)) == []


def test_odd_rows_and_other_columns(spark, texts):
    rows = spark.createDataFrame([(t, t, 1.5, "k") for t in texts], "text string, copy string, `meta.url` double, word string")
    found = spots.compare_texts(rows, ANCHORS, "text", ["copy"])
    assert found.columns == ["text", "copy", "meta.url", "word", "near_copy"]
    assert {(r.text == r.copy, r.near_copy, r["meta.url"]) for r in found.collect()} == {(True, 1.0, 1.5)}
    assert spots.compare_texts(rows.limit(0), ANCHORS, "text", ["copy"]).count() == 0
    with pytest.raises(ValueError):
        spots.compare_texts(rows.withColumnRenamed("word", "near_copy"), ANCHORS, "text", ["copy"])
