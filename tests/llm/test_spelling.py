import random
from collections import Counter

import numpy as np
import pytest

from rowcheck.llm import spelling


def one_letter_apart(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def plain_variants(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, found = {}, []
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found.append((w, forms[w], root, n, len(near[w]), counts[forms[w]] if forms[w] else None))
    return sorted(found)


def drawn_counts(seed, n):
    """Made-up words over few letters, so that many are near, and some runs of one letter."""
    draw, counts = random.Random(seed), Counter({"a" * k: 3**k % 1000 for k in range(6, 12)})
    for _ in range(n):
        word = draw.choice(list(counts)) if draw.random() < 0.7 else "".join(draw.choices("abé", k=draw.randint(6, 12)))
        at = draw.randrange(len(word))
        counts[word[:at] + draw.choice(["", "a", "b", "é"]) + word[at + draw.randint(0, 1) :]] += draw.choice([1, 2, 30, 900])
    return counts


@pytest.mark.parametrize("index_words", [50_000, 40])
def test_equals_comparing_all_words(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "SEARCHED_WORDS", 33)
    counts = drawn_counts(4, 700)
    texts = [(" ".join([w] * n),) for w, n in counts.items()]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "text string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == plain_variants(counts)


def test_index_finds_words_of_another_block():
    words = sorted(w for w in drawn_counts(9, 400) if len(w) >= 7)
    indexed, searched = words[::2], words[1::2] + ["zzzzzzz", "a" * 3000]
    exact = np.array([len(w) - len(w) // 2 for w in searched])
    own, near = spelling.WordIndex(indexed).one_error(searched, exact)
    expected = [
        (k, v) for k, w in enumerate(searched) for v, other in enumerate(indexed)
        if one_letter_apart(w, other) and w[len(w) // 2 :] == other[len(other) - exact[k] :]
    ]
    assert sorted(zip(own.tolist(), near.tolist())) == expected


def test_odd_texts(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts * 2], "text string, word string, n int")
    found = {r.word: r.n for r in spelling.spelling_variants(docs).collect()}
    assert found == {"license": 6, "released": 2, "general": 2}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
