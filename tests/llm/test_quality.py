from collections import Counter

import numpy as np

from rowcheck.llm import quality


def plain_measure(text):
    text = text or ""
    blanks = " \t\n\x0b\x0c\r"
    words, word = [], ""
    for c in text + " ":
        if c in blanks:
            words += [word] * bool(word)
            word = ""
        else:
            word += c
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    again = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(blanks):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(again)


def test_measures_equal_a_plain_count(texts):
    for text in texts:
        found = dict(zip(quality.MEASURES.names, quality.measure(text)))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(found[n] for n in names) == plain_measure(text)


def test_a_frequent_kind_of_junk_is_bad_and_a_chance_alarm_is_not():
    good, symbols, chance = 3**6 - 1, 3**6 - 1 - 2 * 3**5, 3**6 - 1 - 2
    posterior = quality.estimate(np.array([good, symbols, chance]), np.array([9000.0, 800.0, 2.0]), 6)
    assert posterior[0] > 0.9 and posterior[1] < 0.5 and posterior[2] > 0.3


def test_judging_keeps_other_columns_and_handles_an_empty_table(spark, texts):
    prose = " ".join(f"word{k}" for k in range(120))
    rows = [(k, t, "mine", k) for k, t in enumerate([*texts, prose, prose])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, pattern long")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()][-2:] == [len(texts), len(texts) + 1]
    assert quality.good_documents(docs.limit(0)).count() == 0
