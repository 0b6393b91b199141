import random

import pytest
from pyspark import Broadcast, SparkContext

from rowcheck.llm import decontamination as d
from rowcheck.llm.text import plain_words


def plain_hits(text, items, width=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        windows = {tuple(own[k : k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()
        for window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [200_000, 7])
def test_matches_equal_comparing_every_window(spark, texts, monkeypatch, per_pass):
    monkeypatch.setattr(d, "WINDOWS_PER_PASS", per_pass)
    draw = random.Random(8)
    some = lambda n: " ".join(draw.choice("the a of to in x1 é B".split()) for _ in range(n))
    items = [("q1", some(25)), ("q2", some(12)), ("q3", "Only, three WORDS!"), ("q4", None), ("q5", ""), ("q6", "x1"), ("q1", some(11))]
    docs = [some(40) + " " + " ".join(plain_words(t)[k].decode() for k in range(len(plain_words(t)))) + " " + some(30) for _, t in items]
    rows = [(k, t, 1) for k, t in enumerate([*texts[:-1], *docs, some(9)])]
    table = spark.createDataFrame(rows, "doc_id long, text string, matches int")
    found, name = d.with_matches(table, spark.createDataFrame(items, "item_id string, text string"))
    for r in found.collect():
        m = r[name]
        own = (m["n_words"], sum(e - s for s, e in zip(m["starts"], m["ends"])), m["items"])
        assert own == plain_hits(r.text, items)
    clean = d.without_benchmark(table, spark.createDataFrame(items, "item_id string, text string"))
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, t, _ in rows if not plain_hits(t, items)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert d.without_benchmark(docs, items).count() == 1
    assert d.without_benchmark(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_one_index_is_held_at_a_time(spark, monkeypatch):
    events, send, drop = [], SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(d, "WINDOWS_PER_PASS", 3)
    monkeypatch.setattr(SparkContext, "broadcast", lambda *a: events.append("sent") or send(*a))
    monkeypatch.setattr(Broadcast, "destroy", lambda *a: events.append("dropped") or drop(*a))
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, "y"), (3, "w1 w2", "z")], "doc_id long, text string, starts string")
    items = spark.createDataFrame([("q", text)], "item_id string, text string")
    found, name = d.with_matches(docs, items)
    rows = sorted((r.doc_id, r.starts, *r[name]) for r in found.collect())
    assert rows == [(1, "x", 20, [0], [20], ["q"])] * 2 + [(2, "y", 0, [], [], []), (3, "z", 2, [], [], [])]
    assert events == ["sent", "dropped"] * 4
