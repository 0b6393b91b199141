import itertools
import random

import numpy as np

from rowcheck.llm import mixing


def test_subset_sum_is_as_near_as_trying_all_choices():
    draw = random.Random(3)
    for _ in range(60):
        sizes = np.array(sorted(draw.sample(range(1, 30), 4)))
        counts, budget = np.array([draw.randint(0, 3) for _ in sizes]), draw.randint(0, 90)
        taken = mixing.subset_sum(sizes, counts, budget)
        sums = [int((sizes * c).sum()) for c in itertools.product(*(range(n + 1) for n in counts))]
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (sizes * taken).sum() == max(s for s in sums if s <= budget)


def test_large_budget_is_met_from_many_lengths():
    sizes, counts = np.arange(1, 3000), np.full(2999, 1000)
    taken = mixing.fit_budget(sizes, counts, 2_000_000_017)
    assert (taken <= counts).all() and (sizes * taken).sum() == 2_000_000_017


def test_few_long_documents_are_fitted_as_well_as_trying_all_choices():
    assert (mixing.fit_budget(np.array([140_000, 150_000, 200_000]), np.ones(3, int), 290_000) == [1, 1, 0]).all()
    draw = random.Random(12)
    for _ in range(60):
        sizes = np.array(sorted(draw.sample(range(1, 3_000_000), 5)))
        counts, budget = np.array([draw.randint(0, 3) for _ in sizes]), draw.randint(0, 12_000_000)
        taken = mixing.fit_budget(sizes, counts, budget)
        sums = [int((sizes * c).sum()) for c in itertools.product(*(range(n + 1) for n in counts))]
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (sizes * taken).sum() == max(s for s in sums if s <= budget)


def test_long_documents_leave_room_for_short_ones():
    draw = random.Random(13)
    for n_short in (0, 70, 5000):
        lengths = [draw.randint(40_000, 900_000) for _ in range(70)] + [draw.randint(1, 3000) for _ in range(n_short)]
        sizes, counts = np.unique(lengths, return_counts=True)
        budget = int((sizes * counts).sum() * 0.37)
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - (sizes * taken).sum() <= (50 if n_short else 20_000)


def plain_targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[k % 3] for k, n in enumerate(names)}
    left, open_names, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_names:
        share = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * share > 2 * sizes[n]}
        for n in full or open_names:
            target[n] = 2 * sizes[n] if full else weight[n] * share
            left -= target[n]
        open_names = open_names - full if full else set()
    return target


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    draw = random.Random(4)
    rows = [(k, "w " * draw.randint(0, 60), draw.choice(["a", "b", "é", None, "big", "big", "big"]), 1) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    result = mixing.mix(docs).collect()
    assert len(result) == len(rows)
    assert {r.id: r.copies for r in result} == {r.id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    sizes, taken = {}, {}
    for r in result:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        assert 0 <= r.copies <= 2
    expected = plain_targets(sizes)
    for r in result:
        assert abs(r.target - expected[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[n] - expected[n]) <= 1 for n in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copies_2"]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_missing_and_empty_texts_are_never_taken(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " ", None)], "doc_id long, text string, source string")
    assert [(r.size, r.copies) for r in mixing.mix(docs).collect()] == [(0, 0)] * 3


def test_each_row_is_mixed_once_though_ids_repeat_or_are_missing(spark):
    rows = [(5, f"a b {k}", "x") for k in range(20)] + [(None, f"c d {k}", "x") for k in range(20)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({r.text for r in mixed}) == len(mixed) == len(rows)
    assert sum(r.copies for r in mixed) * 3 == 180
