import hashlib
import random

import pytest

from rowcheck.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """All openings with their figures, by going through every opening of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(1 for m in members if m and m[:-1] == node), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found)


def drawn_conversations(seed, n, longest):
    """Made-up conversations that branch off one another."""
    draw, made = random.Random(seed), {0: []}
    for conv in range(1, n):
        start = made[draw.choice(list(made))]
        start = start[: draw.randint(0, len(start))]
        made[conv * 7 % 101] = start + [(draw.choice("ab"), "x" * draw.randint(0, 3)) for _ in range(draw.randint(0, longest))]
    return made


def table(spark, conversations):
    rows = [(c, k, r, t) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids


@pytest.mark.parametrize("segment, trie_turns", [(4096, 200_000), (3, 10)])
def test_equals_a_plain_tree(spark, monkeypatch, segment, trie_turns):
    monkeypatch.setattr(prefixes, "SEGMENT", segment)
    monkeypatch.setattr(prefixes, "TRIE_TURNS", trie_turns)
    conversations = drawn_conversations(3, 60, 9)
    tree = prefixes.opening_tree(*table(spark, conversations))
    assert tree.columns == COLUMNS
    assert sorted(map(tuple, tree.collect())) == plain_tree(conversations)


def test_exit_edges_are_those_a_walk_finds():
    made = list(drawn_conversations(11, 100, 40).values())
    rows, starts = [], []
    for turns in made:
        starts.append(len(rows))
        rows += [tuple(turns[: d + 1]) for d in range(len(turns))]
    trie = prefixes.OpeningTrie(rows)
    for k, (at, turns) in enumerate(zip(starts, made)):
        shared = max([sum(1 for d in range(len(turns)) if turns[: d + 1] == other[: d + 1]) for other in made[:k]], default=0)
        assert trie.exit_edge(at, len(turns))[1] == shared
        if turns:
            trie.insert(at, len(turns), k, 0)


def test_odd_rows(spark):
    rows = [
        (5, None, None, None, "z"), (5, 1, "user", "b", "z"), (5, 1, "user", "a", "z"), (5, 1, "user", "a", "z"),
        (6, None, "", "", "y"), (None, 0, "user", "lost", "y"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, a string")
    found = sorted(map(tuple, prefixes.opening_tree(turns).select(COLUMNS[:7]).collect()))
    assert found[:2] == [(5, 0, None, 2, 1, 1, 0), (5, 1, 5, 2, 1, 1, 0)]
    assert [f[1:4] for f in found[2:]] == [(2, 5, 1), (3, 5, 1), (4, 5, 1)]
    assert prefixes.opening_tree(turns.limit(0)).count() == 0
