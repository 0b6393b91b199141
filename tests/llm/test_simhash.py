import random

import xxhash

from rowcheck.llm import simhash
from rowcheck.llm.components import smallest_reachable


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Component of each position, by comparing all pairs."""
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_equal_a_plain_computation(texts):
    for text in texts[:-1] + ["w1 w2 w3 w4 " * 500]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def near_values(seed, n):
    draw = random.Random(seed)
    values = [draw.getrandbits(64) for _ in range(n // 4)]
    while len(values) < n:
        value = draw.choice(values)
        for _ in range(draw.randint(1, 5)):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    return values


def test_links_connect_what_comparing_all_pairs_connects(spark):
    values = list(dict.fromkeys(near_values(5, 400)))
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"))
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert [found.get(k, k) for k in range(len(values))] == plain_groups(values)


def test_tree_finds_all_within_the_radius():
    values = near_values(7, 300)
    tree = simhash.HammingTree()
    for value in values:
        tree.add(value)
    for value in values[::7]:
        assert sorted(tree.within(value, 3)) == [k for k, v in enumerate(values) if (v ^ value).bit_count() <= 3]


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in smallest_reachable(links).collect()} == {0}
    assert smallest_reachable(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra_id string")
    groups = plain_groups([plain_fingerprint(t) for t in texts])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id_are_compared_too(spark):
    long, other = " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(50))
    rows = [(7, long), (7, long), (7, long), (None, long), (None, other), (None, other), (3, "something else"), (3, "so it is")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[4], rows[6], rows[7]], key=str)
