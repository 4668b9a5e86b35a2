"""SimHash fingerprints, links and components against brute force."""

import random

import pytest
import xxhash

from tabclass.llm.components import connected_components
from tabclass.llm.simhash import links, near_duplicates


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_and_stars(spark):
    random.seed(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (500, 501), (501, 500)]
    random.shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = components({n for e in edges for n in e}, edges)
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_what_brute_force_joins(spark):
    random.seed(2)
    prints = set()
    for _ in range(60):
        centre = random.getrandbits(64)
        for _ in range(8):
            x = centre
            for b in random.sample(range(64), random.randint(0, 5)):
                x ^= 1 << b
            prints.add(x)
    signed = {x: x - (1 << 64) if x >> 63 else x for x in prints}
    table = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    for limit, most_members in ((4, 10_000), (4, 3), (3, 3), (1, 10_000), (1, 2), (0, 10_000)):
        found = links(table, limit, most_members).collect()
        near = [(signed[a], signed[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= limit]
        assert components(signed.values(), [(r.a, r.b) for r in found]) == components(signed.values(), near)


def test_a_crowded_key_is_not_collected(spark):
    """All variants of one fingerprint share keys; no list of members holds them all."""
    centre = 0x0123456789ABCDEF
    prints = [centre] + [centre ^ 1 << a ^ 1 << b for a in range(40) for b in range(a)]
    found = links(spark.createDataFrame([(v,) for v in prints], "fp long"), 4, most_members=50)
    assert set(components(prints, [(r.a, r.b) for r in found.collect()]).values()) == {min(prints)}
    with pytest.raises(ValueError, match="max_bits"):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), max_bits=9)


def test_fingerprints_and_groups(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(500)]
    base = " ".join(random.choices(words, k=400))
    texts = {5: base, 6: base.upper(), 7: base + " more", 1: None, 2: "", 3: " \t\n", 10: "One two", 11: "one  two",
             12: "a b CÉ", 13: " ".join(random.choices(words, k=60_000))}

    def slow(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h)) if h else 0
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, fp long")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = {i: slow(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == want
    linked = [(a, b) for a in texts for b in texts if (want[a] ^ want[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(texts, linked)
    assert near_duplicates(docs.limit(0)).count() == 0
