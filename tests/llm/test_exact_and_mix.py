"""Exact de-duplication and the source mix on small hand-made tables."""

import hashlib
from collections import defaultdict

import pytest

from tabclass.llm.exact_dedup import DigestIndex, drop_known_texts
from tabclass.llm.mixing import Mix

SCHEMA = "doc_id long, text string, source string, digest string, block int"


def test_exact_copies_and_later_batches(spark, tmp_path):
    texts = {1: "a", 2: "a", 3: None, 4: "", 5: "A", 6: "a ", 7: "x" * 300_000, 8: "x" * 300_000}
    docs = spark.createDataFrame([(i, t, None, "clash", 1) for i, t in texts.items()], SCHEMA)
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    found = {r.doc_id: r for r in drop_known_texts(docs, index).collect()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    for i, t in texts.items():
        same = groups[t or ""]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    later = spark.createDataFrame([(9, "a", None, None, 1), (10, "new", None, None, 1)], SCHEMA)
    again = {r.doc_id: r for r in drop_known_texts(later, DigestIndex(spark, str(tmp_path / "index"), 4)).collect()}
    assert (again[9].keep_id, again[9].kept) == (2, False)
    assert (again[10].keep_id, again[10].kept) == (10, True)
    assert drop_known_texts(docs.limit(0), index).count() == 0


def test_an_index_reopened_in_another_session_keeps_its_buckets(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    first = DigestIndex(spark, str(tmp_path / "index"))
    drop_known_texts(docs, first).count()
    spark.sql(f"DROP TABLE {first.table}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 7)
    try:
        again = DigestIndex(spark, str(tmp_path / "index"))
        assert drop_known_texts(docs, again).count() == again.rows().count() == 40
        with pytest.raises(ValueError, match="4 buckets"):
            DigestIndex(spark, str(tmp_path / "index"), 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def filled(sizes: dict, weights, most: int) -> dict:
    """Targets by sharing, capping and sharing the excess again."""
    total, names = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        left = {s: weight[s] for s in names if s not in capped}
        rest = total - sum(capped.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in share if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: most * sizes[s] for s in over}


def test_mix_meets_targets_and_keeps_words(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(7 * (i % 13))), [None, "a", "b", "c"][min(i % 9, 3)], None, 0)
            for i in range(200)] + [(900, None, "a", None, 0), (901, " \n ", "empty", None, 0), (902, "one", "tiny", None, 0)]
    mix = Mix(spark.createDataFrame(rows, SCHEMA), block_words=16, shard_slots=32)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    expected = filled(sizes, (5, 2, 1), 3)
    targets = {r.source: r.target for r in mix.targets.collect()}
    assert targets.keys() == expected.keys()
    assert all(abs(targets[s] - expected[s]) < 1e-6 for s in expected)
    taken = {r.doc_id: r.taken for r in mix.taken().collect()}
    by_source = defaultdict(int)
    for i, text, source, *_ in rows:
        assert taken.get(i, 0) <= 3 * len((text or "").split())
        by_source[source] += taken.get(i, 0)
    assert all(by_source[s] == round(expected[s]) for s in expected)
    texts = mix.texts().collect()
    counts = defaultdict(int)
    for r in texts:
        words = r.text.split()
        assert len(words) == r.n_words <= 16
        assert r.doc_ids == list(dict.fromkeys(int(w[1:].split("_")[0]) if w != "one" else 902 for w in words))
        for w in words:
            counts[int(w[1:].split("_")[0]) if w != "one" else 902] += 1
    assert counts == {i: n for i, n in taken.items() if n}
    assert len({(r.shard, r.slot) for r in texts}) == len(texts)
    assert Mix(spark.createDataFrame([], SCHEMA)).taken().count() == 0


def test_the_mix_keeps_lines_and_sets_documents_apart(spark):
    code = "def f(x):\n    if x:\n        return 1\n\n    return 2"
    docs = spark.createDataFrame([(1, code, "a"), (2, " \n Two\twords \n", "a"), (3, "end", "a")], "doc_id long, text string, source string")
    (row,) = Mix(docs, block_words=64).texts().collect()
    assert sorted(row.text.split("\n\n")) == sorted(["Two\twords", "end", *code.split("\n\n")]) and code in row.text
    assert row.n_words == 11 and sorted(row.doc_ids) == [1, 2, 3]
