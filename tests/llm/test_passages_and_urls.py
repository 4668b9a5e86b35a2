"""Repeated passages and URL verdicts against brute force."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tabclass.llm.substring_dedup import drop_repeated_passages
from tabclass.llm.url_filter import judge_urls


def test_repeated_windows_go_to_the_word(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(30)] + ["é\u00a0x"]
    shared = [random.choices(words, k=n) for n in (5, 6, 9, 20)]
    texts = {i: " ".join(sum((random.choice(shared) if random.random() < 0.3 else random.choices(words, k=4)
                              for _ in range(random.randint(0, 8))), [])) for i in range(60)}
    texts |= {100: None, 101: "", 102: "a " * 30_000, 103: texts[5]}
    span = 6
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    count = Counter(tuple(w[a:a + span]) for w in split.values() for a in range(len(w) - span + 1))
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, starts int")
    got = {r.doc_id: r for r in drop_repeated_passages(rows, span).collect()}
    assert got.keys() == texts.keys()
    for i, w in split.items():
        gone = {n for a in range(len(w) - span + 1) if count[tuple(w[a:a + span])] > 1 for n in range(a, a + span)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text.encode() == b" ".join(x for n, x in enumerate(w) if n not in gone)
    assert drop_repeated_passages(rows.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_apart(spark):
    texts = ["a b c d e f g", "x a b c d y z q", None, "k l m n"]
    rows = spark.createDataFrame([(i, t) for i, t in zip([None, 1, 1, 1], texts)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(rows, 4).collect())
    assert got == [(0, 0, ""), (4, 0, "k l m n"), (7, 4, "e f g"), (8, 4, "x y z q")]


def test_fixed_and_mined_rules(spark):
    urls = {1: "http://A.Example.com/en/1", 2: "https://www.example.com/en/x?q", 3: "http://x.com", 4: "http://x.com/#a", 5: None,
            6: "no scheme", 7: "ftp://b.net/fr/", 8: "http://net/es/1", 9: "http://badnet/es/", 10: "x://y://com/", 11: "http://é.org/casino/7"}
    rules = {1: "example.com/en/", 2: "www.example.com/en/", 4: "com/", 7: "net/fr/", 8: "net/es/"}
    block = {1, 7, 8, 11, 50}
    more = {i: f"http://h{i}.org/{'casino' if i % 3 == 0 else 'news'}/{i}" for i in range(20, 80)}
    pages = spark.createDataFrame([(i, u, i % 3 == 0 if 20 <= i < 70 else None) for i, u in (urls | more).items()],
                                  "page_id long, url string, confidence boolean")
    got = {r.page_id: r for r in judge_urls(pages, F.col("confidence"), min_support=0.05).collect()}
    assert got.keys() == (urls | more).keys()
    assert {i: got[i].rule for i in urls if got[i].rule} == rules
    assert {i for i in urls if got[i].verdict == "block"} == block & urls.keys()
    assert all((got[i].verdict == "block") == (i % 3 == 0) for i in more)
    assert (got[1].host, got[1].path, got[3].path, got[5].host, got[10].host) == ("a.example.com", "/en/1", "", "", "y:")
    plain = judge_urls(pages, F.lit(None).cast("boolean")).collect()
    assert {r.page_id for r in plain if r.verdict == "block"} == {1, 7, 8}
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_against_all_combinations(spark):
    random.seed(4)
    words = ["shop", "news", "win", "bonus", "mail", "faq"]
    rows = []
    for i in range(400):
        own = random.sample(words, random.randint(0, 4))
        rows.append((i, "http://site.org/" + "/".join(own), ("win" in own and "bonus" in own) or random.random() < 0.1 if i < 300 else None))
    tokens = {i: {"host org", "host site.org", *(f"path {w}" for w in url.split("/")[3:] if w)} for i, url, _ in rows}
    taught = [(tokens[i], bad) for i, _, bad in rows if bad is not None]
    everything = sorted(set().union(*tokens.values()))
    rules = []
    for size in range(1, len(everything) + 1):
        for combo in map(set, combinations(everything, size)):
            hits = [bad for own, bad in taught if combo <= own]
            if sum(hits) >= 0.02 * len(taught) and sum(hits) >= 0.8 * len(hits):
                rules.append(combo)
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = {r.page_id: r.verdict for r in judge_urls(pages, F.col("bad"), rules=[], min_support=0.02).collect()}
    assert rules and got == {i: "block" if any(r <= own for r in rules) else "allow" for i, own in tokens.items()}


def test_long_paths_take_no_longer(spark):
    long = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200))
    rows = [(1, f"http://a.net/es/{long}"), (2, f"http://b.org/{long}"), (3, "http://c.org/x")]
    rows += [(i, "http://a.com/es/" + "/".join(long.split("/")[:i])) for i in range(10, 60)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[1] == "block" and got[3] == got[10] == "allow"


def test_common_tokens_of_long_paths_make_rules_too(spark):
    random.seed(6)
    common, rare = ["win", "bonus"], [f"rare{chr(97 + i)}" for i in range(24)]
    rows = []
    for i in range(240):
        own = [w for w in common if random.random() < 0.8] + random.sample(rare, 12)
        rows.append((i, "http://site.org/" + "/".join(own), set(common) <= set(own) if i < 200 else None))
    # None of these pages has the rare words that the others teach about.
    rows += [(300, "http://site.org/win/bonus", None), (301, "http://site.org/win", None), (302, "http://site.org/bonus", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in judge_urls(pages, F.col("bad"), rules=[], min_support=0.3, min_confidence=0.95).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {i for i, url, _ in rows if "win" in url and "bonus" in url}
    assert got[300].confidence == 1.0
