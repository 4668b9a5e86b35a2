"""Ranked search against scoring every document for every item in plain Python."""

import math
import random
import re
from collections import Counter

from tabclass.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, most):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for i, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return rows


def test_against_scoring_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "of", "naïve", "Éa", "éa", "x1", "re", "中文", "a b", "line-break", "\n", "don't", "it's"] + [f"w{i}" for i in range(60)]
    docs = [(i, rng.choice([" ", ",", "  "]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(i + 300, t) for i, t in docs[:40]] + [(900, None), (901, ""), (902, "the " * 30_000), (None, "w1 w2"), (903, "w1"), (903, "w1")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    items += [items[0], (1, "w1 w1 w2"), (50, None), (51, "..."), (52, "absent"), (53, "the")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(expected(docs, items, 20))
    for limit in (1000, 7):
        monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", limit)
        got = lexical_search.ranked_documents(frames[0].repartition(5), frames[1]).collect()
        assert sorted(tuple(r) for r in got) == want
    assert lexical_search.ranked_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.ranked_documents(frames[0], frames[1].limit(0)).count() == 0
