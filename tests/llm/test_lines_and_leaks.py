"""Line de-duplication and benchmark search against brute force."""

import random

from tabclass.llm.decontamination import edits_within, with_leaks
from tabclass.llm.line_dedup import drop_repeated_lines


def test_later_runs_go_and_nothing_else(spark):
    random.seed(5)
    passages = [[f"passage {p} line {i}" for i in range(3 + p % 5)] for p in range(6)]
    texts = {}
    for i in range(120):
        lines = [random.choice(["common", f"own {i} {j}", "and so"]) if random.random() < 0.4 else f"own {i} {j}" for j in range(random.randint(0, 9))]
        if i % 3 == 0:
            at = random.randint(0, len(lines))
            lines[at:at] = random.choice(passages)
        texts[i] = "\n".join(lines)
    texts |= {200: None, 201: "", 202: "same\n" * 20_000, 203: texts[60], 204: "common"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, line int, runs string")
    out = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert out.keys() == texts.keys() and out[3].runs == "x"
    seen = {2: set(), 3: set()}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        covered = {2: set(), 3: set()}
        for size in (2, 3):
            for a in range(len(lines) - size + 1):
                run = tuple(lines[a:a + size])
                if run in seen[size]:
                    covered[size] |= set(range(a, a + size))
                seen[size].add(run)
        left = (out[i].text or "").split("\n")
        assert len(left) <= max(1, len(lines) - len(covered[3]))
        must_stay = [x for n, x in enumerate(lines) if n not in covered[2]]
        rest = iter(left)
        assert all(x in rest for x in must_stay)
    assert out[200].text is None and out[204].text == "common"
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_single_lines_go_between_any_neighbours(spark):
    long = "a line that says the same thing in every text"
    texts = {1: f"one\n{long}\ntwo", 2: f"three\n  {long}\nfour", 3: long, 4: f"{long}\nfive", 5: "one", 6: "six\none\nseven",
             7: "語" * 40, 8: "eight\n" + "語" * 40, 9: "nine\nso it\nends\nten", 10: "eleven\nso it\nends\ntwelve"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == texts | {2: "three\nfour", 3: "", 4: "five", 8: "eight", 10: "eleven\ntwelve"}


def test_short_lines_go_only_in_runs_of_three(spark):
    random.seed(7)
    texts = {2 * i + k: f"own{2 * i + k}\nred{i}\nblue{i}\nlast{2 * i + k}" for i in range(100) for k in (0, 1)}
    texts |= {300: "one\ntwo\nsix", 301: "two\none\ntwo\nsix\nten"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == texts | {301: "two\nten"}


def slow_edits(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for j, p in enumerate(pattern, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != c)))
        row = new
        best = min(best, row[-1])
    return best


def test_edit_distance_and_leaks(spark):
    random.seed(6)
    for _ in range(300):
        a, b = ("".join(random.choices("abc", k=random.randint(1, 70))) for _ in range(2))
        assert edits_within(a, b, 100) == slow_edits(a, b)
    words = [f"{x}{y}" for x in ("par", "lo", "mi", "stu") for y in ("ba", "rem", "ti", "gno")]
    items = [" ".join(random.choices(words, k=25)) for _ in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "short")], "item_id long, text string")
    noise = lambda n: " ".join(random.choices(words, k=n))
    edited = items[1][:30] + "x" + items[1][31:60] + items[1][61:]
    texts = {1: noise(50) + " " + items[0].upper().replace(" ", ", ") + noise(9), 2: noise(60), 3: edited, 4: None, 5: "",
             6: noise(50_000) + " " + items[4], 7: items[2][:60], 8: f"{items[3]} {items[3]} {items[2]}"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, leaks int")
    got = {r.doc_id: {x.item_id for x in r.leaks} for r in with_leaks(docs, benchmark).collect()}
    assert got == {1: {0}, 2: set(), 3: {1}, 4: set(), 5: set(), 6: {4}, 7: set(), 8: {2, 3}}
    assert all(not r.leaks for r in with_leaks(docs, benchmark.limit(0)).collect())


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who is at the door?"), (2, "ten"), (3, "?!"), (4, None), (5, "Yes")], "item_id long, text string")
    texts = {1: "who is at the door", 2: "He asked: who is... AT the door? Yes.", 3: "who is at the doors", 4: "yes ten", 5: "", 6: "ten ten"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert got == {1: [(1, 0)], 2: [(1, 0)], 3: [], 4: [], 5: [], 6: []}
