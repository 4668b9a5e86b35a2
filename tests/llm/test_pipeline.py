"""Documents without an id on their way to the training mix. Texts are made up for the test."""

import random

import corpus_pipeline
from tabclass.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, source string"


def test_documents_without_an_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("ant", "bee", "cow", "dog")]
    docs = spark.createDataFrame([(1, texts[0], "a"), (2, texts[0], "a"), (3, texts[1], "a"),
                                  (None, texts[2], "a"), (None, texts[3], "a")], SCHEMA)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[2]), (0, texts[3]), (1, texts[0]), (3, texts[1])]
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == sorted(["", *texts])


def test_the_mix_holds_documents_without_an_id(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("ant", "bee", "cow")]
    spark.createDataFrame([(1, texts[0], "a"), (None, texts[1], "a"), (None, texts[2], "a")], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(w for r in mixed for w in r.text.split()) == sorted(w for t in texts for w in t.split())
    assert len({i for r in mixed for i in r.doc_ids}) == 3


def test_each_stage_removes_its_own_fault(spark, tmp_path):
    """Documents with one fault each; the insults are made up for the test."""
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("lor", "mip", "sed", "tan", "vok") for b in ("a", "em", "ira", "on", "ust", "el")]

    def text(n):
        return " ".join(rng.choices(words, k=n))
    leak, copied, line = text(30), text(200), "this very line stands in more than one of the texts"
    texts = {i: text(80) for i in range(200)} | {i: f"{text(30)}. you vile zorgling, {text(20)}." for i in range(200, 260)}
    texts |= {300: copied, 301: copied + " more", 302: f"{text(20)} {leak} {text(20)}", 303: f"{line}\n{text(60)}", 304: f"{text(60)}\n{line}"}
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 200)) for i in range(240)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak), (2, "Yes")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    gone = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{number}"))
        gone[name] = {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}
        docs = kept
    assert gone == {"toxicity": set(range(200, 260)), "line dedup": set(), "near duplicates": {301}, "benchmark decontamination": {302}}
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left[303] == texts[303] and left[304] == texts[304].removesuffix("\n" + line)
