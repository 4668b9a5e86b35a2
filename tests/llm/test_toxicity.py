"""The sentence model, learned from document labels. Texts are made up for the test."""

import random

from tabclass.llm.toxicity import fit_sentence_model, with_toxicity


def test_learns_the_offending_sentence(spark):
    random.seed(4)
    words = [a + b for a in ("ba", "ko", "li", "mun", "ter") for b in ("ra", "so", "vi", "nel", "dor", "pim")]
    bad = ["grumblefool", "snarkpest"]

    def text(toxic):
        sentences = [[random.choice(words) for _ in range(8)] for _ in range(random.randint(1, 12))]
        if toxic:
            random.choice(sentences).insert(3, random.choice(bad))
        return ". ".join(" ".join(s) for s in sentences) + "."
    rows = [(i, text(i % 6 == 0), int(i % 6 == 0), 0.5) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = fit_sentence_model(docs.filter("doc_id < 600"))
    test = docs.filter("doc_id >= 600").unionAll(
        spark.createDataFrame([(9000, None, 0, 0.0), (9001, "", 0, 0.0), (9002, "ba " * 200_000, 0, 0.0)], docs.schema))
    for r in with_toxicity(test, model).collect():
        assert (r.toxicity.score >= 0.3) == bool(r.toxic), r
        if r.toxic:
            assert any(b in r.toxicity.sentence for b in bad)
    clean = ". ".join(" ".join(random.choices(words, k=8)) for _ in range(20_000))
    assert model.score(clean, {})[0] < 0.3
    assert model.score("zz zz. " * 20_000, {})[0] == model.score("", {})[0]
    assert with_toxicity(docs.limit(0), model).count() == 0
    assert fit_sentence_model(docs.filter("toxic = 0")).weights == {}
