"""Toxicity by multiple-instance learning: which sentences make a text toxic.

Labels exist for documents only. A document counts as toxic when at least one
of its sentences is, so each sentence gets a probability from the terms in it
and the document's is their noisy-or, ``1 - product(1 - p)``. What a sentence
would have without any known term, the bias, enters that product once per
document, and each sentence adds only what its terms raise it by; so a text does
not become toxic by its length. Training fits the
sentence model through that formula to the document labels; scoring then also
tells which sentence offends most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text

SENTENCE_END = re.compile(r"[.!?\n]+")
LETTERS = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)


def word_terms(word: str) -> list[str]:
    """A word and its first letters, which stand for its inflected forms."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct terms."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str, known: dict[str, tuple]) -> tuple[float, str | None, float]:
        """Probability that the text is toxic, its most toxic sentence, and
        that sentence's probability. ``known`` keeps the weighted terms of
        words already seen."""
        worst, worst_odds = None, self.bias
        base = float(np.logaddexp(0, self.bias))
        log_none = -base
        for sentence in SENTENCE_END.split(text.lower()):
            terms = None
            for word in LETTERS.findall(sentence):
                found = known.get(word)
                if found is None:
                    if len(known) > 200_000:
                        known.clear()
                    found = known[word] = tuple(t for t in word_terms(word) if t in self.weights)
                if found:
                    terms = {*found} if terms is None else terms.union(found)
            if terms is None:
                continue
            odds = self.bias + sum(self.weights[t] for t in terms)
            log_none -= max(float(np.logaddexp(0, odds)) - base, 0.0)
            if odds > worst_odds:
                worst, worst_odds = sentence.strip(), odds
        return float(-np.expm1(log_none)), worst, float(1 / (1 + np.exp(-worst_odds)))


def fit_sentence_model(labelled: DataFrame, max_documents: int = 8000, max_terms: int = 2000,
                       min_documents: int = 4, steps: int = 400) -> SentenceModel:
    """Fit the model to ``labelled`` (doc_id, text, toxic).

    At most about ``max_documents`` labelled rows are used, picked by a hash of
    their ids. Of the terms in at least ``min_documents`` of them, the
    ``max_terms`` that lean most towards toxic documents are given weights.
    Rows without a label are left out; without any toxic row the model scores
    every text alike.
    """
    labelled = labelled.filter("toxic is not null")
    share = max_documents / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[sorted({t for w in LETTERS.findall(s) for t in word_terms(w)})
                      for s in SENTENCE_END.split(text.as_py().lower())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(terms, pa.list_(pa.list_(pa.string()))), batch.column(2)],
                ["doc_id", "sentences", "toxic"])

    bags = labelled.select("doc_id", whole_text(F.col("text")).alias("text"), F.col("toxic").cast("int")).mapInArrow(
        sentences, "doc_id long, sentences array<array<string>>, toxic int").persist()
    rows, positive = bags.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not positive:
        bags.unpersist()
        return SentenceModel(-12.0, {})
    counts = (bags.select("toxic", F.explode(F.array_distinct(F.flatten("sentences"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).filter(F.col("n") >= min_documents))
    base = positive / rows
    lean = (F.col("k") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base) + 1e-9)
    vocabulary = [r.term for r in counts.filter(lean > 3).orderBy(lean.desc(), "term").limit(max_terms).select("term").collect()]
    known = F.array(*[F.lit(t) for t in vocabulary]) if vocabulary else F.array().cast("array<string>")
    hits = F.transform("sentences", lambda s: F.array_intersect(s, known))
    bag_rows = bags.select("toxic", F.filter(hits, lambda s: F.size(s) > 0).alias("hits")).collect()
    bags.unpersist()
    return _fit(bag_rows, vocabulary, base, steps)


def _fit(bags: list, vocabulary: list[str], base: float, steps: int) -> SentenceModel:
    """Gradient descent (Adam) on the documents' log loss, with a small L2 penalty."""
    place = {t: i for i, t in enumerate(vocabulary)}
    toxic = np.array([b.toxic for b in bags], dtype=float)
    bag_of = np.array([i for i, b in enumerate(bags) for _ in b.hits], dtype=np.int64)
    sentence_of, term_of = [], []
    for i, hit in enumerate(h for b in bags for h in b.hits):
        sentence_of += [i] * len(hit)
        term_of += [place[t] for t in hit]
    sentence_of, term_of = np.array(sentence_of, dtype=np.int64), np.array(term_of, dtype=np.int64)
    theta = np.zeros(len(vocabulary) + 1)
    theta[-1] = np.log(base / 10)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        raised = np.bincount(sentence_of, theta[term_of], len(bag_of))
        odds, counts = theta[-1] + raised, raised >= 0
        none = np.logaddexp(0, theta[-1]) + np.bincount(
            bag_of, counts * (np.logaddexp(0, odds) - np.logaddexp(0, theta[-1])), len(bags))
        p = np.clip(-np.expm1(-none), 1e-9, 1.0)
        slope = (1 - toxic) - toxic * (1 - p) / p
        by_sentence = counts * slope[bag_of] / (1 + np.exp(-odds)) if len(bag_of) else np.zeros(0)
        once = slope.sum() - (counts * slope[bag_of]).sum()
        grad = np.append(np.bincount(term_of, by_sentence[sentence_of], len(vocabulary)),
                         by_sentence.sum() + once / (1 + np.exp(-theta[-1]))) / len(bags)
        grad[:-1] += 1e-4 * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return SentenceModel(float(theta[-1]), {t: float(w) for t, w in zip(vocabulary, theta) if abs(w) > 0.05})


def with_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: struct of ``score`` (0 to 1),
    ``sentence`` (the one that offends most, null if none has a known term)
    and ``sentence_score``. It replaces a column of that name. Null counts as
    the empty text, whose score is near 0."""
    @F.pandas_udf("score double, sentence string, sentence_score double")
    def scored(texts):
        import pandas as pd
        known: dict[str, tuple] = {}
        return pd.DataFrame([model.score(t, known) for t in texts], columns=["score", "sentence", "sentence_score"])
    return docs.withColumn("toxicity", scored(whole_text(F.col(text_col))))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(doc_id) -> F.Column:
    """Every fourth document by a checksum of its id is kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_sentence_model(training_rows(docs, read_table(spark, folder, "labels")))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= threshold).cast("int").alias("predicted"),
        F.col("toxicity.sentence").alias("worst_sentence"))
