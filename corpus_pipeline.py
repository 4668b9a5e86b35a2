"""From raw documents to a training mix, one operator a stage.

Toxic documents go, then lines that earlier documents have, near-duplicates,
and documents that hold benchmark items; what is left is mixed by source. Each
stage takes what its predecessor kept, as Parquet in the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import decontamination, line_dedup, mixing, simhash, toxicity
from tabclass.llm.common import read_table
from tabclass.session import table_path

MOST_TOXIC = 0.3


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the limit. Those without an id
    are given a negative one, by which later stages can tell them apart."""
    model = toxicity.fit_sentence_model(toxicity.training_rows(docs, read_table(spark, sf_dir, "labels")))
    civil = toxicity.with_toxicity(docs, model).filter(F.col("toxicity.score") < MOST_TOXIC).select(docs.columns)
    return civil.withColumn("doc_id", F.coalesce("doc_id", -1 - F.monotonically_increasing_id()))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id.
    Documents without an id all stay."""
    goes = simhash.near_duplicates(docs).groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("goes")).filter("goes").select("doc_id")
    return docs.join(goes, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: blocks of text in shards, sources at their target weights."""
    return mixing.Mix(docs).texts()


STAGES = [
    ("toxicity", keep_civil),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the mix."""
    docs, folder = read_table(spark, sf_dir, "documents"), table_path(spark, f"corpus/{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
