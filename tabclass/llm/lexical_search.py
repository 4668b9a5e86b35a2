"""Ranked lexical search by scanning the documents, without an index of them.

The items to search for are taken in blocks of bounded size. An automaton of all
terms of a block, each guarded by a space on either side, is broadcast; it runs
over every text and gives each item term's occurrences there. A first pass counts
what the ranking needs to know of the corpus. The second maps the terms found to
the items that have them, scores all items for a document at once and keeps each
item's best documents per task, then per slice of the tasks, then overall.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text
from tabclass.session import reliable_checkpoint

#: ASCII letters and digits belong to terms, as do all bytes of other characters; the rest separates them.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(256)).lower()
BLOCK_ITEMS, BLOCK_TERMS = 1000, 20_000
SLICES = 256


def spaced_terms(text: bytes) -> bytes:
    """The text's terms in lower case (A-Z only), with a space for each byte between them."""
    return text.translate(TERM_BYTES)


@dataclass
class ItemBlock:
    """Items of one pass: the ids, the distinct terms, and how often each item has each term."""

    item_ids: list[int]
    terms: list[bytes]
    repeats: np.ndarray

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        if self.terms:
            found.make_automaton()
        return found


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Distinct items (item_id, text) in blocks of at most ``BLOCK_ITEMS`` items and
    about ``BLOCK_TERMS`` distinct terms. The driver holds one block at a time."""
    held: list[tuple[int, Counter]] = []
    terms: dict[bytes, int] = {}

    def block() -> ItemBlock:
        repeats = np.zeros((len(terms), len(held)), dtype=np.int64)
        for column, (_, own) in enumerate(held):
            for term, times in own.items():
                repeats[terms[term], column] = times
        return ItemBlock([i for i, _ in held], list(terms), repeats)

    for row in items.select("item_id", whole_text(F.col("text")).cast("binary").alias("text")).distinct().toLocalIterator():
        own = Counter(spaced_terms(bytes(row.text)).split())
        if own:
            held.append((row.item_id, own))
            for term in own:
                terms.setdefault(term, len(terms))
        if len(held) == BLOCK_ITEMS or len(terms) >= BLOCK_TERMS:
            yield block()
            held, terms = [], {}
    if held:
        yield block()


def term_counts(docs: DataFrame, block: ItemBlock) -> DataFrame:
    """Terms of every document: (doc_id, n_terms, terms, times), the lists giving
    the block's terms found by number and their occurrences."""
    automaton = docs.sparkSession.sparkContext.broadcast(block.automaton())

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                text = spaced_terms(text.as_py())
                sizes.append(len(text.split()))
                found.append(Counter(number for _, number in find.iter(f" {text.decode('latin-1')} ")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).cast("binary").alias("text")).mapInArrow(
        scanned, "doc_id long, n_terms long, terms array<int>, times array<int>")


def best_documents(counts: DataFrame, block: ItemBlock, most: int) -> DataFrame:
    """The ``most`` highest-scoring documents per item and task: (item, doc_id, score),
    ``item`` being the number of the item in the block."""
    totals = counts.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals["documents"], totals["terms"] or 1
    holders = np.zeros(len(block.terms), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], dtype=np.int64)
    shared = counts.sparkSession.sparkContext.broadcast(block.repeats * weights[:, None])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_item = shared.value
        ids, scores = np.empty(0, dtype=np.int64), np.empty((0, by_item.shape[1]), dtype=np.int64)
        tops = [(ids, ids)] * by_item.shape[1]
        for batch in batches:
            doc_ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lengths = 75 + 25 * sizes * n_docs // n_terms
            scores = np.zeros((len(batch), by_item.shape[1]), dtype=np.int64)
            for row, (terms, times) in enumerate(zip(batch.column(2), batch.column(3))):
                times = times.values.to_numpy().astype(np.int64)
                share = 1_000_000_000 * times // (1000 * times + 12 * lengths[row])
                scores[row] = share @ by_item[terms.values.to_numpy()]
            for item, (top_ids, top_scores) in enumerate(tops):
                own = scores[:, item]
                found = own > (top_scores[-1] - 1 if len(top_scores) == most else 0)
                if found.any():
                    top_ids, top_scores = np.append(top_ids, doc_ids[found]), np.append(top_scores, own[found])
                    order = np.lexsort((top_ids, -top_scores))[:most]
                    tops[item] = top_ids[order], top_scores[order]
        items = np.repeat(np.arange(len(tops), dtype=np.int32), [len(t[0]) for t in tops])
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), *(pa.array(np.concatenate([t[k] for t in tops])) for k in (0, 1))], ["item", "doc_id", "score"])

    found = counts.filter("doc_id is not null and size(terms) > 0").mapInArrow(scored, "item int, doc_id long, score long")
    # Tasks are as many as the data is large; slices of them keep the last step small.
    return top_rows(found.withColumn("slice", F.spark_partition_id() % SLICES), ["item", "slice"], most).drop("slice", "rank")


def top_rows(found: DataFrame, group: list[str], most: int) -> DataFrame:
    """The first ``most`` rows per group by score, equal ones by id, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with
    A-Z lower-cased. A term that ``df`` of the N documents with terms hold weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). With ``tf`` occurrences in a
    document of ``n`` of the corpus's L terms it adds
    w * (10^9 tf div (1000 tf + 12 m)), where m = 75 + 25 n N div L, as often as
    the item repeats it. Only scores above 0 count; equal ones go by ascending id.

    Items repeated with the same id and text are ranked once, others with the same
    id apart. Items without terms have no rows. Documents without an id count for
    the weights but are not listed; rows with the same id are separate documents.
    Other columns are ignored, and empty tables give an empty result.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items):
        counts = reliable_checkpoint(term_counts(docs, block))
        top = top_rows(best_documents(counts, block, most), ["item"], most)
        names = spark.createDataFrame(list(enumerate(block.item_ids)), "item int, item_id long")
        result = result.unionByName(reliable_checkpoint(top.join(F.broadcast(names), "item").select(
            "item_id", "rank", "doc_id", "score")))
    return result


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
