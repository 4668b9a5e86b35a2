"""Removing lines that an earlier document already has.

Lines are hashed. Each line with enough words is a fingerprint of its own, so
it is found between any neighbours, and so are two lines that have enough words
only together. Shorter lines recur by chance and go only as part of a run. For
these runs every two neighbouring lines form a gram. Of any two
neighbouring grams the one with the smaller hash is selected, so every run of
three lines holds a selected gram, and equal runs select the same ones. These
window minima are extended by a line to the left and to the right, which gives every run
of three lines; longer runs are covered by those that overlap. Occurrences of a
fingerprint meet by its hash, and all but the first are deleted.

The extended matches are compared by their own hashes, so occurrences are only
ever held against the first one, never against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import mixed, read_table, whole_text
from tabclass.session import reliable_checkpoint

GRAM = 2
ENOUGH_WORDS = 3
CHARS_PER_WORD = 10


def run_hashes(lines: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` lines, by its first line."""
    count = max(len(lines) - length + 1, 0)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + lines[i:i + count])
    return total


def selected_grams(grams: np.ndarray) -> np.ndarray:
    """Places of the window minima, over windows of two grams; of equal ones
    the later is taken. A single gram is selected."""
    if len(grams) < 2:
        return np.arange(len(grams))
    return np.unique(np.arange(len(grams) - 1) + (grams[1:] <= grams[:-1]))


def words_in(line: str) -> int:
    """Words of a line, or a tenth of its characters if that is more, as in scripts without spaces."""
    return max(len(line.split()), len(line) // CHARS_PER_WORD)


def fingerprint_matches(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and number of lines of each fingerprint and of the
    window minima's extensions by one line."""
    from xxhash import xxh64_intdigest

    stripped = [x.strip() for x in text.split("\n")]
    lines = np.array([xxh64_intdigest(x) for x in stripped], dtype=np.uint64)
    words = np.array([words_in(x) for x in stripped])
    alone = np.flatnonzero(words >= ENOUGH_WORDS)
    together = (words[1:] + words[:-1] >= ENOUGH_WORDS) & (np.minimum(words[1:], words[:-1]) < ENOUGH_WORDS)
    grams, longer = run_hashes(lines, GRAM), run_hashes(lines, GRAM + 1)
    chosen = selected_grams(grams)
    left, right = chosen[chosen > 0] - 1, chosen[chosen < len(grams) - 1]
    runs, pairs = np.union1d(left, right), np.flatnonzero(together)
    return (np.concatenate([run_hashes(lines, 1)[alone], grams[pairs], longer[runs]]),
            np.concatenate([alone, pairs, runs]),
            np.repeat([1, GRAM, GRAM + 1], [len(alone), len(pairs), len(runs)]))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines that occurred earlier, by document id and line number:
    (doc_id, runs), runs being an array of (line, length)."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), [fingerprint_matches(t.as_py()) for t in batch.column(1)]
            if found:
                keys, lines, lengths = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.repeat(ids, [len(x[0]) for x in found])),
                     pa.array(lines.astype(np.int32)), pa.array(lengths.astype(np.int32))],
                    ["key", "doc_id", "line", "length"])

    runs = reliable_checkpoint(docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
                               .mapInArrow(mapped, "key long, doc_id long, line int, length int"))
    first = runs.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    # Stored apart, so that the join can split the rows of a very common line over tasks.
    first = reliable_checkpoint(first.filter("n > 1").select("key", "first"))
    return (runs.join(first, "key").filter(F.struct("doc_id", "line") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set(F.struct("line", "length")).alias("runs")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without the lines
    that occurred earlier.

    Every later copy of a line of three or more words is deleted, as is every
    later copy of a run of three or more lines, or of two lines that have three
    words together. Other short lines stay, but for pairs of them that are
    window minima. Thirty characters count as three words. Lines
    are equal up to white space at their ends. Earlier means a smaller
    ``doc_id``, or an earlier line of the same text. All rows stay; a text
    that is deleted whole becomes empty. Texts without repeats are unchanged,
    null stays null, and rows with the same id count as one document. Rows
    without an id are neither compared nor changed.
    """
    @F.pandas_udf("string")
    def without(texts, runs):
        def cut(text, own):
            if text is None or own is None:
                return text
            gone = {n for r in own for n in range(r["line"], r["line"] + r["length"])}
            return "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        return pd.Series([cut(t, r) for t, r in zip(texts, runs)], dtype=object)

    found = repeated_runs(docs).select(F.col("doc_id").alias("__doc"), F.col("runs").alias("__runs"))
    joined = docs.join(found, docs["doc_id"] == found["__doc"], "left")
    text = F.when(F.col("__runs").isNull(), docs["text"]).otherwise(without(docs["text"], F.col("__runs")))
    return joined.select(*[text.alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line de-duplication leaves of every document: (doc_id, text)."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
