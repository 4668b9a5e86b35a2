"""Removing passages that occur more than once, to the word.

A window of ``span`` words that also starts anywhere else is a repeat, and all
its words go. Most windows of a corpus occur once, so they are not held against
each other one by one. Every window is anchored at the run of a few words in it
that has the smallest hash; equal windows have equal anchors. Neighbouring
windows with the same anchor form a section, which is one row.

1. Sections whose anchor occurs once cannot repeat and go no further.
2. Sections that occur again as a whole are repeats, however many copies.
3. Where one anchor has several different sections, as at the ends of a shared
   passage, one copy of each is compared window by window.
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

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, joined from two shorter runs that
    cover it."""
    total, done = words, 1
    while done < length:
        step = min(done, length - done)
        total = mixed(total[:max(len(total) - step, 0)] * MULTIPLIER + total[step:])
        done += step
    return total


def anchored_windows(text: str, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window of a text, hash of its anchor, and the first windows
    of the text's sections."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").split()
    if len(words) < span:
        return (np.empty(0, dtype=np.uint64),) * 2 + (np.empty(0, dtype=np.int64),)
    values = np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64)
    size = max(span // 4, 1)
    grams = run_hashes(values, size)
    inside = np.lib.stride_tricks.sliding_window_view(grams, span - size + 1)
    places = np.arange(len(inside)) + inside.argmin(axis=1)
    return run_hashes(values, span), grams[places], np.flatnonzero(np.diff(places, prepend=-1))


def sections(texts: DataFrame, span: int) -> DataFrame:
    """Sections of all texts: (anchor, section, text_key, start, n), the last
    two being the first window and the number of windows."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                windows, anchors, starts = anchored_windows(text.as_py(), span)
                if len(starts):
                    counts = np.diff(starts, append=len(windows))
                    whole = mixed(windows[starts] * MULTIPLIER + windows[starts + counts - 1]) + counts.astype(np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[starts].view(np.int64)), pa.array(whole.view(np.int64)),
                         pa.array(np.full(len(starts), key.as_py())), pa.array(starts.astype(np.int32)),
                         pa.array(counts.astype(np.int32))], ["anchor", "section", "text_key", "start", "n"])
    return texts.select("text_key", "text").mapInArrow(
        mapped, "anchor long, section long, text_key long, start int, n int")


def section_windows(texts: DataFrame, chosen: DataFrame, span: int) -> DataFrame:
    """The windows of the chosen sections: (anchor, window, text_key, start).

    The join takes all columns of ``texts``, as the one that cuts the texts
    does, so that both read the same shuffled texts.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text, key, own in zip(*batch.columns):
                windows, anchors, _ = anchored_windows(text.as_py(), span)
                at = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in own.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[at].view(np.int64)), pa.array(windows[at].view(np.int64)),
                     pa.array(np.full(len(at), key.as_py())), pa.array(at.astype(np.int32))],
                    ["anchor", "window", "text_key", "start"])

    by_text = chosen.groupBy("text_key").agg(F.collect_set(F.struct("start", "n")).alias("own"))
    return texts.join(by_text, "text_key").select(*texts.columns, "own").mapInArrow(
        mapped, "anchor long, window long, text_key long, start int")


def repeated_windows(texts: DataFrame, span: int) -> DataFrame:
    """Repeated windows of every text: (text_key, repeats), repeats being an
    array of (start, n), so many windows from a first one on."""
    rows = reliable_checkpoint(sections(texts, span))
    anchors = reliable_checkpoint(rows.groupBy("anchor").agg(
        F.count("*").alias("places"), (F.min("section") != F.max("section")).alias("differ")
    ).filter("places > 1").select("anchor", "differ"))
    shared = reliable_checkpoint(rows.join(anchors, "anchor"))

    alike = shared.filter("not differ").select("text_key", "start", "n")
    unlike = shared.filter("differ")
    kinds = reliable_checkpoint(unlike.groupBy("anchor", "section").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "n")).alias("first")))
    copied = unlike.join(kinds.filter("copies > 1").select("anchor", "section"), ["anchor", "section"]).select(
        "text_key", "start", "n")

    windows = section_windows(texts, kinds.select("first.*"), span)
    again = windows.groupBy("anchor", "window").agg(F.count("*").alias("places")).filter("places > 1")
    partly = windows.join(again.select("anchor", "window"), ["anchor", "window"]).select(
        "text_key", "start", F.lit(1).alias("n"))
    return alike.union(copied).union(partly).groupBy("text_key").agg(
        F.collect_list(F.struct("start", "n")).alias("repeats"))


def drop_repeated_passages(docs: DataFrame, span: int = 35) -> DataFrame:
    """What is left of each document: (doc_id, n_words, n_removed, text).

    Windows are judged on the texts as they came in, and every copy of a
    repeat goes, the first one too. ``text`` has the words that stay, joined by
    one space. Null, empty and blank texts have no words and stay empty; an
    empty table gives an empty result. Every row counts as a document of its
    own, also where ids are null or repeated; other columns are ignored.
    """
    @F.pandas_udf("n_words long, n_removed long, text string")
    def kept(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, repeats):
            words = text.encode("utf-8", "replace").split()
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            for r in own if own is not None else ():
                edges[r["start"]] += 1
                edges[r["start"] + r["n"] + span - 1] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append((len(words), int(gone.sum()), left.decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    text = whole_text(F.col("text"))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("text_key"))
    return texts.join(repeated_windows(texts, span), "text_key", "left").select(
        "doc_id", kept("text", "repeats").alias("left")).select("doc_id", "left.*")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents: how much goes, and a digest of what stays."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
