"""Token counts per document from flat token files without an index.

Such a file is one long row of token ids of fixed width, with an end-of-document
id after each document. The files are cut into blocks that are searched in
parallel; a prefix scan over the blocks' summaries then numbers the documents
and joins the ends of those that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_block(tokens: np.ndarray, end_id: int) -> tuple[int, np.ndarray, int]:
    """Tokens before the first end id, the lengths of the documents that lie
    between end ids, and tokens after the last one. Without an end id, all
    tokens count as after, and the first number is -1."""
    ends = np.flatnonzero(tokens == end_id)
    if not len(ends):
        return -1, ends, len(tokens)
    return int(ends[0]), np.diff(ends) - 1, len(tokens) - int(ends[-1]) - 1


def document_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u4",
                    block_bytes: int = 16 << 20) -> DataFrame:
    """Tokens of each document in the files under ``path``, end ids left out:
    (file, document, n_tokens), documents numbered from 0 in each file.

    Two end ids in a row enclose a document of 0 tokens. Tokens after a file's
    last end id are a last document; an empty file has none. A file that is no
    whole number of tokens is an error.
    """
    width = np.dtype(dtype).itemsize
    block_bytes -= block_bytes % width

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{file} has {length} bytes, no multiple of {width}")
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_file(name) as stream:
                    data = stream.read_at(min(block_bytes, length - start), start)
                head, inner, tail = scan_block(np.frombuffer(data, dtype), end_id)
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "block": [start // block_bytes], "last": [start + block_bytes >= length],
                    "head": [head], "inner": [inner], "tail": [tail]})

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    found = blocks.repartition(max(1, spark.sparkContext.defaultParallelism), "path", "start").mapInArrow(
        scanned, "file string, block long, last boolean, head long, inner array<long>, tail long").persist()

    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ended = F.col("head") >= 0
    summary = (found.select("file", "block", "last", "head", F.size("inner").alias("inner_count"), "tail")
               .withColumn("section", F.coalesce(F.sum(ended.cast("long")).over(before), F.lit(0)))
               .withColumn("number", F.coalesce(F.sum(F.when(ended, F.col("inner_count") + 1)).over(before), F.lit(0))))
    in_section = Window.partitionBy("file", "section").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.lag(F.when(ended, F.col("tail"))).over(order)
    summary = summary.withColumn("opening", F.coalesce(opening, F.lit(0)))
    carried = (F.coalesce(F.sum(F.when(~ended, F.col("tail")) + F.col("opening")).over(in_section), F.lit(0))
               + F.col("opening"))
    summary = summary.withColumn("carried", carried)
    crossing = summary.filter(ended).select("file", F.col("number").alias("document"), (F.col("carried") + F.col("head")).alias("n_tokens"))
    open_end = summary.filter("last").select(
        "file", F.when(ended, F.col("number") + F.col("inner_count") + 1).otherwise(F.col("number")).alias("document"),
        F.when(ended, F.col("tail")).otherwise(F.col("carried") + F.col("tail")).alias("n_tokens")).filter("n_tokens > 0")
    numbers = summary.select("file", "block", "number")
    inner = found.select("file", "block", "inner").join(numbers, ["file", "block"]).select(
        "file", "number", F.posexplode("inner").alias("place", "n_tokens")).select(
        "file", (F.col("number") + F.col("place") + 1).alias("document"), "n_tokens")
    return crossing.unionAll(open_end).unionAll(inner)
