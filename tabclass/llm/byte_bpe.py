"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded in halves, each of them in halves again, down to short pieces.
Two neighbouring halves are joined by encoding a window around their border
anew. The window grows until it begins and ends where a word is followed by
white space: no match of the split pattern crosses such a place, whatever
stands around it, so the tokens outside the window are final. Joining is
associative, and the tokens are those of the whole text encoded at once.
Decoding goes up the same tree: the bytes of a sequence are those of its halves.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabclass.llm.common import read_table, whole_text

#: How a text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS, LEAF_TOKENS = 1024, 1024
#: White space after a word, where no match of the split pattern goes on.
BORDER = re.compile(r"(?<=\S)[ \t\n\r]")
FIRST_REACH = 32
ROWS_AT_ONCE = 256


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file: per line a token in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def last_border(text: str, end: int) -> int:
    """The last border before ``end``, or 0, looked for in growing windows."""
    reach = FIRST_REACH
    while True:
        found = [m.start() for m in BORDER.finditer(text, max(end - reach, 0), end)]
        if found or reach >= end:
            return found[-1] if found else 0
        reach *= 2


class TreeBpe:
    """Encodes and decodes texts by the ranks of a vocabulary file's content."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        ranks = read_ranks(vocabulary)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = {rank: len(token) for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text`` from those of its parts before and from ``middle``.

        Both characters at a border lie in one part, which was thus split there too."""
        start, following = last_border(text, middle), BORDER.search(text, middle + 1)
        stop = following.start() if following else len(text)
        before, after = len(text[start:middle].encode("utf-8")), len(text[middle:stop].encode("utf-8"))
        kept = len(left)
        while before > 0:
            kept -= 1
            before -= self.sizes[left[kept]]
        dropped = 0
        while after > 0:
            after -= self.sizes[right[dropped]]
            dropped += 1
        return left[:kept] + self.encoding.encode_ordinary(text[start:stop]) + right[dropped:]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=4)
def tree_bpe(vocabulary: bytes) -> TreeBpe:
    """One encoder per Python worker and vocabulary."""
    return TreeBpe(vocabulary)


def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows, few at a time: a worker then holds the results of a few texts, not of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def with_tokens(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text as ``array<int>``.

    ``vocabulary_file`` has a token in Base64 and its rank per line; only the
    driver reads it. No string counts as a special token. Null and empty texts
    have no tokens; ``tokens`` replaces a column of that name.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_file)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tree_bpe(vocabulary.value)
        for texts in in_slices(batches):
            found = [np.array(bpe.encode(t.as_py()), dtype=np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
    return docs.withColumn("tokens", encoded(whole_text(F.col(text_col))))


def with_decoded(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``tokens`` stand for."""
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_file)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tree_bpe(vocabulary.value)
        for ids in in_slices(batches):
            yield pa.array([bpe.decode(x.values.to_numpy()) for x in ids], pa.binary())
    return docs.withColumn("decoded", decoded("tokens"))


def shared_vocabulary(spark: SparkSession, path: str):
    """The file's content, broadcast. A vocabulary has a fixed size, whatever the texts."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@F.arrow_udf(StringType())
def ids_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers."""
    for ids in in_slices(batches):
        yield pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids], pa.string())


def encoded_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = with_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return with_decoded(docs, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), ids_sha256("tokens").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
