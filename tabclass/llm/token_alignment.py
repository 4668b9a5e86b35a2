"""How two tokenizers cut the same texts, and which of their tokens go together.

Texts are shuffled by their content, so every distinct text is tokenised and
aligned once, however many copies it has; its pairs of tokens count that often.

Aligned texts are kept in blocks of a few megabytes. A block has each pair of
linked tokens once, with the number of documents that hold it there, so counting
pairs over the corpus shuffles a row per block and pair. The blocks then get the
counts of just the pairs that they have: no task holds the pairs of the whole
corpus, of which there may be as many as the vocabularies' product.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.byte_bpe import SPLIT_PATTERN
from tabclass.llm.common import read_table, whole_text
from tabclass.session import table_path

BLOCK_BYTES = 2_000_000
LOW_ID = np.int64(0xFFFFFFFF)

#: A row per block. Lists of one length belong together: those of texts, those of pairs, and ``links``.
BLOCK = pa.schema([
    ("text_keys", pa.list_(pa.binary())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("n_links", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())),
    ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64())), ("links", pa.list_(pa.int32())),
])
BLOCK_DDL = ("text_keys array<binary>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
             "groups_sha256 array<string>, pairs array<long>, documents array<long>, links array<int>")
MEASURES = ("text_key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups_sha256 string")


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    ones for themselves, those from U+0100 on for the others in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_ranks(definition: bytes) -> dict[bytes, int]:
    """Ids by token bytes of a byte-level BPE tokenizer's JSON file, without its
    special tokens. The ids have to be in the order of the merges."""
    parsed = json.loads(definition)
    model, symbols = parsed["model"], byte_symbols()
    special = {t["content"] for t in parsed["added_tokens"]}
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [model["vocab"][a + b] for a, b in merges]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    return {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Side:
    """Sizes of one tokenizer's tokens, and how they are written in a group: with
    a comma, or with the mark that ends the group's tokens of this side."""

    def __init__(self, tokens: list[bytes], mark: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.written = np.array([f"{i}{end}".encode() for end in (",", mark) for i in range(len(tokens))], dtype=object)


class TokenizerPair:
    """Tokenizer A from the content of a byte-level BPE JSON file, B from that of
    a SentencePiece model. Both see a text as it stands after one space."""

    def __init__(self, a_definition: bytes, b_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = byte_level_ranks(a_definition)
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        self.a = Side([by_id.get(i, b"") for i in range(max(by_id) + 1)], "|")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        self.b = Side([bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode("utf-8")
                       for i, name in enumerate(names)], ";")

    def encode(self, text: str, pieces: list[int]) -> tuple[bytes, list[int], list[int]]:
        """The bytes that the tokens cover, and the ids of A and B: nothing for an
        empty text and for one that B's tokens don't give back."""
        raw = f" {text}".encode("utf-8")
        if not text or b"".join([self.b.tokens[i] for i in pieces]) != raw:
            return b"", [], []
        return raw, self.encoding.encode_ordinary(f" {text}"), pieces

    def align(self, texts: list[str], copies: np.ndarray) -> dict:
        """The values of a block's columns but for ``text_keys``.

        All texts are laid end to end. Every stretch between two neighbouring
        token ends, of either side, lies in one A and one B token: it is a link.
        """
        encoded = [self.encode(t, p) for t, p in zip(texts, self.pieces.encode(texts, num_threads=1))]
        n_a, n_b = (np.array([len(e[k]) for e in encoded], dtype=np.int64) for k in (1, 2))
        a, b = (np.array([i for e in encoded for i in e[k]], dtype=np.int64) for k in (1, 2))
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closes = (ends_a[in_a] == ends) & (ends_b[in_b] == ends)
        owner = np.searchsorted(np.cumsum([len(e[0]) for e in encoded]), ends)

        pairs, links = np.unique(a[in_a] << 32 | b[in_b], return_inverse=True)
        held = np.unique(owner * max(len(pairs), 1) + links)
        documents = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(documents, held % max(len(pairs), 1), copies[held // max(len(pairs), 1)])
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[closes], minlength=len(texts)),
            "n_links": np.bincount(owner, minlength=len(texts)),
            "groups_sha256": self.written_groups(a, b, ends_a, ends_b, ends[closes], n_a + n_b),
            "pairs": pairs, "documents": documents, "links": links.astype(np.int32)}

    def written_groups(self, a, b, ends_a, ends_b, borders, n_tokens) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = np.concatenate([self.a.written[a + len(self.a.tokens) * (borders[group_a] == ends_a)],
                                  self.b.written[b + len(self.b.tokens) * (borders[group_b] == ends_b)]])[order].tolist()
        stops = np.cumsum(n_tokens).tolist()
        return [hashlib.sha256(b"".join(written[i:k])[:-1]).hexdigest() if k > i else "" for i, k in zip([0, *stops], stops)]


@lru_cache(maxsize=2)
def tokenizer_pair(a_definition: bytes, b_model: bytes) -> TokenizerPair:
    """One pair per Python worker."""
    return TokenizerPair(a_definition, b_model)


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut rows of (text, ...) into blocks of about ``BLOCK_BYTES`` bytes; a longer text is one block."""
    numbers = np.cumsum(pc.binary_length(batch.column(0)).to_numpy().astype(np.int64)) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(numbers, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key")


def write_aligned(docs: DataFrame, a_file: str, b_file: str, path: str) -> None:
    """Align every distinct text of ``docs`` and write the blocks to ``path``."""
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        definitions = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*definitions.value)
        for batch in batches:
            for block in text_blocks(batch):
                texts, copies, keys = block.columns
                row = pair.align(texts.to_pylist(), copies.to_numpy()) | {"text_keys": keys.to_pylist()}
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in BLOCK], schema=BLOCK)

    distinct = docs.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", text_key(F.col("text")))
    distinct.mapInArrow(aligned, BLOCK_DDL).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Documents that hold each pair linked, and whether no other pair of its A
    token has more: (pair, count, best). A pair is A's id times 2^32 plus B's."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).groupBy(
        F.col("x.pairs").alias("pair")).agg(F.sum("x.documents").alias("count"))
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("most"))
    return counts.join(most, a_id == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def text_measures(blocks: DataFrame) -> DataFrame:
    """One row per distinct text, see ``MEASURES``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].values for name in batch.schema.names}
                found = block["found"]
                order = np.argsort(found.field("pair").to_numpy())
                links = order[block["links"].to_numpy()]
                sums = [np.concatenate([[0], np.cumsum(found.field(name).to_numpy(zero_copy_only=False)[links].astype(np.int64))])
                        for name in ("best", "count")]
                stops = np.cumsum(block["n_links"].to_numpy())
                starts = stops - block["n_links"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [block["text_keys"], *(block[c] for c in ("n_a", "n_b", "n_groups", "n_links")),
                     *(pa.array(s[stops] - s[starts]) for s in sums), block["groups_sha256"]],
                    [c.split()[0] for c in MEASURES.split(", ")])

    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    found = asked.join(pair_counts(blocks), "pair").groupBy("block").agg(
        F.collect_list(F.struct("pair", "count", "best")).alias("found"))
    columns = ["text_keys", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    return blocks.select("block", *columns).join(found, "block").select(*columns, "found").mapInArrow(measured, MEASURES)


def token_alignment(docs: DataFrame, a_file: str, b_file: str, path: str) -> DataFrame:
    """How the tokens of A and B align in every document.

    ``a_file`` defines a byte-level BPE tokenizer in JSON, ``b_file`` is a
    SentencePiece model; only the driver reads them. Both encode a text after
    one space. Places where both have a token end cut the text into groups, and
    tokens are linked when they share bytes. A pair of ids counts once per
    document that holds it linked.

    Returns a row per row of ``docs`` (doc_id, text): n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair has its A id's highest count,
    ties included), count_sum (counts summed over links) and groups_sha256, the
    digest of the groups' ids. Null and empty texts, and those that B's tokens
    don't give back, have zeros and no digest. Rows with the same id or without
    one stay separate documents; other columns are ignored. ``path`` is a new
    folder for the aligned blocks, which the result reads.
    """
    text = whole_text(F.col("text"))
    write_aligned(docs.select(text.alias("text")).filter("text <> ''"), a_file, b_file, path)
    measures = text_measures(docs.sparkSession.read.parquet(path)).filter("n_links > 0")
    names = [c.split()[0] for c in MEASURES.split(", ")[1:]]
    return docs.select("doc_id", text_key(text)).join(measures, "text_key", "left").select(
        "doc_id", *[F.coalesce(c, F.lit("" if c == "groups_sha256" else 0)).alias(c) for c in names])


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Alignment of all documents under two public tokenizers, whose files are in ``vocabularies``."""
    files = vocabularies or os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                           os.path.join(files, "piece_bpe_32k.model"), table_path(spark, f"alignment/{uuid.uuid4().hex}"))
