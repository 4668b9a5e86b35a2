"""Near-duplicate detection with SimHash and pigeonring filtering.

A document's fingerprint is the bitwise majority of its shingles' 64-bit
hashes; near-duplicates have fingerprints that differ in few bits. For a limit
of ``d`` bits the fingerprint is read as a ring of ``d + 1`` segments. If two
fingerprints differ in at most ``d`` bits, then from some segment of the ring
on, every chain of ``l`` consecutive segments differs in at most
``l * d / (d + 1)`` bits, rounded down: none in the first segment, one in the
first two, two in the first three. Candidates must therefore agree on the
first segment, on one half of the second and on one third of the next, which
is the key they meet under; the whole chain is checked before the full
distance.

Copies share a fingerprint and are compared once. Under each key a search from
member to member returns one link per fingerprint, never all pairs. Fingerprints
under a crowded key, as a much-varied page gives, are linked another way: two that
differ in four bits have a value between them that is two bits from either, and
only a fixed number of fingerprints is that near to one value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text
from tabclass.llm.components import connected_components
from tabclass.session import reliable_checkpoint

KEY = ["start", "part", "value"]
MOST_BITS = 6


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if it is in over half of the shingles'
    XXH64 hashes (seed 42). Only A-Z are lower-cased; a text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 4096):
        block = np.unpackbits(hashes[low:low + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += block.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Fingerprint of every document, as a signed long: (doc_id, fp)."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text")).mapInArrow(
        mapped, "doc_id long, fp long")


def segment_borders(max_bits: int) -> list[int]:
    return [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]


def candidate_keys(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Keys under which linked fingerprints meet: (start, part, value, fp).

    From each start segment the key holds the bits of that segment, of one
    half of the second segment and of one third of the third, as far as the
    ring has them.
    """
    borders, count = segment_borders(max_bits), max_bits + 1

    def cut(segment: int, parts: int) -> list[int]:
        low, high = borders[segment % count], borders[segment % count + 1]
        edges = [low + (high - low) * i // parts for i in range(parts + 1)]
        return [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]

    keys = []
    for start in range(count):
        second = cut(start + 1, 2) if count > 1 else [0]
        third = cut(start + 2, 3) if count > 2 else [0]
        for part, mask in enumerate(a | b for a in second for b in third):
            mask |= cut(start, 1)[0]
            signed = mask - (1 << 64) if mask >= 1 << 63 else mask
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(part).alias("part"),
                                 F.col("fp").bitwiseAND(F.lit(signed)).alias("value")))
    return distinct.select("fp", F.explode(F.array(*keys)).alias("key")).select("key.*", "fp")


def linked_members(members: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """For each fingerprint under one key, the first one that it is linked to
    through a row of links among the members."""
    borders, count = segment_borders(max_bits), max_bits + 1
    masks = [np.uint64((1 << borders[s % count + 1]) - (1 << borders[s % count])) for s in range(start, start + count)]
    first = np.arange(len(members))
    left = np.arange(len(members))
    while len(left):
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            apart = members[left] ^ members[front.pop()]
            near, sum_of_chain = np.ones(len(left), dtype=bool), np.zeros(len(left), dtype=np.int64)
            for length, mask in enumerate(masks, 1):
                sum_of_chain += np.bitwise_count(apart & mask)
                near &= sum_of_chain <= length * max_bits // count
            near &= np.bitwise_count(apart) <= max_bits
            first[left[near]] = root
            front.extend(left[near].tolist())
            left = left[~near]
    return first


def links_through_middles(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The same links as ``links``, without keys: (a, b).

    Every fingerprint is set down at all values up to half of ``max_bits`` away.
    Those that meet at a value are linked to the smallest of them, so a value has
    at most as many rows as there are ways to change that many bits.
    """
    met = step = distinct.select("fp", F.col("fp").alias("middle"), F.lit(0).alias("n_changed"), F.lit(0).alias("next_bit"))
    for _ in range(max_bits - max_bits // 2):
        step = step.filter("next_bit < 64").select("*", F.explode(F.sequence("next_bit", F.lit(63))).alias("bit")).select(
            "fp", F.expr("middle ^ shiftleft(1L, bit)").alias("middle"), F.col("n_changed") + 1, F.col("bit") + 1)
        met = met.union(step := step.toDF(*met.columns))
    smallest = F.min(F.when(F.col("n_changed") <= max_bits // 2, F.col("fp"))).over(Window.partitionBy("middle"))
    return met.select(smallest.alias("a"), F.col("fp").alias("b")).filter("a <> b").distinct()


def links(distinct: DataFrame, max_bits: int, most_members: int = 10_000) -> DataFrame:
    """Links that join all fingerprints at ``max_bits`` or fewer differing
    bits into their components: (a, b).

    A key with more than ``most_members`` fingerprints is too much for one task;
    its fingerprints are linked through the values between them.
    """
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start, members in zip(batch["start"], batch["members"]):
                values = np.sort(np.asarray(members, dtype=np.int64)).view(np.uint64)
                first = linked_members(values, start, max_bits)
                other = first != np.arange(len(values))
                if other.any():
                    found.append(np.stack([values[first[other]], values[other]], axis=1).view(np.int64))
            rows = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
            yield pd.DataFrame({"a": rows[:, 0], "b": rows[:, 1]})

    # Fingerprints are few bytes, so their table may have few partitions; each one turns into many keys.
    dealt = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    keys = candidate_keys(dealt, max_bits)
    crowded = reliable_checkpoint(keys.groupBy(*KEY).count().filter(F.col("count") > most_members).select(*KEY))
    groups = (keys.join(crowded, KEY, "left_anti").groupBy(*KEY)
              .agg(F.collect_list("fp").alias("members")).filter(F.size("members") > 1))
    rest = keys.join(crowded, KEY, "left_semi").select("fp").distinct()
    return groups.select("start", "members").mapInPandas(mapped, "a long, b long").union(
        links_through_middles(rest, max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Component of every document: (doc_id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable through
    links, the document's own included. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows give repeated
    results; other columns are ignored; an empty table gives an empty result.
    ``max_bits`` is at most 6: further apart, fingerprints of unrelated texts meet.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}, not {max_bits}")
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
