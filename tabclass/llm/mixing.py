"""Mixing sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks of equal
length. The mix is a row of output shards, each with the same number of slots;
which source fills a slot is drawn at random without replacement from the
sources' quotas, so the source counts of a shard are a multinomial draw that
is conditioned on every source meeting its target. A source's slots run through
a pseudorandom permutation of its block numbers, a new one for each pass over
the source, and fetch their blocks by an equi-join on the block number.
Everything runs on Spark's own functions, and reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.llm.common import WHITE_SPACE, read_table, whole_text, word_count
from tabclass.session import reliable_checkpoint

SLOT_RANGE = 1 << 12
#: A word with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"
BETWEEN_DOCUMENTS = "\n\n"


def permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """Image of ``index`` under a keyed permutation of 0 .. size - 1.

    A swap-or-not shuffle: each round pairs every index with another one and
    swaps the pair or leaves it, by a hash of the pair.
    """
    def step(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        swap = F.xxhash64(F.greatest(x, partner), r, *key).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), step)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``weights`` go to the sources in code-point order, null last, and repeat.
    All sizes together are shared by weight; a target stops at ``max_repeats``
    times its source, and the excess goes to the others by weight. That is
    ``min(cap, level * weight)`` with one common level, the largest of the
    levels reached when the sources fill up in order of cap per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix: (source, block, shard, slot, take).

    ``take`` is the number of words that the slot uses from the start of its
    block; only a source's last slot may use less than the whole block. The
    short block at a source's end closes each pass over the source.
    """
    passes = F.floor(F.col("quota") / F.col("source_size"))
    plan = (targets.filter("source_size > 0")
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("full", F.floor(F.col("source_size") / block_words))
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("passes", passes)
            .withColumn("rest", F.col("quota") - F.col("passes") * F.col("source_size"))
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = (plan.withColumn("first", F.coalesce(F.sum("slots").over(running), F.lit(0)))
            .withColumn("all_slots", F.sum("slots").over(everything)).filter("slots > 0"))
    ranges = plan.withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                         F.lit(SLOT_RANGE).cast("long"))))
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    i = ranges.repartition(parts, "source", "low").withColumn("i", F.explode(F.sequence(
        F.col("low"), F.least(F.col("low") + SLOT_RANGE, F.col("slots")) - 1)))
    i = (i.withColumn("pass", F.floor(F.col("i") / F.col("blocks")))
         .withColumn("place", F.col("i") % F.col("blocks")))
    block = F.when(F.col("place") < F.col("full"),
                   permuted(F.col("place"), F.col("full"), F.col("source"), F.col("pass"), F.lit(seed))
                   ).otherwise(F.col("full"))
    take = F.when(F.col("pass") < F.col("passes"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - F.col("place") * block_words))
    position = permuted(F.col("first") + F.col("i"), F.col("all_slots"), F.lit(seed))
    return (i.select("source", block.cast("long").alias("block"), take.cast("long").alias("take"),
                     position.alias("position"))
            .select("source", "block", "take", F.floor(F.col("position") / shard_slots).alias("shard"),
                    (F.col("position") % shard_slots).alias("slot")))


class Mix:
    """A mix of the sources of ``docs`` (``doc_id``, ``source``, ``text``).

    The mix is as long as all documents together. A word belongs to one block
    of its source, and no block is used more than ``max_repeats`` times. Null
    and blank texts have no words and add nothing; null is a source of its own;
    an empty table gives an empty mix. Other columns are ignored. Document ids
    should be unique: rows that share an id are laid out in no fixed order.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                 block_words: int = 128, shard_slots: int = 8192, seed: int = 42):
        self.docs, self.block_words = docs, block_words
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.sizes = reliable_checkpoint(docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")))
        parts_of = self.sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
        self.targets = source_targets(
            parts_of.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_repeats)
        self.slots = draw_slots(self.targets, block_words, shard_slots, seed)
        before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        self.part_starts = parts_of.select("source", "part", F.coalesce(
            F.sum("part_size").over(before), F.lit(0)).alias("part_start"))

    def starts(self) -> DataFrame:
        """Where each document with words starts in its source: (doc_id, source,
        size, start). Running sums are taken within parts of a source and
        shifted by the sizes of earlier parts, so a large source is never
        sorted in one task."""
        within = Window.partitionBy("source", "part").orderBy("doc_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        here = self.sizes.filter("size > 0").withColumn("start", F.sum("size").over(within) - F.col("size"))
        there = self.part_starts.select(F.col("source").alias("s"), F.col("part").alias("p"), "part_start")
        return here.join(there, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
            "doc_id", "source", "size", (F.col("start") + F.col("part_start")).alias("start"))

    def pieces(self) -> DataFrame:
        """Documents cut at block borders: (doc_id, source, block, low, high),
        the last two being word positions in the block."""
        b = self.block_words
        cut = self.starts().withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b))))
        base = F.col("block") * b
        return cut.select("doc_id", "source", "block",
                          (F.greatest(F.col("start"), base) - base).alias("low"),
                          (F.least(F.col("start") + F.col("size"), base + b) - base).alias("high"))

    def taken(self) -> DataFrame:
        """Words that the mix takes from each document it uses, repeats counted."""
        slots = self.slots.select(F.col("source").alias("s"), F.col("block").alias("b"), "take").hint("merge")
        used = self.pieces().join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        words = F.greatest(F.least("take", "high") - F.col("low"), F.lit(0))
        return used.groupBy("doc_id").agg(F.sum(words).alias("taken"))

    def texts(self) -> DataFrame:
        """The mixed text, a row per slot: (shard, slot, source, block, n_words,
        text, doc_ids). Words keep the white space between them, so lines and
        paragraphs stay; documents are set apart by an empty line. ``doc_ids`` are the
        documents whose words the slot uses, in the order of the text."""
        b = self.block_words
        lead = F.least(F.lit(b) - F.col("start") % b, F.col("size"))
        placed = self.starts().join(self.docs.select("doc_id", "text"), "doc_id").select(
            "doc_id", "source", "start", whole_text(F.col("text")).alias("text"), first_words("text", lead).alias("head"))
        rest = F.expr("substring(text, length(head) + 1)")
        cut = placed.select("doc_id", "source", "start", F.posexplode(F.concat(
            F.array("head"), F.regexp_extract_all(rest, F.lit(f"(?:{SPACED_WORD}){{1,{b}}}"), F.lit(0)))).alias("n", "words"))
        block = F.floor(F.col("start") / b) + F.col("n")
        low = F.when(F.col("n") == 0, F.col("start") % b).otherwise(0).alias("low")
        blocks = cut.groupBy("source", block.alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("start", "words", low, "doc_id"))).alias("pieces")).select(
            "source", "block", F.array_join(F.transform(
                "pieces", lambda x: F.ltrim(x["words"], F.lit(WHITE_SPACE))), BETWEEN_DOCUMENTS).alias("text"),
            F.transform("pieces", lambda x: F.struct(x["low"].alias("low"), x["doc_id"].alias("doc_id"))).alias("owners"))
        slots = self.slots.select(F.col("source").alias("s"), F.col("block").alias("b"), "take", "shard", "slot").hint("merge")
        used = blocks.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).withColumn(
            "text", first_words("text", F.col("take")))
        return used.select("shard", "slot", "source", "block", word_count(F.col("text")).alias("n_words"), "text",
                           F.transform(F.filter("owners", lambda x: x["low"] < F.col("take")),
                                       lambda x: x["doc_id"]).alias("doc_ids"))


def first_words(text: str, most: Column) -> Column:
    """The text up to the end of its word number ``most``, or whole if it has fewer."""
    return F.regexp_substr(text, F.concat(F.lit(f"^(?:{SPACED_WORD}){{1,"), most.cast("string"), F.lit("}")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the mix takes: a row per document."""
    mix = Mix(read_table(spark, folder, "documents"))
    targets = mix.targets.select(F.col("source").alias("s"), "source_size", "target")
    return (mix.sizes.join(targets, F.col("source").eqNullSafe(F.col("s")))
            .join(mix.taken(), "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
