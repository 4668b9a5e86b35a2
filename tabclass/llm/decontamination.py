"""Finding benchmark items in training documents, allowing for edits.

An item that occurs in a text with at most ``e`` character edits leaves at
least one of any ``e + 1`` pieces of it unchanged. Each item is therefore cut
into that many pieces; one automaton finds every exact piece in a document, and
only the surroundings of a hit are compared with the whole item, by Myers'
bit-parallel edit distance. Short items count only unedited and between word
borders, as parts of words and edited short words occur anywhere. Items of a word
or two are not looked for at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text

BREAKS = re.compile(r"[\W_]+")
MAX_BENCHMARK_CHARS = 50_000_000
#: Plain text below this, such as a one-word answer, occurs anywhere and is no sign of a leak.
TELLING_CHARS = 15


def plain(text: str) -> str:
    """Lower-case letters and digits, with one space for all that is between."""
    return BREAKS.sub(" ", text.lower()).strip()


def edits_within(pattern: str, text: str, most: int) -> int | None:
    """Fewest edits that turn ``pattern`` into some part of ``text``, or None
    if it takes more than ``most``."""
    size = len(pattern)
    positions: dict[str, int] = {}
    for i, c in enumerate(pattern):
        positions[c] = positions.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << size - 1
    plus, minus, score, best = full, 0, size, size
    for c in text:
        match = positions.get(c, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(across | plus) & full, plus & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        match |= minus
        plus, minus = down | ~(match | up) & full, up & match
    return best if best <= most else None


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    budget: int


def cut_pieces(item: Item) -> list[tuple[str, int]]:
    """The item's ``budget + 1`` pieces, each with its place in the item."""
    count, size = item.budget + 1, len(item.text)
    edges = [size * i // count for i in range(count + 1)]
    return [(item.text[a:b], a) for a, b in zip(edges, edges[1:])]


class Matcher:
    """Finds items in texts; built once per Python worker and batch of tasks."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[Item, int]]] = {}
        for item in items:
            for piece, place in cut_pieces(item):
                pieces.setdefault(piece, []).append((item, place))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str) -> list[tuple[int, int]]:
        """Items in the text with their edits: (item_id, edits). Hits of one
        item that lie close together are verified once, over their joint
        surroundings."""
        if self.empty:
            return []
        text = f" {plain(text)} "
        spans: dict[Item, list[list[int]]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for item, place in places:
                start = end + 1 - length - place - item.budget
                stop = start + len(item.text) + 2 * item.budget
                own = spans.setdefault(item, [])
                if own and start <= own[-1][1] and start >= own[-1][0] - len(item.text):
                    own[-1] = [min(start, own[-1][0]), max(stop, own[-1][1])]
                else:
                    own.append([start, stop])
        found = []
        for item, own in spans.items():
            # Without a budget the one piece is the whole item.
            edits = [0] if not item.budget else [e for a, b in own if (e := edits_within(item.text, text[max(a, 0):b], item.budget)) is not None]
            if edits:
                found.append((item.item_id, min(edits)))
        return sorted(found)


def benchmark_items(benchmark: DataFrame, edit_share: float, min_chars: int) -> list[Item]:
    """The items worth looking for, checked to be small enough for every task.

    Items with fewer than ``min_chars`` characters of plain text have no edit
    budget and a space at either end, so that they match whole words only. Null
    items and those with fewer than ``TELLING_CHARS`` characters are left out.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; pass it in parts of {MAX_BENCHMARK_CHARS}")
    texts = {(r.item_id, plain(r.text or "")) for r in benchmark.select("item_id", "text").collect()}
    return [Item(i, t, int(len(t) * edit_share)) if len(t) >= min_chars else Item(i, f" {t} ", 0)
            for i, t in sorted(texts, key=str) if len(t) >= TELLING_CHARS]


def with_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, min_chars: int = 40,
               text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items in each text, as
    an array of (item_id, edits).

    An item counts when at most ``edit_share`` of its characters are edited,
    after lower-casing and ignoring punctuation; one with fewer than
    ``min_chars`` characters counts only as unedited whole words, and one with fewer than
    ``TELLING_CHARS`` doesn't count. Texts are searched whole; null
    and empty ones have no leaks, nor has any text when the benchmark is empty.
    ``leaks`` replaces a column of that name.
    """
    items = docs.sparkSession.sparkContext.broadcast(benchmark_items(benchmark, edit_share, min_chars))

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items.value)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in matcher.find(t)] for t in texts], dtype=object)
    return docs.withColumn("leaks", leaks(whole_text(F.col(text_col))))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document: a row per document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
