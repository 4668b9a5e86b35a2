"""Column expressions and word rules shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D). ``bytes.split()`` follows the same
rule on UTF-8 text, which is what the Arrow-batched operators use.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text; null and blank texts have none."""
    marks = F.regexp_replace(whole_text(text), WORD, "x")
    return F.length(F.translate(marks, WHITE_SPACE, "")).cast("long")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finaliser of a common hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
