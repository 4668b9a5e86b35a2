"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
texts seen so far. A new batch is reduced to one row per distinct text, matched
by a sort-merge anti-join that reads the index without shuffling it, and only
texts the index lacks are appended. Everything runs on Spark's own functions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text
from tabclass.session import table_path


class DigestIndex:
    """Digests of accepted texts, kept under ``path`` between runs.

    ``buckets`` is fixed when the index is created, by default as the session's number
    of shuffle partitions. It is kept beside the digests, and an index that is reopened
    in any session has the buckets that it was created with; asking for others is an error.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.table = "digest_index_" + hashlib.md5(path.encode("utf-8")).hexdigest()
        buckets = self.kept_buckets(buckets)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} "
            "(digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'")

    def kept_buckets(self, wanted: int | None) -> int:
        """The number of buckets stored with the index; a new index stores ``wanted``."""
        note = f"{self.path}/_buckets"
        try:
            kept = int(self.spark.read.text(note).first()[0])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            kept = wanted or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.spark.createDataFrame([(str(kept),)], "value string").coalesce(1).write.text(note)
        if wanted not in (None, kept):
            raise ValueError(f"the index has {kept} buckets, not {wanted}")
        return kept

    def append_new(self, digests: DataFrame) -> None:
        """Add the texts of ``digests`` (doc_id, digest) that the index lacks."""
        batch = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        known = self.spark.table(self.table).select("digest")
        batch.hint("merge").join(known.hint("merge"), "digest", "left_anti").write.insertInto(self.table)

    def rows(self) -> DataFrame:
        """All entries, read as plain files: a join with them shuffles both
        sides, so Spark can split the partition of a text with very many copies."""
        return self.spark.read.schema("digest BINARY, keep_id BIGINT, copies BIGINT").parquet(self.path)


def drop_known_texts(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Append the texts of ``docs`` to the index and say which rows stay.

    Texts are equal when their UTF-8 bytes are; null counts as empty. Of equal
    texts in one batch the row with the largest id stays; a text that an
    earlier batch brought in keeps that batch's row. Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size`` (copies in the batch that
    brought the text in), ``kept`` and ``text_sha256``. Rows repeated with the
    same id are copies of each other and share one verdict; other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    digests = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(whole_text(F.col(text_col)).cast("binary"), 256)).alias("digest"))
    index.append_new(digests)
    return digests.join(index.rows(), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, found with a new digest index."""
    index = DigestIndex(spark, table_path(spark, f"digest_index/{uuid.uuid4().hex}"))
    return drop_known_texts(read_table(spark, folder, "documents"), index)
