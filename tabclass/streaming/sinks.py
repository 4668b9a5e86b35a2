"""Idempotent micro-batch sinks for ``foreachBatch``.

After a failure Structured Streaming replays the last uncommitted batch with
the same batch id. Each sink here writes a batch to a location derived from
its id with ``overwrite``, so a replay replaces rather than repeats it:

* :class:`BatchPartitionedTable` -- append-only data, one ``batch_id=N``
  folder per batch; readers see the union.
* :class:`VersionedTable` -- a keyed table to which a batch adds its own rows
  as version ``v=N``; readers merge them by key, and partitions with many
  added rows are merged for good.
* :func:`overwrite_table` -- small aggregate tables replaced whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.dedup import latest_per_key


class BatchPartitionedTable:
    """Append-only table written one ``batch_id=N`` folder per micro-batch."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        df = spark.read.parquet(self.path)
        cols = columns or [c for c in df.columns if c != "batch_id"]
        return df.select(*cols)


class VersionedTable:
    """Keyed table kept as immutable versions per partition, plus a commit log.

    Rows are grouped into partitions by ``partition_col`` (for student
    extracts, the school year). Version N of a partition, under ``v=N``, is
    either full or holds only the rows that :meth:`upsert` was given, to be
    merged by readers with the versions since the last full one. The commit log
    says which, and by what columns to merge. Replaying batch N rebuilds the
    same versions, so a replay replaces rather than repeats.
    """

    PART = "__part"
    LOG = "version bigint, part string, n_rows bigint, merge_key array<string>, merge_order string"

    def __init__(self, path: str, partition_col: str | None = None) -> None:
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_commits"
        self.partition_col = partition_col

    def _part_value(self) -> Column:
        if self.partition_col is None:
            return F.lit("all")
        return F.coalesce(F.col(self.partition_col).cast("string"), F.lit("__null__"))

    def _commits(self, spark: SparkSession, below: int | None = None,
                 parts: Iterable[str] | None = None) -> dict[str, list[Row]]:
        """Log entries that make up each partition: its newest full version and those since."""
        try:
            log = spark.read.schema(self.LOG).parquet(self.log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if below is not None:
            log = log.filter(F.col("version") < below)
        if parts is not None:
            log = log.filter(F.col("part").isin(list(parts)))
        full = log.filter("merge_key IS NULL").groupBy(F.col("part").alias("p")).agg(F.max("version").alias("since"))
        rows = log.join(full, F.col("part") == F.col("p")).filter("version >= since").distinct()
        found: dict[str, list[Row]] = {}
        for row in rows.orderBy("version").collect():
            found.setdefault(row.part, []).append(row)
        return found

    def committed(self, spark: SparkSession, below: int | None = None,
                  parts: Iterable[str] | None = None) -> dict[str, int]:
        """Newest committed version of each partition (optionally below a version)."""
        return {part: rows[-1].version for part, rows in self._commits(spark, below, parts).items()}

    def _read_versions(self, spark: SparkSession, commits: Iterable[Row]) -> DataFrame:
        by_version: dict[int, list[str]] = {}
        for row in commits:
            by_version.setdefault(row.version, []).append(row.part)
        part = F.substring(self.PART, 2, 1 << 30)
        wanted = reduce(or_, [(F.col("v") == v) & part.isin(parts) for v, parts in by_version.items()])
        return (spark.read.option("basePath", self.path)
                .parquet(*[f"{self.path}/v={v}" for v in by_version])
                .filter(wanted).drop("v", self.PART))

    def _merged(self, spark: SparkSession, commits: dict[str, list[Row]]) -> DataFrame | None:
        """Rows of the partitions; only those with several versions are shuffled."""
        single = [rows[0] for rows in commits.values() if len(rows) == 1]
        several = [row for rows in commits.values() if len(rows) > 1 for row in rows]
        tables = [self._read_versions(spark, single)] if single else []
        if several:
            by = next(row for row in several if row.merge_key)
            tables.append(latest_per_key(self._read_versions(spark, several), by.merge_key, by.merge_order))
        return reduce(DataFrame.unionByName, tables) if tables else None

    def current(self, spark: SparkSession, below: int | None = None,
                parts: Iterable[str] | None = None) -> DataFrame | None:
        return self._merged(spark, self._commits(spark, below, parts))

    def _write(self, spark: SparkSession, version: int, table: DataFrame, log: list[tuple]) -> None:
        # With a letter in front a value like 0708 stays a text when Spark reads the folders.
        staged = table.withColumn(self.PART, F.concat(F.lit("v"), self._part_value()))
        (staged.write.mode("overwrite").partitionBy(self.PART)
         .parquet(f"{self.path}/v={version}"))
        spark.createDataFrame(log, self.LOG).coalesce(1).write.mode("append").parquet(self.log)

    def commit(self, spark: SparkSession, version: int, table: DataFrame) -> None:
        """Write ``table`` as full version ``version`` of the partitions it holds."""
        rows = self.part_rows(table)
        self._write(spark, version, table, [(version, p, n, None, None) for p, n in rows.items()])

    def upsert(self, spark: SparkSession, version: int, latest: DataFrame, key: Sequence[str],
               order: str, most_versions: int = 32) -> None:
        """Add rows, one per key; of rows with equal keys readers get the one greatest in ``order``.

        Only ``latest`` is written, except for partitions whose added rows have
        grown to as many as the full version has, or that would be read from
        more than ``most_versions`` versions: they are merged into a full one.
        """
        rows = self.part_rows(latest)
        before = self._commits(spark, version, rows)
        due = {part: old for part, old in before.items() if len(old) >= most_versions
               or rows[part] + sum(r.n_rows or 0 for r in old[1:]) >= (old[0].n_rows or 0)}
        table = latest
        if due:
            is_due = self._part_value().isin(list(due))
            old = self._merged(spark, due).select(*latest.columns)
            full = latest_per_key(old.unionByName(latest.filter(is_due)), key, order).persist()
            rows |= self.part_rows(full)
            table = full.unionByName(latest.filter(~is_due))
        added = before.keys() - due.keys()
        self._write(spark, version, table, [
            (version, p, n, list(key) if p in added else None, order if p in added else None) for p, n in rows.items()])
        if due:
            full.unpersist()

    def part_rows(self, table: DataFrame) -> dict[str, int]:
        """Rows of ``table`` per partition."""
        return {r[0]: r[1] for r in table.groupBy(self._part_value()).agg(F.count("*")).collect()}

    def read(self, spark: SparkSession) -> DataFrame:
        table = self.current(spark)
        if table is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return table


def overwrite_table(batch: DataFrame, path: str) -> None:
    """Replace a small table with ``batch``."""
    batch.write.mode("overwrite").parquet(path)
