"""Structured Streaming jobs: latest-row upserts, running aggregates, scoring, loads.

Every job takes a streaming DataFrame, the paths of its output and of its
checkpoint, and a trigger. The checkpoint records which input files each
micro-batch read and the aggregation state, so a stopped job restarted from
it neither loses nor repeats rows; the sinks in :mod:`tabclass.streaming.sinks`
make each batch's write idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabclass.functions.expressions import is_nan_safe, present_value
from tabclass.operators.dedup import latest_per_key
from tabclass.sources import csv_lines
from tabclass.streaming.sinks import BatchPartitionedTable, VersionedTable, overwrite_table


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def upsert_latest(stream: DataFrame, key: Sequence[str], order: str, target: str,
                  checkpoint: str, trigger: dict | None = None,
                  partition_col: str | None = None) -> StreamingQuery:
    """Keep, per key, the row with the greatest ``order`` seen so far.

    Each micro-batch is reduced to its latest row per key and added to the
    table, whose readers merge by key. From time to time a batch also merges
    partitions it touches (by ``partition_col``, a key column such as the
    school year); others are neither read nor written. An older or equal
    row arriving later changes nothing; a late newer one replaces the old row
    however late it comes (no watermark drops it).
    """
    if partition_col is not None and partition_col not in key:
        raise ValueError("the partition column must be part of the key")
    table = VersionedTable(target, partition_col)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_per_key(batch, key, order).persist()
        try:
            table.upsert(batch.sparkSession, batch_id, fresh, key, order)
        finally:
            fresh.unpersist()

    return _start(stream, merge, checkpoint, trigger)


def running_counts(stream: DataFrame, group: Column, target: str, checkpoint: str,
                   extra: Callable[[DataFrame], DataFrame] | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running row counts per value of ``group`` (null is its own group).

    A streaming aggregation whose state lives in the checkpoint; each batch
    replaces the small target table with the complete counts.
    """
    counts = stream.groupBy(group.alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = extra(batch) if extra else batch
        overwrite_table(out, target)

    return _start(counts, write, checkpoint, trigger, output_mode="complete")


def running_profile(stream: DataFrame, cols: Sequence[str], target: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Running rows, nulls, NaNs and mean of present values for each column.

    Rows are unpivoted to (column, value) and aggregated per column, so the
    state holds one small row per column and the generated code stays small
    however many columns are profiled.
    """
    structs = []
    for c in cols:
        dtype = stream.schema[c].dataType
        x = F.col(c)
        structs.append(F.struct(F.lit(c).alias("column"), x.isNull().alias("is_null"),
                                is_nan_safe(x, dtype).alias("is_nan"),
                                present_value(x, dtype).cast("double").alias("v")))
    totals = (stream.select(F.inline(F.array(*structs)))
              .groupBy("column").agg(
                  F.count(F.lit(1)).alias("n_rows"), F.count_if("is_null").alias("n_null"),
                  F.count_if("is_nan").alias("n_nan"), F.sum("v").alias("s"),
                  F.count("v").alias("c")))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch.select(
            "column", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
            F.col("n_nan").cast("bigint"),
            F.try_divide(F.col("s"), F.col("c").cast("double")).alias("mean")), target)

    return _start(totals, write, checkpoint, trigger, output_mode="complete")


def append_transformed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
                       target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Apply a row-wise transformation and append each batch exactly once."""
    table = BatchPartitionedTable(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(transform(batch), batch_id)

    return _start(stream, write, checkpoint, trigger)


def load_csv_stream(stream: DataFrame, columns, typed_target: str, rejects_target: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse raw CSV lines as they arrive into a typed table and a quarantine.

    Lines are parsed one by one (no state), so each batch's output depends on
    its own lines only and a replayed batch rewrites the same folders.
    """
    typed = BatchPartitionedTable(typed_target)
    rejects = BatchPartitionedTable(rejects_target)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = csv_lines.classify_lines(batch, columns).persist()
        try:
            typed.write(csv_lines.accepted_rows(classified, columns), batch_id)
            rejects.write(csv_lines.rejected_lines(classified), batch_id)
        finally:
            classified.unpersist()

    return _start(stream, write, checkpoint, trigger)
