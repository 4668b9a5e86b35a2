"""Web archives (WARC) written and read by Spark, payloads in chunks.

Every record is a gzip member of its own, as readers of such archives expect,
so that one can be read from its offset alone. Spark's text writer writes them,
so its committer protects the files against lost and repeated tasks. They are
read as a table of chunks, ``(record_id, chunk_no, ...)``: a payload of any
length passes through a buffer of one chunk, and each row carries the digest of
the payload up to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text
from tabclass.session import table_path

LINE = "\r\n"
RECORD_ID = "urn:page:"
CHUNKS = ("file string, record_no long, record_id string, record_type string, refers_to string, declared_digest string, "
          "chunk_no long, n_bytes long, total_bytes long, sha1 string, data binary")


def record_types(pages: DataFrame, payload: str, min_bytes: int) -> DataFrame:
    """Which pages repeat another one's payload: (page_id, sha1, refers_to), one
    row for each pair of id and payload.

    Of equal payloads of at least ``min_bytes`` bytes the one with the largest
    page id is stored, and ``refers_to`` names it for the others. Pages without
    an id refer to none."""
    text = whole_text(F.col(payload))
    sized = pages.select("page_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha1(text.cast("binary")).alias("sha1"))
    stored = (sized.filter(F.col("n_bytes") >= min_bytes).groupBy("sha1", "n_bytes")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return sized.join(stored, ["sha1", "n_bytes"], "left").groupBy("page_id", "sha1").agg(
        F.max(F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))).alias("refers_to"))


def header(name: str, value: Column) -> Column:
    """A header line, or null without a value; control characters in it become %XX or spaces."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1f\x7f]+", " "))


def gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member, without the zero byte that it ends in.

    A member ends in its length, whose last byte is zero below 16 MiB. An empty
    member follows a longer record, so that it ends in a zero byte, too."""
    for batch in batches:
        for low in range(0, batch.num_rows, 64):
            members = []
            for record in batch.column(0).slice(low, 64):
                member = gzip.compress(record.as_py(), 6, mtime=0)
                members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archive(pages: DataFrame, path: str, min_bytes: int = 1000, date: Column | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    ``date`` is the time of a page's capture, by default the time of writing.
    Null html is an empty payload; a null url leaves its header out. Every row
    becomes a record, also those without an id or with a repeated one.
    """
    date = F.current_timestamp() if date is None else date
    kinds = record_types(pages, "html", min_bytes).select(F.col("page_id").alias("id"), F.col("sha1").alias("digest"), "refers_to")
    html = whole_text(F.col("html"))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), date.alias("date")).join(
        kinds, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("digest")))
    again = F.col("refers_to").isNotNull()
    body = F.when(again, "").otherwise(F.col("html"))
    utc = F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(F.concat_ws(
        LINE, F.lit("WARC/1.1"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", utc),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), "refers_to", F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        header("Content-Length", F.octet_length(body).cast("string")), F.lit(""), body), F.lit(LINE * 2))
    members = rows.select(record.cast("binary").alias("record")).mapInArrow(gzip_members, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def same_digest(declared: str, digest: bytes) -> bool:
    """Whether a digest header, in hexadecimal or base 32, names this SHA-1."""
    return declared.lower() in (digest.hex(), base64.b32encode(digest).decode().lower())


def record_chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Chunks of every record in an open archive, in order. A record without
    payload has one empty chunk. A payload that is not the declared one is an
    error; captured HTTP messages declare only their body, which is not checked."""
    record_no = 0
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        left, number, total, digest = int(fields["content-length"]), 0, 0, hashlib.sha1()
        head = (fields["warc-record-id"].strip("<>"), fields["warc-type"],
                fields.get("warc-refers-to", "").strip("<>") or None,
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None)
        while left or not number:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"archive ends within record {head[0]}")
            digest.update(data)
            left, total = left - len(data), total + len(data)
            if not left and head[1] == "response" and head[3] and not fields.get("content-type", "").startswith(
                    "application/http") and not same_digest(head[3], digest.digest()):
                raise ValueError(f"the payload of record {head[0]} does not have its declared digest")
            yield (record_no, *head, number, len(data), total, digest.hexdigest(), data)
            number += 1
        record_no += 1


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The archives under ``path`` as a table of chunks (see ``CHUNKS``).

    ``sha1`` is the digest of the payload up to and including the chunk. Each
    file is streamed by one task, which holds a few chunks at a time. Without
    ``with_data`` the bytes themselves are left out.
    """
    import io

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k])
                            for n, k in (c.split() for c in CHUNKS.split(", "))])
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(name, compression="gzip") as raw:
                    rows, held = [], 0
                    for row in record_chunks(io.BufferedReader(raw, 1 << 16), chunk_bytes):
                        rows.append((uri.rsplit("/", 1)[-1], *(row if with_data else (*row[:-1], None))))
                        held += len(row[-1]) + 500
                        if held > 4 * chunk_bytes:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    return files.repartition(max(1, spark.sparkContext.defaultParallelism), "path").mapInArrow(chunks, CHUNKS)


def stored_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record, from its chunks: page_id, payload_bytes,
    payload_digest, record_type, refers_to. A revisit gets the size of the
    record that it refers to."""
    def page(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d*)$", 1).try_cast("long")

    records = chunks.groupBy("file", "record_no").agg(
        F.first(page("record_id")).alias("page_id"), F.first("record_type").alias("record_type"),
        F.first("declared_digest").alias("declared"), F.first(page("refers_to")).alias("refers_to"),
        F.max("total_bytes").alias("n_bytes"), F.max_by("sha1", "chunk_no").alias("sha1"))
    responses, revisits = records.filter("record_type = 'response'"), records.filter("record_type = 'revisit'")
    stored = responses.groupBy(F.col("page_id").alias("id"), F.col("sha1").alias("full_sha1")).agg(F.max("n_bytes").alias("full"))
    again = revisits.join(stored, (F.col("refers_to") == F.col("id")) & (F.col("declared") == F.col("full_sha1"))).select(
        "page_id", F.col("full").alias("payload_bytes"), F.col("full_sha1").alias("payload_digest"), "record_type", "refers_to")
    return responses.select(
        "page_id", F.col("n_bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), "record_type", "refers_to").unionAll(again)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = table_path(spark, f"warc/{uuid.uuid4().hex}")
    write_archive(read_table(spark, folder, "pages"), path)
    return stored_payloads(read_chunks(spark, path, with_data=False))
