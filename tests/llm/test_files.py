"""Archives and token files: exact round trips."""

import hashlib
import io
import random
import zlib

import numpy as np
import pytest

from tabclass.llm.token_counts import document_tokens
from tabclass.llm.warc import read_chunks, record_chunks, stored_payloads, write_archive


def test_archive_round_trip(spark, tmp_path):
    pages = {1: ("http://a/", "x" * 999), 2: ("http://a/", "x" * 999), 3: (None, None), 4: ("http://b/\r\nX: y", "é" * 5000),
             5: ("u", "é" * 5000), 6: ("u", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n"), 7: ("u", "é" * 5000), 8: ("u", "\r\n" * 40_000), 9: ("u", "")}
    rows = spark.createDataFrame([(i, *p, 5) for i, p in pages.items()], "page_id long, url string, html string, sha1 int")
    write_archive(rows, str(tmp_path / "a"))
    chunks = read_chunks(spark, str(tmp_path / "a"), chunk_bytes=1024)
    payloads = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.record_id, r.chunk_no)):
        payloads[r.record_id] = payloads.get(r.record_id, b"") + bytes(r.data)
        assert len(r.data) <= 1024 and r.sha1 == hashlib.sha1(payloads[r.record_id]).hexdigest()
    got = {r.page_id: r for r in stored_payloads(chunks).collect()}
    assert got.keys() == pages.keys()
    for i, (_, html) in pages.items():
        data = (html or "").encode()
        again = i in (4, 5)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if again else ("response", None))
        assert payloads[f"urn:page:{i}"] == (b"" if again else data)


def test_every_record_is_a_gzip_member(spark, tmp_path):
    """Pages without an id, with a repeated one, and one of more than 16 MiB."""
    long = "0123456789abcdef" * (1 << 20) + "end"
    pages = [(None, "a" * 2000), (None, "a" * 2000), (1, "a" * 2000), (2, "a" * 2000), (2, "a" * 2000), (2, "b"), (3, long), (4, None)]
    write_archive(spark.createDataFrame([(i, "u", t) for i, t in pages], "page_id long, url string, html string"), str(tmp_path / "a"))
    n_records = 0
    for file in (tmp_path / "a").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            record, rest = member.decompress(rest), member.unused_data
            assert member.eof and (not record or record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n"))
            n_records += bool(record)
    assert n_records == len(pages)
    got = [tuple(r) for r in stored_payloads(read_chunks(spark, str(tmp_path / "a"), with_data=False)).collect()]
    want = [(i, len(t or ""), hashlib.sha1((t or "").encode()).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))
            for i, t in pages]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_damaged_payload_is_an_error():
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:%s\r\n"
              b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    good = record % hashlib.sha1(b"hello").hexdigest().encode()
    assert len(list(record_chunks(io.BytesIO(good + good), 2))) == 6
    with pytest.raises(ValueError, match="declared digest"):
        list(record_chunks(io.BytesIO(good.replace(b"hello", b"hallo")), 2))


def test_token_files(spark, tmp_path):
    random.seed(7)
    want = {}
    for name in ("a.bin", "b.bin", "c.bin", "d.bin"):
        docs = [[random.randint(1, 50) for _ in range(random.choice([0, 1, 3, 9, 60]))] for _ in range(40)]
        tokens = [t for d in docs for t in [*d, 0]]
        if name == "b.bin":
            docs.append([5] * 90)
            tokens += docs[-1]
        if name == "c.bin":
            docs, tokens = [], []
        if name == "d.bin":
            docs, tokens = [[3] * 100], [3] * 100
        (tmp_path / name).write_bytes(np.array(tokens, "<u4").tobytes())
        want |= {(name, i): len(d) for i, d in enumerate(docs)}
    for block in (8, 44, 4096):
        rows = document_tokens(spark, str(tmp_path), 0, block_bytes=block).collect()
        assert {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in rows} == want and len(rows) == len(want)
