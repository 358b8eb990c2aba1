import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flowsieve.llm import jobs, jobs_sql, warc
from flowsieve.workspace import create_small_dataframe, stage
from tests.llm.support import prose
from tests.support import assert_same_rows

CAPTURES_SCHEMA = "page_id long, url string, content_type string, payload binary"
CAPTURE_TIME = datetime(2031, 5, 6, 7, 8, 9, tzinfo=UTC)
LARGE_PAYLOAD = prose(1, 400).encode()

# A fake WARC record embedded in a payload; the reader must not parse it as a separate record.
NESTED_WARC_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)


def members(path: Path) -> list[bytes]:
    remaining, decompressed = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return decompressed


def assert_job_matches_sql(spark, data_dir: str) -> None:
    path = Path(data_dir) / "pages.parquet"
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("pages")
        expected = conn.sql(jobs_sql.ARCHIVE_PAGES)
        actual = jobs.archive_pages(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_round_trip_preserves_payloads(spark, out_dir, nothing_fits):
    rng = random.Random(1)
    newline_payloads = [
        bytes(rng.choices(b"\r\n\r\nx", k=size)) for size in (*range(12), 200_000)
    ]
    payloads = [
        LARGE_PAYLOAD,
        LARGE_PAYLOAD,
        LARGE_PAYLOAD,
        NESTED_WARC_PAYLOAD,
        NESTED_WARC_PAYLOAD * 20,
        NESTED_WARC_PAYLOAD * 20,
        rng.randbytes(3000),
        b"y" * 2**24,
        *newline_payloads,
    ]
    rows = [
        (i, f"http://{i}.example", None, payload) for i, payload in enumerate(payloads)
    ]
    captures = create_small_dataframe(spark, rows, CAPTURES_SCHEMA)
    warc.write_archives(warc.assign_revisits(captures), out_dir)

    records = (
        warc.resolve_revisits(stage(warc.read_archives(spark, out_dir), "records"))
        .orderBy("page_id")
        .collect()
    )
    assert [bytes(record.payload) for record in records] == payloads
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {0: 2, 1: 2, 4: 5}
    assert records[0].refers_to_record == records[2].record_id and all(
        record.intact for record in records
    )


def test_writes_each_record_as_gzip_member_with_generated_headers(spark, out_dir):
    rows = [
        (1, "http://a.example/é b\r\nWARC-Type: x", "text/html", LARGE_PAYLOAD),
        (2, None, "text/html", LARGE_PAYLOAD),
    ]
    warc.write_archives(
        warc.assign_revisits(create_small_dataframe(spark, rows, CAPTURES_SCHEMA)),
        out_dir,
        CAPTURE_TIME,
    )
    response, revisit = sorted(
        member for path in Path(out_dir).glob("*.warc.gz") for member in members(path)
    )

    header, block = revisit.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        block
        == b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n"
        % len(LARGE_PAYLOAD)
    )
    assert version == "WARC/1.1" and fields.pop("WARC-Record-ID").startswith(
        "<urn:uuid:"
    )
    assert (
        f"WARC-Record-ID: {fields.pop('WARC-Refers-To')}".encode() in response
        and LARGE_PAYLOAD in response
    )
    assert fields == {
        "WARC-Type": "revisit",
        "WARC-Date": "2031-05-06T07:08:09Z",
        "WARC-Target-URI": "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
        "WARC-Page-ID": "1",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(LARGE_PAYLOAD).digest()).decode(),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To-Target-URI": "about:blank",
        "WARC-Refers-To-Date": "2031-05-06T07:08:09Z",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }


def test_reads_and_validates_third_party_archives(spark, tmp_path):
    def make_record(
        record_type: str, digest_input: bytes, block: bytes, length: int | None = None
    ) -> bytes:
        digest = hashlib.sha1(digest_input).hexdigest()
        length = len(block) if length is None else length
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: sha1:{digest}\r\ncontent-length: {length}"
        return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # Deliberately corrupt input: a digest mismatch, an orphaned revisit, and a truncated file.
    responses = make_record("response", b"ok", b"ok") + make_record(
        "response", b"?", b"bad"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(responses))
    (tmp_path / "b.warc").write_bytes(
        make_record("revisit", b"ok", b"")
        + make_record("revisit", b"lost", b"")
        + make_record("resource", b"cut", b"cut", 99)[:-4]
    )
    actual = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert_same_rows(
        actual.select(
            "record_type", F.col("payload").cast("string"), "intact"
        ).collect(),
        [
            ("response", "ok", True),
            ("response", "bad", False),
            ("revisit", "ok", True),
            ("revisit", None, True),
            ("resource", "cut", False),
        ],
    )


def test_deduplicate_archives_stores_each_payload_once(spark, tmp_path, out_dir):
    http_header = b"HTTP/1.1 404 Not Found\r\nServer: test\r\n\r\n"

    def make_record(record_type: str, day: int, payload: bytes) -> bytes:
        block = http_header + payload * (record_type != "revisit")
        digest = hashlib.sha1(payload).hexdigest()
        warc_header = (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{day}>\r\nWARC-Date: 2030-01-0{day}T00:00:00Z\r\n"
            f"WARC-Target-URI: http://{day}.example\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return warc_header.encode() + block + b"\r\n\r\n"

    # Synthetic crawl in which the revisit on day 5 has no matching response.
    (tmp_path / "a.warc").write_bytes(
        make_record("response", 2, LARGE_PAYLOAD)
        + make_record("revisit", 3, LARGE_PAYLOAD)
    )
    (tmp_path / "b.warc").write_bytes(
        make_record("response", 1, LARGE_PAYLOAD) + make_record("response", 4, b"small")
    )
    (tmp_path / "c.warc").write_bytes(
        make_record("revisit", 5, b"lost") + make_record("request", 6, b"")
    )
    skipped_records = warc.deduplicate_archives(spark, str(tmp_path), out_dir)
    assert sorted(row.record_id for row in skipped_records.collect()) == [
        "<urn:5>",
        "<urn:6>",
    ]

    records = (
        warc.resolve_revisits(warc.read_archives(spark, out_dir))
        .orderBy("date")
        .collect()
    )
    assert [
        (row.date[:10], row.record_type, row.refers_to_record, row.payload)
        for row in records
    ] == [
        ("2030-01-01", "response", None, LARGE_PAYLOAD),
        ("2030-01-02", "revisit", records[0].record_id, LARGE_PAYLOAD),
        ("2030-01-03", "revisit", records[0].record_id, LARGE_PAYLOAD),
        ("2030-01-04", "response", None, b"small"),
    ]
    assert all(row.http_head == http_header and row.intact for row in records)


def test_read_fails_on_missing_content_length(spark, tmp_path):
    (tmp_path / "broken.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
    with pytest.raises(
        PythonException, match="broken.warc has no valid Content-Length"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archive_pages_matches_sql(spark, medium_dir):
    assert_job_matches_sql(spark, medium_dir)


def test_archive_pages_matches_sql_on_edge_cases(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "e" * 999
    pages = [
        (1, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (4, below_threshold),
        (5, None),
        (6, ""),
        (None, at_threshold),
    ]
    pages += [
        (7, "t" * 1500),
        (7, "t" * 1500),
        (-8, "t" * 1500),
        (None, "n" * 1500),
        (None, "n" * 1500),
    ]
    df = create_small_dataframe(
        spark, pages, "page_id long, html string, url string"
    ).withColumn("original", F.lit("own"))
    df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_job_matches_sql(spark, str(tmp_path))
