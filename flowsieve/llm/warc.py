"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

A capture is a row with ``page_id``, ``url``, ``content_type`` and a binary ``payload``, plus optional
``date`` and ``http_head`` (the HTTP status line and response headers). Archives are written as
``.warc.gz`` with one gzip member per record, and read as a stream. Both use Spark's built-in file
sources, so any Hadoop file system works and task retries leave no partial files behind.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.llm.frames import limit_arrow_batch_size, unique_column_name
from flowsieve.operators.joins import bloom_lookup_join
from flowsieve.sources.files import Location
from flowsieve.workspace import materialize, stage

RESPONSE, REVISIT = "response", "revisit"
MIN_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
BATCH_BYTES = 4 << 20

# Number of hash bits in a generated page id, used to distinguish captures from the same second.
LOT_BITS = 30

RECORD_SCHEMA = (
    "file string, record_type string, record_id string, refers_to_record string, date string, page_id long, "
    "url string, content_type string, http_head binary, payload binary, payload_bytes long, payload_digest string, "
    "intact boolean"
)
OPTIONAL_COLUMNS = {"date": "string", "http_head": "binary"}


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Convert pages with ``page_id``, ``url`` and ``html`` to captures with the UTF-8 encoded HTML as payload."""
    content_type = F.lit("text/html; charset=utf-8").alias("content_type")
    return pages.select(
        "page_id", "url", content_type, F.col("html").cast("binary").alias("payload")
    )


def assign_revisits(captures: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and, for revisits, ``original`` to the captures.

    Among captures with identical payloads of at least ``min_bytes``, the one with the largest ``page_id`` is
    the response. The others become revisits with an empty payload. Rows that tie for the largest id are
    all responses, null ids sort lowest, and null payloads are treated as empty. Extra columns are dropped.

    Only headers are shuffled by digest, after partial aggregation reduces them to one per digest and task.
    """
    payload = F.coalesce("payload", F.lit(b""))
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in OPTIONAL_COLUMNS.items()
        if name not in captures.columns
    }
    records = captures.withColumns(missing).select(
        "page_id",
        "url",
        "content_type",
        *OPTIONAL_COLUMNS,
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
    )
    by_digest = records.where(F.col("payload_bytes") >= min_bytes).groupBy(
        "payload_digest"
    )
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url", "date")).alias("original"),
        F.count("*").alias("captures"),
    )
    joined = bloom_lookup_join(
        records,
        materialize(originals.where("captures > 1").drop("captures")),
        ["payload_digest"],
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return joined.withColumns(
        {
            "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", URI_PUNCTUATION)


def _record_id(page: dict, digest: str, default_date: str) -> str:
    name = " ".join(
        [_target_uri(page), str(page["page_id"]), digest, page["date"] or default_date]
    )
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        f"{name}: {' '.join(str(value).split())}"
        for name, value in headers.items()
        if value is not None
    ]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _encode_record(record: dict, default_date: str) -> bytes:
    digest = record["payload_digest"]
    original = record["original"]
    http_headers = {
        "Content-Type": record["content_type"],
        "Content-Length": record["payload_bytes"],
    }
    block = (
        record["http_head"] or _encode_headers("HTTP/1.1 200 OK", http_headers)
    ) + record["payload"]
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": _record_id(record, digest, default_date),
        "WARC-Date": record["date"] or default_date,
        "WARC-Target-URI": _target_uri(record),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, default_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"] or default_date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", headers) + block + BLANK_LINE


def _compress_for_text_writer(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level, GZIP_WBITS)
    return (member + zlib.compress(b"", level, GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def write_archives(
    records: DataFrame,
    path: str,
    default_date: datetime | None = None,
    gzip_level: int = 3,
) -> None:
    """Write the output of ``assign_revisits`` to a new directory, one archive per partition.

    All WARC headers are regenerated, with record ids that depend only on the capture and its date. A missing
    date falls back to ``default_date`` (the current time if omitted), and a missing HTTP head to status 200.
    URLs are percent-encoded, and null URLs become ``about:blank``.
    """
    limit_arrow_batch_size(records.sparkSession)
    timestamp = (
        (default_date or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    @F.arrow_udf("binary")
    def gzip_members(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress_for_text_writer(
                    _encode_record(row.as_py(), timestamp), gzip_level
                )
                for row in rows
            ],
            pa.binary(),
        )

    original = F.col("original").withField("url", F.make_valid_utf8("original.url"))
    sanitized = records.withColumns(
        {"url": F.make_valid_utf8("url"), "original": original}
    )
    lines = sanitized.select(gzip_members(F.struct("*")).cast("string"))
    lines.write.text(path, compression="none", lineSep="\0")
    Location(records.sparkSession, path).change_extensions("part-*.txt", ".warc.gz")


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(remaining))
        buffer[:count], self._rest = remaining[:count], remaining[count:]
        return count


def _read_headers(stream: io.IOBase) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _to_hex_digest(declared_digest: str) -> str | None:
    """Normalize a prefixed Base32 or hex SHA-1 digest to plain hex. Return None for any other format."""
    if match := re.fullmatch(
        r"SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", declared_digest.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


def _decode_records(stream: io.BufferedReader, file_path: str) -> Iterator[dict]:
    """Yield the records of one archive. Records are length-delimited, so payloads may contain WARC-like content."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"A record in {file_path} has no valid Content-Length.")
        payload = block = stream.read(int(headers["content-length"]))
        content_type = headers.get("content-type")
        record_type = headers.get("warc-type")
        http_head = None
        if (content_type or "").startswith("application/http"):
            message = io.BytesIO(block)
            content_type = _read_headers(message).get("content-type")
            payload = message.read()
            http_head = block[: len(block) - len(payload)]
        declared_digest = _to_hex_digest(headers.get("warc-payload-digest", ""))
        digest = (
            declared_digest
            if record_type == REVISIT
            else hashlib.sha1(payload).hexdigest()
        )
        page_id_match = re.fullmatch(r"-?[0-9]+", headers.get("warc-page-id", ""))
        yield {
            "file": file_path,
            "record_type": record_type,
            "record_id": headers.get("warc-record-id"),
            "refers_to_record": headers.get("warc-refers-to"),
            "date": headers.get("warc-date"),
            "page_id": page_id_match and int(page_id_match[0]),
            "url": headers.get("warc-target-uri"),
            "content_type": content_type,
            "http_head": http_head,
            "payload": None if record_type == REVISIT else payload,
            "payload_bytes": None if record_type == REVISIT else len(payload),
            "payload_digest": digest,
            "intact": len(block) == int(headers["content-length"])
            and declared_digest in (None, digest),
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in a directory, returning one ``RECORD_SCHEMA`` row per record.

    Digests of stored payloads are recomputed, and ``intact`` indicates whether the record is complete
    and matches its declared digest. Revisits keep their declared digest and have a null payload. Compressed
    files of any size are streamed; an uncompressed file must fit in a task's memory.
    """
    limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (file_path.as_py(), chunk.as_py())
            for batch in batches
            for file_path, chunk in zip(*batch.columns)
        )
        records, buffered_bytes = [], 0
        for file_path, rows in groupby(chunks, itemgetter(0)):
            for record in _decode_records(
                io.BufferedReader(_ChunkStream(map(itemgetter(1), rows))), file_path
            ):
                records.append(record)
                buffered_bytes += (record["payload_bytes"] or 0) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Gzip files are not splittable, so all chunks of a file reach the same task in order.
    file_path = F.col("_metadata.file_path")
    content = F.col("value").cast("binary")
    compressed = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    file_chunks = compressed.select(
        file_path, F.concat(content, F.lit(BLANK_LINE))
    ).union(uncompressed.select(file_path, content))
    return file_chunks.mapInArrow(parse_partition, spark_schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisit records to responses on the payload digest, adding the response's ``page_id`` as ``refers_to``.

    Revisits also inherit ``payload_bytes`` and, if the column is present, ``payload``.
    If several responses match, the largest ``page_id`` is used. If none match, these columns stay null.
    ``records`` is scanned several times, so pass a materialized table rather than the output of ``read_archives``.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    join_key = unique_column_name(records, "wanted_digest")
    original_column = unique_column_name(records, "original")
    is_revisit = F.col("record_type") == REVISIT

    revisit_digests = materialize(
        records.where(is_revisit)
        .selectExpr("payload_digest", "true AS wanted")
        .distinct()
    )
    responses = records.where(F.col("record_type") == RESPONSE).select(
        "payload_digest", "page_id", *payload_columns
    )
    by_digest = (
        bloom_lookup_join(responses, revisit_digests, ["payload_digest"])
        .where("wanted")
        .groupBy("payload_digest")
    )
    originals = materialize(
        by_digest.agg(F.max(F.struct("page_id", *payload_columns))).toDF(
            join_key, original_column
        )
    )

    joined = bloom_lookup_join(
        records.withColumn(join_key, F.when(is_revisit, F.col("payload_digest"))),
        originals,
        [join_key],
    )
    restored = {
        name: F.coalesce(name, F.col(original_column)[name]) for name in payload_columns
    }
    return joined.withColumns(
        {**restored, "refers_to": F.col(original_column)["page_id"]}
    ).drop(join_key, original_column)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Rewrite the HTTP captures archived in ``source`` to the new directory ``target``, deduplicating payloads.

    Captures keep their dates and HTTP heads, and existing revisits are resolved and reassigned. Missing
    page ids are generated in descending date order, so the earliest capture keeps the payload.

    Returns the headers of skipped records: corrupt records, revisits whose response is not in
    ``source``, and records that are not HTTP responses, such as requests and metadata.
    """
    staged = stage(read_archives(spark, source), "records")
    epoch_seconds = F.coalesce(F.unix_seconds(F.try_to_timestamp("date")), F.lit(0))
    tiebreaker = F.shiftrightunsigned(F.xxhash64("record_id", "url"), 64 - LOT_BITS)
    page_id = F.coalesce(
        "page_id",
        F.bitwise_not(F.shiftleft(epoch_seconds, LOT_BITS).bitwiseOR(tiebreaker)),
    )

    records = resolve_revisits(staged)
    is_capture = (F.col("record_type") == REVISIT) | (
        F.col("record_type") == RESPONSE
    ) & F.isnotnull("http_head")
    is_valid_capture = F.coalesce(
        is_capture & F.col("intact") & F.isnotnull("payload"), F.lit(False)
    )
    captures = stage(
        records.where(is_valid_capture).withColumn("page_id", page_id), "captures"
    )
    write_archives(assign_revisits(captures, min_bytes), target)
    return records.where(~is_valid_capture).drop("http_head", "payload")
