"""Build, inspect, read and write WARC 1.1 records as DataFrame rows.

A record has a ``head`` (the raw bytes before the payload: the WARC header and any HTTP header), a
``payload`` and a ``revisit`` flag. A serialized revisit record omits the payload, but the row
retains it when available.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.frames import join_lookup, store

MIN_REVISIT_BYTES = 1000

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 8_000_000


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a UTF-8 header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit(first_line), *lines)
    return F.concat(header, F.lit(_BLANK_LINE)).cast("binary")


def _record_id(page_id_column: str) -> Column:
    urn_prefix = F.concat_ws("", F.lit("<urn:page:"), page_id_column)
    return F.concat(urn_prefix, F.lit(":"), F.col("sha1"), F.lit(">"))


def _target_uri() -> Column:
    uri = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def build_page_records(
    pages: DataFrame,
    date: Column | str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a record dated ``date`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    becomes the response record and the others become revisit records that refer to it. Smaller
    payloads always produce response records.

    Null HTML becomes an empty payload, and a missing URL becomes ``about:blank``. Long pages are
    not truncated. A row without an ID produces a response record, and duplicate rows produce
    duplicate records. Other columns are ignored, and empty input returns no records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        _target_uri().alias("uri"),
        F.lit(date).alias("date"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("sha1"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    responses = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("response"))
        .where("first < response")
    )
    records = join_lookup(
        records, store(responses.drop("first"), "responses"), ["sha256"], "page_id"
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size").cast("string"),
    }
    records = records.withColumns(
        {
            "revisit": F.expr("coalesce(page_id < response, false)"),
            "http": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )
    is_revisit = F.col("revisit")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.expr("string(length(http) + if(revisit, 0, size))"),
    }
    head = F.concat(_build_header("WARC/1.1", warc_fields), "http")
    return records.select(head.alias("head"), "payload", "revisit")


def serialize_record() -> Column:
    """Serialize a record to WARC bytes, excluding the trailing record separator."""
    return F.expr("if(revisit, head, concat(head, payload))")


def declared_digest() -> Column:
    """Return the lowercase payload digest from the WARC header, or null if it is missing."""
    header = F.lower(F.substring_index(F.col("head").cast("string"), _BLANK_LINE, 1))
    return F.nullif(
        F.regexp_extract(header, r"\r\nwarc-payload-digest:[ \t]*(\S+)", 1), F.lit("")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Extract metadata from the serialized bytes of each ``build_page_records`` record.

    ``intact`` indicates whether the declared content length and digest match those bytes.
    """
    header = F.substring_index(serialize_record().cast("string"), _BLANK_LINE, 1)
    metadata = records.select(
        header.alias("header"),
        F.length(serialize_record()).alias("record_bytes"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )

    def extract_field(name: str, value_pattern: str = r"([^\r\n]*)") -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: {value_pattern}", 1)

    def extract_page_id(name: str) -> Column:
        return extract_field(name, r"<urn:page:(-?[0-9]+):").try_cast("long")

    block_bytes = F.col("record_bytes") - F.octet_length("header") - len(_BLANK_LINE)
    is_intact = (extract_field("Content-Length") == block_bytes.cast("string")) & (
        extract_field("WARC-Payload-Digest", "sha1:([0-9a-f]*)")
        == F.col("payload_digest")
    )
    return metadata.select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        extract_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        extract_field("WARC-Target-URI").alias("url"),
        is_intact.alias("intact"),
    )


def write_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write gzip-compressed WARC files to a new directory."""
    writer = records.select(serialize_record().cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "gzip", _BLANK_LINE
    )


def _parse_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?im)^content-length:\s*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            version.startswith(b"WARC/")
            and length_match
            and stream.read(4) == _BLANK_LINE.encode()
        ):
            raise ValueError(f"{path} holds a malformed or truncated WARC record")
        http_header, separator, payload = b"", b"", block
        if re.search(rb"(?im)^content-type:\s*application/http", header):
            http_header, separator, payload = block.partition(_BLANK_LINE.encode())
        is_revisit = not payload and bool(
            re.search(rb"(?im)^warc-type:\s*revisit", header)
        )
        yield {
            "head": header + http_header + separator,
            "payload": payload,
            "revisit": is_revisit,
        }


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            for record in _parse_records(
                gzip.open(stream) if is_gzipped else stream, path
            ):
                buffered_records.append(record)
                buffered_bytes += len(record["head"]) + len(record["payload"])
                if buffered_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffered_records)
                    buffered_records, buffered_bytes = [], 0
    if buffered_records:
        yield pa.RecordBatch.from_pylist(buffered_records)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip-compressed WARC files. Each file must fit in task memory.

    Revisit records have an empty payload, which ``Archive.add_files`` populates. A malformed
    record fails the read with an error that includes the file path.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_files, "head binary, payload binary, revisit boolean"
    )
