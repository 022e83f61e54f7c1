"""Test WARC round trips through the content-addressed archive and files, using synthetic pages."""

import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dayledger.errors import DayledgerError
from dayledger.llm import archive, queries, sql, warc
from dayledger.llm.archive import Archive
from dayledger.llm.frames import KeySalter
from dayledger.session import get_parallelism
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ADVERSARIAL_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 40


def build_external_warc_record(record_type, content_type, block, digest=None):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Odd:  spacing \r\nContent-Type: {content_type}"
    if digest:
        header += f"\r\nwarc-payload-digest:  {digest}"
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture
def store(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def pages(spark):
    payloads = [
        None,
        "",
        "a" * 999,
        "é" * 500,
        ADVERSARIAL_PAYLOAD,
        "b" * 3_000_000,
    ] * 2 + ["hot" * 400] * 30
    rows = [
        (i - 1, f"http://example.org/{i} x", html) for i, html in enumerate(payloads)
    ]
    return table(spark, PAGES_SCHEMA, [*rows, rows[3], (77, None, "no address")])


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, sql.statement("archived_pages"), sample_dir)


def test_records_round_trip_and_payloads_are_deduplicated(
    store, pages, either_join, monkeypatch
):
    monkeypatch.setattr(archive, "RECORDS_PER_LANE", 4)
    records = warc.build_page_records(with_conflicting_columns(pages))
    store.add(records)
    assert_rows(store.records(), records.collect())
    assert store.table("payloads").count() == 7
    metadata_df = warc.describe_records(store.records())
    assert_matches_sql(metadata_df, sql.statement("archived_pages"), pages=pages)
    store.add(records)
    assert (store.table("payloads").count(), store.records().count()) == (
        7,
        2 * pages.count(),
    )


def test_serialized_record_conforms_to_warc_spec(spark):
    pages = table(
        spark, PAGES_SCHEMA, [(None, "http://example.org/\r\nWARC-Type: x", "é")]
    )
    records = warc.build_page_records(pages, date="2026-01-02T03:04:05Z")
    digest = hashlib.sha1("é".encode()).hexdigest()
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert records.select(warc.serialize_record()).first()[0].decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page::{digest}>\r\n"
        "WARC-Date: 2026-01-02T03:04:05Z\r\n"
        "WARC-Target-URI: http://example.org/%0D%0AWARC-Type:%20x\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http_header) + 2}\r\n\r\n{http_header}é"
    )
    assert warc.describe_records(records).first()[:5] == (
        None,
        2,
        digest,
        "response",
        None,
    )


def test_warc_files_round_trip(spark, pages, tmp_path):
    records = warc.build_page_records(pages)
    warc.write_files(records, str(tmp_path / "out"), records_per_file=5)
    expected = records.withColumn("payload", F.expr("if(revisit, X'', payload)"))
    assert_rows(warc.read_files(spark, str(tmp_path / "out")), expected.collect())


def test_external_records_round_trip_byte_for_byte(spark, store, tmp_path):
    records = [
        build_external_warc_record(
            "warcinfo", "application/warc-fields", b"software: test\r\n"
        ),
        build_external_warc_record(
            "response", "application/http", b"HTTP/1.0 200 \xff\r\n\r\n\x89PNG\xfe\0"
        ),
        build_external_warc_record(
            "revisit", "application/http", b"HTTP/1.0 304\r\n\r\n"
        ),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    store.add(warc.read_files(spark, str(tmp_path / "in.warc.gz")))
    warc.write_files(store.records(), str(tmp_path / "out"), records_per_file=1)
    written_records = (
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    assert sorted(filter(None, written_records)) == sorted(records)


def test_add_files_restores_revisit_payloads(store, pages, tmp_path, either_join):
    records = warc.build_page_records(pages)
    warc.write_files(records, str(tmp_path / "out"), records_per_file=5)
    store.add_files(str(tmp_path / "out"))
    assert_rows(store.records(), records.collect())


def test_revisit_resolves_to_earlier_crawl_only_if_digest_is_unambiguous(
    store, tmp_path
):
    def ingest_crawl(record_type, payloads):
        blocks = (
            (b"HTTP/1.0 200\r\n\r\n" + payload, digest) for digest, payload in payloads
        )
        records = (
            build_external_warc_record(record_type, "application/http", *block)
            for block in blocks
        )
        (tmp_path / record_type).write_bytes(b"".join(records))
        store.add_files(str(tmp_path / record_type))

    ingest_crawl(
        "response",
        [("sha1:A", b"first"), ("sha1:B", b"one"), ("sha1:B", b"two"), (None, b"x")],
    )
    ingest_crawl(
        "revisit", [(digest, b"") for digest in ("sha1:a", "sha1:B", "sha1:C", None)]
    )
    assert_rows(
        store.records().where("revisit").select(warc.declared_digest(), "payload"),
        [("sha1:a", b"first"), ("sha1:b", b""), ("sha1:c", b""), (None, b"")],
    )


def test_hot_payload_is_replicated_at_most_once_per_task(spark, store, monkeypatch):
    replicated_dfs, original_copy = [], KeySalter.copy
    monkeypatch.setattr(
        KeySalter,
        "copy",
        lambda *args: replicated_dfs.append(original_copy(*args)) or replicated_dfs[-1],
    )
    monkeypatch.setattr(archive, "RECORDS_PER_LANE", 1)
    num_pages = 10 * get_parallelism(spark)
    store.add(
        warc.build_page_records(
            table(spark, PAGES_SCHEMA, [(i, "u", "same") for i in range(num_pages)])
        )
    )
    assert store.records().where("payload = binary('same')").count() == num_pages
    assert replicated_dfs[0].count() == get_parallelism(spark)


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_external_warc_record("resource", "text/plain", b"abcdef")[:-6]
    )
    with pytest.raises(PySparkException, match="cut.warc holds a malformed"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_corrupt_payload_raises_on_read(spark, store, tmp_path):
    store.add(warc.build_page_records(table(spark, PAGES_SCHEMA, [(1, "u", "sound")])))
    corrupt_archive = Archive(spark, str(tmp_path / "copy"))
    store.table("heads").write.parquet(f"{corrupt_archive.location}/heads")
    corrupt_payloads_df = store.table("payloads").withColumn(
        "payload", F.lit(b"rotten")
    )
    corrupt_payloads_df.write.parquet(f"{corrupt_archive.location}/payloads")
    with pytest.raises(PySparkException, match=hashlib.sha256(b"sound").hexdigest()):
        corrupt_archive.records().collect()


def test_payload_hash_collision_aborts_load(spark, store, monkeypatch):
    records = warc.build_page_records(
        table(spark, PAGES_SCHEMA, [(1, "u", "one"), (2, "u", "two")])
    )
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00"))
    with pytest.raises(DayledgerError, match="share an address"):
        store.add(records)
    assert store.table("heads").isEmpty()


def test_empty_input_leaves_archive_empty(spark, store):
    assert store.records().isEmpty()
    store.add(warc.build_page_records(table(spark, PAGES_SCHEMA, [])))
    assert warc.describe_records(store.records()).isEmpty()
