"""Test that streams match batch results for any micro-batch split and after failure recovery."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from dayledger.errors import DayledgerError
from dayledger.queries import sql, streams
from dayledger.schemas import BRONZE, EXPORT_FILES, GOLD, LOGS, QUARANTINE, SILVER
from dayledger.sources.dataset import Dataset
from dayledger.storage import folder as folders
from dayledger.storage.versions import Versions
from dayledger.streaming import alerts, layers, monitoring, runner
from dayledger.streaming.events import deduplicate_within_batches
from dayledger.streaming.jobs import STREAMS
from dayledger.streaming.runner import await_streams
from tests.awkward import generate_edge_case_tables
from tests.builders import add_file, make_df, log_row, export_file_row, write_dataset
from tests.compare import assert_matches_sql, assert_rows, run_sql

# Query name -> (streaming source tables, table whose write triggers the injected failure).
JOBS = {
    "stream_csv_ingest": ([EXPORT_FILES], QUARANTINE),
    "stream_bronze_dedup": ([LOGS["unified"]], BRONZE),
    "stream_silver_upsert": ([BRONZE], SILVER["caffeine"]),
    "stream_warehouse": ([EXPORT_FILES], GOLD),
    "stream_daily_features": ([LOGS["unified"]], GOLD),
    "stream_high_caffeine_alerts": ([LOGS["caffeine"]], alerts.CAFFEINE_BY_MINUTE),
    "stream_late_caffeine_low_sleep": (
        [LOGS["sleep"], LOGS["caffeine"]],
        alerts.LATE_CAFFEINE_LOW_SLEEP,
    ),
    "stream_ingest_monitor": ([LOGS["unified"]], monitoring.INGEST_WINDOWS),
    "stream_upload_sessions": ([EXPORT_FILES], monitoring.UPLOAD_SLOTS),
}


def inject_failure_after_write(monkeypatch, table):
    """Make a job fail after publishing to the table but before Spark commits the micro-batch."""
    original_publish = Versions.publish

    def publish_and_fail(version_store, *args):
        original_publish(version_store, *args)
        if version_store.location.endswith(table.name):
            raise OSError("the job was killed")

    monkeypatch.setattr(Versions, "publish", publish_and_fail)


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_after_reordering_and_failure(
    spark, warehouse, tmp_path, monkeypatch, name
):
    def reuse_warehouse(data, *stored):
        return warehouse.adopt(
            data, *(t for t in stored if not warehouse.table(t).exists())
        )

    def write_input_batch(batch_index):
        for table in source_tables:
            add_file(data_dir, table, pending_rows[table.name][batch_index::3])

    monkeypatch.setattr(streams, "trial_warehouse", reuse_warehouse)
    query, (source_tables, failure_table) = getattr(streams, name), JOBS[name]
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "data"
    pending_rows = {table.name: tables.pop(table.name) for table in source_tables}
    for rows in pending_rows.values():
        Random(0).shuffle(rows)
    write_dataset(data_dir, tables)

    write_input_batch(0)
    query(spark, str(data_dir))
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        inject_failure_after_write(patch, failure_table)
        query(spark, str(data_dir))
    write_input_batch(2)
    # Exclude source_file because its value depends on arrival order.
    result_df = query(spark, str(data_dir)).drop("source_file")

    assert not result_df.isEmpty()
    expected_sql = f"SELECT {', '.join(result_df.columns)} FROM ({sql.statement(name)})"
    assert_matches_sql(result_df, expected_sql, data_dir)
    if name in ("stream_bronze_dedup", "stream_daily_features"):
        rejected_sql = (
            f"SELECT sum(rejected) FROM ({sql.statement('ingest_reconciliation')})"
        )
        assert run_sql(rejected_sql, data_dir)[1] == [
            (warehouse.quarantine.read().count(),)
        ]


def test_running_stream_inserts_updates_and_deletes_alert(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*doses):
        rows = [
            log_row(timestamp_raw=f"1/1/26 {time}", caffeine_mg=mg)
            for time, mg in doses
        ]
        add_file(tmp_path, LOGS["caffeine"], rows)
        query.processAllAvailable()
        current = warehouse.keyed_table(alerts.HIGH_CAFFEINE_ALERTS).read().collect()
        return [
            (row.crossed_at.hour, row.mg_at_crossing, row.caffeine_mg_total)
            for row in current
        ]

    add_file(tmp_path, LOGS["caffeine"], [])
    (query,) = STREAMS["high-caffeine"](
        warehouse, Dataset(spark, str(tmp_path)), "1 second"
    )
    try:
        assert (
            ingest_and_get_alerts(("9:00", "200"), ("15:00", "100"), ("3:00 PM", "100"))
            == []
        )
        assert ingest_and_get_alerts(("18:00", "10"), ("18:00", "20")) == [
            (18, 330, 330)
        ]
        assert ingest_and_get_alerts(("7:00", "150")) == [(9, 350, 480)]
        assert ingest_and_get_alerts(("23:00", "-180")) == []
    finally:
        query.stop()


def test_late_file_merges_two_sessions(spark, warehouse, tmp_path):
    def ingest_and_get_sessions(*minutes):
        times = (datetime(2026, 1, 1) + timedelta(minutes=minute) for minute in minutes)
        add_file(
            tmp_path,
            EXPORT_FILES,
            [export_file_row("x", "é", received_at=time) for time in times],
        )
        await_streams(
            STREAMS["upload-sessions"](warehouse, Dataset(spark, str(tmp_path)), None)
        )
        return monitoring.upload_sessions(warehouse).select("files", "content_bytes")

    assert_rows(ingest_and_get_sessions(0, 60, 91), [(1, 2)] * 3)
    assert_rows(ingest_and_get_sessions(30), [(3, 6), (1, 2)])


def test_longer_second_sleep_entry_retracts_match(spark, warehouse, tmp_path):
    def ingest_and_get_matches(minutes):
        add_file(
            tmp_path, LOGS["sleep"], [log_row(date_raw="1/1/26", sleep_minutes=minutes)]
        )
        await_streams(
            STREAMS["late-caffeine-low-sleep"](
                warehouse, Dataset(spark, str(tmp_path)), None
            )
        )
        return warehouse.keyed_table(alerts.LATE_CAFFEINE_LOW_SLEEP).read()

    add_file(
        tmp_path,
        LOGS["caffeine"],
        [log_row(timestamp_raw="1/1/26 16:30", caffeine_mg="80")],
    )
    assert_rows(
        ingest_and_get_matches("300"), [(1, date(2026, 1, 1), 300.0, 80.0, 16.5)]
    )
    assert_rows(ingest_and_get_matches("420"), [])


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    counts = (
        deduplicate_within_batches(df, ["k"])
        .selectExpr("count_if(k = 0)", "count(DISTINCT k)")
        .first()
    )
    assert counts == (10, 60_001)


def test_feature_stream_rejects_gold_table_written_by_another_job(
    spark, warehouse, awkward_dir
):
    warehouse.gold.replace(make_df(spark, GOLD, []))
    log_stream = Dataset(spark, awkward_dir).stream(LOGS["unified"])
    with pytest.raises(DayledgerError, match="another job"):
        layers.start_daily_features(warehouse, {"unified": log_stream})


def test_long_running_stream_compacts_only_its_own_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    for _ in range(3):
        warehouse.quarantine.append(make_df(spark, QUARANTINE, [{"person_id": 1}]))
    monkeypatch.setattr(folders, "_MADE_HERE", set())
    monkeypatch.setattr(runner, "MOST_VERSIONS", 2)
    monkeypatch.setattr(runner, "FOLD_EVERY_SECONDS", 0)
    for day in (1, 2, 3, 1, 4, 5):
        add_file(
            tmp_path,
            LOGS["sleep"],
            [log_row(date_raw=f"1/{day}/26", sleep_minutes="400")],
        )
    log_stream = Dataset(spark, str(tmp_path)).stream(LOGS["sleep"], files_per_batch=1)
    await_streams(layers.start_log_ingest(warehouse, {"sleep": log_stream}), warehouse)
    assert warehouse.bronze.version() == warehouse.bronze.read().count() == 5
    assert len(warehouse.bronze.versions.current()) <= 2
    assert len(warehouse.quarantine.versions.current()) == 3
