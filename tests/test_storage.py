"""Test that table writes are atomic and that tables delete only their own superseded versions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dayledger.errors import DayledgerError, ExportError, QualityError
from dayledger.schemas import GOLD, TableSpec
from dayledger.session import scratch_folder
from dayledger.storage import folder as folders
from dayledger.storage.export import GoldExport
from dayledger.storage.tables import KeyedTable, LogTable
from dayledger.storage.versions import Journal
from dayledger.storage.warehouse import Warehouse
from tests.builders import make_df, gold_row
from tests.compare import assert_rows

PAIRS_SPEC = TableSpec("pairs", {"k": "int", "v": "string"}, ("k",))


def make_pairs_df(spark, *rows):
    return make_df(spark, PAIRS_SPEC, ({"k": k, "v": v} for k, v in rows))


@pytest.fixture
def log(spark, tmp_path):
    return LogTable(spark, str(tmp_path / "log"), PAIRS_SPEC)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), PAIRS_SPEC)


def test_missing_table_reads_as_empty_with_schema(keyed):
    assert not keyed.exists()
    assert keyed.read().dtypes == [("k", "int"), ("v", "string")]
    assert keyed.read().isEmpty()


def test_legacy_warehouse_without_journals_is_rejected(spark, tmp_path):
    (tmp_path / "raw_events" / "version=1").mkdir(parents=True)
    with pytest.raises(DayledgerError, match="first release's layout"):
        Warehouse(spark, tmp_path)


def test_tagged_append_is_idempotent(spark, log):
    log.append(make_pairs_df(spark, (1, "a")))
    log.append(make_pairs_df(spark, (1, "a")))
    log.append_once(make_pairs_df(spark, (2, "b")), tag="../batch 7")
    log.compact()
    log.append_once(make_pairs_df(spark, (3, "c")), tag="../batch 7")
    assert_rows(log.read(), [(1, "a"), (1, "a"), (2, "b")])


def test_retry_appends_only_rows_missing_for_tag(spark, log):
    log.append_missing(make_pairs_df(spark, (1, "a"), (2, "b")), tag="run")
    log.append_missing(make_pairs_df(spark, (3, "c")), tag="other")
    log.compact()
    result = log.append_missing(
        make_pairs_df(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c")), tag="run"
    )
    assert_rows(result.rows, [(1, "a"), (3, "c")])
    assert (result.row_count, log.row_count()) == (2, 5)


def test_large_journal_finds_last_entry_in_few_probes(spark, tmp_path, monkeypatch):
    for number in range(1, 8641):
        (tmp_path / f"{number}.json").write_text(f'{{"entry": {number}}}')
    probes, original = [], folders.Folder.holds
    monkeypatch.setattr(
        folders.Folder, "holds", lambda *args: probes.append(1) or original(*args)
    )
    monkeypatch.delattr(folders.Folder, "names")
    journal = Journal(folders.Folder(spark, str(tmp_path)))
    assert journal.last() == {"entry": 8640} and len(probes) < 30
    probes.clear()
    journal.add({"entry": "new"})
    assert journal.last() == {"entry": "new"} and len(probes) < 5


def test_minor_compaction_skips_large_versions_and_keeps_tombstones(spark, keyed):
    keyed.replace(make_pairs_df(spark, *((k, "old") for k in range(50))))
    (base_version,) = keyed.versions.current()
    for k in range(8):
        keyed.merge(make_pairs_df(spark, (k, "new")), delete_where=F.col("k") % 2 == 0)
        keyed.merge(make_pairs_df(spark))
        keyed.fold(most_versions=3)
        assert (
            keyed.versions.current()[0] == base_version
            and len(keyed.versions.current()) <= 3
        )
    assert keyed.version() == 9
    assert_rows(
        keyed.read().where("k < 9"), [*((k, "new") for k in (1, 3, 5, 7)), (8, "old")]
    )


def test_compaction_preserves_concurrent_appends(spark, log, monkeypatch):
    def append_then_substitute(old, new):
        log.append(make_pairs_df(spark, (3, "c")))
        original_substitute(old, new)

    log.append(make_pairs_df(spark, (1, "a")))
    log.append(make_pairs_df(spark, (2, "b")))
    original_substitute = log.versions.substitute
    monkeypatch.setattr(log.versions, "substitute", append_then_substitute)
    log.compact()
    assert len(log.versions.current()) == 2
    assert_rows(log.appended(after=1), [(2, "b"), (3, "c")])


def test_failed_write_is_not_committed_and_can_be_retried(spark, log):
    log.append(make_pairs_df(spark, (1, "a")))
    failing_df = spark.range(4).selectExpr(
        "id AS k", "if(id = 3, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(PySparkException, match="lost"):
        log.append(failing_df, tag="retry")
    assert_rows(log.read(), [(1, "a")])
    log.append(make_pairs_df(spark, (2, "b")), tag="retry")
    assert_rows(log.read(), [(1, "a"), (2, "b")])


def test_rejected_replacement_leaves_table_unchanged(spark, keyed):
    def fail_verification(_written_df):
        raise QualityError("wrong")

    keyed.replace(make_pairs_df(spark, (1, "a")))
    with pytest.raises(QualityError):
        keyed.replace(make_pairs_df(spark, (2, "b")), verify=fail_verification)
    assert_rows(keyed.read(), [(1, "a")])


def test_merges_apply_in_order_before_and_after_compaction(spark, keyed):
    keyed.replace(make_pairs_df(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df, expected = keyed.read(), {1: "a", 2: "b", 3: "c"}
    batches = [
        {1: None, 4: "d"},
        {2: "gone", 4: "gone"},
        {2: "back"},
        {5: "gone"},
        {3: "new"},
    ]
    for batch in batches:
        keyed.merge(
            make_pairs_df(spark, *batch.items()), delete_where=F.col("v") == "gone"
        )
        keyed.fold(most_versions=4)
        expected = {k: v for k, v in (expected | batch).items() if v != "gone"}
        assert_rows(keyed.read(), expected.items())
    assert len(keyed.versions.current()) == 2
    assert_rows(snapshot_df, [(1, "a"), (2, "b"), (3, "c")])


def test_external_data_is_read_in_place_and_excluded_from_cleanup(spark, log, tmp_path):
    external_dir = tmp_path / "outside"
    make_pairs_df(spark, (1, "a")).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    log.adopt(str(external_dir))
    log.append(make_pairs_df(spark, (2, "b")))
    appended_path = log.versions.path(log.versions.current()[1])
    log.compact()
    assert_rows(log.read(), [(1, "a"), (2, "b")])
    assert_rows(log.appended(), [(2, "b")])
    assert sorted(external_dir.iterdir()) == original_files
    assert log.versions.superseded() == [appended_path]
    with pytest.raises(DayledgerError, match="already holds data"):
        log.adopt(str(external_dir))


def test_export_is_sorted_lossless_and_replaces_previous_export(spark, warehouse):
    rows = [
        gold_row(
            date(2026, 1, 2), sleep_minutes=1 / 3, calories=1e300, low_sleep_flag=True
        ),
        gold_row(date(1, 1, 1), workout_minutes=-5e-324),
        gold_row(date(1582, 10, 10), caffeine_mg_total=1e7, caffeine_entries=2**40),
    ]
    gold_df = make_df(spark, GOLD, rows)
    warehouse.export.write(make_df(spark, GOLD, [gold_row(date(2020, 1, 1))]))
    folder = Path(warehouse.export.write(gold_df))
    assert sorted(warehouse.export.read().collect()) == sorted(gold_df.collect())
    header, *lines = max(
        (part.read_text() for part in folder.glob("*.csv")), key=len
    ).splitlines()
    assert header.split(",") == GOLD.columns
    assert [line.split(",")[1] for line in lines] == [
        "0001-01-01",
        "1582-10-10",
        "2026-01-02",
    ]


def test_export_path_is_stable_across_processes(spark, warehouse, monkeypatch):
    path = warehouse.export.write(make_df(spark, GOLD, [gold_row(date(2020, 1, 1))]))
    monkeypatch.setattr(folders, "_MADE_HERE", set())
    for day in (2, 3):
        assert (
            warehouse.export.write(make_df(spark, GOLD, [gold_row(date(2020, 1, day))]))
            == path
        )
    csv_df = spark.read.csv(path, header=True, recursiveFileLookup=True)
    assert_rows(csv_df.select("day"), [("2020-01-03",)])
    (retained_path,) = warehouse.free_superseded()
    assert warehouse.superseded() == [retained_path]
    assert_rows(
        GoldExport(spark, retained_path).read().select("day"), [(date(2020, 1, 1),)]
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ExportError, match="other than a Gold export"):
        GoldExport(spark, str(tmp_path)).write(make_df(spark, GOLD, []))


def test_export_reader_drops_rows_with_unparseable_day(spark, tmp_path):
    # Simulate a manually edited export with synthetic rows.
    rows = (f"1,{day}" + "," * 15 for day in ("2026-01-01", "soon", "", "2026-02-30"))
    (tmp_path / "copy.csv").write_text("\n".join([",".join(GOLD.columns), *rows]))
    export = GoldExport(spark, str(tmp_path / "copy.csv"))
    assert_rows(export.read().select("day"), [(date(2026, 1, 1),)])


def test_missing_export_raises_descriptive_error(warehouse):
    with pytest.raises(ExportError, match="Run the gold stage first"):
        warehouse.export.read()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))
