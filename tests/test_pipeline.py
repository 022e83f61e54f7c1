"""End-to-end tests for the batch jobs, from CSV ingestion to quality checks.

``FIVE_DAY_FILES`` is a sample log with hand-calculated Gold rows. The other logs are synthetic.
"""

from datetime import date, datetime

import pytest

from dayledger.analytics import bronze_audit, dashboard
from dayledger.errors import NoInputError, RunStopped
from dayledger.operators.gold import daily_features
from dayledger.operators.silver import union_silver_tables, typed_events
from dayledger.plans import publish
from dayledger.plans.ingest import ingest, replay_renamed_files
from dayledger.plans.pipeline import catch_up, run_all
from dayledger.plans.transform import transform
from dayledger.rules import Spellings, Thresholds
from dayledger.schemas import BRONZE, CELLS, EXPORT_FILES, SILVER
from dayledger.storage.warehouse import Warehouse
from tests.builders import make_df, silver_row, bronze_row, export_file_row, write_files
from tests.compare import assert_rows

FIVE_DAY_FILES = {
    "sleep.csv": """date,sleep_minutes
2026-01-01,480
2026-01-02,420
2026-01-03,510
2026-01-04,390
2026-01-05,540
""",
    "caffeine.csv": """timestamp,caffeine_mg
2026-01-01 09:00 AM,95
2026-01-01 01:30 PM,40
2026-01-02 08:30 AM,120
2026-01-02 04:15 PM,160
2026-01-03 10:00 AM,95
2026-01-04 02:45 PM,100
2026-01-05 09:30 AM,80
""",
    "workout.csv": """date,duration_minutes,rpe
2026-01-01,45,7
2026-01-02,30,6
2026-01-03,50,8
2026-01-04,25,3
2026-01-05,40,7
""",
    "nutrition.csv": """date,calories,protein_g
2026-01-01,2300,155
2026-01-02,2500,170
2026-01-03,2400,165
2026-01-04,2200,140
2026-01-05,2600,180
""",
}
FIVE_DAY_GOLD_ROWS = [
    (
        0,
        date(2026, 1, 1),
        480,
        1,
        135,
        2,
        0,
        13.5,
        45,
        1,
        7,
        2300,
        155,
        1,
        False,
        False,
        False,
    ),
    (
        0,
        date(2026, 1, 2),
        420,
        1,
        280,
        2,
        160,
        16.25,
        30,
        1,
        6,
        2500,
        170,
        1,
        False,
        True,
        False,
    ),
    (
        0,
        date(2026, 1, 3),
        510,
        1,
        95,
        1,
        0,
        10,
        50,
        1,
        8,
        2400,
        165,
        1,
        False,
        False,
        False,
    ),
    (
        0,
        date(2026, 1, 4),
        390,
        1,
        100,
        1,
        100,
        14.75,
        25,
        1,
        3,
        2200,
        140,
        1,
        False,
        True,
        False,
    ),
    (
        0,
        date(2026, 1, 5),
        540,
        1,
        80,
        1,
        0,
        9.5,
        40,
        1,
        7,
        2600,
        180,
        1,
        False,
        False,
        False,
    ),
]
UNIFIED_HEADER = "type,date,time,field1,field2,field3,notes\n"
NULL_CELLS = (None,) * 7


def make_export_files_df(spark, *files):
    return make_df(spark, EXPORT_FILES, files)


def assert_gold_matches_silver(warehouse):
    assert_rows(
        warehouse.gold.read(),
        daily_features(union_silver_tables(warehouse.read_silver())).collect(),
    )


class TestFiveDays:
    @pytest.fixture(scope="class")
    @staticmethod
    def loaded(spark, tmp_path_factory):
        input_dir = write_files(tmp_path_factory.mktemp("exports"), FIVE_DAY_FILES)
        warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
        return warehouse, run_all(warehouse, input_dir), run_all(warehouse, input_dir)

    def test_gold_and_export_match_expected_rows(self, loaded):
        warehouse, first, _ = loaded
        assert sorted(warehouse.gold.read().collect()) == FIVE_DAY_GOLD_ROWS
        assert sorted(warehouse.export.read().collect()) == FIVE_DAY_GOLD_ROWS
        first.verdict.enforce()

    def test_rerun_is_idempotent(self, loaded):
        _, first, second = loaded
        assert first.ingest == (4, 22, 22, 22, 0, 0)
        assert second.ingest == (4, 22, 0, 22, 0, 0)
        assert first.silver[1] == ("silver_caffeine", 7, 0, 0, 7)
        assert second.silver[1] == ("silver_caffeine", 0, 7, 0, 7)
        assert second.gold.row_count == 5
        assert second.verdict.row_counts == {
            "raw_events": 22,
            "dead_rows": 0,
            "daily_features": 5,
        }

    def test_dashboard(self, loaded):
        gold_df = loaded[0].export.read()
        assert_rows(dashboard.summary(gold_df), [(0, 5, 7.8, 138.0, 5)])
        assert_rows(
            dashboard.sleep_by_late_caffeine(gold_df),
            [(True, 405.0, 2), (False, 510.0, 3)],
        )
        expected_days_by_view = {
            dashboard.trends: [1, 2, 3, 4, 5],
            dashboard.flag_report: [5, 4, 3, 2, 1],
            dashboard.preview: [5, 4, 3, 2, 1],
            dashboard.late_caffeine_days: [2, 4],
        }
        for view, expected_days in expected_days_by_view.items():
            assert [row.day.day for row in view(gold_df).collect()] == expected_days

    def test_source_files_are_sorted_by_descending_row_count(self, loaded):
        file_counts = bronze_audit.count_events_by_source_file(
            loaded[0].bronze.read()
        ).collect()
        assert [row.row_count for row in file_counts] == [7, 5, 5, 5]

    def test_tables_and_rollups_are_registered_as_views(self, spark, loaded):
        loaded[0].register_views()
        expected = {
            "raw_events": 22,
            "dead_rows": 0,
            "caffeine": 7,
            "silver_caffeine": 7,
        }
        expected |= {"caffeine_daily": 5, "day_spine": 5, "daily_features": 5}
        assert {
            t: spark.sql(f"SELECT count(*) FROM {t}").first()[0] for t in expected
        } == expected


def test_invalid_input_is_quarantined_on_every_run(spark, warehouse):
    files_df = make_export_files_df(
        spark,
        export_file_row("malformed.csv", "unexpected_column, Another\nbad,value\n"),
        export_file_row("sleep.csv", ""),
        export_file_row("sleep.csv", "date,sleep_minutes\n"),
        export_file_row(
            "caffeine.csv", "timestamp,caffeine_mg\n1/2/26 18:30, 95 ,\nNA, 40\n"
        ),
        export_file_row("all.csv", UNIFIED_HEADER + " SLEEP , ,,NA,,, x\n"),
        export_file_row("readme.txt", None),
    )
    assert ingest(warehouse, files_df).counts == (5, 3, 0, 0, 5, 5)
    assert ingest(warehouse, files_df).counts == (5, 3, 0, 0, 5, 10)
    assert warehouse.bronze.exists()
    expected = [
        (
            "Unsupported columns in malformed.csv: ['unexpected_column', ' Another']",
            *NULL_CELLS,
        ),
        ("Unreadable file", *NULL_CELLS),
        ("Too many fields", "caffeine", "2026-01-02", "06:30 PM", "95", "", "", ""),
        ("Missing type or date", "caffeine", "", "", "40", "", "", ""),
        ("Missing type or date", " SLEEP ", " ", "", "", "", "", " x"),
    ]
    assert_rows(warehouse.quarantine.read().select("reason", *CELLS), expected * 2)


def test_deduplication_prefers_existing_row_then_earliest_arrival(
    spark, warehouse, either_join
):
    old_line = "sleep,1/1/26,,480,,,\n"
    new_line = "sleep,1/2/26,,480,,,\n"
    ingest(
        warehouse,
        make_export_files_df(
            spark, export_file_row("z.csv", UNIFIED_HEADER + old_line)
        ),
    )
    second_batch_df = make_export_files_df(
        spark,
        export_file_row(
            "a.csv", UNIFIED_HEADER + new_line, received_at=datetime(2026, 2, 1)
        ),
        export_file_row("c.csv", UNIFIED_HEADER + new_line + old_line),
        export_file_row("b.csv", UNIFIED_HEADER + "\tSLEEP,1/2/26 ,NA,480\n"),
        export_file_row("d.csv", UNIFIED_HEADER + old_line, person_id=2),
    )
    ingest(warehouse, second_batch_df)
    assert_rows(
        warehouse.bronze.read().select("person_id", "date_raw", "source_file"),
        [(1, "1/1/26", "z.csv"), (1, "1/2/26", "b.csv"), (2, "1/1/26", "d.csv")],
    )


def test_run_without_csv_files_fails_before_writing(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "exports", {"sample/sleep.csv": FIVE_DAY_FILES["sleep.csv"]}
    )
    with pytest.raises(NoInputError, match="No CSV files"):
        run_all(warehouse, input_dir)
    assert not any(table.exists() for table in warehouse.layers.values())


@pytest.mark.parametrize(("run_id", "rejects"), [(None, 2), ("nightly-1", 1)])
def test_stopped_run_publishes_no_gold_and_can_be_restarted(
    spark, warehouse, run_id, rejects
):
    contents = FIVE_DAY_FILES | {"all.csv": UNIFIED_HEADER + "sleep,,,1\n"}
    files_df = make_export_files_df(
        spark,
        *(export_file_row(name, text, person_id=0) for name, text in contents.items()),
    )
    with pytest.raises(RunStopped, match="silver_workout"):
        run_all(
            warehouse,
            files_df,
            run_id=run_id,
            should_stop=lambda t: t == "silver_workout",
        )
    missing_tables = [
        name for name, table in warehouse.layers.items() if not table.exists()
    ]
    assert missing_tables == ["silver_workout", "daily_features"]
    report = run_all(Warehouse(spark, warehouse.location), files_df, run_id=run_id)
    assert [table.row_count for table in report.silver] == [5, 7, 5, 5]
    assert list(report.verdict.row_counts.values()) == [22, rejects, 5]
    assert sorted(warehouse.gold.read().collect()) == FIVE_DAY_GOLD_ROWS


def test_restart_with_same_run_id_ingests_new_files(spark, warehouse, tmp_path):
    first = export_file_row("sleep.csv", "date,sleep_minutes\n1/1/26,480\n,1\n,1\n")
    second = export_file_row(
        "sleep.csv", "date,sleep_minutes\n1/2/26,400\n1/3/26,410\n,1\n"
    )
    with pytest.raises(RunStopped):
        run_all(
            warehouse,
            make_export_files_df(spark, first),
            run_id="n1",
            should_stop=lambda t: "silver" in t,
        )
    report = run_all(warehouse, make_export_files_df(spark, first, second), run_id="n1")
    assert report.ingest == (2, 6, 2, 3, 1, 3)
    baseline = Warehouse(spark, tmp_path / "unbroken")
    run_all(baseline, make_export_files_df(spark, first, second))
    for name, table in baseline.layers.items():
        assert_rows(warehouse.layers[name].read(), table.read().collect())


def test_data_is_published_even_if_quality_checks_fail(spark, warehouse):
    report = run_all(
        warehouse,
        make_export_files_df(
            spark, export_file_row("x.csv", UNIFIED_HEADER + "sleep,1/1/26,,60\n")
        ),
    )
    assert report.verdict.first_failure == "sleep_range"
    assert warehouse.export.read().count() == 1


def test_renamed_files_are_recovered_once(spark, warehouse):
    files_df = make_export_files_df(
        spark,
        export_file_row("sleep.csv", "date,sleep_minutes\n1/1/26,480\n"),
        export_file_row(
            "Sleep (1).csv",
            "date,sleep_minutes\n1/1/26,480\n1/2/26,400\n,1\n1/3/26,1,x\n",
        ),
        export_file_row("my sleep.csv", "date,sleep_minutes\n1/4/26,480\n"),
    )
    ingest(warehouse, files_df)
    recovered_df = replay_renamed_files(warehouse, files_df)
    assert_rows(
        recovered_df.select("source_file", "date_raw"), [("Sleep (1).csv", "1/2/26")]
    )
    assert replay_renamed_files(warehouse, files_df).isEmpty()
    assert warehouse.bronze.read().count() == 2


def test_upsert_overwrites_with_nulls_and_keeps_archived_history(spark, warehouse):
    day = date(2026, 1, 1)
    existing_rows = [
        silver_row(day, event_id=name, mg=50.0) for name in ("archived", "stale")
    ]
    warehouse.silver["caffeine"].replace(
        make_df(spark, SILVER["caffeine"], existing_rows)
    )
    update = bronze_row(
        "caffeine", "1/2/26", event_id="stale", time_raw="18:30", field1="lots"
    )
    bronze_rows = [
        update,
        update,
        bronze_row("mood", "1/2/26"),
        bronze_row("sleep", "2026-02-30"),
    ]
    warehouse.bronze.append(make_df(spark, BRONZE, bronze_rows))
    assert [tuple(counts)[1:] for counts in transform(warehouse)] == [
        (0, 0, 0, 0),
        (0, 1, 1, 2),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
    ]
    caffeine_table = warehouse.silver["caffeine"]
    expected = [("archived", day, None, 50.0), ("stale", date(2026, 1, 2), None, None)]
    assert_rows(caffeine_table.read().select("event_id", "day", "ts", "mg"), expected)
    transform(warehouse, Spellings.WITH_24_HOUR_TIMES)
    assert_rows(
        caffeine_table.read().select("ts"), [(None,), (datetime(2026, 1, 2, 18, 30),)]
    )


def test_flags_at_threshold_boundaries(spark):
    bronze_rows = [
        bronze_row("sleep", "1/1/26", field1="359"),
        bronze_row("caffeine", "1/1/26", time_raw="02:00 PM", field1="301"),
        bronze_row("sleep", "1/2/26", field1="360"),
        bronze_row("caffeine", "1/2/26", time_raw="01:59 PM", field1="300"),
        bronze_row("caffeine", "1/3/26", time_raw="11:00 PM", field1="0"),
        bronze_row("caffeine", "1/3/26", time_raw="18:30", field1="95"),
    ]
    events_df = typed_events(make_df(spark, BRONZE, bronze_rows))

    def collect_flags(thresholds):
        return [
            row[-3:]
            for row in daily_features(events_df, thresholds).orderBy("day").collect()
        ]

    assert collect_flags(Thresholds()) == [(True,) * 3, (False,) * 3, (False,) * 3]
    assert collect_flags(Thresholds(400, 13, 200)) == [
        (True,) * 3,
        (True,) * 3,
        (False,) * 3,
    ]


class TestIncrementalRefresh:
    @pytest.fixture
    def corrections(self, spark, warehouse):
        """Seed the warehouse and return updates: move an event from Jan 1 to 2, add one on Jan 3."""
        day_by_event_id = {"moved": 1, "joined": 3, "untouched": 4}
        existing_rows = [
            silver_row(date(2026, 1, day), event_id=event_id, time_in_bed_minutes=400)
            for event_id, day in day_by_event_id.items()
        ]
        warehouse.silver["sleep"].replace(
            make_df(spark, SILVER["sleep"], existing_rows)
        )
        publish.rebuild_gold(warehouse)
        bronze_rows = [
            bronze_row("sleep", "1/2/26", event_id="moved", field1="400"),
            bronze_row("sleep", "1/3/26", field1="200"),
        ]
        return typed_events(make_df(spark, BRONZE, bronze_rows))

    def test_matches_full_rebuild(self, warehouse, corrections, either_join):
        changes_df = publish.refresh_gold(warehouse, corrections)
        assert_rows(
            changes_df.selectExpr("day(day)", "action", "sleep_minutes"),
            [(1, "delete", None), (2, "insert", 400.0), (3, "update", 300.0)],
        )
        first_refresh_rows = warehouse.gold.read().collect()
        publish.refresh_gold(warehouse, corrections)
        assert_rows(warehouse.gold.read(), first_refresh_rows)
        assert_gold_matches_silver(warehouse)

    def test_aggregates_only_affected_days(
        self, warehouse, corrections, either_join, monkeypatch
    ):
        def spy_daily_features(events, thresholds):
            aggregated_days.extend(events.selectExpr("day(day)").collect())
            return daily_features(events, thresholds)

        aggregated_days = []
        monkeypatch.setattr(publish, "daily_features", spy_daily_features)
        publish.refresh_gold(warehouse, corrections)
        assert_rows(aggregated_days, [(2,), (3,), (3,)])

    def test_recovers_from_crash_between_gold_and_silver(
        self, warehouse, corrections, monkeypatch
    ):
        def fail_merge(*_):
            raise OSError("storage went away")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
            patch.setattr(publish, "merge_into_silver", fail_merge)
            publish.refresh_gold(warehouse, corrections)
        publish.refresh_gold(warehouse, corrections)
        assert_gold_matches_silver(warehouse)
        assert warehouse.gold.read().count() == 3


def test_catch_up_processes_each_load_exactly_once(spark, warehouse):
    first, *others = (
        export_file_row(name, text, person_id=0)
        for name, text in FIVE_DAY_FILES.items()
    )
    run_all(warehouse, make_export_files_df(spark, first))
    for file in others:
        ingest(warehouse, make_export_files_df(spark, file))
    catch_up(warehouse)
    version = warehouse.gold.version()
    assert catch_up(warehouse).row_counts["daily_features"] == 5
    assert warehouse.gold.version() == version
    assert sorted(warehouse.export.read().collect()) == FIVE_DAY_GOLD_ROWS
    assert sorted(warehouse.gold.read().collect()) == FIVE_DAY_GOLD_ROWS
