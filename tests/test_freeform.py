"""Tests for free-form date and time parsing. The input strings are synthetic."""

from datetime import date, datetime, timedelta

from dayledger.analytics.freeform import recover_timestamps
from dayledger.execution import create_summary_df
from dayledger.operators.free_form import with_free_form_timestamp
from dayledger.operators.silver import stage
from dayledger.queries import sql
from dayledger.queries.quality import freeform_timestamp_recovery
from dayledger.rules import Spellings
from dayledger.schemas import BRONZE
from tests.builders import make_df, bronze_row
from tests.compare import assert_rows, run_sql

DATE_FORMATS = (
    "%b %d %Y",
    "%B %d, %Y",
    "%A, %d %B %Y",
    "%a %dth of %b. %Y",
    "%d-%b-%y",
    "%Y %b %d",
    "%d.%m.%Y",
    "%d. %m. %y",
    "%Y/%m/%d",
    "%Y.%m.%d",
    "%Y%m%d",
    "%Y-%m-%d",
)
TIME_FORMATS = (
    "%H:%M",
    "%H:%M:%S",
    "%Hh%M",
    "%H.%M",
    "%I:%M%p",
    "%I:%M:%S %p",
    "at %H:%M UTC",
)


def collect_recovered_timestamps(spark, entries):
    rows = [(n, *entry) for n, entry in enumerate(entries)]
    schema = "record_key int, person_id int, date_raw string, time_raw string"
    return (
        recover_timestamps(create_summary_df(spark, rows, schema))
        .orderBy("record_key")
        .collect()
    )


def test_all_date_and_time_formats_round_trip(spark):
    timestamps = [
        datetime(1999, 1, 1) + timedelta(days=397 * n, minutes=61 * n)
        for n in range(24)
    ]
    cases = [
        (ts, d, t) for ts in timestamps for d in DATE_FORMATS for t in TIME_FORMATS
    ]
    split_entries = [(1, ts.strftime(d), ts.strftime(t)) for ts, d, t in cases]
    combined_entries = [(1, ts.strftime(f"{d} {t}"), "") for ts, d, t in cases]
    actual = collect_recovered_timestamps(spark, split_entries + combined_entries)
    assert [row.ts for row in actual] == [ts for ts, _, _ in cases] * 2


def test_recovery_reports_matched_parsing_rules(spark):
    entries = [(1, "45931", "7 p.m."), (1, "Sept 4 25", "Noon"), (1, "1/2/25", "soon")]
    actual = collect_recovered_timestamps(spark, entries)
    assert [(row.day, row.ts, row.date_rule, row.time_rule) for row in actual] == [
        (
            date(2025, 10, 1),
            datetime(2025, 10, 1, 19),
            "spreadsheet_serial",
            "hour_only",
        ),
        (date(2025, 9, 4), datetime(2025, 9, 4, 12), "month_name", "word"),
        (date(2025, 1, 2), None, "fixed", None),
    ]


def test_unparseable_and_invalid_dates_return_null(spark):
    texts = [
        "yesterday",
        "#VALUE!",
        "??",
        "",
        "2/29/25",
        "13/32/2025",
        "Feb 30 2025",
        "99999",
    ]
    actual = collect_recovered_timestamps(
        spark, [(1, text, "9:00 AM") for text in [*texts, "mayor 1 2025", "Oct 2025"]]
    )
    assert {(row.day, row.ts, row.date_rule, row.ambiguous) for row in actual} == {
        (None, None, None, False)
    }


def test_ambiguous_dates_use_day_month_order_inferred_per_person(spark):
    unambiguous = [(1, "25-12-2025", ""), (2, "12.25.2025", "")]
    ambiguous = [
        (1, "03-04-2025", ""),
        (2, "03.04.2025", ""),
        (3, "3-4-25", ""),
        (3, "3.4.25", ""),
    ]
    actual = collect_recovered_timestamps(spark, unambiguous + ambiguous)
    assert [row.day.month for row in actual] == [12, 12, 4, 3, 3, 4]
    assert [row.ambiguous for row in actual] == [False] * 2 + [True] * 4


def test_recovery_lists_each_unparsed_record_once(spark, awkward_dir):
    _, unparsed_rows = run_sql(
        f"""
        SELECT 'caffeine_log', person_id, file_id || ':' || line_no
        FROM ({sql.statement("caffeine_timestamp_split")}) WHERE NOT parsed AND date_raw <> ''
        UNION
        SELECT 'raw_events', person_id, event_id
        FROM ({sql.statement("typed_events")}) JOIN raw_events USING (person_id, event_id)
        WHERE day IS NULL OR (ts IS NULL AND regexp_matches(time_raw, '[^\\s\\pZ]'))
        """,
        awkward_dir,
    )
    recovery_df = freeform_timestamp_recovery(spark, awkward_dir)
    assert_rows(recovery_df.select("origin", "person_id", "record_key"), unparsed_rows)


def test_free_form_timestamp_requires_full_match(spark):
    sept_4_cases = {
        "Thursday, SEPT. 4th,\u00a0 2025 at 6 p.m.": 18 * 60,
        "mon 4-sep-2025, 6:5PM gmt": 18 * 60 + 5,
        "20250904T23:59:59.9+0200": 23 * 60 + 59,
        "9.4.25 12am": 0,
        " 2025/9/4 ": None,
    }
    unparseable = [
        "2025-9/4",
        "Sep 4 25",
        "September. 4 2025",
        "9/4/25 18",
        "9/4/25 13pm",
    ]
    unparseable += [
        "9/4/25 24:00",
        "9/4/25 6:60",
        "9/31/25 6pm",
        "13/13/25",
        "4 Sepp 2025",
    ]
    unparseable += ["today", "", None]
    expected = [
        (text, date(2025, 9, 4), minute) for text, minute in sept_4_cases.items()
    ]
    expected += [
        ("13-4-69", date(1969, 4, 13), None),
        ("1st August 2025", date(2025, 8, 1), None),
    ]
    expected += [(text, None, None) for text in unparseable]
    text_df = create_summary_df(spark, [row[:1] for row in expected], "text string")
    parsed_df = with_free_form_timestamp(text_df, text_df["text"])
    assert_rows(parsed_df.select("text", "free_day", "free_minute"), expected)


def test_free_form_parsing_of_bronze_events_is_opt_in(spark):
    raw_values = [
        ("1/2/26", "6pm"),
        ("2 Jan 2026 7:00", ""),
        ("2 Jan 2026 7:00", "8:00"),
    ]
    raw_values.append(("20260102", ""))
    bronze_df = make_df(
        spark,
        BRONZE,
        (
            bronze_row("caffeine", date_raw, time_raw=time_raw)
            for date_raw, time_raw in raw_values
        ),
    )
    staged_df = stage(bronze_df, Spellings.FREE_FORM).selectExpr("day", "hour(ts)")
    assert_rows(staged_df, [(date(2026, 1, 2), hour) for hour in (18, 7, 8, None)])
    assert stage(bronze_df).selectExpr("count(day)", "count(ts)").first() == (1, 0)
