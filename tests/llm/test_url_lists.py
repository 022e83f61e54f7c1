"""Capture classification using effective-dated block and allow lists. All hosts and lists are synthetic."""

from datetime import UTC, date, datetime, timedelta
from random import Random

from dayledger.llm import sql
from dayledger.llm.url_lists import classify_captures, build_validity_intervals
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_sql,
    index_by_id,
    table,
    with_conflicting_columns,
)

ENTRIES_SCHEMA = (
    "list_name string, pattern string, verdict string, action string, effective_on date"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(day_of_month):
    return date(2026, 1, day_of_month)


def make_entry(pattern, action="add", on=1, verdict="block"):
    return "spam", pattern, verdict, action, day(on)


def test_builds_validity_intervals_from_change_log(spark):
    changes = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 3),
        ("remove", 5),
        ("remove", 6),
    ]
    changes += [("add", 7), ("remove", 7), ("add", 9)]
    rows = [
        make_entry("Bad.test", action, day_of_month) for action, day_of_month in changes
    ]
    rows += [
        make_entry(None),
        make_entry("/path"),
        make_entry("a.test", None),
        make_entry("a.test", verdict="maybe"),
    ]
    rows += [
        ("spam", "a.test", "block", "add", None),
        (None, "*.b.test./x//", *make_entry("")[2:]),
    ]
    assert_rows(
        build_validity_intervals(table(spark, ENTRIES_SCHEMA, rows)),
        [
            ("bad.test", "spam", "block", day(2), day(5)),
            ("bad.test", "spam", "block", day(9), None),
            ("b.test/x", "", "block", day(1), None),
        ],
    )


def test_most_specific_rule_applies_after_url_normalization(spark):
    entries = [
        make_entry("bad.test"),
        make_entry("ok.bad.test", verdict="allow"),
        make_entry("ok.bad.test/a b"),
    ]
    blocked_by_url = {
        "HTTPS://user:pw@WWW.Bad.Test.:8080/x?q#f": True,
        "bad.test": True,
        "http://ok.bad.test//a%20b/c": True,
        "http://" + "x." * 20_000 + "bad.test" + "/y" * 20_000: True,
        "http://ok.bad.test/a%20bc": False,
        "http://ok.bad.test/%zz": False,
        "http://notbad.test/bad.test": False,
        "http://bad.test@good.test/?bad.test": False,
        "http://[::1]/": False,
        "": False,
        None: False,
    }
    rows = [
        (page_id, url, datetime(2026, 2, 1))
        for page_id, url in enumerate(blocked_by_url)
    ]
    captures = with_conflicting_columns(
        table(spark, CAPTURES_SCHEMA, [*rows, rows[0], (None, *rows[1][1:])])
    )
    result = classify_captures(
        captures, with_conflicting_columns(table(spark, ENTRIES_SCHEMA, entries))
    )
    assert_rows(
        result.select("url", "blocked"), [*blocked_by_url.items(), ("bad.test", True)]
    )


def test_intervals_start_and_end_at_midnight_utc(spark):
    entries = table(
        spark,
        ENTRIES_SCHEMA,
        [make_entry("bad.test", on=2), make_entry("bad.test", "remove", on=4)],
    )
    timestamps = [
        datetime(2026, 1, day_of_month, tzinfo=UTC) + timedelta(seconds=offset)
        for day_of_month in (2, 4)
        for offset in (-1, 0)
    ]
    rows = [
        (page_id, "http://bad.test/", ts)
        for page_id, ts in enumerate([*timestamps, None])
    ]
    result = index_by_id(
        classify_captures(
            table(spark, CAPTURES_SCHEMA.removesuffix("_ntz"), rows), entries
        )
    )
    assert [result[page_id].blocked for page_id in range(5)] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_classification_matches_sql_for_random_change_logs(spark, either_join):
    rng = Random(0)

    def random_address():
        host = ".".join(rng.choices("ab", k=rng.randint(1, 3)))
        return "/".join([f"{host}.test", *rng.choices("xy", k=rng.randint(0, 2))])

    def random_entry():
        verdict_and_action = rng.choice(["block", "block", "allow"]), rng.choice(
            ["add", "remove"]
        )
        return (
            rng.choice(["ads", "spam"]),
            random_address(),
            *verdict_and_action,
            day(rng.randint(1, 20)),
        )

    timestamps = (
        datetime(2026, 1, 1) + timedelta(hours=rng.randint(-48, 600))
        for _ in range(600)
    )
    captures = table(
        spark,
        CAPTURES_SCHEMA,
        ((i, f"http://{random_address()}", ts) for i, ts in enumerate(timestamps)),
    )
    entries = table(spark, ENTRIES_SCHEMA, (random_entry() for _ in range(300)))
    result = classify_captures(captures, entries)
    statement = sql.statement("judged_captures")
    assert_matches_sql(result, statement, captures=captures, list_entries=entries)
    assert 100 < result.where("blocked").count() < 500


def test_empty_tables(spark):
    captures = table(
        spark, CAPTURES_SCHEMA, [(1, "http://bad.test/", datetime(2026, 1, 5))]
    )
    result = classify_captures(captures, table(spark, ENTRIES_SCHEMA, []))
    assert_rows(result.select("blocked", "n_active", "rule"), [(False, 0, None)])
    entries = table(spark, ENTRIES_SCHEMA, [make_entry("bad.test")])
    assert classify_captures(table(spark, CAPTURES_SCHEMA, []), entries).isEmpty()
