"""Test multi-stage, skew-resistant operators against simple reference implementations."""

import statistics
from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import pairwise
from random import Random

from dayledger.analytics import accounts, caffeine, workouts
from dayledger.execution import create_summary_df
from dayledger.operators.components import connected_components
from dayledger.operators.joins import salted_left_join
from dayledger.operators.medians import exact_median
from dayledger.schemas import EXPORT_FILES, SILVER
from tests.builders import make_df, silver_row, export_file_row
from tests.compare import assert_rows


def test_salted_join_matches_left_join(spark):
    keys = [1] * 500 + [2, 3, None]
    skewed_df = create_summary_df(
        spark, [(key, n) for n, key in enumerate(keys)], "k int, n int"
    )
    names = {1: "hot", 2: "rare", 4: "unused"}
    lookup_df = create_summary_df(spark, list(names.items()), "k int, name string")
    expected = [(key, n, names.get(key)) for n, key in enumerate(keys)]
    assert_rows(salted_left_join(skewed_df, lookup_df, ["k"], spread_by="n"), expected)


def test_exact_median(spark):
    rng = Random(1)
    groups = [[5.0], [-1e300, 1e300], [0.0, -0.0, 1e-300], [7.0] * 9 + [8.0] * 9]
    for size in range(2, 40):
        groups.append([rng.gauss(0, 100) for _ in range(size)])
        groups.append([400 + rng.randrange(8) / 7 for _ in range(size)])
    rows = [(n, value) for n, group in enumerate(groups) for value in [*group, None]]
    df = create_summary_df(spark, [*rows, (-1, None)], "g int, x double")
    assert_rows(
        exact_median(df, ["g"], "x", "m"), enumerate(map(statistics.median, groups))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, either_join):
    rng = Random(2)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1999, leaf) for leaf in range(1000, 1200)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    actual_df = connected_components(
        create_summary_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        actual_df, [(node, root) for node, root in labels.items() if node != root]
    )


def test_only_files_with_at_least_five_lines_link_accounts(spark):
    text_a = "a\n" * 5
    text_b = "b\n" * 5
    short = "c\n" * 4 + "c"
    files = [
        (9, text_a),
        (4, text_a),
        (9, text_b),
        (6, text_b),
        (6, short),
        (2, short),
        (1, None),
    ]
    files_df = make_df(
        spark,
        EXPORT_FILES,
        (export_file_row("x", text, person) for person, text in files),
    )
    expected = [(4, 4, 3), (6, 4, 3), (9, 4, 3), (2, 2, 1), (1, 1, 1)]
    assert_rows(accounts.find_linked_accounts(files_df), expected)


def random_times(rng, size, days, step):
    """Sample step-aligned timestamps, starting just before 1970 to cover negative epoch times."""
    num_steps = timedelta(days=days) // step
    return [
        datetime(1969, 12, 29) + step * rng.randrange(num_steps) for _ in range(size)
    ]


def test_sessionize_workouts_handles_multi_day_sessions(spark):
    rng = Random(3)
    rows = [
        silver_row(
            ts, person_id=person, duration_minutes=rng.choice([0.1, 1.1, 30, 90, 600])
        )
        for person, size in enumerate([30, 100, 400])
        for ts in random_times(rng, size, 12, timedelta(minutes=30))
    ]
    rows += [row | {"ts": row["ts"] + timedelta(seconds=66)} for row in rows[:30]]
    expected = []
    for row in sorted(rows, key=lambda row: (row["person_id"], row["ts"])):
        if (
            not expected
            or expected[-1][0] != row["person_id"]
            or row["ts"] >= expected[-1][4]
        ):
            expected.append([row["person_id"], row["ts"], 0, 0.0, row["ts"]])
        session = expected[-1]
        session[2] += 1
        session[3] += row["duration_minutes"]
        session[4] = max(
            session[4], row["ts"] + timedelta(minutes=row["duration_minutes"])
        )
    assert max(session[4] - session[1] for session in expected) > timedelta(days=2)
    assert_rows(
        workouts.sessionize_workouts(make_df(spark, SILVER["workout"], rows)),
        [
            (*session[:4], (session[4] - session[1]) / timedelta(minutes=1))
            for session in expected
        ],
    )


def test_caffeine_before_workouts_keeps_precision_with_outlier_doses(spark):
    rng = Random(4)
    offsets = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1)]
    doses = [
        silver_row(
            ts + rng.choice(offsets), mg=rng.choice([None, 0.25, 80.0, -5.0, 1e30])
        )
        for ts in random_times(rng, 60, 9, timedelta(hours=1))
    ]
    workout_starts = random_times(rng, 150, 20, timedelta(hours=1))
    expected = []
    for start in workout_starts:
        prior = [dose for dose in doses if dose["ts"] <= start]
        recent = [
            dose["mg"] or 0.0
            for dose in prior
            if start - dose["ts"] <= timedelta(hours=3)
        ]
        latest_ts = max((dose["ts"] for dose in prior), default=None)
        expected.append((start, latest_ts, len(recent), sum(recent, 0.0)))
    actual_df = caffeine.caffeine_before_workouts(
        make_df(spark, SILVER["workout"], map(silver_row, workout_starts)),
        make_df(spark, SILVER["caffeine"], doses),
    )
    assert_rows(actual_df.drop("person_id", "event_id"), expected)


def test_residual_caffeine_includes_old_doses_until_underflow(spark):
    rng = Random(5)
    doses = [
        silver_row(ts, mg=rng.choice([80.0] * 60 + [1e100, 1e280]))
        for ts in random_times(rng, 400, 900, timedelta(seconds=1))
    ]
    expected = defaultdict(float)
    for day in {dose["day"] for dose in doses}:
        midnight = datetime.combine(day + timedelta(days=1), time())
        for dose in doses:
            if dose["ts"] < midnight:
                expected[day] += dose["mg"] * 0.5 ** (
                    (midnight - dose["ts"]) / timedelta(hours=5)
                )
    actual_df = caffeine.residual_at_midnight(make_df(spark, SILVER["caffeine"], doses))
    assert_rows(actual_df.select("day", "residual_mg"), expected.items())
