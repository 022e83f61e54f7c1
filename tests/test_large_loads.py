"""Test that large loads and quality checks shuffle only possible duplicates, on synthetic logs."""

from datetime import datetime

from dayledger.operators import quality
from dayledger.operators.bronze import deduplicate_by_arrival
from dayledger.operators.screening import filter_accepted, validate_deliveries
from dayledger.plans import gate
from dayledger.plans.ingest import ingest
from dayledger.schemas import BRONZE, LOGS
from dayledger.sources.deliveries import read_deliveries
from tests.builders import make_df, log_row, bronze_row
from tests.compare import assert_rows, count_shuffled_event_ids, watching_shuffled_ids


def test_ingest_shuffles_only_existing_ids(spark, warehouse, large_plans):
    def sleep_row(**overrides):
        return log_row(type="sleep", date_raw="1/1/26", **overrides)

    def make_logs(rows):
        return {"unified": make_df(spark, LOGS["unified"], rows)}

    first_batch = [sleep_row(field1=str(n)) for n in range(5)]
    second_batch = [sleep_row(field1=str(n)) for n in range(500)] + [
        sleep_row(field1="7", source_file="z.csv", received_at=datetime(2026, 1, 2)),
        sleep_row(field1="8", source_file="a.csv"),
        sleep_row(field1="1", person_id=2),
        sleep_row(field1="a|b", field2="c", line_no=0),
        sleep_row(field1="a", field2="b|c", line_no=0),
        sleep_row(notes="|"),
    ]
    ingest(warehouse, logs=make_logs(first_batch))
    with watching_shuffled_ids() as shuffle_counts:
        assert (
            ingest(warehouse, logs=make_logs(second_batch)).counts.rows_inserted_new
            == 498
        )
    assert sum(shuffle_counts) == 10
    accepted_df = filter_accepted(
        validate_deliveries(
            read_deliveries(spark, logs=make_logs(first_batch + second_batch))
        )
    )
    assert_rows(warehouse.bronze.read(), deduplicate_by_arrival(accepted_df).collect())


def test_quality_gate_shuffles_only_duplicate_ids(
    spark, warehouse, large_plans, monkeypatch
):
    def bronze_violations_spy(*args, **kwargs):
        violation_dfs.append(quality.bronze_violations(*args, **kwargs))
        return violation_dfs[-1]

    violation_dfs = []
    events = [bronze_row("sleep", "1/1/26") for _ in range(500)]
    duplicates = [events[0], events[0], events[1], events[2] | {"person_id": 2}]
    warehouse.bronze.append(make_df(spark, BRONZE, events + duplicates))
    monkeypatch.setattr(gate, "bronze_violations", bronze_violations_spy)
    result = gate.check_quality(warehouse)
    assert (result.row_counts["raw_events"], result.violations["unique_event_id"]) == (
        504,
        2,
    )
    assert count_shuffled_event_ids(*violation_dfs) <= 5
