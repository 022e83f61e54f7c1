"""Test every query's results and plans on sample, edge-case, single-domain and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from dayledger.errors import NoInputError
from dayledger.queries import sql
from dayledger.queries.catalog import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.builders import export_file_row, write_dataset
from tests.compare import assert_rows, physical_plan, run_sql, watching_writes

QUERIES_REQUIRING_CSV = {
    "run_all_from_files",
    "run_warehouse_reports",
    "ingest_csv_files",
    "ingest_rerun_metrics",
}
EMPTY_INPUT_ROW_COUNTS = {"sleep_regression": 4, "late_caffeine_adjusted_effect": 1}

INPUT_SCAN = re.compile(r"FileScan.*\.parquet\]")
MAX_INPUT_SCANS = {
    "caffeine_before_workout": 3,
    "feature_correlations": 4,
    "gold_daily_features": 4,
    "population_daily_trends": 6,
    "range_violations": 6,
    "silver_transform": 8,
    "workout_type_summary": 1,
}

# Cartesian and nested loop joins, Python UDFs, and single-partition sorts or windows.
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty = write_dataset(tmp_path_factory.mktemp("empty"), {})
    tables = generate_edge_case_tables(seed=2)
    sleep_tables = {name: tables[name] for name in ("silver_sleep", "sleep_log")}
    for name in ("raw_events", "unified_log"):
        sleep_tables[name] = [row for row in tables[name] if row["type"] == "sleep"]
    sleep_tables["export_files"] = [
        export_file_row("sleep.csv", "date,sleep_minutes\n1/1/26,400\n")
    ]
    sleep_only = write_dataset(tmp_path_factory.mktemp("sleep_only"), sleep_tables)
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "sleep_only": sleep_only,
        "empty": empty,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, dataset):
        spark.sparkContext.setLocalProperty("test.case", f"{name} on {dataset}")
        result_df = QUERIES[name](spark, folders[dataset])
        plan = "".join([*write_plans[f"{name} on {dataset}"], physical_plan(result_df)])
        return SimpleNamespace(
            plan=plan, columns=result_df.columns, rows=result_df.collect()
        )

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with watching_writes() as write_plans:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "sleep_only", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, folders, name, dataset):
    if dataset == "empty" and name in QUERIES_REQUIRING_CSV:
        assert isinstance(runs[name, dataset].exception(), NoInputError)
        return
    actual = runs[name, dataset].result()
    assert not UNSCALABLE_OPERATORS.search(actual.plan)
    if name in MAX_INPUT_SCANS:
        assert len(INPUT_SCAN.findall(actual.plan)) in range(
            1, MAX_INPUT_SCANS[name] + 1
        )
    if name in sql.names():
        expected_columns, expected_rows = run_sql(sql.statement(name), folders[dataset])
        assert actual.columns == expected_columns
        assert_rows(actual.rows, expected_rows)
    elif dataset == "empty":
        assert len(actual.rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
