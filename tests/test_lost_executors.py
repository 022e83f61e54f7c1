"""Test that rows and counters are unchanged when shuffle output is lost and recomputed mid-job."""

import pytest

from dayledger.queries import sql
from dayledger.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.faults import losing_executors


@pytest.mark.parametrize(
    "name",
    [
        "run_all_incremental",
        "ingest_rerun_metrics",
        "silver_transform",
        "gold_incremental_refresh",
    ],
)
def test_job_matches_reference_sql_after_executor_loss(spark, sample_dir, name):
    with losing_executors(spark) as injected_faults:
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), sql.statement(name), sample_dir
        )
    assert injected_faults
