"""Results are unchanged when shuffle output is lost and recomputed mid-job."""

import pytest

import corpus_pipeline
from dayledger.llm import queries
from tests.compare import assert_rows
from tests.faults import losing_executors


@pytest.mark.parametrize(
    "query",
    [
        queries.backoff_scores,
        queries.nearest_neighbours,
        queries.archived_pages,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, query):
    expected = query(spark, sample_dir).collect()
    with losing_executors(spark) as injected_faults:
        result = query(spark, sample_dir).collect()
    assert injected_faults
    assert_rows(result, expected)
