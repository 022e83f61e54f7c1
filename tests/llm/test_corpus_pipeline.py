"""Test the five pipeline stages end to end on known cases. All text and addresses are synthetic."""

import os
import subprocess
import sys
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from dayledger.llm.frames import store
from dayledger.llm.queries import read_table
from tests.llm.corpus import BLANK_TEXTS, random_words, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, NOISY = range(80), range(80, 110)
COPY, NEAR_COPY, LEAK, PRIVATE, LONG = range(110, 115)


def write_tables(spark, data_dir, docs, labels=(), benchmark_items=()):
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = Random(0)
    benchmark_text = " ".join(random_words(rng, 20))
    texts = [" ".join(random_words(rng, 150)) for _ in CLEAN]
    texts += [" | ".join(random_words(rng, 150)).upper() for _ in NOISY]
    texts += [texts[0], texts[1] + " w1 w2"]
    texts += [
        " ".join([*random_words(rng, 150), suffix])
        for suffix in (benchmark_text, "jo@example.org")
    ]
    texts += [" ".join(random_words(rng, 100_000)), *BLANK_TEXTS]
    docs = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], 0)
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[2], (None, " ".join(random_words(rng, 150)), "en", "a", None)]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, 110, 2)]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, benchmark_text)]
    )
    df = read_table(spark, data_dir, "documents")
    results = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        df = store(stage(spark, df, data_dir), name).rows
        results[name] = df.collect()
    return results


def get_dropped_doc_ids(stages, before_stage, after_stage):
    non_blank_ids = {
        row.doc_id for row in stages[before_stage] if row.text not in BLANK_TEXTS
    }
    return non_blank_ids - {row.doc_id for row in stages[after_stage]}


def test_each_filter_drops_only_expected_documents(stages):
    assert get_dropped_doc_ids(stages, "input", "quality_classifier") == set(NOISY)
    assert get_dropped_doc_ids(stages, "quality_classifier", "near_duplicates") == {
        COPY,
        NEAR_COPY,
    }
    assert [row.doc_id for row in stages["near_duplicates"]].count(2) == 1
    assert get_dropped_doc_ids(stages, "near_duplicates", "decontamination") == {LEAK}


def test_redaction_changes_only_personal_data(stages):
    before = {row.doc_id: row.text for row in stages["decontamination"]}
    after = {row.doc_id: row.text for row in stages["personal_data"]}
    assert after == before | {
        PRIVATE: before[PRIVATE].replace("jo@example.org", "<EMAIL>")
    }


def test_stages_preserve_columns_and_mixing_resamples_documents(stages):
    *upstream_results, mixed_rows = stages.values()
    columns = list(stages["input"][0].asDict())
    assert all(list(rows[0].asDict()) == columns for rows in upstream_results)
    assert list(mixed_rows[0].asDict()) == [*columns, "copy"]
    assert {row[:-1] for row in mixed_rows} < {
        tuple(row) for row in stages["personal_data"]
    }
    assert {row.copy for row in mixed_rows} == {1, 2, 3}


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_runs_as_script_without_library_on_executor_pythonpath(
    spark, sample_dir, tmp_path
):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    environment["PYSPARK_SUBMIT_ARGS"] = (
        "--conf spark.sql.shuffle.partitions=4 pyspark-shell"
    )
    command = [
        sys.executable,
        Path(corpus_pipeline.__file__).resolve(),
        sample_dir,
        "mix",
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert 600 < spark.read.parquet(str(tmp_path / "mix")).count() < 1100
