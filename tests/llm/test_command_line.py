"""Test running an operator by name from the command line."""

import pytest
from pyspark.errors import AnalysisException

from dayledger.llm import __main__ as command_line
from dayledger.llm import sql
from tests.llm.corpus import assert_matches_sql


def test_writes_report_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "report")
    command_line.main(["contamination_report", sample_dir, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(["personal_data_report", sample_dir, output_path])
    report_df = spark.read.parquet(output_path)
    assert_matches_sql(report_df, sql.statement("contamination_report"), sample_dir)
