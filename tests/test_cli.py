"""Command-line interface tests. All logs are synthetic."""

from dayledger.cli import main
from tests.builders import write_files

ONE_NIGHT_FILES = {"sleep.csv": "date,sleep_minutes\n2026-01-01,450\n"}


def test_stages_can_run_individually(spark, tmp_path, capsys):
    exports_dir = str(write_files(tmp_path / "in", ONE_NIGHT_FILES))
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(["ingest", warehouse_dir, "--csv", exports_dir, "--person-id", "7"]) == 0
    )
    assert main(["dashboard", warehouse_dir]) == 1
    assert "no Gold export" in capsys.readouterr().err
    for stage in ("silver", "gold", "quality", "audit-export", "counts", "compact"):
        assert main([stage, warehouse_dir]) == 0
    capsys.readouterr()
    assert main(["dashboard", warehouse_dir, "--person-id", "7"]) == 0
    assert "7.5" in capsys.readouterr().out
    output_path = str(tmp_path / "answer")
    statement = "SELECT time_in_bed_minutes FROM sleep"
    assert main(["sql", warehouse_dir, statement, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).collect() == [(450,)]


def test_quality_gate_failure_reports_check_name_and_exits_nonzero(
    warehouse, awkward_dir, capsys
):
    assert main(["adopt", warehouse.location, awkward_dir]) == 0
    assert main(["run", warehouse.location, "--tables", awkward_dir]) == 1
    assert "failed at unique_event_id" in capsys.readouterr().err
    assert main(["repair", warehouse.location]) == 0
    assert main(["quality", warehouse.location]) == 1
    assert "failed at sleep_range" in capsys.readouterr().err


def test_stream_and_catch_up_publish_before_quality_checks_run(
    warehouse, awkward_dir, capsys
):
    assert main(["stream", warehouse.location, "domain-ingest", awkward_dir]) == 0
    assert main(["catch-up", warehouse.location]) == 1
    assert "failed at sleep_range" in capsys.readouterr().err
    assert warehouse.export.read().count() == warehouse.gold.read().count() > 0


def test_run_without_input_fails(warehouse, capsys):
    assert main(["run", warehouse.location]) == 1
    assert "Neither CSV exports nor logs" in capsys.readouterr().err


def test_lists_and_runs_named_queries(spark, awkward_dir, capsys):
    assert main(["queries"]) == 0
    assert "layer_counts: How many rows" in capsys.readouterr().out
    assert main(["query", "layer_counts", awkward_dir]) == 0
    assert "silver_workout" in capsys.readouterr().out


def test_reports_query_warehouse_built_by_run_command(warehouse, tmp_path, capsys):
    files = ONE_NIGHT_FILES | {
        "caffeine.csv": "timestamp,caffeine_mg\nJan 1 2026 at 4pm,95\n"
    }
    exports_dir = str(write_files(tmp_path / "in", files))
    assert main(["report", warehouse.location, "late_caffeine_days"]) == 1
    assert "has no table silver_sleep" in capsys.readouterr().err
    assert (
        main(["run", warehouse.location, "--csv", exports_dir, "--read-free-form"]) == 0
    )
    assert main(["report", warehouse.location, "late_cofee"]) == 1
    assert "no report 'late_cofee'" in capsys.readouterr().err
    assert main(["report", warehouse.location, "late_caffeine_days"]) == 0
    assert "95.0" in capsys.readouterr().out
    assert main(["seen", warehouse.location, "--csv", exports_dir]) == 1
    assert main(["key-filter", warehouse.location]) == 0
    assert (
        main(["seen", warehouse.location, "--csv", exports_dir, "--read-free-form"])
        == 0
    )
    assert capsys.readouterr().out.count("true") == 2
    assert main(["erase", warehouse.location, "0"]) == 0
    assert warehouse.export.read().isEmpty()


def test_saved_model_scores_days_added_by_silver_stream(
    spark, warehouse, awkward_dir, tmp_path, capsys
):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    score_args = [
        "score",
        warehouse.location,
        model_path,
        "--since",
        "2026-01-01",
        "--output",
        scores_path,
    ]
    assert main(["adopt", warehouse.location, awkward_dir]) == 0
    assert main(score_args) == 1
    assert "no model at" in capsys.readouterr().err
    assert main(["train", warehouse.location, model_path]) == 0
    exports_dir = str(write_files(tmp_path / "in", ONE_NIGHT_FILES))
    assert (
        main(["ingest", warehouse.location, "--csv", exports_dir, "--person-id", "77"])
        == 0
    )
    assert main(["stream", warehouse.location, "silver"]) == 0
    assert main(score_args) == 0
    (new_person_row,) = (
        spark.read.parquet(scores_path).where("person_id = 77").collect()
    )
    assert new_person_row.low_sleep is False and 0 < new_person_row.probability < 1
