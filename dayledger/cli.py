"""Turn sleep, caffeine, workout and nutrition logs into validated daily features."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.analytics import dashboard
from dayledger.errors import DayledgerError, QualityError
from dayledger.execution import row_counts
from dayledger.operators.bloom import KEY_FILTER, with_maybe_stored
from dayledger.operators.quality import check_export_invariants
from dayledger.operators.screening import filter_accepted, validate_deliveries
from dayledger.plans.erasure import erase
from dayledger.plans.gate import check_quality
from dayledger.plans.ingest import ingest, replay_renamed_files
from dayledger.plans.maintenance import repair_bronze, store_key_filter, compact_tables
from dayledger.plans.pipeline import catch_up, run_all
from dayledger.plans.publish import publish
from dayledger.plans.scoring import score_loaded_days, store_low_sleep_model
from dayledger.plans.transform import transform
from dayledger.queries.by_name import run_report
from dayledger.queries.catalog import QUERIES
from dayledger.rules import Spellings
from dayledger.schemas import EVENT_KEY, EXPORT_FILES, FREEFORM_CAFFEINE_LOG, LOGS
from dayledger.session import build_session
from dayledger.sources.csv_folders import CsvFolder
from dayledger.sources.dataset import Dataset
from dayledger.sources.deliveries import Exports, Logs, read_deliveries
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming.jobs import STREAMS, start_job
from dayledger.streaming.runner import await_streams

Command = Callable[[Warehouse, Namespace], None]


def _read_inputs(spark: SparkSession, args: Namespace) -> tuple[Exports, Logs]:
    exports = [CsvFolder(folder, args.person_id) for folder in args.csv]
    if not args.tables:
        return exports, {}
    dataset = Dataset(spark, args.tables)
    export_tables = [dataset.read(EXPORT_FILES)] if dataset.has(EXPORT_FILES) else []
    logs = {
        name: dataset.read(spec) for name, spec in LOGS.items() if dataset.has(spec)
    }
    if args.spellings is Spellings.FREE_FORM and dataset.has(FREEFORM_CAFFEINE_LOG):
        freeform_log = dataset.read(FREEFORM_CAFFEINE_LOG)
        logs["caffeine"] = (
            logs["caffeine"].union(freeform_log) if "caffeine" in logs else freeform_log
        )
    return exports + export_tables, logs


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run ingest, silver, gold and quality in order."""
    exports, logs = _read_inputs(warehouse.spark, args)
    report = run_all(
        warehouse, exports, logs, run_id=args.run_id, spellings=args.spellings
    )
    report.verdict.enforce()


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load new events into Bronze and quarantine rejected records."""
    ingest(
        warehouse,
        *_read_inputs(warehouse.spark, args),
        run_id=args.run_id,
        spellings=args.spellings,
    )


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """Parse all Bronze events into typed records and upsert them into Silver."""
    transform(warehouse, args.spellings)


def _gold(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild the daily features and their CSV export."""
    publish(warehouse)


def _quality(warehouse: Warehouse, _args: Namespace) -> None:
    """Run the quality gate."""
    check_quality(warehouse).enforce()


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update Silver and Gold with new events, then export and run quality checks."""
    catch_up(warehouse, args.spellings).enforce()


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Reprocess exports that were rejected only for a dated or numbered file name."""
    exports, _ = _read_inputs(warehouse.spark, args)
    print(f"recovered events: {replay_renamed_files(warehouse, exports).count()}")


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that processes new files in the input tables."""
    await_streams(start_job(args.job, warehouse, args.tables, args.every), warehouse)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement on the warehouse's tables."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named report or model on the warehouse, and store its result there."""
    _write_or_show(run_report(warehouse, args.report), args)


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save the low-sleep model."""
    store_low_sleep_model(warehouse, args.model, args.before).show(truncate=False)


def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Score loaded days with a saved low-sleep model."""
    _write_or_show(score_loaded_days(warehouse, args.model, args.since), args)


def _key_filter(warehouse: Warehouse, _args: Namespace) -> None:
    """Save a Bloom filter of Bronze event keys for the seen command."""
    store_key_filter(warehouse)


def _seen(warehouse: Warehouse, args: Namespace) -> None:
    """Use the saved Bloom filter to flag incoming events that may already be in Bronze."""
    key_filter = warehouse.table(KEY_FILTER)
    if not key_filter.exists():
        raise DayledgerError(
            "There is no key filter. Run the key-filter command first."
        )
    deliveries = read_deliveries(warehouse.spark, *_read_inputs(warehouse.spark, args))
    event_keys = (
        filter_accepted(validate_deliveries(deliveries, args.spellings))
        .select(*EVENT_KEY)
        .distinct()
    )
    _write_or_show(with_maybe_stored(event_keys, key_filter.read()), args)


def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Print one person's dashboard from the CSV export."""
    features = warehouse.export.read().where(F.col("person_id") == args.person_id)
    for view in (
        dashboard.summary,
        dashboard.trends,
        dashboard.flag_report,
        dashboard.preview,
    ):
        print(view.__name__)
        view(features).drop("person_id").show(args.rows, truncate=False)


def _counts(warehouse: Warehouse, _args: Namespace) -> None:
    """Print the row count of each layer."""
    row_counts({name: table.read() for name, table in warehouse.layers.items()}).show()


def _audit_export(warehouse: Warehouse, _args: Namespace) -> None:
    """Check the CSV export for duplicate days, negative metrics and invalid flags."""
    failures = (
        check_export_invariants(warehouse.export.read_text())
        .where("NOT passed")
        .collect()
    )
    if failures:
        messages = (
            f"{row.check_name} of {row.column_name} ({row.violations})"
            for row in failures
        )
        raise QualityError(f"The export fails {', '.join(messages)}")
    print("export audit passed")


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a warehouse from existing Parquet tables without copying them."""
    dataset = Dataset(warehouse.spark, args.tables)
    existing_specs = [
        table.spec for table in warehouse.layers.values() if dataset.has(table.spec)
    ]
    warehouse.adopt(dataset, *existing_specs)
    print(f"adopted: {', '.join(spec.name for spec in existing_specs) or 'nothing'}")


def _repair(warehouse: Warehouse, _args: Namespace) -> None:
    """Rewrite Bronze to deduplicate its events."""
    print(f"events that were repeated: {repair_bronze(warehouse).count()}")


def _compact(warehouse: Warehouse, _args: Namespace) -> None:
    """Compact each table into a single version and print the obsolete folders."""
    print(*compact_tables(warehouse), sep="\n")


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase data for the specified or inactive people, or resume an interrupted erasure."""
    if remaining := erase(warehouse, args.people, args.dormant_since).remaining_folders:
        print(*remaining, sep="\n")
        raise DayledgerError(
            "The erasure is complete only once the listed folders are removed"
        )


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Build parent parsers for the options shared between commands."""
    names = (
        "warehouse",
        "person",
        "inputs",
        "retry",
        "spellings",
        "model",
        "rows",
        "output",
    )
    parsers = {name: ArgumentParser(add_help=False) for name in names}
    parsers["warehouse"].add_argument("warehouse", help="the warehouse's folder or URI")
    parsers["person"].add_argument(
        "--person-id", type=int, default=0, help="whose data this is (default: 0)"
    )
    parsers["inputs"].add_argument(
        "--csv",
        action="append",
        default=[],
        metavar="FOLDER",
        help="CSV exports; may be repeated",
    )
    parsers["inputs"].add_argument(
        "--tables", metavar="FOLDER", help="export_files and *_log Parquet tables"
    )
    parsers["retry"].add_argument(
        "--run-id", help="repeat it in a retry, to log rejects only once"
    )
    for flag, formats, examples in (
        ("--read-24-hour-times", Spellings.WITH_24_HOUR_TIMES, "times such as 18:30"),
        (
            "--read-free-form",
            Spellings.FREE_FORM,
            "those, and such as 'Sept 4th, 2025 at 6pm'",
        ),
    ):
        parsers["spellings"].add_argument(
            flag,
            dest="spellings",
            action="store_const",
            const=formats,
            default=Spellings.FIXED,
            help=f"also read {examples}",
        )
    parsers["model"].add_argument("model", help="the model's folder or URI")
    parsers["rows"].add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    parsers["output"].add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder as Parquet",
    )
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dayledger", description=__doc__)
    parser.set_defaults(spellings=Spellings.FIXED)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, command: Command, *groups: str) -> ArgumentParser:
        parents = [parent_parsers[group] for group in ("warehouse", *groups)]
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, "inputs", "person", "retry", "spellings")
    add_command("ingest", _ingest, "inputs", "person", "retry", "spellings")
    add_command("silver", _silver, "spellings")
    add_command("gold", _gold)
    add_command("quality", _quality)
    add_command("catch-up", _catch_up, "spellings")
    add_command("replay", _replay, "inputs", "person")
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "tables",
        nargs="?",
        help="the input tables; without them, silver follows its own Bronze",
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up once and end"
    )
    add_command("sql", _sql, "rows", "output").add_argument("statement")
    add_command("report", _report, "rows", "output").add_argument(
        "report", metavar="NAME"
    )
    train = add_command("train", _train, "model")
    train.add_argument(
        "--before", type=date.fromisoformat, default=date.today(), metavar="DAY"
    )
    score = add_command("score", _score, "model", "rows", "output")
    score.add_argument("--since", type=date.fromisoformat, required=True, metavar="DAY")
    add_command("key-filter", _key_filter)
    add_command("seen", _seen, "inputs", "person", "spellings", "rows", "output")
    add_command("dashboard", _dashboard, "person", "rows")
    add_command("counts", _counts)
    add_command("audit-export", _audit_export)
    add_command("adopt", _adopt).add_argument(
        "tables", help="the folder of the existing tables"
    )
    add_command("repair", _repair)
    add_command("compact", _compact)
    erasure = add_command("erase", _erase)
    erasure.add_argument("people", nargs="*", type=int, metavar="PERSON_ID")
    erasure.add_argument("--dormant-since", type=date.fromisoformat, metavar="DAY")
    query = subparsers.add_parser(
        "query",
        parents=[parent_parsers["rows"], parent_parsers["output"]],
        help="Run a named query.",
    )
    query.add_argument("query", choices=QUERIES, metavar="NAME")
    query.add_argument("tables", help="the folder of the tables, which is only read")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _configure_logging() -> None:
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("dayledger").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job or the quality gate fails."""
    args = _build_parser().parse_args(argv)
    if args.name == "queries":
        print(
            *(f"{name}: {query.__doc__}" for name, query in QUERIES.items()), sep="\n"
        )
        return 0
    _configure_logging()
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.name == "query":
            _write_or_show(QUERIES[args.query](spark, args.tables), args)
        else:
            args.command(Warehouse(spark, args.warehouse), args)
    except DayledgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
