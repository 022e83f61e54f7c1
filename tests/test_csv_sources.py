"""Tests for reading CSV from tables and folders. The malformed files are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from dayledger.errors import NoInputError
from dayledger.execution import create_summary_df
from dayledger.functions import csv_text
from dayledger.operators.screening import validate_deliveries
from dayledger.schemas import CELLS, EXPORT_FILES
from dayledger.sources import file_access
from dayledger.sources.csv_files import RECORDS_PER_SLICE, route_files
from dayledger.sources.csv_folders import CsvFolder
from dayledger.sources.deliveries import read_deliveries
from tests.awkward import generate_edge_case_tables
from tests.builders import make_df, export_file_row, write_files
from tests.compare import assert_rows

SLEEP_CSV = "date,sleep_minutes\n2026-01-01,480\n"
UNIFIED_HEADER = "type,date,time,field1,field2,field3,notes\n"


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character; return None if quoting is invalid."""
    records = []
    cells = []
    cell = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        remaining, step = text[pos:], 1
        if state == "quoted":
            if not remaining:
                return None
            if remaining[0] == '"' and not remaining.startswith('""'):
                state = "closed"
            else:
                cell = cell + remaining[0]
                step = 2 if remaining[0] == '"' else 1
        elif remaining.startswith(","):
            cells, cell, state = [*cells, cell], "", "start"
        elif not remaining or remaining.startswith(("\n", "\r\n")):
            if cells or state != "start":
                records.append([*cells, cell])
            cells, cell, state = [], "", "start"
        elif remaining[0] == '"' and state == "start":
            state = "quoted"
        elif remaining[0] == '"' or state == "closed":
            return None
        else:
            cell, state = cell + remaining[0], "plain"
        pos += step
    return records


def test_csv_parsing_matches_reference_for_all_short_inputs(spark):
    texts = [
        "".join(chars) for size in range(8) for chars in product('a,"\r\n', repeat=size)
    ]
    text = F.col("text")
    records = F.transform(
        csv_text.split_records(text),
        lambda record: F.transform(csv_text.split_cells(record), csv_text.unquote),
    )
    parsed_df = create_summary_df(spark, [(t,) for t in texts], "text string").select(
        text, F.when(csv_text.is_well_quoted(text), records)
    )
    assert [
        row for row in parsed_df.collect() if row[1] != reference_parse_csv(row[0])
    ] == []


def test_route_files_detects_layout_and_counts_records(spark):
    cases = [
        ("Sleep.csv", '\ufeff\n"Sleep_Minutes", DATE\t,x\r\n\r\n1,2\r\n', "sleep", 1),
        ("sleep.csv", UNIFIED_HEADER, "unified", 0),
        ("sleep_2026.csv", SLEEP_CSV, "unsupported", 1),
        ("sleep.csv", "date;sleep_minutes\n", "unsupported", 0),
        ("caffeine.csv", SLEEP_CSV, "unsupported", 1),
        ("sleep.CSV", SLEEP_CSV, "ignored", None),
        ("old/sleep.csv", SLEEP_CSV, "ignored", None),
        ("sleep.csv", None, "unreadable", None),
        ("sleep.csv", "\ufeff\r\n\n", "unreadable", None),
        ("sleep.csv", SLEEP_CSV + '2026-01-02,4"80\n', "unreadable", None),
    ]
    files = [
        export_file_row(name, content, file_id=n)
        for n, (name, content, *_) in enumerate(cases)
    ]
    routed_df = route_files(make_df(spark, EXPORT_FILES, files))
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_rows(routed_df.select("file_id", "layout", "record_count"), expected)


def read_records(spark, exports):
    return validate_deliveries(read_deliveries(spark, exports)).where("is_record")


def test_columns_are_mapped_by_header_per_file(spark):
    files = [
        export_file_row(
            "workout.csv",
            'notes,duration_minutes,date,Notes\nold,30,1/2/26,"a,""b""\nc"\n',
        ),
        export_file_row(
            "workout.csv", "date,duration_minutes,rpe\n1/3/26,45\n1/4/26,50,7,\n"
        ),
    ]
    records_df = read_records(spark, make_df(spark, EXPORT_FILES, files))
    assert_rows(
        records_df.select("record_no", "reason", *CELLS),
        [
            (1, None, "workout", "1/2/26", "", "", "30", "", 'a,"b"\nc'),
            (1, None, "workout", "1/3/26", "", "", "45", "", ""),
            (2, "Too many fields", "workout", "1/4/26", "", "", "50", "7", ""),
        ],
    )


def test_large_file_preserves_record_numbers_and_long_cells(spark):
    note = 'a "quoted" word,\n' * 20_000 + "end"
    record_count = 2 * RECORDS_PER_SLICE + 500
    lines = [f"1/1/26,{n}" for n in range(1, record_count + 1)]
    content = (
        "\n".join(["date,sleep_minutes,notes", *lines])
        + ',"'
        + note.replace('"', '""')
        + '"'
    )
    records_df = read_records(
        spark, make_df(spark, EXPORT_FILES, [export_file_row("sleep.csv", content)])
    )
    expected = [
        (n, str(n), note if n == record_count else "")
        for n in range(1, record_count + 1)
    ]
    assert_rows(records_df.select("record_no", "field1", "notes"), expected)


@pytest.mark.parametrize("range_bytes", [7, 100, 1 << 20])
def test_folder_source_matches_table_source(spark, tmp_path, range_bytes):
    files = [
        file
        for file in generate_edge_case_tables(seed=2)["export_files"]
        if file["content"] is not None
    ]
    newlines = "\n" * 300
    files += [
        export_file_row("sleep.csv", newlines),
        export_file_row(
            "sleep.csv", f'{newlines}date,"x\n\ny",sleep_minutes\n1/1/26,"{newlines}"'
        ),
        export_file_row("sleep.csv", SLEEP_CSV + 'a"b\n' + SLEEP_CSV * 9 + 'c"d\n'),
    ]
    files = [file | {"person_id": n} for n, file in enumerate(files)]
    write_files(
        tmp_path,
        {f"person_id={f['person_id']}/{f['source_file']}": f["content"] for f in files},
    )

    def collect_deliveries(exports):
        deliveries_df = read_deliveries(spark, exports).where("layout != 'ignored'")
        return deliveries_df.drop("file_id", "received_at").collect()

    folder_rows = collect_deliveries(CsvFolder(tmp_path, range_bytes=range_bytes))
    assert_rows(folder_rows, collect_deliveries(make_df(spark, EXPORT_FILES, files)))


@pytest.mark.parametrize("range_bytes", [16, 1 << 20])
def test_folder_source_lists_all_top_level_csv_files(spark, tmp_path, range_bytes):
    files = {
        "_sync 50%+é.csv": UNIFIED_HEADER,
        "empty.csv": "",
        "sleep.csv": SLEEP_CSV.encode() + b"2026-01-02,\xff\n",
        "notes.txt": SLEEP_CSV,
        "older/sleep.csv": SLEEP_CSV,
    }
    location = write_files(tmp_path, files).as_uri()
    deliveries_df = read_deliveries(
        spark, CsvFolder(location, person_id=7, range_bytes=range_bytes)
    )
    assert_rows(
        deliveries_df.select("person_id", "source_file", "layout"),
        [
            (7, "_sync 50%+é.csv", "unified"),
            (7, "empty.csv", "unreadable"),
            (7, "sleep.csv", "unreadable"),
        ],
    )


def test_missing_folder_raises_no_input_error(spark, tmp_path):
    with pytest.raises(NoInputError, match="not a folder"):
        read_deliveries(spark, tmp_path / "nowhere")


def test_listing_batches_many_accounts_and_one_skewed_account(spark, tmp_path):
    files = {
        f"person_id={person_id}/sleep.csv": SLEEP_CSV for person_id in range(1, 2500)
    }
    write_files(
        tmp_path, files | {f"person_id=0/{n}.csv": UNIFIED_HEADER for n in range(4500)}
    )
    files_df = read_deliveries(spark, tmp_path).where("NOT is_record")
    assert files_df.selectExpr("count(*)", "count(DISTINCT person_id)").first() == (
        6999,
        2500,
    )
    for list_fn, folder, batch_sizes in (
        (file_access.list_person_folders, tmp_path, [2000, 500]),
        (file_access.list_files, tmp_path / "person_id=0", [2000, 2000, 500]),
    ):
        input_batch = pa.record_batch({"person_id": [0], "folder": [str(folder)]})
        assert [
            len(batch) for batch in list_fn(fs.LocalFileSystem(), [input_batch])
        ] == batch_sizes
