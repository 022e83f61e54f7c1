"""Executor-side file listing and reading using PyArrow filesystems.

Spark's built-in file sources silently skip names that start with ``_`` and return no rows for empty
files. Both cases occur in exports and must be detected.
"""

import io
import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs

ENTRIES_PER_BATCH = 2000

_PERSON_FOLDER = re.compile(r"person_id=(-?[0-9]+)")


def _iter_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily if it is local. Arrow can only list remote folders eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def _iter_person_entries(
    filesystem: fs.FileSystem, folders: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, fs.FileInfo]]:
    for batch in folders:
        for row in batch.to_pylist():
            yield from (
                (row["person_id"], entry)
                for entry in _iter_entries(filesystem, row["folder"])
            )


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def list_person_folders(
    filesystem: fs.FileSystem, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's ``person_id=<n>`` subfolders as ``(person_id, folder)`` rows."""
    return _to_record_batches(
        {"person_id": int(match[1]), "folder": entry.path}
        for _, entry in _iter_person_entries(filesystem, folders)
        if not entry.is_file and (match := _PERSON_FOLDER.fullmatch(entry.base_name))
    )


def list_files(
    filesystem: fs.FileSystem, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the files for each ``(person_id, folder)`` row, non-recursively."""
    return _to_record_batches(
        {
            "person_id": person_id,
            "source_file": entry.base_name,
            "path": entry.path,
            "size": entry.size,
        }
        for person_id, entry in _iter_person_entries(filesystem, folders)
        if entry.is_file
    )


def _find_split_offset(stream: io.BufferedReader, offset: int, in_quotes: bool) -> int:
    """Return the first line start at or after ``offset``, or the next record start if ``in_quotes``."""
    if offset == 0:
        return 0
    stream.seek(offset - 1)
    stream.readline()
    while in_quotes and (line := stream.readline()):
        in_quotes = line.count(b'"') % 2 == 0
    return stream.tell()


def read_ranges(
    filesystem: fs.FileSystem, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each byte range, aligned to line or record boundaries, into a ``data`` column."""
    for batch in ranges:
        for row_index, row in enumerate(batch.to_pylist()):
            with io.BufferedReader(filesystem.open_input_file(row["path"])) as stream:
                start = _find_split_offset(stream, row["start"], row["starts_quoted"])
                end = _find_split_offset(stream, row["end"], row["ends_quoted"])
                stream.seek(start)
                data = pa.array([stream.read(end - start)], pa.binary())
            yield batch.slice(row_index, 1).append_column("data", data)
