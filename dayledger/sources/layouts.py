"""The five export layouts, and layout detection from a file's name and header."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.schemas import DOMAINS

UNIFIED = "unified"

# Sentinel values for files that match none of the five layouts.
IGNORED = "ignored"
UNREADABLE = "unreadable"
UNSUPPORTED = "unsupported"


@dataclass(frozen=True)
class Layout:
    """A mapping from canonical columns to header names, plus the required header names.

    If a layout has no ``type`` column, its name is used as the record type.
    """

    headers: dict[str, str]
    required: tuple[str, ...]


LAYOUTS = {
    UNIFIED: Layout(
        headers={
            "type": "type",
            "date_raw": "date",
            "time_raw": "time",
            "field1": "field1",
            "field2": "field2",
            "field3": "field3",
            "notes": "notes",
        },
        required=("type", "date", "time", "field1", "field2", "field3", "notes"),
    ),
    "sleep": Layout(
        headers={"date_raw": "date", "field1": "sleep_minutes", "notes": "notes"},
        required=("date", "sleep_minutes"),
    ),
    # date_raw holds the full timestamp until validation splits it into a date and a time.
    "caffeine": Layout(
        headers={
            "date_raw": "timestamp",
            "field1": "caffeine_mg",
            "field2": "source",
            "notes": "notes",
        },
        required=("timestamp", "caffeine_mg"),
    ),
    "workout": Layout(
        headers={
            "date_raw": "date",
            "time_raw": "time",
            "field1": "workout_type",
            "field2": "duration_minutes",
            "field3": "rpe",
            "notes": "notes",
        },
        required=("date", "duration_minutes"),
    ),
    "nutrition": Layout(
        headers={
            "date_raw": "date",
            "field1": "calories",
            "field2": "protein_g",
            "notes": "notes",
        },
        required=("date", "calories", "protein_g"),
    ),
}


def is_export_name(source_file: Column) -> Column:
    """Check that a file name has a lowercase ``.csv`` extension and no directory component."""
    return source_file.endswith(".csv") & ~source_file.contains("/")


def _has_required_columns(names: Column, layout: str) -> Column:
    return F.size(F.array_except(F.lit(list(LAYOUTS[layout].required)), names)) == 0


def layout_of(source_file: Column, names: Column) -> Column:
    """Detect a file's layout from its name and normalized header ``names`` (null if unreadable).

    The unified layout matches any export name. A domain file must be named after its domain.
    """
    layout = (
        F.when(~is_export_name(source_file), IGNORED)
        .when(names.isNull(), UNREADABLE)
        .when(_has_required_columns(names, UNIFIED), UNIFIED)
    )
    for domain in DOMAINS:
        filename_matches = F.lower(source_file) == f"{domain}.csv"
        layout = layout.when(
            filename_matches & _has_required_columns(names, domain), domain
        )
    return layout.otherwise(UNSUPPORTED)


def renamed_layout_of(source_file: Column, names: Column) -> Column:
    """The layout of a file that only its name, such as ``Sleep (1).csv``, makes unsupported.

    Every other file is ignored, since the regular load deals with it.
    """
    layout = F.when(layout_of(source_file, names) != UNSUPPORTED, IGNORED)
    for domain in DOMAINS:
        filename_matches = F.lower(source_file).startswith(domain)
        layout = layout.when(
            filename_matches & _has_required_columns(names, domain), domain
        )
    return layout.otherwise(IGNORED)


def cell_position(cell: str, layout: Column, names: Column) -> Column:
    """Return a canonical column's zero-based index in a record, or null if the file lacks it.

    For duplicate header names, the last occurrence is used.
    """
    map_entries = (
        f"'{name}', '{spec.headers[cell]}'"
        for name, spec in LAYOUTS.items()
        if cell in spec.headers
    )
    header = F.try_element_at(F.expr(f"map({', '.join(map_entries)})"), layout)
    position_from_end = F.array_position(F.reverse(names), header)
    return F.when(position_from_end > 0, F.size(names) - position_from_end).cast("int")
