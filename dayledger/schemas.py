"""Names, schemas and keys of the delivery and warehouse tables."""

from dataclasses import dataclass

# The seven canonical string columns that every input layout is mapped to.
CELLS = ("type", "date_raw", "time_raw", "field1", "field2", "field3", "notes")

# File metadata, available without reading the content.
FILE_COLUMNS = ("file_id", "person_id", "source_file", "received_at")

# Deduplication order: keep the first record per event when sorted by these columns, ascending.
ARRIVAL_ORDER = ("received_at", "source_file", "file_id", "record_no")

EVENT_KEY = ("person_id", "event_id")

# EVENT_KEY reordered for sorting: the hash comes first because it resolves most comparisons.
EVENT_SORT_KEY = ("event_id", "person_id")

DAY_KEY = ("person_id", "day")
FLAGS = ("low_sleep_flag", "late_caffeine_flag", "high_caffeine_flag")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (column names to SQL types) and primary key."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


def _log_spec(name: str, *cells: str) -> TableSpec:
    metadata_types = {
        "file_id": "bigint",
        "line_no": "bigint",
        "person_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp_ntz",
    }
    return TableSpec(name, metadata_types | _string_columns(*cells))


def _silver_spec(name: str, **domain_types: str) -> TableSpec:
    common_types = {"person_id": "bigint", "event_id": "string", "day": "date"}
    return TableSpec(name, common_types | domain_types, EVENT_KEY)


EXPORT_FILES = TableSpec(
    "export_files",
    {
        "file_id": "bigint",
        "person_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    ("file_id",),
)

# Log tables that arrive already split into columns, keyed by layout.
LOGS = {
    "unified": _log_spec("unified_log", *CELLS),
    "sleep": _log_spec("sleep_log", "date_raw", "sleep_minutes", "notes"),
    "caffeine": _log_spec(
        "caffeine_log", "timestamp_raw", "caffeine_mg", "source", "notes"
    ),
    "workout": _log_spec(
        "workout_log",
        "date_raw",
        "time_raw",
        "workout_type",
        "duration_minutes",
        "rpe",
        "notes",
    ),
    "nutrition": _log_spec(
        "nutrition_log", "date_raw", "calories", "protein_g", "notes"
    ),
}

# Caffeine exports from other apps and locales, whose timestamps need free-form parsing.
FREEFORM_CAFFEINE_LOG = TableSpec("freeform_caffeine_log", LOGS["caffeine"].types)

BRONZE = TableSpec(
    "raw_events",
    {
        "person_id": "bigint",
        **_string_columns("event_id", "source_file", *CELLS),
        "received_at": "timestamp_ntz",
    },
    EVENT_KEY,
)

QUARANTINE = TableSpec(
    "dead_rows",
    {"person_id": "bigint", **_string_columns("source_file", "reason", *CELLS)},
)

SILVER = {
    "sleep": _silver_spec("silver_sleep", time_in_bed_minutes="int", notes="string"),
    "caffeine": _silver_spec(
        "silver_caffeine", ts="timestamp_ntz", mg="double", source="string"
    ),
    "workout": _silver_spec(
        "silver_workout",
        ts="timestamp_ntz",
        workout_type="string",
        duration_minutes="double",
        rpe="double",
        notes="string",
    ),
    "nutrition": _silver_spec(
        "silver_nutrition", calories="double", protein_g="double"
    ),
}

DOMAINS = tuple(SILVER)

GOLD = TableSpec(
    "daily_features",
    {
        "person_id": "bigint",
        "day": "date",
        "sleep_minutes": "double",
        "sleep_entries": "bigint",
        "caffeine_mg_total": "double",
        "caffeine_entries": "bigint",
        "caffeine_after_2pm_mg": "double",
        "last_caffeine_hour": "double",
        "workout_minutes": "double",
        "workouts": "bigint",
        "avg_rpe": "double",
        "calories": "double",
        "protein_g": "double",
        "nutrition_entries": "bigint",
        **dict.fromkeys(FLAGS, "boolean"),
    },
    DAY_KEY,
)
