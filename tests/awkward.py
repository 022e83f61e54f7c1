"""Generate a random dataset dense in edge cases. All data, including corrupt text, is synthetic."""

import hashlib
from datetime import date, datetime, timedelta
from random import Random

from dayledger.schemas import CELLS, LOGS

PEOPLE = [-5, 0, 1, 1, 1, 1, 2, 3, 2**62]

# Covers both DST transitions, a leap day, a year boundary and dates in the wrong year.
DAYS = [
    *(date(2025, 3, 1) + timedelta(days=n) for n in range(16)),
    *(date(2024, 11, n) for n in (2, 3, 4)),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2019, 12, 31),
]
TYPES = ["sleep", "caffeine", "workout", "nutrition"] * 3 + [
    " SLEEP\t",
    "Caffeine",
    "mood",
]
DATES = [
    *("2025-03-08", "2025-03-09", "2025-3-9", "3/9/25", "03/09/2025", "2024-11-03") * 3,
    *(
        "2/29/24",
        "12/31/69",
        "1/1/68",
        " 2025-03-10\u00a0",
        "2/29/25",
        "2025-13-01",
        "0000-01-01",
    ),
    *("25-3-9", "2025/03/09", "3/9/025", "２０２５-03-09", "yesterday", "2025-03-09|x"),
]
TIMES = [
    *("2:30 AM", "01:59 PM", "2:00 pm", "12:00 AM", "12:5  Pm", " 11:59 PM ", "1:30 AM")
    * 2,
    *("18:30", "14:00", "9:15") * 2,
    *(
        "0:05",
        "24:00",
        "6:30PM",
        "13:00 PM",
        "0:30 AM",
        "6:60 AM",
        "6:30\u202fPM",
        "7:5",
    ),
]
CLOCK_SUFFIXES = [
    *(
        "",
        " 2:30",
        "T14:00:00Z",
        " 01:59 PM",
        " 2:00:59.5 pm",
        "T23:59-07:00",
        " 12:00 AM+01:00",
    ),
    *(
        " 24:00",
        " 13:00 PM",
        "  9:00",
        " 9:5",
        " 9:00:60",
        "T",
        " 9:00 +01:00",
        " 0:00 AM",
    ),
]
NUMBERS = [
    *(
        "95",
        "150.5",
        "300",
        "301",
        "359",
        "360",
        "420.5",
        "421.5",
        "0",
        "-40",
        "+7",
        ".5",
    )
    * 2,
    *(
        "5.",
        "2.4e2",
        " 45 ",
        "1e9",
        "3e9",
        "1e999",
        "1,850",
        "120g",
        "5d",
        "0x10",
        "Infinity",
        ".",
    ),
]
FREE_FORM = [
    None,
    "Sun, March 9th 2025 at 6pm",
    "13.3.25",
    "20250309t18:00 UTC",
    "Feb 30 2025",
]
TEXTS = [
    "tea",
    " Tea",
    "TEA",
    "a|b",
    "|",
    "x,y",
    'say "hi"',
    "two\nlines",
    "眠い",
    "café ok",
    "\\",
]
NULL_LIKE_VALUES = [None, "", " ", "NA", "NA ", "n/a", "#N/A N/A", "\u3000\t"]
AMOUNTS = [
    None,
    0.0,
    -30.0,
    0.5,
    30.0,
    45.5,
    60.0,
    60.0,
    150.0,
    150.0,
    300.0,
    600.0,
    601.0,
    1201.0,
]


class _RowGenerator(Random):
    def cell(self, column: str) -> str | None:
        column = column.strip().lower().removesuffix("_raw")
        if self.random() < 0.08:
            return self.choice(NULL_LIKE_VALUES)
        if column == "timestamp":
            return self.choice(DATES) + self.choice(
                CLOCK_SUFFIXES[: self.choice([7, 7, 15])]
            )
        values_by_column = {"type": TYPES, "date": DATES, "time": TIMES}
        values_by_column |= dict.fromkeys(("notes", "source", "workout_type"), TEXTS)
        return self.choice(values_by_column.get(column, NUMBERS))

    def file(self, file_id: int, name: str) -> dict:
        offset = timedelta(
            minutes=15 * self.randrange(30), microseconds=self.choice([0, 0, 0, 1])
        )
        return {
            "file_id": file_id,
            "person_id": self.choice(PEOPLE),
            "source_file": name,
            "received_at": datetime(2025, 3, self.choice([9, 9, 10, 20])) + offset,
        }

    def csv_line(self, cells: list[str | None]) -> str:
        texts = (cell or "" for cell in cells)
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(',"\n') or self.random() < 0.1
                else text
            )
            for text in texts
        )

    def export(self, file_id: int) -> dict:
        layout, spec = self.choice(list(LOGS.items()))
        header = [column.removesuffix("_raw") for column in spec.columns[5:]]
        header += self.choice([[], [], ["extra"], [" NOTES"], ["it's, odd"]])
        self.shuffle(header)
        header = [self.choice([name, name, f" {name.title()}\t"]) for name in header]
        header = header[self.choice([0, 0, 0, 1]) :]
        rows = [[self.cell(name) for name in header] for _ in range(self.randrange(9))]
        rows = [self.choice([row] * 8 + [row[:-2], [*row, ""], []]) for row in rows]
        newline = self.choice(["\n", "\r\n"])
        text = newline.join(map(self.csv_line, [header, *rows])) + self.choice(
            ["", newline]
        )
        edge_cases = ["\ufeff" + text, "\n" + text, text + '"cut', "", None]
        text = self.choice([text] * 12 + edge_cases)
        names = [f"{layout}.csv"] * 8 + [
            f"{layout.upper()}.csv",
            f"{layout.title()} (1).csv",
        ]
        names += [
            f"{layout}_2025.csv",
            f"old/{layout}.csv",
            f"{layout}.CSV",
            "_é+%s.csv",
        ]
        return self.file(file_id, self.choice(names)) | {"content": text}

    def log(self, layout: str, first_file_id: int) -> list[dict]:
        rows = []
        for file_id in range(first_file_id, first_file_id + 40):
            file = self.file(
                file_id, self.choice(["a.csv", "B.csv", "é.csv", "😴.csv", "￥.csv"])
            )
            for line_no in range(1, self.randrange(2, 12)):
                cells = {
                    column: self.cell(column) for column in LOGS[layout].columns[5:]
                }
                cells = self.choice(rows) if rows and self.random() < 0.3 else cells
                rows += [cells | file | {"line_no": line_no}] * self.choice(
                    [1, 1, 1, 2]
                )
        return rows

    def bronze(self, unified_rows: list[dict]) -> list[dict]:
        events = {}
        for row in self.sample(unified_rows, len(unified_rows) // 2):
            for overrides in self.choice([[{}], [{}], [{}, {"notes": "edited"}]]):
                cells = {column: row[column] or "" for column in CELLS} | overrides
                event_id = hashlib.sha256("|".join(cells.values()).encode()).hexdigest()
                events[row["person_id"], event_id] = (
                    row | cells | {"event_id": event_id}
                )
        return [
            event for event in events.values() for _ in range(self.choice([1, 1, 1, 3]))
        ]

    def silver(self, bronze_rows: list[dict]) -> list[dict]:
        keys = sorted(
            {
                (row["person_id"], row["event_id"])
                for row in self.sample(bronze_rows, 60)
            }
        )
        keys += [(self.choice(PEOPLE), f"old{n}") for n in range(250)]
        return [self.silver_row(*key) for key in keys]

    def silver_row(self, person_id: int, event_id: str) -> dict:
        day = self.choice(DAYS)
        offset = timedelta(
            minutes=30 * self.randrange(48), seconds=self.choice([0] * 8 + [30, -1])
        )
        return {
            "person_id": person_id,
            "event_id": event_id,
            "day": day,
            "ts": (
                None
                if self.random() < 0.1
                else datetime(day.year, day.month, day.day) + offset
            ),
            "time_in_bed_minutes": self.choice(
                [None, -5, 119, 120, 359, 360, 400, 420, 900, 901]
            ),
            "rpe": self.choice([None, 0.0, 1.0, 5.5, 10.0, 77.0]),
            **{c: self.choice(AMOUNTS) for c in ("mg", "duration_minutes")},
            **{c: self.choice(AMOUNTS) for c in ("calories", "protein_g")},
            **{
                c: self.choice(["", *TEXTS])
                for c in ("notes", "source", "workout_type")
            },
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every dataset table, keyed by table name."""
    generator = _RowGenerator(seed)
    files = [generator.export(file_id) for file_id in range(150)]
    files += [
        file | generator.file(200 + n, file["source_file"])
        for n, file in enumerate(files[:8])
    ]
    logs = {
        LOGS[layout].name: generator.log(layout, 1000 * n)
        for n, layout in enumerate(LOGS, 1)
    }
    unified_rows = logs["unified_log"]
    id_collision_base = generator.file(999, "twins.csv") | {
        "type": "sleep",
        "date_raw": "3/9/25",
        "field1": "400",
    }
    unified_rows += [
        dict.fromkeys(CELLS)
        | id_collision_base
        | {"line_no": 1, "field3": "a|b", "notes": "c"},
        dict.fromkeys(CELLS)
        | id_collision_base
        | {"line_no": 2, "field3": "a", "notes": "b|c"},
    ]
    bronze_rows = generator.bronze(unified_rows)
    rejected_rows = [
        row | {"reason": "Missing type or date"}
        for row in generator.choices(unified_rows, k=150)
    ]
    rejected_rows += [
        file | {"reason": "Unreadable file"} for file in generator.choices(files, k=20)
    ]
    silver_tables = {
        f"silver_{domain}": generator.silver(bronze_rows) for domain in list(LOGS)[1:]
    }
    logs["freeform_caffeine_log"] = [
        row
        | {
            "timestamp_raw": FREE_FORM[row["line_no"] % len(FREE_FORM)]
            or row["timestamp_raw"]
        }
        for row in generator.log("caffeine", 9000)
    ]
    return (
        {"export_files": files, "raw_events": bronze_rows, "dead_rows": rejected_rows}
        | logs
        | silver_tables
    )
