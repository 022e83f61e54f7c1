"""Table versioning with atomic commits.

Plain Parquet supports neither overwrites during reads nor atomic appends. Every write therefore
goes to a new ``version=...`` subfolder and becomes visible only once the table's journal lists it.
A job that fails before then leaves nothing visible to readers. Each table supports only one writer
process at a time.
"""

import json
import re
from collections.abc import Sequence
from enum import StrEnum
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

from dayledger.storage.folder import Folder

MAX_RETAINED_TAGS = 200

_DATA_FOLDER = re.compile(r"version=\d+-[0-9a-f]{32}")
_PUBLISH_LOCK = Lock()


class Journal:
    """A commit log of consecutively numbered JSON files; the latest holds the current state.

    The latest entry is found by binary search rather than by listing the folder, so lookups stay
    cheap as the journal grows.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._seen = 0, {}

    def _last(self) -> tuple[int, dict]:
        cached = self._seen
        entry_no, step = cached[0], 1
        while self.folder.holds(f"{entry_no + step}.json"):
            entry_no, step = entry_no + step, 2 * step
        while step := step // 2:
            entry_no += step * self.folder.holds(f"{entry_no + step}.json")
        if entry_no != cached[0]:
            cached = self._seen = entry_no, json.loads(
                self.folder.read_file(f"{entry_no}.json")
            )
        return cached

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return self._last()[1]

    def add(self, entry: dict) -> None:
        self.folder.create_file(f"{self._last()[0] + 1}.json", json.dumps(entry))


class Kind(StrEnum):
    """How a version relates to earlier versions."""

    FULL = "full"  # full snapshot of the table
    LINK = "link"  # full snapshot, read in place from outside the warehouse
    PART = "part"  # incremental appends or changes on top of earlier versions


class Version(NamedTuple):
    """A table's data folder, the latest ``load`` it contains, and its row count if known."""

    folder: str
    kind: Kind
    load: int
    rows: int | None


class Versions:
    """Tracks a table's published versions. ``metadata`` is stored in every journal entry."""

    def __init__(
        self, spark: SparkSession, location: str, metadata: dict | None = None
    ):
        self.location = location
        self.folder = Folder(spark, location)
        self.journal = Journal(self.folder / "journal")
        self._about = metadata or {}

    def new_folder(self, load: int) -> str:
        return self.folder.new_name(f"version={load}")

    def path(self, version: Version) -> str:
        return (
            version.folder
            if version.kind == Kind.LINK
            else f"{self.location}/{version.folder}"
        )

    def current(self) -> list[Version]:
        """Return the latest full snapshot, if any, and the incremental versions after it."""
        return [Version(*fields) for fields in self.journal.last().get("versions", ())]

    def predates_journals(self) -> bool:
        """Return whether the table uses the first release's ``version=<n>`` folder layout."""
        return self.folder.holds("version=1")

    def written_here(self) -> bool:
        """Return whether this process created the latest version and so is the table's writer."""
        return any(
            (self.folder / latest.folder).was_made_here()
            for latest in self.current()[-1:]
        )

    def loads_tagged(self, tag: str | None) -> list[int]:
        """Return the loads with ``tag`` among the last ``MAX_RETAINED_TAGS`` tagged loads."""
        return [
            load
            for load_tag, load in self.journal.last().get("tags", ())
            if load_tag == tag
        ]

    def _record(
        self, versions: list[Version], new_tags: Sequence[tuple[str, int]] = ()
    ) -> None:
        tags = [*self.journal.last().get("tags", ()), *new_tags][-MAX_RETAINED_TAGS:]
        self.journal.add(self._about | {"versions": versions, "tags": tags})

    def publish(self, version: Version, tag: str | None = None) -> None:
        with _PUBLISH_LOCK:
            base_versions = self.current() if version.kind == Kind.PART else []
            self._record(
                [*base_versions, version], [(tag, version.load)] if tag else []
            )

    def substitute(self, old: list[Version], new: Version) -> None:
        """Replace a contiguous range of versions with ``new``, keeping concurrently added parts."""
        with _PUBLISH_LOCK:
            current = self.current()
            if set(old) <= set(current):
                start = current.index(old[0])
                self._record([*current[:start], new, *current[start + len(old) :]])

    def superseded(self) -> list[str]:
        """Return the unreferenced data folders. Call only when no write is in progress."""
        referenced = {version.folder for version in self.current()}
        data_folders = filter(_DATA_FOLDER.fullmatch, self.folder.names())
        return [
            f"{self.location}/{name}" for name in data_folders if name not in referenced
        ]
