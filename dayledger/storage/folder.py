"""File operations used by the warehouse, for any Hadoop-compatible file system."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from dayledger.errors import DayledgerError

# Folders created by this process. These are the only folders the library deletes.
_MADE_HERE: set[str] = set()


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.location}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def create_file(self, name: str, text: str) -> None:
        """Write a small file atomically. Fails if the file already exists."""
        temp_path = self._path.suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path.suffix(f"/{name}"))

    def read_file(self, name: str) -> str:
        stream = self._system.open(self._path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if self._system.exists(target) or not self._system.rename(source, target):
            raise DayledgerError(
                f"Cannot create {target.toString()}. Is another job at work?"
            )

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as created by this process."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _MADE_HERE.add(f"{self.location}/{name}")
        return name

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Fails if the target already exists."""
        self._rename(self._path, target._path)

    def was_made_here(self) -> bool:
        return self.location in _MADE_HERE

    def remove_if_made_here(self) -> bool:
        """Delete the folder if this process created it, and return whether it was deleted."""
        if not self.was_made_here():
            return False
        _MADE_HERE.remove(self.location)
        return self._system.delete(self._path, True)
