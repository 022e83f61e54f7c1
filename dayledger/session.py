"""Spark session setup and scratch locations for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from dayledger.errors import DayledgerError

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run exceeds the default cache of 100 classes, which would force recompiles every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SETTINGS_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs. The tuning does not affect results."""
    options = _DEFAULTS | dict(settings or {})
    return SparkSession.builder.appName("dayledger").config(map=options).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access local files."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="dayledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which a cluster must set.

    A single-process session without that setting gets a folder that goes when Python exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise DayledgerError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_process_temp_dir().name).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    Paths are grouped by application ID, so they can be expired once the application has ended.
    """
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/dayledger/{app_id}/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
