"""Fault injection that simulates executor loss during a Spark job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession, job_interval: int = 3) -> Iterator[list[int]]:
    """Repeatedly report the only worker as lost to the scheduler; yield the affected job IDs.

    Each loss invalidates all shuffle output and forces recomputation. A job is affected at most
    once, to stay within Spark's stage retry limit.
    """
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_job_ids = []

    def inject_failures() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + job_interval
            ):
                scheduler.workerRemoved("local", host, "lost on purpose")
                affected_job_ids.append(max(active_job_ids))

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()
