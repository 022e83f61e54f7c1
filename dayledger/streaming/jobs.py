"""Registry of streaming jobs by name, each bound to its source tables in a dataset folder."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from dayledger.errors import DayledgerError
from dayledger.schemas import BRONZE, DOMAINS, EXPORT_FILES, LOGS, TableSpec
from dayledger.sources.dataset import Dataset
from dayledger.sources.layouts import UNIFIED
from dayledger.storage.warehouse import Warehouse
from dayledger.streaming import alerts, layers, monitoring

StreamStarter = Callable[..., list[StreamingQuery]]
Job = Callable[[Warehouse, Dataset, str | None], list[StreamingQuery]]


def _make_table_job(start: StreamStarter, *specs: TableSpec) -> Job:
    return lambda warehouse, dataset, every: start(
        warehouse, *map(dataset.stream, specs), every
    )


def _make_log_job(start: StreamStarter, *layouts: str) -> Job:
    def job(
        warehouse: Warehouse, dataset: Dataset, every: str | None
    ) -> list[StreamingQuery]:
        return start(
            warehouse,
            {layout: dataset.stream(LOGS[layout]) for layout in layouts},
            every,
        )

    return job


STREAMS = {
    "csv-ingest": _make_table_job(layers.start_csv_ingest, EXPORT_FILES),
    "unified-ingest": _make_log_job(layers.start_log_ingest, UNIFIED),
    "domain-ingest": _make_log_job(layers.start_log_ingest, *DOMAINS),
    "silver": _make_table_job(layers.start_silver_upsert, BRONZE),
    "daily-features": _make_log_job(layers.start_daily_features, UNIFIED),
    "high-caffeine": _make_table_job(
        alerts.start_high_caffeine_alerts, LOGS["caffeine"]
    ),
    "late-caffeine-low-sleep": _make_table_job(
        alerts.start_late_caffeine_low_sleep, LOGS["sleep"], LOGS["caffeine"]
    ),
    "ingest-monitor": _make_table_job(monitoring.start_ingest_monitor, LOGS[UNIFIED]),
    "upload-sessions": _make_table_job(monitoring.start_upload_sessions, EXPORT_FILES),
}


def start_job(
    name: str, warehouse: Warehouse, dataset_path: str | None, every: str | None
) -> list[StreamingQuery]:
    """Start a job on a dataset folder. Without one, ``silver`` reads the warehouse's Bronze."""
    if dataset_path is not None:
        return STREAMS[name](warehouse, Dataset(warehouse.spark, dataset_path), every)
    if name != "silver":
        raise DayledgerError(f"The {name} stream needs a folder of input tables")
    return layers.start_following_bronze(warehouse, every)
