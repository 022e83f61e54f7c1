"""Run reports and models by name on a persistent warehouse."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from dayledger.errors import DayledgerError
from dayledger.queries import models, quality, reports
from dayledger.queries.inputs import Source
from dayledger.schemas import TableSpec
from dayledger.storage.warehouse import REPORTS_FOLDER, Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Queries that read only stored tables and can therefore take a warehouse as their source.
REPORTS = {
    name: query
    for name, query in discover_queries(quality, reports, models).items()
    if Source in inspect.get_annotations(query).values()
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a report on the current tables, save it to ``reports/<name>`` and return it."""
    if name not in REPORTS:
        raise DayledgerError(
            f"There is no report {name!r}. Choose from: {', '.join(REPORTS)}"
        )
    report_df = REPORTS[name](warehouse.spark, warehouse)
    return warehouse.table(
        TableSpec(f"{REPORTS_FOLDER}/{name}", dict(report_df.dtypes))
    ).replace(report_df)
