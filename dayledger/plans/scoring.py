"""Train the low-sleep model once and score later days with the saved model."""

from datetime import date

from pyspark.sql import DataFrame

from dayledger.errors import DayledgerError
from dayledger.models import low_sleep
from dayledger.operators.gold import daily_features
from dayledger.operators.joins import shuffled
from dayledger.operators.silver import union_silver_tables, parse_bronze_rows
from dayledger.schemas import BRONZE, DAY_KEY, SILVER
from dayledger.storage.tables import Table
from dayledger.storage.warehouse import Warehouse


def _load_features(warehouse: Warehouse) -> DataFrame:
    return daily_features(
        union_silver_tables(
            {domain: warehouse.read(spec) for domain, spec in SILVER.items()}
        )
    )


def store_low_sleep_model(
    warehouse: Warehouse, model_path: str, before: date
) -> DataFrame:
    """Train on Silver days before the cutoff date, then save and return the coefficients."""
    model_table = Table(warehouse.spark, model_path, low_sleep.LOW_SLEEP_MODEL)
    return model_table.replace(low_sleep.train(_load_features(warehouse), before))


def score_loaded_days(warehouse: Warehouse, model_path: str, since: date) -> DataFrame:
    """Score the days on or after ``since`` that have a Bronze event. Silver must be up to date.

    ``low_sleep`` is the observed label, or null without sleep data. The model is not retrained.
    """
    model_table = Table(warehouse.spark, model_path, low_sleep.LOW_SLEEP_MODEL)
    if not model_table.exists():
        raise DayledgerError(f"There is no model at {model_path}. Train one first.")
    bronze_days_df = (
        parse_bronze_rows(warehouse.read(BRONZE)).select(*DAY_KEY).distinct()
    )
    return (
        low_sleep.score(_load_features(warehouse), model_table.read(), since)
        .join(shuffled(bronze_days_df), bronze_days_df.columns, "left_semi")
        .selectExpr(
            *DAY_KEY,
            "nvl2(sleep_minutes, low_sleep_flag, NULL) low_sleep",
            "probability",
        )
    )
