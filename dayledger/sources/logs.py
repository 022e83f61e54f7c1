"""Log sources that arrive already split into columns, with one table per layout."""

from pyspark.sql import DataFrame

from dayledger.schemas import CELLS, FILE_COLUMNS
from dayledger.sources.layouts import LAYOUTS

# Maps CSV header names to log table column names where they differ.
_LOG_COLUMNS = {"date": "date_raw", "time": "time_raw", "timestamp": "timestamp_raw"}


def log_to_deliveries(log_df: DataFrame, layout: str) -> DataFrame:
    """Map a batch or streaming log DataFrame in the given layout to the deliveries schema."""
    cell_exprs = dict.fromkeys(CELLS, "''") | {"type": f"'{layout}'"}
    for cell, header in LAYOUTS[layout].headers.items():
        cell_exprs[cell] = _LOG_COLUMNS.get(header, header)
    return log_df.selectExpr(
        *FILE_COLUMNS,
        "line_no AS record_no",
        f"'{layout}' AS layout",
        "true AS is_record",
        "CAST(NULL AS string) AS defect",
        *(f"{expr} AS {cell}" for cell, expr in cell_exprs.items()),
    )
