"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projection's expressions into the filter once per reference, which
    multiplies the cost of parsing expressions. A single-row generator acts as a pushdown barrier
    for filters on its output while staying in the same whole-stage codegen stage.
    """
    passthrough_columns = (f"`{name}`" for name in rows.columns if name not in columns)
    generator_expr = f"inline(array(struct({', '.join(columns)})))"
    return rows.withColumns(columns).selectExpr(*passthrough_columns, generator_expr)
