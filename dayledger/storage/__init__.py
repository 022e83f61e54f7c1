"""Warehouse storage: Parquet folders updated through atomic commits."""
