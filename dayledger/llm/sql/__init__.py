"""Unoptimized DuckDB reference SQL that defines the expected rows of each query."""

from pathlib import Path


def statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
