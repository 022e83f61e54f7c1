"""DuckDB reference SQL that the tests compare against the Spark query results.

The statements favour readability over speed and share no code with the Spark jobs. The directive
``-- uses: a, b=c`` includes ``a.sql`` and ``c.sql``, from this package or from ``shared``, as the
CTEs ``a`` and ``b``. Each CTE can reference those declared before it.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in _FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained statement over the dataset's tables, with dependencies as CTEs."""
    path = _FOLDER / f"{name}.sql"
    sql = (path if path.is_file() else _FOLDER / "shared" / path.name).read_text(
        encoding="utf-8"
    )
    dependencies = [
        dep.split("=") for line in _USES.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep[0]} AS (\n{statement(dep[-1])})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
