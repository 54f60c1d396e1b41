"""Reference SQL shipped beside the operators it describes.

Each `.sql` file states, over tables registered under their own names, what
one query returns, written as plainly as possible (whole-key windows, EXISTS).
Tests run it in DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query `name`."""
    for path in _HERE.rglob(f"{name}.sql"):
        return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.rglob("*.sql"))
