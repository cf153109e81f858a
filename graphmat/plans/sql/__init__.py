"""Reference SQL (DuckDB dialect) stating what a query returns.

One ``<query>.sql`` file per query whose result can be stated exactly, over the
tables registered as views under their names.  The test suite runs each against
the Spark query and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    folder = resources.files(__name__)
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
