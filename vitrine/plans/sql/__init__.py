"""Reference SQL (DuckDB dialect) stating what deterministic queries return.

Each ``<query>.sql`` file in this folder reads the raw input tables, registered
as views under their table names, and computes the same rows as the Spark job
of that name. The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
