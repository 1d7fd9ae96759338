"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file here is named after the job it describes and runs over the
landed tables registered as views under their own names.  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
