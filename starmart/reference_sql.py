"""Reference SQL for the set-based queries, in the DuckDB dialect.

Each query whose result plain SQL can state has a ``<query name>.sql`` file
beside the module that implements it. The SQL reads the source tables under
their own names and serves as an independent statement of what the query
returns; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("plans", "streaming", "sources")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    root = Path(__file__).parent
    out = {}
    for folder in _FOLDERS:
        for path in sorted((root / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
