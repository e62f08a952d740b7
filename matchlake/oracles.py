"""Reference SQL of what some queries return, as DuckDB statements over the
stored tables (each registered as a view under its table name).

Each statement lives in a ``.sql`` file named after the query, beside the
code that computes it (``plans/sql``, ``sources/sql``, ``jobs/sql``).
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("matchlake.plans", "matchlake.sources", "matchlake.jobs")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
