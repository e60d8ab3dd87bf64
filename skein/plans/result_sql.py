"""Result SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules computes, in DuckDB over the
raw tables registered as views under their table names, the same result as
the Spark job of that name.  The test-suite compares the two.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("skein.plans", "skein.streaming")


def result_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in sorted(resources.files(pkg).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
