"""Reference implementations in DuckDB SQL of each exact job, using its default parameters.

The queries favor readability over performance, using range joins, self-joins and unpartitioned
windows. The tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for every job that has one, keyed by job name."""
    sql_files = sorted(
        (path for path in files(__name__).iterdir() if path.name.endswith(".sql")),
        key=str,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }
