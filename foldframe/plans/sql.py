"""Reference SQL for queries whose result plain SQL can state, kept beside the query code.

Each ``<name>.sql`` file computes what the query of that name returns, over the tables registered
as views under their own names. Tests run it with DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent.parent / part for part in ("plans", "sources", "streaming")]


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name!r}")


def reference_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
