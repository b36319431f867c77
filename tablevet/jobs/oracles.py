"""DuckDB SQL that states what some jobs return, used to test them.

Each statement lives in `sql/<job name>.sql` beside the jobs and reads views named
after the tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql() -> dict[str, str]:
    folder = resources.files("tablevet.jobs").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
