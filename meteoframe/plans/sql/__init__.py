"""DuckDB statements of what the jobs compute, one file per job, used to test them.

Each statement reads the stored tables as views named after them (``subdaily_obs``,
``daily_obs``, ...) in a DuckDB session whose time zone is UTC.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
