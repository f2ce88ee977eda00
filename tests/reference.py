"""Comparing a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from meteoframe.plans import sql as reference_sql
from meteoframe.sources.tables import TABLE_NAMES, table_path


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        value = float(value)
        return ("nan",) if math.isnan(value) else ("n", round(value, 6))
    if isinstance(value, dict):
        return ("l", tuple(_norm(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if value is None:
        return ("null",)
    return ("o", value)


def normalized(rows) -> list:
    """Rows as comparable tuples (timestamps in UTC, numbers rounded), in a fixed order."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def reference_rows(folder: str, name: str):
    with duckdb.connect() as con:
        for table in TABLE_NAMES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
        relation = con.sql(reference_sql.statement(name))
        return relation.columns, relation.fetchall()


def assert_matches_reference(df, folder: str, name: str) -> None:
    columns, expected = reference_rows(folder, name)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got == want:
        return
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    assert got == want, f"{name}: {len(got)} rows vs {len(want)}; extra {extra}; missing {missing}"
