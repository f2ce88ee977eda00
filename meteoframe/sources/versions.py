"""Tables that change in one step: a reader sees a whole update or nothing of it.

Every update writes its rows to new folders (``<root>/<table>/run=<id>/<partition>``) and
then publishes one small file, the next *snapshot*, which names the folders that are current.
A job that stops before this leaves folders that no snapshot names; run again, it starts from
the same state. Partitions that an update doesn't touch keep their files, and a reader that
has begun keeps those of its snapshot.

One job may write to a store at a time; a second one that publishes the same snapshot number
fails. Folders that the newest snapshot no longer names can be removed when nobody reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meteoframe.sources.files import matching_paths, read_whole_text, write_whole_text

#: Folder level that holds the files of one update.
RUN = "run"


@dataclass(frozen=True)
class Written:
    """Rows of one table that are written but not yet part of a snapshot."""

    table: str
    run: str
    #: Partition folders such as ``obs_month=2024-01-01``; one empty name without partitions.
    parts: tuple[str, ...]
    schema: StructType


class VersionedStore:
    """The tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _snapshots(self) -> list[str]:
        return sorted(matching_paths(self.spark, f"{self.root}/_snapshots/*.json"))

    def tables(self) -> dict:
        """Schema and current folders of each table, by name."""
        found = self._snapshots()
        if not found:
            return {}
        return json.loads(read_whole_text(self.spark, found[-1]))

    def write(self, table: str, rows: DataFrame, partition: str | None = None, gathered: bool = False) -> Written:
        """Writes ``rows`` to new folders, one per value of ``partition``.

        ``gathered`` rows are not shuffled again: those of a partition already lie in few tasks.
        """
        run = uuid.uuid4().hex
        path = f"{self.root}/{table}/{RUN}={run}"
        if partition is None:
            rows.write.parquet(path)
            parts = ("",)
        else:
            # Rows of a partition meet in few files; adaptive execution splits large ones.
            placed = rows if gathered else rows.hint("rebalance", F.col(partition))
            placed.write.partitionBy(partition).parquet(path)
            parts = tuple(sorted(p.rstrip("/").rsplit("/", 1)[1] for p in matching_paths(self.spark, f"{path}/{partition}=*")))
        return Written(table, run, parts, rows.schema)

    def publish(self, replaced: Iterable[Written] = (), added: Iterable[Written] = ()) -> None:
        """Makes written rows current, all at once: instead of their partitions' rows, or beside them."""
        tables, number = self.tables(), len(self._snapshots())
        for written, keep in [(w, False) for w in replaced] + [(w, True) for w in added]:
            state = tables.setdefault(written.table, {"fields": [], "parts": {}})
            known = {f["name"] for f in state["fields"]}
            state["fields"] += [f for f in written.schema.jsonValue()["fields"] if f["name"] not in known]
            for part in written.parts:
                state["parts"][part] = [*(state["parts"].get(part, []) if keep else []), written.run]
        write_whole_text(self.spark, f"{self.root}/_snapshots/{number:010d}.json", json.dumps(tables))

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """The current rows of a table, or of its partitions ``parts`` alone.

        Columns that an older update did not have are null there. A table that no update has
        written is an error.
        """
        state = self.tables().get(table)
        if state is None:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        fields = [{**f, "nullable": True} for f in state["fields"]]
        return self._rows(table, StructType.fromJson({"type": "struct", "fields": fields}),
                          [f"{RUN}={run}/{part}" for part, runs in state["parts"].items()
                           if parts is None or part in parts for run in runs])

    def run_sizes(self, table: str, partition: str, parts: Collection[str]) -> dict[str, list[int]]:
        """How many rows each current update holds of the partitions ``parts``."""
        sizes: dict[str, list[int]] = {}
        state = self.tables().get(table, {"parts": {}})
        folders = [f"{RUN}={run}/{part}" for part in parts for run in state["parts"].get(part, [])]
        if folders:
            schema = StructType([f for f in StructType.fromJson({"type": "struct", "fields": state["fields"]}) if f.name == partition])
            for value, _, n in self._with_run(table, schema, folders).groupBy(partition, RUN).count().collect():
                sizes.setdefault(f"{partition}={value}", []).append(n)
        return sizes

    def read_written(self, written: Written) -> DataFrame:
        """The rows of an update that is not published yet."""
        return self._rows(written.table, written.schema, [f"{RUN}={written.run}/{part}" for part in written.parts])

    def _rows(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self._with_run(table, schema, folders).drop(RUN)

    def _with_run(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        base = f"{self.root}/{table}"
        return (self.spark.read.schema(StructType([*schema.fields, StructField(RUN, StringType())]))
                .option("basePath", base).parquet(*(f"{base}/{folder}" for folder in folders)))


def partition_folders(rows: DataFrame, partition: str) -> list[str]:
    """Names of the partition folders that ``rows`` belong to: one per month or year, not per row."""
    return [f"{partition}={r[0]}" for r in rows.select(partition).distinct().collect()]
