"""Several tables that change together, carried from run to run.

A run writes the new parts of its tables into a folder of its own and then one commit record, which names the parts that
make up every table from now on. Readers follow the newest record, so they see all tables of a run or none. A run that
dies before its record leaves only unnamed files, and the next run starts from the record before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.sources.sinks import path_exists, run_id

RECORD = "number long, closed date, tables map<string, array<string>>"


@dataclass(frozen=True)
class Commit:
    """``tables`` names each table's folders; ``closed`` is the last day that they include."""

    number: int
    closed: object
    tables: dict[str, list[str]]


class TableSet:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> Commit | None:
        """The newest commit, or None before the first one."""
        if not path_exists(self.spark, f"{self.path}/commits"):
            return None
        row = self.spark.read.schema(RECORD).json(f"{self.path}/commits/*").orderBy(F.desc("number")).first()
        return row and Commit(row.number, row.closed, row.tables)

    def write(self, run: str, name: str, df: DataFrame) -> str:
        """Write a part of table ``name`` into the folder of ``run``; no reader sees it before the commit."""
        path = f"{self.path}/runs/{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, before: Commit | None, closed, tables: dict[str, list[str]]) -> Commit:
        """Make ``tables`` the current ones. Fails if another run has committed since ``before``."""
        number = before.number + 1 if before else 1
        record = self.spark.createDataFrame([(number, closed, tables)], RECORD).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.path}/commits/{number:08d}")
        return Commit(number, closed, tables)

    new_run = staticmethod(run_id)
