"""Rules over each key's rows in time order, kept in the streaming engine's own state.

Rows may arrive out of order. Each key's rows wait in its state until the watermark has passed them; a timer then applies
the rule to them in (ts, seq) order. Rows behind the watermark are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from stampwise.operators.fold import Batch
from stampwise.sources.sinks import path_exists
from stampwise.sources.tables import SCHEMAS
from stampwise.streaming.replay import stream_table

#: State of a key goes when the key has been idle for this long, or for its window if that is longer.
IDLE_S = 3600
#: The store that stateful processors need; aggregates commit faster with the default one.
PROVIDER, ROCKS_DB = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def frame(rows: list[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """Result rows as the engine takes them; nothing where there are none."""
    if rows:
        yield pd.DataFrame.from_records(rows, columns=names).astype(object)


class WindowedRule(StatefulProcessor):
    """Applies ``rule`` to each key's rows once the watermark has passed them.

    ``rule(windows, batch, out)`` reads a batch in time order, updates the key's ``windows`` (name to start and count) and
    appends result rows to ``out``. The batch has the columns ``columns``, which start with ``_t`` (microseconds) and ``seq``;
    the engine knows them without the underscore, which it doesn't take.
    """

    def __init__(self, columns: list[str], waiting: StructType, result: list[str], rule: Callable, window_s: int):
        self.columns, self.schema, self.result, self.rule = columns, waiting, result, rule
        self.arriving = waiting.names
        self.idle_us = max(IDLE_S, window_s) * 1_000_000
        self.window_us = window_s * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.schema)
        self.kept = handle.getValueState("windows", "last long, windows string")

    def _wake(self, t: int) -> None:
        self.handle.registerTimer(-(-t // 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # The engine itself drops late rows one micro-batch later only.
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        new = [tuple(row) for pdf in rows for row in pdf[self.arriving].astype(object).to_numpy().tolist() if row[0] > passed]
        if new:
            self.waiting.appendList(new)
            self._wake(min(row[0] for row in new))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = [tuple(row) for row in self.waiting.get()] if self.waiting.exists() else []
        ready = sorted({row[1]: row for row in waiting if row[0] <= passed}.values(), key=lambda row: row[:2])
        last, windows = self.kept.get() if self.kept.exists() else (None, "{}")
        if not ready:
            if not waiting and last is not None and last + self.idle_us <= passed:
                self.kept.clear()
            return
        windows, out, last = json.loads(windows), [], ready[-1][0]
        self.rule(windows, Batch(pd.DataFrame.from_records(ready, columns=self.columns).astype(object)), out)
        self.kept.update((last, json.dumps({name: w for name, w in windows.items() if w[0] + self.window_us >= last})))
        self._wake(last + self.idle_us)
        later = [row for row in waiting if row[0] > passed]
        self.waiting.clear()
        if later:
            self.waiting.put(later)
            self._wake(min(row[0] for row in later))
        yield from frame(out, self.result)

    def close(self) -> None:
        pass


def run_stream(spark: SparkSession, root: str, table: str, at: str, out: str, build: Callable[[DataFrame], DataFrame], delay_s: int | None,
               max_files: int | None, finish: bool, aggregates: int = 0, open_s: int = 0) -> DataFrame:
    """Run ``build`` over the files of ``table`` that have arrived, append its rows to ``out``, and return all rows so far.

    ``at`` is the column of the event time. Rows more than ``delay_s`` behind the greatest time of earlier micro-batches are
    dropped; without ``delay_s`` there is no watermark. ``finish`` says that no older rows will come: an end mark, a row
    without a key that comes ``open_s`` after the last one, moves the watermark past everything that still waits. Where
    ``build`` has ``aggregates`` in a row instead of a stateful processor, each needs a mark of its own. A later run goes on
    from the checkpoint with newer rows.
    """
    schema, marks, rows = SCHEMAS[table], f"{out}/_end_marks", f"{out}/rows"
    if not path_exists(spark, marks):
        spark.createDataFrame([], schema).write.parquet(marks)

    def go() -> None:
        source = stream_table(spark, root, table, max_files)
        if delay_s is not None:
            source = source.unionByName(spark.readStream.schema(schema).parquet(marks))
            source = source.withWatermark(at, f"{delay_s * 1000 + 1} milliseconds")
            # Naming the time keeps this filter behind the watermark, which has to see the end mark.
            source = source.where(F.col(schema.names[0]).isNotNull() | F.col(at).isNull())
        query = build(source).writeStream.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
        usual = spark.conf.get(PROVIDER)
        spark.conf.set(PROVIDER, usual if aggregates else ROCKS_DB)
        try:
            query = query.format("parquet").outputMode("append").start(rows)
        finally:
            spark.conf.set(PROVIDER, usual)
        query.awaitTermination()

    go()
    if finish and delay_s is not None:
        newest = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parquet").agg(F.max(at)).first()[0]
        for step in range(max(aggregates, 1) if newest is not None else 0):
            end = newest + timedelta(seconds=delay_s + open_s, milliseconds=3 + step)
            spark.createDataFrame([tuple(end if name == at else None for name in schema.names)], schema).coalesce(1).write.mode("append").parquet(marks)
            go()
    return spark.read.parquet(rows)
