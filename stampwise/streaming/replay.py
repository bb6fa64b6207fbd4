"""Structured Streaming runners that keep the batch jobs' semantics.

Every stream here runs ``foreachBatch`` over a file source and applies the
same operators as the batch jobs, so a stream equals its batch twin by
construction. State lives in tables under the job's output folder, written
per micro-batch id:

* ``meta/batch-<id>-<attempt>.json``  the commit marker: the largest event time
  seen so far and the folders the micro-batch wrote
* ``pending/batch-<id>/attempt-*``    rows still inside the lateness delay
* ``state/batch-<id>/<name>/attempt-*``  operator state (limiter windows, live codes, card snapshot)
* ``out/batch-<id>/attempt-*``        the rows decided in that micro-batch

Every run writes new attempt folders and never overwrites or deletes. A
micro-batch that Spark replays after a failure writes a second attempt and a
second marker; readers follow the newest marker of each micro-batch, so
restarts neither lose nor double rows. Rows more than ``delay``
behind the largest time seen in earlier micro-batches are late and dropped.
Rows of ordered processors wait in ``pending`` until the stream has moved
``delay`` past them, and are then applied in (ts, seq) order. ``finish``
applies what is still pending once the input has ended.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stampwise.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with its declared schema.

    ``root/name.parquet`` may be one file or a folder of files that keep
    arriving.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _list(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class MicroBatchJob:
    """Base of the stream processors: lateness, buffering, commit markers."""

    ordered = True
    ts_col = "ts"
    key_col = "seq"

    def __init__(self, spark: SparkSession, out: str, delay_s: int):
        self.spark = spark
        self.out = out.rstrip("/")
        self.delay_us = None if delay_s is None else delay_s * 1_000_000
        self.attempt = uuid.uuid4().hex[:12]
        self._written: dict[str, str] = {}

    # -- bookkeeping -----------------------------------------------------
    def _markers(self) -> dict[int, str]:
        """The newest commit marker of each micro-batch id."""
        newest: dict[int, str] = {}
        for name in _list(self.spark, f"{self.out}/meta"):
            if name.startswith("batch-") and name.endswith(".json"):
                batch_id = int(name.split("-")[1])
                if batch_id not in newest or name > newest[batch_id]:
                    newest[batch_id] = name
        return newest

    def _committed(self, before: int | None = None) -> list[int]:
        return sorted(i for i in self._markers() if before is None or i < before)

    def _meta(self, batch_id: int) -> dict:
        name = self._markers()[batch_id]
        return json.loads(_read_text(self.spark, f"{self.out}/meta/{name}"))

    def _commit(self, batch_id: int, meta: dict) -> None:
        meta = dict(meta, paths=dict(self._written))
        self._written = {}
        name = f"batch-{batch_id}-{time.time_ns():020d}-{self.attempt}.json"
        _write_text(self.spark, f"{self.out}/meta/{name}", json.dumps(meta))

    def _resolve(self, batch_id: int | None, logical: str) -> str | None:
        if batch_id is None or batch_id not in self._markers():
            return None
        return self._meta(batch_id).get("paths", {}).get(logical)

    def _read(self, path: str, schema=None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException:
            return None

    def state_path(self, batch_id: int, name: str) -> str:
        return f"{self.out}/state/batch-{batch_id}/{name}"

    def read_state(self, batch_id: int | None, name: str) -> DataFrame | None:
        physical = self._resolve(batch_id, self.state_path(batch_id, name)) if batch_id is not None else None
        return None if physical is None else self._read(physical)

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as a new attempt folder of the logical ``path`` and return it read back."""
        physical = f"{path}/attempt-{self.attempt}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(physical)
        self._written[path] = physical
        return self.spark.read.schema(df.schema).parquet(physical)

    # -- the micro-batch ---------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = self._committed(before=batch_id)
        prev_id = done[-1] if done else None
        prev_meta = self._meta(prev_id) if prev_id is not None else {"max_seen_us": None}
        max_prev = prev_meta["max_seen_us"]
        rows = batch.dropDuplicates([self.key_col]).withColumn("_ts_us", F.unix_micros(self.ts_col))
        if max_prev is not None and self.delay_us is not None:
            rows = rows.filter(F.col("_ts_us") >= F.lit(max_prev - self.delay_us))
        rows = self.write(rows, f"{self.out}/arrived/batch-{batch_id}")
        batch_max = rows.agg(F.max("_ts_us")).first()[0]
        max_seen = max([v for v in (max_prev, batch_max) if v is not None], default=None)
        if self.ordered:
            pending_path = self._resolve(prev_id, f"{self.out}/pending/batch-{prev_id}")
            pending_prev = self._read(pending_path, rows.schema) if pending_path else None
            pool = rows if pending_prev is None else pending_prev.unionByName(rows).dropDuplicates([self.key_col])
            if max_seen is None:
                ready, pending = pool.filter(F.lit(False)), pool
            else:
                threshold = max_seen - self.delay_us
                ready = pool.filter(F.col("_ts_us") < F.lit(threshold))
                pending = pool.filter(F.col("_ts_us") >= F.lit(threshold))
            self.write(pending, f"{self.out}/pending/batch-{batch_id}")
        else:
            ready = rows
        self.apply(ready.drop("_ts_us"), batch_id, prev_id, max_seen)
        self._commit(batch_id, {"max_seen_us": max_seen})

    def finish(self) -> None:
        """Apply the rows still waiting for the stream to pass them (input has ended)."""
        if not self.ordered:
            return
        done = self._committed()
        if not done:
            return
        last = done[-1]
        if self._meta(last).get("final"):
            return
        pending_path = self._resolve(last, f"{self.out}/pending/batch-{last}")
        pending = self._read(pending_path) if pending_path else None
        final_id = last + 1
        if pending is not None:
            self.apply(pending.drop("_ts_us"), final_id, last, self._meta(last)["max_seen_us"])
        self._commit(final_id, {"max_seen_us": self._meta(last)["max_seen_us"], "final": True})

    result_columns: tuple = ()

    def results(self, name: str = "out") -> DataFrame | None:
        """Everything decided so far: the committed rows of every micro-batch."""
        df = self.committed(name)
        if df is not None and self.result_columns:
            df = df.select(*self.result_columns)
        return df

    def committed(self, name: str, before: int | None = None) -> DataFrame | None:
        """What the committed micro-batches (those before ``before``) wrote under ``name``."""
        paths = []
        for batch_id, marker in sorted(self._markers().items()):
            if before is None or batch_id < before:
                written = json.loads(_read_text(self.spark, f"{self.out}/meta/{marker}"))["paths"]
                paths += [p for p in [written.get(f"{self.out}/{name}/batch-{batch_id}")] if p]
        return self.spark.read.parquet(*paths) if paths else None

    # -- to implement ------------------------------------------------------
    def apply(self, ready: DataFrame, batch_id: int, prev_id: int | None, max_seen_us: int | None) -> None:
        raise NotImplementedError


def run(job: MicroBatchJob, source: DataFrame, checkpoint: str, available_now: bool = True,
        finish: bool = True):
    """Run ``job`` over ``source`` from ``checkpoint``.

    With ``available_now`` the query processes what has arrived and stops;
    ``finish`` then declares the input ended. Otherwise the query keeps
    running and is returned.
    """
    writer = source.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if finish:
        job.finish()
    return query


