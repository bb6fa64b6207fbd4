"""Stream processors that need joins within a micro-batch: ingest and card ledger.

Each class applies the batch operator to the rows a micro-batch makes ready,
seeded with the state the previous micro-batch left, and writes the new
state. See ``replay`` for the bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.operators import ingest as ing
from stampwise.operators import ledger as led
from stampwise.sources.sinks import append_new
from stampwise.streaming.replay import MicroBatchJob

HOUR_US = 3_600_000_000


class IngestScanEvents(MicroBatchJob):
    """Validate and append scan files as they land; an id is emitted once, however late."""

    ordered = False
    ts_col = "created_at"
    key_col = "id"

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out, delay_s=None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = ing.validate_scans(batch)
        append_new(quarantine, f"{self.out}/quarantine", ["id"], ["scan_date"])
        append_new(clean, f"{self.out}/scan_events", ["id"], ["scan_date"])

    def finish(self) -> None:
        return None

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/scan_events")


class CardLedger(MicroBatchJob):
    """The card ledger over arriving commands; state is the card snapshot and refresh windows.

    ``committed("scan_events")`` returns the scan events of all accepted commands.
    """

    result_columns = ("seq", "kind", "reason", "customer_id", "stamps", "lifetime_stamps")

    def __init__(self, spark, out, delay_s, inputs: led.LedgerInputs):
        super().__init__(spark, out, delay_s)
        self.inputs = inputs

    def apply(self, ready, batch_id, prev_id, max_seen_us):
        snapshot = self.read_state(prev_id, "customers")
        if snapshot is None:
            snapshot = self.inputs.customers
        limiter = self.read_state(prev_id, "refresh_windows")
        history = self.inputs.scans
        appended = self.committed("scan_events", before=batch_id)
        if appended is not None:
            history = history.unionByName(appended.select(*history.columns))
        inp = led.LedgerInputs(ready, snapshot, self.inputs.merchants, self.inputs.cashiers, self.inputs.sessions,
                               history)
        rows = self.write(led.ledger_rows(inp, led.ALL_KINDS, refresh_state=limiter),
                          f"{self.out}/out/batch-{batch_id}")
        self.write(led.new_scan_events(rows), f"{self.out}/scan_events/batch-{batch_id}")
        self.write(led.closing_snapshot(snapshot, rows), self.state_path(batch_id, "customers"))
        idle = None if max_seen_us is None else max_seen_us - self.delay_us - HOUR_US
        state = led.refresh_limiter_state(limiter, rows)
        if idle is not None:
            state = state.filter(F.col("start_us") >= F.lit(idle))
        self.write(state, self.state_path(batch_id, "refresh_windows"))
