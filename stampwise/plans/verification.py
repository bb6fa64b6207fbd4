"""Card-recovery verification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import verification as op
from stampwise.session import new_output_path
from stampwise.sources.sinks import run_id, write_version
from stampwise.sources.tables import load, scan_table


def _inputs(spark, root):
    return load(spark, root, "code_events"), scan_table(spark, root, "customers", ["id", "merchant_id", "phone", "email"])


def verification_code_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay recovery traffic, write the resulting code table, return one verdict per event."""
    out = out or new_output_path(spark, "verification")
    events, customers = _inputs(spark, root)
    rows = op.code_ledger_rows(events, customers)
    rows_path = f"{out}/rows-{run_id()}"
    rows.write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    write_version(op.verification_codes(rows), f"{out}/verification_codes")
    return rows.select("seq", "kind", "reason", "customer_id")


def latest_valid_code(spark: SparkSession, root: str) -> DataFrame:
    return op.latest_valid_code(*_inputs(spark, root))


def verification_funnel(spark: SparkSession, root: str) -> DataFrame:
    events, customers = _inputs(spark, root)
    return op.verification_funnel(op.code_ledger_rows(events, customers), events, customers)
