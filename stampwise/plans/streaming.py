"""Streaming jobs: each reads its table under ``root`` as a file stream.

``root/<table>.parquet`` may be a single file or a folder that keeps
receiving files. A run processes what has arrived; with ``finish`` it then
treats the input as ended and applies the rows still inside the lateness
delay. Reruns with the same ``out`` continue from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.operators.gateway import logged
from stampwise.plans.gateway import accept_repeated_keys
from stampwise.plans.ledger import ledger_inputs
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new
from stampwise.sources.tables import scan_table
from stampwise.streaming import jobs, rules
from stampwise.streaming.keyed import run_stream
from stampwise.streaming.replay import run, stream_table

TEN_MINUTES = 600
ONE_DAY = 86_400


def _out(spark, out, name):
    return out or new_output_path(spark, name)


def stream_ingest_scan_events(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                              finish: bool = True) -> DataFrame:
    out = _out(spark, out, "stream_ingest_scan_events")
    job = jobs.IngestScanEvents(spark, out)
    run(job, stream_table(spark, root, "scan_events", max_files), f"{out}/_checkpoint", finish=finish)
    return job.table()


def stream_daily_activity(spark: SparkSession, root: str, out: str | None = None, delay_s: int = ONE_DAY,
                          max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Daily activity of the days that are closed; ``finish`` closes the last ones."""
    out = _out(spark, out, "stream_daily_activity")
    return run_stream(spark, root, "scan_events", "created_at", out, rules.daily_activity, delay_s, max_files, finish, aggregates=2, open_s=ONE_DAY)


def stream_rate_limit(spark: SparkSession, root: str, out: str | None = None, delay_s: int = TEN_MINUTES,
                      max_calls: int = 200, window_s: int = 60, max_files: int | None = None,
                      finish: bool = True) -> DataFrame:
    out = _out(spark, out, "stream_rate_limit")
    build = lambda requests: rules.rate_limit(requests, max_calls, window_s)
    return run_stream(spark, root, "gateway_requests", "ts", out, build, delay_s, max_files, finish)


def stream_gateway_verdicts(spark: SparkSession, root: str, out: str | None = None, delay_s: int = TEN_MINUTES,
                            max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Verdicts on arriving requests; the request log gets a row for each."""
    out = _out(spark, out, "stream_gateway_verdicts")
    accept_repeated_keys(spark)
    rows = run_stream(spark, root, "gateway_requests", "ts", out, rules.gateway_verdicts, delay_s, max_files, finish)
    log = logged(rows.withColumn("created_at", F.timestamp_micros("ts_us")))
    append_new(log.withColumn("log_date", utc_date(F.col("created_at"))), f"{out}/request_log", ["seq"], ["log_date"])
    return rows.select("seq", "ip_hash", "verdict")


def stream_verification_codes(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                              static_root: str | None = None) -> DataFrame:
    """Codes issued and checked; events may arrive in any order and however late."""
    out = _out(spark, out, "stream_verification_codes")
    customers = scan_table(spark, static_root or root, "customers", ["id", "merchant_id", "phone", "email"])
    build = lambda events: rules.verification_codes(events, customers)
    return rules.newest_outcomes(run_stream(spark, root, "code_events", "ts", out, build, None, max_files, finish=False))


def stream_card_ledger(spark: SparkSession, root: str, out: str | None = None, delay_s: int = TEN_MINUTES,
                       max_files: int | None = None, finish: bool = True, static_root: str | None = None
                       ) -> DataFrame:
    out = _out(spark, out, "stream_card_ledger")
    job = jobs.CardLedger(spark, out, delay_s, ledger_inputs(spark, static_root or root))
    run(job, stream_table(spark, root, "card_commands", max_files), f"{out}/_checkpoint", finish=finish)
    return job.results()
