"""Card command replay jobs.

Each job reads the command log and the snapshot tables, replays the command
kinds it covers, writes its outputs (new scan events, closing snapshot,
abuse log) under ``out`` and returns the per-command verdicts. The replay
result feeds several sinks, so it is written once as a table and every sink
reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.operators import ledger as op
from stampwise.rules import DEFAULT_RULES, Rules
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new, run_id, write_version
from stampwise.sources.tables import load, scan_table


def ledger_inputs(spark: SparkSession, root: str) -> op.LedgerInputs:
    return op.LedgerInputs(
        commands=load(spark, root, "card_commands"),
        customers=scan_table(spark, root, "customers"),
        merchants=scan_table(spark, root, "merchants", ["id", "total_stamps", "points_per_visit", "name", "slug", "active"]),
        cashiers=scan_table(spark, root, "cashiers", ["id", "active"]),
        sessions=scan_table(spark, root, "cashier_sessions"),
        scans=scan_table(spark, root, "scan_events", ["customer_id", "action", "created_at"]),
    )


def replay(spark: SparkSession, root: str, kinds, out: str | None, name: str, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, str]:
    """Replay ``kinds``, write the per-command rows and the sinks; return the rows table."""
    out = out or new_output_path(spark, name)
    inp = ledger_inputs(spark, root)
    rows = op.ledger_rows(inp, kinds, rules)
    rows_path = f"{out}/rows-{run_id()}"
    rows.write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    events = op.new_scan_events(rows)
    append_new(events.withColumn("scan_date", utc_date(F.col("created_at"))), f"{out}/scan_events", ["id"], ["scan_date"])
    write_version(op.closing_snapshot(inp.customers, rows), f"{out}/customers")
    if any(k in kinds for k in ("stamp", "redeem_token")):
        append_new(op.token_reuse(rows), f"{out}/abuse_log", ["seq"])
    return rows, out


def card_ledger(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows, _ = replay(spark, root, op.ALL_KINDS, out, "card_ledger", rules)
    return op.card_ledger_result(rows)


def apply_stamps(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows, _ = replay(spark, root, ("stamp",), out, "apply_stamps", rules)
    return op.apply_stamps_result(rows)


def redeem_by_id(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows, _ = replay(spark, root, ("redeem_id",), out, "redeem_by_id", rules)
    return op.redeem_by_id_result(rows)


def redeem_by_token(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replay token-addressed redemptions alone: no grace on expiry, 10-second double-redeem guard."""
    rows, _ = replay(spark, root, ("redeem_token",), out, "redeem_by_token", rules)
    return op.redeem_by_id_result(rows)


def rotate_tokens(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows, _ = replay(spark, root, ("refresh",), out, "rotate_tokens", rules)
    return op.rotate_tokens_result(rows)


def log_token_reuse(spark: SparkSession, root: str, out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    _, out = replay(spark, root, op.ALL_KINDS, out, "card_ledger", rules)
    return spark.read.parquet(f"{out}/abuse_log")


def lookup_cards(spark: SparkSession, root: str) -> DataFrame:
    return op.lookup_cards(load(spark, root, "card_commands"), scan_table(spark, root, "customers"),
                           scan_table(spark, root, "merchants"))


def preview_qr_scans(spark: SparkSession, root: str, grace_s: int = DEFAULT_RULES.preview_grace_s) -> DataFrame:
    return op.preview_qr_scans(load(spark, root, "card_commands"), scan_table(spark, root, "customers"), grace_s)
