"""Cashier session jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import sessions as op
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new, with_appended
from stampwise.sources.tables import load, scan_table


def verify_sessions(spark: SparkSession, root: str) -> DataFrame:
    return op.verify_sessions(load(spark, root, "card_commands"), scan_table(spark, root, "cashier_sessions"))


def authorize_cashiers(spark: SparkSession, root: str) -> DataFrame:
    return op.authorize_cashiers(load(spark, root, "card_commands"), scan_table(spark, root, "cashier_sessions"),
                                 scan_table(spark, root, "cashiers"))


def open_cashier_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Open sessions from PIN logins; append them and any created cashiers.

    A later run with the same ``out`` knows the cashiers that this one created.
    """
    out = out or new_output_path(spark, "cashier_sessions")
    cashiers = with_appended(scan_table(spark, root, "cashiers"), f"{out}/cashiers")
    verdicts, created = op.open_cashier_sessions(load(spark, root, "cashier_logins"), scan_table(spark, root, "merchants"), cashiers)
    written = append_new(verdicts, f"{out}/login_verdicts", ["seq"])
    append_new(op.sessions_from_logins(written), f"{out}/cashier_sessions", ["id"])
    append_new(created, f"{out}/cashiers", ["id"])
    return written.select("seq", "reason", "merchant_id", "cashier_id", "session_token", "expires_at")
