"""Jobs for monthly shop reports, referral bonuses and the visit forecast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import cohorts as op
from stampwise.plans.common import snapshot_clock
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new, write_version
from stampwise.sources.tables import scan_table


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return op.cohort_retention(scan_table(spark, root, "customers", ["id", "merchant_id", "created_at"]),
                               scan_table(spark, root, "scan_events", ["customer_id", "created_at"]))


def card_value_report(spark: SparkSession, root: str) -> DataFrame:
    customers = scan_table(spark, root, "customers", ["id", "merchant_id", "referred_by", "active", "created_at"])
    return op.card_value_report(customers, scan_table(spark, root, "scan_events"))


def referral_bonuses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find all bonuses, credit those not yet listed in ``<out>/bonuses``, and return all.

    The credited cards are written as a new version of ``<out>/customers``;
    ``root`` must hold the current card table. A run without new bonuses
    writes no version, so repeating a run credits nobody twice.
    """
    out = out or new_output_path(spark, "referral_bonuses")
    customers = scan_table(spark, root, "customers")
    found = op.referral_bonuses(customers, scan_table(spark, root, "scan_events"))
    listed = append_new(found.limit(0), f"{out}/bonuses", ["friend_id"])
    fresh = found.join(listed.select("friend_id"), "friend_id", "left_anti")
    if not fresh.isEmpty():
        write_version(op.credit_bonuses(customers, fresh), f"{out}/customers")
        append_new(found, f"{out}/bonuses", ["friend_id"])
    return found


def visit_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Chance of a visit in the 30 days after ``as_of`` (by default, 30 days before the latest scan)."""
    if as_of is None:
        as_of = snapshot_clock(spark, root) - timedelta(hours=24 * 30)
    return op.visit_forecast(scan_table(spark, root, "customers", ["id", "active", "created_at"]),
                             scan_table(spark, root, "scan_events", ["id", "customer_id", "created_at"]), as_of)
