"""Privacy, erasure, retention and backfill jobs.

Jobs that change a table write a new version under the session's work
folder (``spark.checkpoint.dir``) and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import privacy as op
from stampwise.plans.common import resolve_as_of
from stampwise.session import new_output_path
from stampwise.sources.sinks import older_versions, write_version
from stampwise.sources.tables import load, scan_table

CARD_BASE = "https://stampcard.example.net/card"
ENROL_BASE = "https://stampcard.example.net/join"
SHARE_TEMPLATE = "Join me at {merchant} and collect stamps: {link}"


def masked_customers(spark: SparkSession, root: str) -> DataFrame:
    return op.masked_customers(scan_table(spark, root, "customers"))


def recovery_hints(spark: SparkSession, root: str) -> DataFrame:
    return op.recovery_hints(scan_table(spark, root, "customers", ["id", "phone", "email"]))


def cashier_customers(spark: SparkSession, root: str) -> DataFrame:
    return op.cashier_customers(scan_table(spark, root, "customers"), scan_table(spark, root, "merchants"))


def card_links(spark: SparkSession, root: str, card_base: str = CARD_BASE, enrol_base: str = ENROL_BASE,
               template: str = SHARE_TEMPLATE) -> DataFrame:
    customers = scan_table(spark, root, "customers", ["id", "merchant_id", "access_secret", "card_serial",
                                                      "referral_code"])
    merchants = scan_table(spark, root, "merchants", ["id", "slug", "name"])
    return op.card_links(customers, merchants, card_base, enrol_base, template)


def erase_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erase the requested cards, write the new snapshot and the not-found report.

    Older snapshot versions under ``out`` still hold the erased values; their
    paths are written to ``<out>-retire`` so the storage owner retires them
    (this job deletes nothing it did not create).
    """
    out = out or new_output_path(spark, "customers")
    snapshot, misses = op.erase_customers(scan_table(spark, root, "customers"), load(spark, root, "erasure_requests"))
    path = write_version(snapshot, out)
    misses.write.mode("append").parquet(f"{out}-erasure-not-found")
    stale = older_versions(spark, out, keep=path)
    spark.createDataFrame([(p,) for p in stale], "path string").write.mode("append").parquet(f"{out}-retire")
    return spark.read.parquet(path)


def anonymize_inactive(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    path = write_version(op.anonymize_inactive(scan_table(spark, root, "customers"), as_of),
                         out or new_output_path(spark, "customers"))
    return spark.read.parquet(path)


def backfill_customers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return op.backfill_customers(scan_table(spark, root, "customers"), as_of)


def expire_scan_events(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    path = write_version(op.expire_scan_events(scan_table(spark, root, "scan_events"), as_of),
                         out or new_output_path(spark, "scan_events"))
    return spark.read.parquet(path)


def expire_operational_rows(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Retention of the request log (7 days) and limiter rows (1 hour).

    The request log and limiter table are rebuilt from the gateway log: one
    row per request, and one row per client address at its latest request.
    """
    as_of = resolve_as_of(spark, root, as_of)
    log, limiter = op.operational_tables(load(spark, root, "gateway_requests"))
    kept = op.expire_operational_rows(log, limiter, as_of)
    out = out or new_output_path(spark, "operational")
    log = write_version(kept.filter("row_kind = 'request_log'"), f"{out}/api_request_log")
    limiter = write_version(kept.filter("row_kind = 'rate_limit'"), f"{out}/rate_limits")
    return spark.read.parquet(log, limiter)
