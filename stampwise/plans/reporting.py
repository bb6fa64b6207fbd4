"""Dashboard report jobs: ``job(spark, root, ...)`` over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import dashboards
from stampwise.operators import reporting as op
from stampwise.plans.common import DEFAULT_PERIOD, DEFAULT_TZ, resolve_as_of
from stampwise.sources.tables import scan_table


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: events and distinct customers per merchant, UTC day, action."""
    scans = scan_table(spark, root, "scan_events", ["id", "merchant_id", "customer_id", "action", "created_at"])
    return op.daily_activity(scans)


def active_merchants(spark: SparkSession, root: str) -> DataFrame:
    return op.active_merchants(scan_table(spark, root, "merchants", ["id", "name", "slug", "active"]))


def period_scans(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None, tz: str = DEFAULT_TZ,
                 merchant_id: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return op.period_scans(scan_table(spark, root, "scan_events"), period, as_of, tz, merchant_id)


def card_status(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    customers = scan_table(spark, root, "customers", ["id", "merchant_id", "name", "stamps", "lifetime_stamps", "created_at"])
    merchants = scan_table(spark, root, "merchants", ["id", "total_stamps"])
    return op.card_status(customers, merchants, tz)


def search_customers(spark: SparkSession, root: str, text: str = "an") -> DataFrame:
    return op.search_customers(scan_table(spark, root, "customers", ["id", "merchant_id", "name"]), text)


def dashboard_kpis(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    customers = scan_table(spark, root, "customers", ["merchant_id", "created_at", "referred_by"])
    scans = scan_table(spark, root, "scan_events", ["id", "merchant_id", "action", "created_at"])
    merchants = scan_table(spark, root, "merchants", ["id"])
    return op.dashboard_kpis(customers, scans, merchants, period, as_of, tz)


def progress_histogram(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None,
                       tz: str = DEFAULT_TZ, merchant_id: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return op.progress_histogram(scan_table(spark, root, "customers"), period, as_of, tz, merchant_id)


def daily_stamp_series(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None,
                       tz: str = DEFAULT_TZ, merchant_id: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return op.daily_stamp_series(scan_table(spark, root, "scan_events"), period, as_of, tz, merchant_id)


def newest_customers(spark: SparkSession, root: str, k: int = 50, by_merchant: bool = True) -> DataFrame:
    return op.newest_customers(
        scan_table(spark, root, "customers"), scan_table(spark, root, "merchants", ["id", "total_stamps"]), k, by_merchant
    )


def recent_scans(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None, tz: str = DEFAULT_TZ,
                 merchant_id: str | None = None, k: int = 12) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return op.recent_scans(
        scan_table(spark, root, "scan_events"), scan_table(spark, root, "customers", ["id", "name"]),
        period, as_of, tz, merchant_id, k,
    )


def last_stamp_at(spark: SparkSession, root: str) -> DataFrame:
    return op.last_stamp_at(scan_table(spark, root, "scan_events", ["id", "customer_id", "action", "created_at"]))


def shop_dashboards(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, as_of=None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """The whole dashboard for every choice of the shop selector, one row each."""
    as_of = resolve_as_of(spark, root, as_of)
    return dashboards.shop_dashboards(
        scan_table(spark, root, "merchants", ["id", "active", "total_stamps"]), scan_table(spark, root, "customers"),
        scan_table(spark, root, "scan_events"), period, as_of, tz,
    )
