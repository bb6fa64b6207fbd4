"""Tenant-scoped jobs. The default principal is the owner of the busiest merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import tenancy as op
from stampwise.plans.common import busiest_owner
from stampwise.sources.tables import scan_table

_UNSET = object()


def _principal(spark, root, principal):
    return busiest_owner(spark, root) if principal is _UNSET else principal


def tenant_scope(spark: SparkSession, root: str, principal=_UNSET) -> DataFrame:
    principal = _principal(spark, root, principal)
    return op.tenant_scope(scan_table(spark, root, "customers"), scan_table(spark, root, "merchants", ["id", "owner_id"]),
                           principal)


def visible_merchants(spark: SparkSession, root: str, principal=_UNSET) -> DataFrame:
    return op.visible_merchants(scan_table(spark, root, "merchants"), _principal(spark, root, principal))


def visible_cashiers(spark: SparkSession, root: str, principal=_UNSET) -> DataFrame:
    principal = _principal(spark, root, principal)
    return op.visible_cashiers(scan_table(spark, root, "cashiers"),
                               scan_table(spark, root, "merchants", ["id", "owner_id"]), principal)


def authorize_changes(spark: SparkSession, root: str) -> DataFrame:
    updates = scan_table(spark, root, "customer_updates", ["seq", "id", "op", "principal", "merchant_id"])
    return op.authorize_changes(
        updates.dropDuplicates(["seq"]), scan_table(spark, root, "customers", ["id", "merchant_id"]),
        scan_table(spark, root, "merchants", ["id", "owner_id"]),
    )


def admin_activity(spark: SparkSession, root: str, principal: str | None, admins) -> DataFrame:
    scans = scan_table(spark, root, "scan_events", ["id", "merchant_id", "customer_id", "action", "created_at"])
    return op.admin_activity(scans, principal, admins)


def audit_access(spark: SparkSession, root: str) -> DataFrame:
    return op.audit_access(
        scan_table(spark, root, "access_log"), scan_table(spark, root, "customers", ["id", "merchant_id"]),
        scan_table(spark, root, "scan_events", ["id", "merchant_id"]), scan_table(spark, root, "merchants", ["id", "owner_id", "active"]),
        scan_table(spark, root, "cashiers", ["id", "merchant_id", "active"]), scan_table(spark, root, "admin_users", ["id", "user_id"]))
