"""Tenant scoping and row-ownership rules.

Ownership is a semi-join against the (small) set of merchants a principal
owns, so scoping never pairs rows of one merchant with each other. These are
filters for reporting, not a security boundary: anyone who can read the files
can read every row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.operators.reporting import daily_activity


def _owned(merchants: DataFrame, principal: str | None) -> DataFrame:
    if principal is None:
        return merchants.select(F.col("id").alias("_owned_id")).filter(F.lit(False))
    return merchants.filter(F.col("owner_id") == F.lit(principal)).select(F.col("id").alias("_owned_id"))


def tenant_scope(df: DataFrame, merchants: DataFrame, principal: str | None, column: str = "merchant_id") -> DataFrame:
    """Rows of merchants the principal owns; a null principal sees none."""
    owned = _owned(merchants, principal)
    return df.join(owned, df[column] == owned["_owned_id"], "left_semi")


def visible_merchants(merchants: DataFrame, principal: str | None) -> DataFrame:
    """Own merchants and every active merchant."""
    own = F.lit(False) if principal is None else (F.col("owner_id") == F.lit(principal))
    return merchants.filter(F.coalesce(own, F.lit(False)) | F.coalesce(F.col("active"), F.lit(False)))


def visible_cashiers(cashiers: DataFrame, merchants: DataFrame, principal: str | None) -> DataFrame:
    """Cashiers of own merchants and every active cashier; never the PIN."""
    owned = _owned(merchants, principal).withColumn("_own", F.lit(True))
    df = cashiers.join(owned, cashiers["merchant_id"] == owned["_owned_id"], "left")
    keep = F.coalesce(F.col("_own"), F.lit(False)) | F.coalesce(F.col("active"), F.lit(False))
    return df.filter(keep).select("id", "merchant_id", "name", "active", "created_at")


def authorize_changes(updates: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Label each change: inserts pass, updates need ownership of old and new shop."""
    owners = merchants.select(F.col("id").alias("_m1"), F.col("owner_id").alias("_owner_new"))
    cards = customers.select(F.col("id").alias("_cid"), F.col("merchant_id").alias("_card_m"))
    owners_old = merchants.select(F.col("id").alias("_m2"), F.col("owner_id").alias("_owner_old"))
    df = (
        updates.select("seq", "id", "op", "principal", "merchant_id")
        .join(owners, F.col("merchant_id") == F.col("_m1"), "left")
        .join(cards, F.col("id") == F.col("_cid"), "left")
        .join(owners_old, F.col("_card_m") == F.col("_m2"), "left")
    )
    p = F.col("principal")
    owns_new = F.col("_owner_new") == p
    owns_old = F.col("_cid").isNull() | (F.col("_owner_old") == p)
    update_ok = (F.col("op") == "update") & p.isNotNull() & owns_new & owns_old
    allowed = (F.col("op") == "insert") | F.coalesce(update_ok, F.lit(False))
    return df.select("seq", "id", "op", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def admin_activity(scans: DataFrame, principal: str | None, admins: Iterable[str]) -> DataFrame:
    """The daily activity report for active administrators; no rows for others."""
    report = daily_activity(scans)
    if principal is not None and principal in set(admins):
        return report
    return report.filter(F.lit(False))


OWNED_TABLES = ("customers", "scan_events", "rewards")
HIDDEN_TABLES = ("cashier_sessions", "rate_limits", "api_request_log", "abuse_log")


def visible_rows(table: str, df: DataFrame, merchants: DataFrame, principal: str | None) -> DataFrame:
    """The rows of ``table`` a principal may read, by the platform's read rules.

    Cards, scans and rewards: rows of owned merchants. Merchants and cashiers:
    owned or active (cashiers without their PIN). Administrators: their own
    row. Verification codes: every row, without the code itself. Sessions,
    limiter rows and both logs: none.
    """
    if table in OWNED_TABLES:
        return tenant_scope(df, merchants, principal)
    if table == "merchants":
        return visible_merchants(df, principal)
    if table == "cashiers":
        return visible_cashiers(df, merchants, principal)
    if table == "admin_users":
        return df.filter(F.lit(False) if principal is None else (F.col("user_id") == F.lit(principal)))
    if table == "verification_codes":
        return df.drop("code")
    if table in HIDDEN_TABLES:
        return df.filter(F.lit(False))
    raise ValueError(f"no read rule for table {table!r}")


def audit_access(log: DataFrame, customers: DataFrame, scans: DataFrame, merchants: DataFrame, cashiers: DataFrame,
                 admin_users: DataFrame) -> DataFrame:
    """Whether the ownership rules of each table allow the accesses of ``log``, one row per ``seq``.

    The rows accessed are found by table and id in one join; copies of a row
    or of a log entry are removed after it.
    """
    none_s, none_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    entries = [
        customers.select(F.lit("customers").alias("table_name"), F.col("id").alias("row_id"),
                         F.col("merchant_id").alias("_shop"), none_b.alias("_active"), none_s.alias("_user")),
        scans.select(F.lit("scan_events"), "id", "merchant_id", none_b, none_s),
        merchants.select(F.lit("merchants"), "id", "id", "active", none_s),
        cashiers.select(F.lit("cashiers"), "id", "merchant_id", "active", none_s),
        admin_users.select(F.lit("admin_users"), "id", none_s, none_b, "user_id"),
    ]
    rows = reduce(DataFrame.union, entries)
    owners = lambda name: merchants.select(F.col("id").alias(name), F.col("owner_id").alias(f"{name}_owner"))
    df = log.join(rows, ["table_name", "row_id"], "left").join(owners("_shop"), "_shop", "left")
    df = df.withColumn("_target", F.col("merchant_id")).join(owners("_target"), "_target", "left")
    shop, target = (F.col(f"{name}_owner") == F.col("principal") for name in ("_shop", "_target"))
    always, active = F.lit(True), F.col("_active")
    rules = {
        "customers": {"insert": always, "select": shop, "update": shop & target},
        "scan_events": {"select": shop},
        "merchants": {"select": shop | active, "update": shop},
        "cashiers": {"select": shop | active, "insert": target, "update": shop & target, "delete": shop},
        "rewards": dict.fromkeys(("select", "insert", "update", "delete"), target),
        "admin_users": {"select": F.col("_user") == F.col("principal")},
        "verification_codes": {"select": always, "insert": always},
    }
    allowed = F.lit(False)
    for table, ops in rules.items():
        for op, rule in ops.items():
            allowed = allowed | ((F.col("table_name") == table) & (F.col("op") == op) & F.coalesce(rule, F.lit(False)))
    return df.select("seq", "principal", "table_name", "op", allowed.alias("allowed")).dropDuplicates(["seq"])
