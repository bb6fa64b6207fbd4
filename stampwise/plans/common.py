"""Shared defaults of the runnable jobs.

Jobs read an exported snapshot of the platform. Their run time ``as_of``
defaults to the snapshot's clock, the latest scan time, so a report over the
same export gives the same answer whenever it runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stampwise.sources.tables import scan_table

DEFAULT_PERIOD = "month"
DEFAULT_TZ = "UTC"


def snapshot_clock(spark: SparkSession, root: str) -> datetime:
    """Latest ``created_at`` of the scan table: the export's notion of now."""
    value = scan_table(spark, root, "scan_events", ["created_at"]).agg(
        F.unix_micros(F.max("created_at")).alias("m")
    ).first()["m"]
    if value is None:
        return datetime.now(timezone.utc)
    return datetime.fromtimestamp(value // 1_000_000, tz=timezone.utc).replace(microsecond=value % 1_000_000)


def resolve_as_of(spark: SparkSession, root: str, as_of=None):
    return as_of if as_of is not None else snapshot_clock(spark, root)


def busiest_owner(spark: SparkSession, root: str) -> str | None:
    """Owner of the merchant with the most cards (ties: lowest merchant id).

    Used as the default principal of the tenant-scoped jobs; one scalar
    reaches the driver.
    """
    cards = scan_table(spark, root, "customers", ["merchant_id"]).groupBy("merchant_id").count()
    owners = scan_table(spark, root, "merchants", ["id", "owner_id"]).filter(F.col("owner_id").isNotNull())
    row = (
        owners.join(cards, owners["id"] == cards["merchant_id"], "left")
        .orderBy(F.coalesce(F.col("count"), F.lit(0)).desc(), F.col("id"))
        .select("owner_id")
        .first()
    )
    return None if row is None else row["owner_id"]
