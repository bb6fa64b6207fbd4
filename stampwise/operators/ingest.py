"""Loading raw scan exports and applying the customer change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.sources.tables import CUSTOMER_COLUMNS, SCAN_EVENT_COLUMNS

ACTIONS = ("add_stamp", "redeem_reward")
CHANGE_COLUMNS = ["merchant_id", "name", "phone", "email", "birthday", "stamps", "lifetime_stamps", "active",
                  "consent_given"]


def scan_problem(prefix: str = "") -> Column:
    """The first reason a raw scan row is invalid, or null when it is valid."""
    c = lambda n: F.col(prefix + n)
    return (
        F.when(c("merchant_id").isNull(), F.lit("null_merchant_id"))
        .when(c("customer_id").isNull(), F.lit("null_customer_id"))
        .when(c("action").isNull(), F.lit("null_action"))
        .when(c("stamps_delta").isNull(), F.lit("null_stamps_delta"))
        .when(~c("action").isin(*ACTIONS), F.lit("unknown_action"))
    )


def validate_scans(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw scan rows into (clean, quarantine), one row per distinct id.

    Copies of an id are identical, so validity is decided per id. The clean
    side gains ``scan_date``, the UTC date used to partition the table.
    """
    distinct = raw.dropDuplicates(["id"]).withColumn("_problem", scan_problem())
    distinct = distinct.withColumn("scan_date", utc_date(F.col("created_at")))
    clean = distinct.filter(F.col("_problem").isNull()).select(*SCAN_EVENT_COLUMNS, "scan_date")
    quarantine = distinct.filter(F.col("_problem").isNotNull()).select(
        *SCAN_EVENT_COLUMNS, "scan_date", F.col("_problem").alias("reason")
    )
    return clean, quarantine


def latest_changes(updates: DataFrame, *within: str) -> DataFrame:
    """The deciding change per id (and per value of the columns ``within``): latest changed_at, then the larger seq.

    ``max_by`` is a partial aggregate, so an id changed millions of times is
    reduced map-side instead of being gathered into one task.
    """
    known = updates.filter(F.col("op").isin("insert", "update", "delete"))
    image = F.struct(F.col("op"), F.col("changed_at"), *[F.col(c) for c in CHANGE_COLUMNS])
    return known.groupBy("id", *within).agg(F.max_by(image, F.struct("changed_at", "seq")).alias("_c")).select("id", *within, "_c.*")


def merge_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change feed into the card snapshot; deletes remove the card."""
    changes = latest_changes(updates).select(
        "id", F.col("op").alias("_op"), F.col("changed_at").alias("_changed_at"),
        *[F.col(c).alias("_new_" + c) for c in CHANGE_COLUMNS],
    )
    df = customers.join(changes, "id", "full_outer")
    changed = F.col("_op").isNotNull()
    out = []
    for name in CUSTOMER_COLUMNS:
        if name == "id":
            out.append(F.col("id"))
        elif name in CHANGE_COLUMNS:
            out.append(F.when(changed, F.col("_new_" + name)).otherwise(F.col(name)).alias(name))
        elif name == "updated_at":
            out.append(F.when(changed, F.col("_changed_at")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.filter(~changed | (F.col("_op") != "delete")).select(*out)
