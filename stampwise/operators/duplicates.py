"""Several cards of one person at one shop, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.functions.text import blank_to_null
from stampwise.operators.components import connected_components
from stampwise.sources.tables import CUSTOMER_COLUMNS, SCAN_EVENT_COLUMNS


def contact_links(customers: DataFrame) -> DataFrame:
    """``a``, ``b``: every card beside the lowest id of its shop with the same phone, and with the same email.

    A contact on very many cards gives one link for each of them, not one for each pair. Its lowest id is found by an
    aggregate and joined back, so no task holds all its cards.
    """
    contacts = customers.where("merchant_id is not null").select(
        "id", "merchant_id", F.posexplode(F.array(blank_to_null(F.col("phone")), blank_to_null(F.col("email")))).alias("kind", "value")
    ).where("value is not null")
    lowest = contacts.groupBy("merchant_id", "kind", "value").agg(F.min("id").alias("lowest"), F.count("*").alias("cards"))
    shared = contacts.join(lowest.where("cards > 1"), ["merchant_id", "kind", "value"])
    return shared.where("id != lowest").select(F.col("id").alias("a"), F.col("lowest").alias("b"))


def merged_cards(customers: DataFrame) -> DataFrame:
    """Per card the one that survives for its person, the number of their cards, and the stamps on all of them.

    Cards of one shop belong together if any chain of equal phones or equal emails connects them. White space around a
    contact doesn't count; null and empty contacts, and cards without a shop, connect nothing. The card created first
    survives (cards without a creation time last, ties by lowest id).
    """
    groups = connected_components(contact_links(customers))
    cards = customers.select("id", "merchant_id", "created_at", "stamps", "lifetime_stamps")
    cards = cards.join(groups, cards["id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "id"))
    totals = cards.groupBy("component").agg(
        F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id"))["id"].alias("survivor_id"),
        F.count("*").alias("group_size"),
        F.sum(F.coalesce("stamps", F.lit(0))).alias("stamps"),
        F.sum(F.coalesce("lifetime_stamps", F.lit(0))).alias("lifetime_stamps"),
    )
    return cards.select("id", "merchant_id", "component").join(totals, "component").select(
        "id", "merchant_id", "survivor_id", "group_size", "stamps", "lifetime_stamps"
    )


def _replaced(merged: DataFrame) -> DataFrame:
    """The cards that gave way to another one, and that one."""
    return merged.where("id != survivor_id").select(F.col("id").alias("_old"), F.col("survivor_id").alias("_new"))


def surviving_cards(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """The card table with one card for each person and shop.

    A survivor keeps its own row, with the stamps of all its cards, and is active if one of them is. A contact that it
    lacks comes from the earliest card that has it, so that the person can still recover the card by either. Referrals
    point at surviving cards.
    """
    several = merged.where("group_size > 1").select(F.col("id").alias("_id"), F.col("survivor_id").alias("_survivor"), F.col("stamps").alias("_stamps"), F.col("lifetime_stamps").alias("_lifetime"))
    filled = {c: F.when(blank_to_null(F.col(c)).isNotNull(), F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id", c)) for c in ("phone", "email")}
    found = customers.join(several, F.col("id") == F.col("_id")).groupBy("_survivor").agg(
        *[F.min(value)[c].alias(f"_{c}") for c, value in filled.items()],
        F.max("active").alias("_active"), F.max("_stamps").cast("int").alias("_stamps"), F.max("_lifetime").cast("int").alias("_lifetime_stamps"),
    )
    kept = customers.join(_replaced(merged), F.col("id") == F.col("_old"), "left_anti")
    kept = kept.join(found, F.col("id") == F.col("_survivor"), "left").join(_replaced(merged), F.col("referred_by") == F.col("_old"), "left")
    return kept.withColumns({
        **{c: F.when(blank_to_null(F.col(c)).isNull(), F.coalesce(f"_{c}", c)).otherwise(F.col(c)) for c in ("phone", "email")},
        **{c: F.coalesce(f"_{c}", c) for c in ("active", "stamps", "lifetime_stamps")},
        "referred_by": F.coalesce("_new", "referred_by"),
    }).select(*CUSTOMER_COLUMNS)


def surviving_scans(scans: DataFrame, merged: DataFrame) -> DataFrame:
    """The scan history with the events of merged cards on the surviving ones."""
    moved = scans.join(_replaced(merged), F.col("customer_id") == F.col("_old"), "left")
    return moved.withColumn("customer_id", F.coalesce("_new", "customer_id")).select(*SCAN_EVENT_COLUMNS)
