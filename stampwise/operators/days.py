"""Applying several days of logs to the card table at once.

Within a day the steps follow each other: customer changes, cashier logins, sign-ups, card commands, erasures; the next
day starts from what they left. Replaying one day after another would rewrite the tables for each day. Instead every
card gets its history first: the periods, from midnight to midnight, in which its contacts, shop and state held. Each
step then meets the cards of its own day by a join on key and time, and the whole log runs through each step once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwise.functions.timefns import DAY_US, utc_date
from stampwise.operators.enrollment import clean_signups, resolve_clashes
from stampwise.operators.ingest import CHANGE_COLUMNS, latest_changes
from stampwise.operators.privacy import ERASED_NAME
from stampwise.operators.sessions import derived_id
from stampwise.sources.tables import CUSTOMER_COLUMNS

ALWAYS, NEVER = "1000-01-01", "9999-12-31"
#: What an edit of a card can't change; a deleted card that comes back has lost it.
FIXED = ("card_serial", "referral_code", "access_secret")


def _midnight(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_US)


def card_events(customers: DataFrame, updates: DataFrame, erasures: DataFrame) -> DataFrame:
    """What the days change about cards: ``id``, ``kind`` (edit, delete or erase), ``at``, ``valid_from`` and the new values.

    Edits hold from the start of their day, the last one of a day decides; erasures hold from the next day on. A card
    that first comes with an edit gets a deletion before all days, so that every event belongs to a known card.
    """
    days = updates.withColumn("day", utc_date(F.col("changed_at")))
    last = latest_changes(days, "day")
    gone = F.col("op") == "delete"
    edits = last.select("id", F.when(gone, "delete").otherwise("edit").alias("kind"), F.col("changed_at").alias("at"),
                        _midnight(F.col("day")).alias("valid_from"), *[F.when(~gone, F.col(c)).alias(c) for c in CHANGE_COLUMNS])
    new = edits.select("id").distinct().join(customers.select("id"), "id", "left_anti")
    new = new.select("id", F.lit("delete").alias("kind"), F.lit(ALWAYS).cast("timestamp").alias("valid_from"))
    deleted = edits.filter("kind = 'delete'").groupBy("id").agg(F.min("valid_from").alias("_deleted"))
    asked = erasures.groupBy("card_serial", utc_date(F.col("ts")).alias("day")).agg(F.max("ts").alias("at"))
    asked = asked.join(customers.select("id", "card_serial", "merchant_id"), "card_serial").join(deleted, "id", "left")
    asked = asked.filter(F.col("_deleted").isNull() | (F.col("_deleted") > _midnight(F.col("day"))))
    erased = asked.select("id", F.lit("erase").alias("kind"), "at", _midnight(F.date_add("day", 1)).alias("valid_from"))
    return edits.unionByName(new, allowMissingColumns=True).unionByName(erased, allowMissingColumns=True)


def card_periods(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Each card's shop, contacts and state by period: one row per card and time from ``valid_from`` to before ``valid_to``."""
    columns = ["id", "merchant_id", "phone", "email", "active"]
    opening = customers.select(*columns, *FIXED, F.lit("open").alias("kind"), F.lit(ALWAYS).cast("timestamp").alias("valid_from"))
    rows = opening.unionByName(events.select(*columns, "kind", "valid_from"), allowMissingColumns=True)
    # An erasure and the next day's edit meet at one midnight: the erasure comes first.
    step = F.when(F.col("kind") == "open", 0).when(F.col("kind") == "erase", 1).otherwise(2)
    order = Window.partitionBy("id").orderBy("valid_from", step)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    lost = F.max(F.col("kind") == "delete").over(so_far)
    shop = F.last(F.when(F.col("kind") != "erase", F.struct("merchant_id")), ignorenulls=True).over(so_far)
    rows = rows.select(
        "id", "kind", shop["merchant_id"].alias("merchant_id"), "phone", "email", F.coalesce("active", F.lit(False)).alias("active"),
        *[F.when(~lost, F.first(c).over(so_far)).alias(c) for c in FIXED],
        "valid_from", F.coalesce(F.lead("valid_from").over(order), F.lit(NEVER).cast("timestamp")).alias("valid_to"),
    )
    return rows.filter("kind != 'delete' and valid_from < valid_to").drop("kind")


def enroll_over_days(signups: DataFrame, merchants: DataFrame, periods: DataFrame) -> DataFrame:
    """Verdicts on sign-ups against the cards of their own day; columns as ``new_cards`` needs them."""
    df = clean_signups(signups, merchants)
    df = df.join(resolve_clashes(df.filter(F.col("check").isNull()), periods), "seq", "left")
    codes = periods.filter(F.col("referral_code").isNotNull()).select(
        F.col("merchant_id").alias("_shop"), "referral_code", F.col("id").alias("_card"), "valid_from", "valid_to")
    named = df.filter("accepted").join(codes, (F.col("merchant_id") == F.col("_shop")) & (F.col("ref_code") == F.col("referral_code"))
                                       & (F.col("ts") >= F.col("valid_from")) & (F.col("ts") < F.col("valid_to")))
    one = named.groupBy("seq").agg(F.min("_card").alias("referred_by"), F.count("*").alias("_cards")).filter("_cards = 1")
    df = df.join(one, "seq", "left")
    reason = F.coalesce("check", F.when(F.col("accepted"), "ok").otherwise("already_enrolled"))
    return df.select("seq", "ts", reason.alias("reason"), "merchant_id", "name", "phone", "email", "birthday", "referred_by",
                     F.col("referred_by").isNotNull().cast("int").alias("stamps"), derived_id("card", F.col("seq")).alias("customer_id"))


def judge_erasures(erasures: DataFrame, periods: DataFrame) -> DataFrame:
    """``ok`` for every request whose serial a card had on its day, else ``not_found``."""
    had = periods.filter(F.col("card_serial").isNotNull()).select(F.col("card_serial").alias("_serial"), "valid_from", "valid_to")
    found = erasures.join(had, (F.col("card_serial") == F.col("_serial")) & (F.col("ts") >= F.col("valid_from"))
                          & (F.col("ts") < F.col("valid_to")), "left_semi").select("seq", F.lit("ok").alias("_found"))
    return erasures.join(found, "seq", "left").select("seq", "ts", F.coalesce("_found", F.lit("not_found")).alias("reason"))


def close_cards(customers: DataFrame, events: DataFrame, commands: DataFrame) -> DataFrame:
    """The card table after the days.

    ``customers`` also holds the ids of cards that first come with an edit; ``commands`` are the ledger's rows, as
    ``ledger_rows`` gives them.
    """
    edit = F.col("kind") != "erase"
    image = F.struct("kind", "valid_from", "at", *CHANGE_COLUMNS)
    changed = events.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.when(edit, image), F.when(edit, F.col("valid_from"))).alias("_edit"),
        F.max(F.when(F.col("kind") == "delete", F.col("valid_from"))).alias("_deleted"),
        F.max(F.when(~edit, F.struct("valid_from", "at"))).alias("_erased"))
    used = commands.filter("changed").groupBy(F.col("card_id").alias("_card")).agg(
        F.max_by(F.struct(F.timestamp_micros("ts_us").alias("at"), "stamps", "lifetime_stamps", "card_token", "card_expires_us",
                          "card_redeemed_us"), F.struct("ts_us", "seq")).alias("_used"))
    df = customers.join(changed, customers["id"] == changed["_id"], "left")
    df = df.join(used, df["id"] == used["_card"], "left").filter("coalesce(_edit.kind, '') != 'delete'")

    lost = F.col("_deleted").isNotNull()
    edited, erased, played = F.col("_edit.valid_from"), F.col("_erased.valid_from"), F.col("_used.at")
    is_erased = F.coalesce(erased > F.coalesce(edited, F.lit(ALWAYS).cast("timestamp")), F.lit(False))
    counted = F.coalesce(played >= F.coalesce(edited, F.lit(ALWAYS).cast("timestamp")), F.lit(False))
    is_played = F.coalesce(played >= F.coalesce("_deleted", F.lit(ALWAYS).cast("timestamp")), F.lit(False))
    new = {c: F.when(edited.isNotNull(), F.col(f"_edit.{c}")).otherwise(F.col(c)) for c in CHANGE_COLUMNS}
    kept = {c: F.when(~lost, F.col(c)) for c in CUSTOMER_COLUMNS if c not in CHANGE_COLUMNS}
    new["name"] = F.when(is_erased, F.lit(ERASED_NAME)).otherwise(new["name"])
    new |= {c: F.when(~is_erased, new[c]) for c in ("phone", "email", "birthday")}
    new["active"] = F.when(is_erased, F.lit(False)).otherwise(new["active"])
    new |= {c: F.when(counted, F.col(f"_used.{c}")).otherwise(new[c]) for c in ("stamps", "lifetime_stamps")}
    time = lambda c: F.timestamp_micros(f"_used.{c}")
    for name, value in {"qr_token": F.col("_used.card_token"), "qr_expires_at": time("card_expires_us"), "last_redeemed_at": time("card_redeemed_us")}.items():
        kept[name] = F.when(is_played, value).otherwise(kept[name])
    # The last step that touched the card: edits open a day, commands follow, erasures close it.
    touched = F.greatest(
        F.when(edited.isNotNull(), F.struct(utc_date(edited).alias("day"), F.lit(1).alias("step"), F.col("_edit.at").alias("at"))),
        F.when(is_played, F.struct(utc_date(played).alias("day"), F.lit(2).alias("step"), played.alias("at"))),
        F.when(is_erased, F.struct(F.date_sub(utc_date(erased), 1).alias("day"), F.lit(3).alias("step"), F.col("_erased.at").alias("at"))))
    kept |= {"id": F.col("id"), "updated_at": F.coalesce(touched["at"], kept["updated_at"])}
    return df.select(*[(new | kept)[c].alias(c) for c in CUSTOMER_COLUMNS])
