"""Cashier sessions: validity lookups, staff authorization and PIN logins.

A session lookup is an equi-join on the session token with a range
condition on the command time; it never pairs commands with every session
of a shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwise.rules import DEFAULT_RULES, Rules

STAFF_KINDS = ("stamp", "redeem_token", "redeem_id")


def derived_id(prefix: str, key: Column) -> Column:
    """A stable UUID-shaped id derived from a key, so reruns produce the same ids."""
    h = F.sha2(F.concat(F.lit(prefix + ":"), key.cast("string")), 256)
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def _matches(column: str, key: Column) -> Column:
    """Whether ``column`` of a command equals ``key``, as the condition of an outer join.

    Commands without a value match nothing, whatever they are joined by: their number spreads them over the tasks.
    """
    return (F.coalesce(F.col(column), F.col("seq").cast("string")) == key) & F.col(column).isNotNull()


def session_at(commands: DataFrame, sessions: DataFrame) -> DataFrame:
    """The valid session of each command: same token, active, created_at <= ts < expires_at.

    Several valid sessions: the lowest id. Commands without one get nulls.
    """
    s = sessions.filter(F.col("active") == F.lit(True)).select(
        F.col("session_token").alias("_stok"), F.col("id").alias("_sid"), F.col("cashier_id").alias("_scash"),
        F.col("merchant_id").alias("_smid"), F.col("created_at").alias("_sfrom"), F.col("expires_at").alias("_sto"),
    )
    c = commands.select("seq", "ts", "session_token")
    joined = c.join(
        s,
        _matches("session_token", s["_stok"]) & (s["_sfrom"] <= c["ts"]) & (c["ts"] < s["_sto"]),
        "left",
    )
    best = F.min_by(F.struct("_sid", "_scash", "_smid"), F.col("_sid"))
    return joined.groupBy("seq").agg(best.alias("_s")).select(
        "seq", F.col("_s._sid").alias("session_id"), F.col("_s._scash").alias("cashier_id"),
        F.col("_s._smid").alias("session_merchant_id"),
    )


def verify_sessions(commands: DataFrame, sessions: DataFrame) -> DataFrame:
    staff = commands.filter(F.col("kind").isin(*STAFF_KINDS))
    found = session_at(staff, sessions)
    return found.select("seq", F.col("session_id").isNotNull().alias("valid"), "session_id", "cashier_id",
                        "session_merchant_id")


def authorize_cashiers(commands: DataFrame, sessions: DataFrame, cashiers: DataFrame) -> DataFrame:
    """First failing staff check per command, and the session's cashier when it passes.

    Result columns: seq, reason (no_session, bad_session, session_wrong_shop,
    cashier_inactive or ok) and cashier_id (only for ok).
    """
    staff = commands.filter(F.col("kind").isin(*STAFF_KINDS)).select("seq", "ts", "merchant_id", "session_token")
    found = session_at(staff, sessions)
    active = cashiers.filter(F.col("active") == F.lit(True)).select(F.col("id").alias("_cid")).distinct()
    df = staff.join(found, "seq", "left").join(active, _matches("cashier_id", F.col("_cid")), "left")
    reason = (
        F.when(F.col("session_token").isNull(), F.lit("no_session"))
        .when(F.col("session_id").isNull(), F.lit("bad_session"))
        .when(F.col("merchant_id").isNotNull() & (F.col("session_merchant_id") != F.col("merchant_id")),
              F.lit("session_wrong_shop"))
        .when(F.col("_cid").isNull(), F.lit("cashier_inactive"))
        .otherwise(F.lit("ok"))
    )
    return df.select("seq", reason.alias("reason"),
                     F.when(reason == "ok", F.col("cashier_id")).alias("cashier_id"))


def open_cashier_sessions(logins: DataFrame, merchants: DataFrame, cashiers: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Turn PIN logins into 12-hour sessions.

    Returns (verdicts, created cashiers). A shop with no cashier at all gets
    one cashier, created by its first login in (ts, seq) order; every later
    login there can only match that cashier. So the only state is "the first
    login of each such shop", one ``min_by`` per shop, and no fold is needed.
    """
    shops = merchants.filter(F.col("active") == F.lit(True)).groupBy(F.col("slug").alias("_slug")).agg(
        F.min("id").alias("merchant_id")
    )
    df = logins.join(shops, logins["merchant_slug"] == shops["_slug"], "left")
    staff = cashiers.select(F.col("merchant_id").alias("_kmid"), F.col("pin").alias("_kpin"), "active", "id")
    has_staff = staff.select(F.col("_kmid").alias("_staffed")).distinct()
    by_pin = staff.filter((F.col("active") == F.lit(True)) & F.col("_kpin").isNotNull()).groupBy("_kmid", "_kpin").agg(
        F.min("id").alias("_match")
    )
    df = df.join(has_staff, df["merchant_id"] == has_staff["_staffed"], "left")
    df = df.join(by_pin, (df["merchant_id"] == by_pin["_kmid"]) & (df["pin"] == by_pin["_kpin"]), "left")
    unstaffed = df.filter(F.col("merchant_id").isNotNull() & F.col("_staffed").isNull())
    first = unstaffed.groupBy(F.col("merchant_id").alias("_fmid")).agg(
        F.min_by(F.struct("seq", "pin", "name", "ts"), F.struct("ts", "seq")).alias("_first")
    )
    df = df.join(first, df["merchant_id"] == first["_fmid"], "left")
    created_id = derived_id("cashier", F.col("_first.seq"))
    is_creator = F.col("_first.seq") == F.col("seq")
    matches_created = F.col("pin").isNotNull() & (F.col("pin") == F.col("_first.pin"))
    cashier = (
        F.when(F.col("merchant_id").isNull(), F.lit(None))
        .when(F.col("_staffed").isNotNull(), F.col("_match"))
        .when(is_creator | matches_created, created_id)
    )
    reason = (
        F.when(F.col("merchant_id").isNull(), F.lit("shop_not_found"))
        .when(cashier.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad_pin"))
    )
    ok = reason == "ok"
    verdicts = df.select(
        "seq", reason.alias("reason"), "merchant_id", cashier.alias("cashier_id"),
        F.when(ok, F.col("next_token")).alias("session_token"),
        F.when(ok, F.col("ts") + F.expr(f"INTERVAL {rules.session_life_s} SECONDS")).alias("expires_at"),
        "ts",
    )
    created = first.select(
        derived_id("cashier", F.col("_first.seq")).alias("id"), F.col("_fmid").alias("merchant_id"),
        F.col("_first.name").alias("name"), F.col("_first.pin").alias("pin"), F.lit(True).alias("active"),
        F.col("_first.ts").alias("created_at"),
    )
    return verdicts, created


def sessions_from_logins(verdicts: DataFrame) -> DataFrame:
    """The cashier_sessions rows opened by ok logins."""
    ok = verdicts.filter(F.col("reason") == "ok")
    return ok.select(
        derived_id("session", F.col("seq")).alias("id"), F.col("ts").alias("created_at"), "expires_at", "cashier_id",
        "merchant_id", "session_token", F.lit(True).alias("active"),
    )
