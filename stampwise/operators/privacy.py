"""Masking, outreach links, erasure, retention and schema backfill.

Every job here is a projection or a filter plus at most one join, so it runs
as one pass over the card table; retention filters use literal bounds that
reach the Parquet scan.
"""

from __future__ import annotations

import re
import secrets
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwise.functions.text import (
    client_address,
    email_hint,
    mask_email,
    mask_phone,
    phone_hint,
    uri_component,
)
from stampwise.functions.timefns import as_datetime, minus_calendar_years
from stampwise.rules import DEFAULT_RULES, Rules
from stampwise.sources.tables import CUSTOMER_COLUMNS, SCAN_EVENT_COLUMNS

ERASED_NAME = "Deleted User"


def masked_customers(customers: DataFrame) -> DataFrame:
    """A shareable copy of the card table: phone and email masked."""
    return customers.withColumns({"phone": mask_phone(F.col("phone")), "email": mask_email(F.col("email"))}).select(
        *CUSTOMER_COLUMNS
    )


def recovery_hints(customers: DataFrame) -> DataFrame:
    """Partly hidden contact hints shown during card recovery."""
    return customers.select("id", email_hint(F.col("email")).alias("email_hint"),
                            phone_hint(F.col("phone")).alias("phone_hint"))


def cashier_customers(customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """The cashier's card view: masked phone and merchant display fields only."""
    m = merchants.select(
        F.col("id").alias("_mid"), F.col("name").alias("merchant_name"), F.col("brand_color").alias("merchant_color"),
        "stamp_emoji", "total_stamps", "reward_label",
    )
    df = customers.join(m, customers["merchant_id"] == m["_mid"], "inner")
    return df.select(
        "id", "name", "stamps", "lifetime_stamps", "created_at", "card_serial", "qr_token", "qr_expires_at",
        "merchant_id", mask_phone(F.col("phone")).alias("phone_masked"), "merchant_name", "merchant_color",
        "stamp_emoji", "total_stamps", "reward_label",
    )


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def _fill_template(template: str, values: dict[str, Column]) -> Column:
    """Substitute ``{name}`` placeholders once, left to right, with columns."""
    pattern = "(" + "|".join(re.escape("{" + k + "}") for k in values) + ")"
    parts = []
    for piece in re.split(pattern, template):
        if not piece:
            continue
        name = piece[1:-1] if piece.startswith("{") and piece.endswith("}") else None
        parts.append(values[name] if name in values else F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def card_links(customers: DataFrame, merchants: DataFrame, card_base: str, enrol_base: str, template: str) -> DataFrame:
    """Card link, referral link and a percent-encoded share message per card."""
    m = merchants.select(F.col("id").alias("_mid"), F.col("slug").alias("_slug"), F.col("name").alias("_mname"))
    df = customers.join(m, customers["merchant_id"] == m["_mid"], "inner")
    secret, serial = F.col("access_secret"), F.col("card_serial")
    card_link = (
        F.when(secret.isNotNull() & (secret != ""), F.concat(F.lit(card_base + "?secret="), secret))
        .when(serial.isNotNull() & (serial != ""), F.concat(F.lit(card_base + "?id="), serial))
        .otherwise(F.lit(card_base))
    )
    referral = F.concat(F.lit(enrol_base + "?merchant="), _text_or_null(F.col("_slug")), F.lit("&ref="),
                        _text_or_null(F.col("referral_code")))
    share = uri_component(_fill_template(template, {"merchant": _text_or_null(F.col("_mname")), "link": card_link}))
    return df.select("id", card_link.alias("card_link"), referral.alias("referral_link"), share.alias("share_text"))


def _anonymized(when: Column, updated_at: Column, clear_birthday: bool, deactivate: bool) -> dict[str, Column]:
    cols = {
        "name": F.when(when, F.lit(ERASED_NAME)).otherwise(F.col("name")),
        "phone": F.when(when, F.lit(None).cast("string")).otherwise(F.col("phone")),
        "email": F.when(when, F.lit(None).cast("string")).otherwise(F.col("email")),
        "updated_at": F.when(when, updated_at).otherwise(F.col("updated_at")),
    }
    if clear_birthday:
        cols["birthday"] = F.when(when, F.lit(None).cast("date")).otherwise(F.col("birthday"))
    if deactivate:
        cols["active"] = F.when(when, F.lit(False)).otherwise(F.col("active"))
    return cols


def erase_customers(customers: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Honour erasure requests by exact card serial.

    Returns the new snapshot and the requests that name no card
    (``reason = not_found``). Counters, tokens and history are kept.
    """
    asked = requests.groupBy("card_serial").agg(F.max("ts").alias("_erased_at"))
    df = customers.join(asked, "card_serial", "left")
    hit = F.col("_erased_at").isNotNull()
    snapshot = df.withColumns(_anonymized(hit, F.col("_erased_at"), True, True)).select(*CUSTOMER_COLUMNS)
    misses = requests.join(customers.select("card_serial"), "card_serial", "left_anti").select(
        "seq", "ts", "card_serial", F.lit("not_found").alias("reason")
    )
    return snapshot, misses


def anonymize_inactive(customers: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Anonymize inactive cards not updated for over a calendar year; birthdays stay."""
    as_of = as_datetime(as_of)
    bound = minus_calendar_years(as_of, rules.contact_retention_years)
    stale = F.coalesce((F.col("active") == F.lit(False)) & (F.col("updated_at") < F.lit(bound)), F.lit(False))
    return customers.withColumns(_anonymized(stale, F.lit(as_of).cast("timestamp"), False, False)).select(
        *CUSTOMER_COLUMNS
    )


def _keyed_digest(key: str, purpose: str) -> Column:
    return F.sha2(F.concat(F.lit(key + ":" + purpose + ":"), F.col("id")), 256)


def _uuid_text(digest: Column) -> Column:
    return F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def backfill_customers(customers: DataFrame, as_of, key: str | None = None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill missing tokens, nonce, secret and consent defaults; never touch set values.

    New credentials are a keyed SHA-256 of the card id under a per-run random
    key: unguessable without the key, distinct per card and column, and the
    same if a task is retried, unlike ``uuid()`` or ``rand()``.
    """
    as_of = as_datetime(as_of)
    key = key or secrets.token_hex(32)
    token = _uuid_text(_keyed_digest(key, "qr_token"))
    nonce = _uuid_text(_keyed_digest(key, "redeem_nonce"))
    secret = F.translate(
        F.regexp_replace(F.base64(F.unhex(_keyed_digest(key, "access_secret"))), "=+$", ""), "+/", "-_"
    )
    now = F.lit(as_of).cast("timestamp")
    no_token = F.col("qr_token").isNull()
    return customers.withColumns({
        "qr_token": F.coalesce(F.col("qr_token"), token),
        "qr_expires_at": F.when(no_token, now + F.expr(f"INTERVAL {rules.token_life_s} SECONDS")).otherwise(
            F.col("qr_expires_at")),
        "redeem_nonce": F.coalesce(F.col("redeem_nonce"), nonce),
        "access_secret": F.coalesce(F.col("access_secret"), secret),
        "consent_given": F.coalesce(F.col("consent_given"), F.lit(True)),
        "consent_date": F.coalesce(F.col("consent_date"), now),
        "updated_at": F.coalesce(F.col("updated_at"), now),
    }).select(*CUSTOMER_COLUMNS)


def expire_scan_events(scans: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep scan events at or after as_of minus two calendar years."""
    bound = minus_calendar_years(as_of, rules.scan_retention_years)
    return scans.filter(F.col("created_at") >= F.lit(bound)).dropDuplicates(["id"]).select(*SCAN_EVENT_COLUMNS)


def operational_tables(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Request-log rows (one per request) and limiter rows (one per client address)."""
    log = requests.select(F.col("seq").cast("string").alias("row_key"), F.col("ts").alias("at"))
    limiter = requests.groupBy(
        client_address(F.col("x_forwarded_for"), F.col("cf_connecting_ip")).alias("row_key")
    ).agg(F.max("ts").alias("at"))
    return log, limiter


def expire_operational_rows(request_log: DataFrame, limiter: DataFrame, as_of,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep request-log rows of the last 7 days and limiter rows used in the last hour."""
    as_of = as_datetime(as_of)
    log_kept = request_log.filter(F.col("at") >= F.lit(as_of - timedelta(seconds=rules.request_log_retention_s)))
    lim_kept = limiter.filter(F.col("at") >= F.lit(as_of - timedelta(seconds=rules.limiter_retention_s)))
    return log_kept.select(F.lit("request_log").alias("row_kind"), "row_key", "at").unionByName(
        lim_kept.select(F.lit("rate_limit").alias("row_kind"), "row_key", "at")
    )
