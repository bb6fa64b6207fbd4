"""Enrolment of sign-up batches: validation, shop and referral lookup, clashes.

A sign-up clashes with an existing card of its shop, or with an earlier
accepted sign-up, that has the same phone or the same email. Accepting in
(ts, seq) order is a chain rule (with A(p1,e1), B(p1,e2), C(p2,e2) only A
and C are accepted), resolved here without a sequential fold: each round
accepts every row that is the earliest remaining row on all of its keys and
rejects every row sharing a key with a row accepted in that round. The
globally earliest row is always accepted, so rounds never stall, and the
number of rounds is the length of the longest clash chain, not the batch
size. Each round is two aggregates and two joins over the rows still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwise.functions.text import blank_to_null
from stampwise.operators.sessions import derived_id

KEY_SEP = "\u001f"


def resolve_merchants(rows: DataFrame, merchants: DataFrame, slug_col: str = "merchant_slug") -> DataFrame:
    """Add ``merchant_id``: the active merchant whose slug equals the row's exactly (lowest id), else null."""
    shops = merchants.filter(F.col("active") == F.lit(True)).groupBy(F.col("slug").alias("_slug")).agg(
        F.min("id").alias("merchant_id")
    )
    return rows.join(shops, rows[slug_col] == shops["_slug"], "left").drop("_slug")


def resolve_referrals(rows: DataFrame, customers: DataFrame, code_col: str = "ref_code") -> DataFrame:
    """Add ``referred_by``: the one card of the row's merchant with that referral code, else null."""
    refs = customers.filter(F.col("referral_code").isNotNull()).groupBy(
        F.col("merchant_id").alias("_rm"), F.col("referral_code").alias("_rc")
    ).agg(F.count("*").alias("_rn"), F.min("id").alias("_rid"))
    df = rows.join(refs, (rows["merchant_id"] == refs["_rm"]) & (rows[code_col] == refs["_rc"]), "left")
    return df.withColumn("referred_by", F.when(F.col("_rn") == 1, F.col("_rid"))).drop("_rm", "_rc", "_rn", "_rid")


def recover_cards(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Find an existing card by phone if given, else by email, within the merchant.

    Exactly one matching card gives ``found`` with its access secret and
    serial; none or several give nulls. Matching is exact text.
    """
    p = _one_card(customers, "phone", "p")
    e = _one_card(customers, "email", "e")
    df = (requests.join(p, (requests["merchant_id"] == p["_m_p"]) & (requests["phone"] == p["_v_p"]), "left")
          .join(e, (requests["merchant_id"] == e["_m_e"]) & (requests["email"] == e["_v_e"]), "left"))
    by_phone = F.col("phone").isNotNull()
    one = F.when(by_phone, F.col("_n_p") == 1).otherwise(F.col("_n_e") == 1)
    found = F.coalesce(one, F.lit(False))
    return df.select(
        *requests.columns, found.alias("found"),
        F.when(found, F.when(by_phone, F.col("_id_p")).otherwise(F.col("_id_e"))).alias("customer_id"),
        F.when(found, F.when(by_phone, F.col("_serial_p")).otherwise(F.col("_serial_e"))).alias("card_serial"),
        F.when(found, F.when(by_phone, F.col("_sec_p")).otherwise(F.col("_sec_e"))).alias("access_secret"),
    )


def clean_signups(signups: DataFrame, merchants: DataFrame) -> DataFrame:
    """Trim fields (blanks become null), resolve the shop and name the first failing check."""
    df = signups.withColumns({
        "name": blank_to_null(F.col("name")),
        "phone": blank_to_null(F.col("phone")),
        "email": blank_to_null(F.col("email")),
    })
    df = resolve_merchants(df, merchants)
    check = (
        F.when(F.col("merchant_id").isNull(), F.lit("shop_not_found"))
        .when(F.col("name").isNull(), F.lit("no_name"))
        .when(~F.coalesce(F.col("consent") == F.lit(True), F.lit(False)), F.lit("no_consent"))
        .when(F.col("phone").isNull() & F.col("email").isNull(), F.lit("no_contact"))
    )
    return df.withColumn("check", check)


def _keys(df: DataFrame) -> Column:
    """Clash keys of each row: (merchant, phone) and (merchant, email), nulls left out."""
    m = F.col("merchant_id")
    phone = F.when(F.col("phone").isNotNull(), F.concat_ws(KEY_SEP, m, F.lit("p"), F.col("phone")))
    email = F.when(F.col("email").isNotNull(), F.concat_ws(KEY_SEP, m, F.lit("e"), F.col("email")))
    return F.filter(F.array(phone, email), lambda k: k.isNotNull())


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def resolve_clashes(eligible: DataFrame, customers: DataFrame) -> DataFrame:
    """``seq, accepted`` for valid sign-ups (columns seq, ts, merchant_id, phone, email).

    ``customers`` may give the period in which each card held its contacts (valid_from, valid_to); then only the cards of
    the sign-up's time count.
    """
    keyed = eligible.select("seq", "ts", F.explode(_keys(eligible)).alias("key"))
    period = [c for c in ("valid_from", "valid_to") if c in customers.columns]
    cards = customers.filter(F.col("merchant_id").isNotNull())
    taken = cards.select(F.explode(_keys(cards)).alias("_taken"), *period).distinct()
    clash = F.col("key") == F.col("_taken")
    if period:
        clash &= (F.col("ts") >= F.col("valid_from")) & (F.col("ts") < F.col("valid_to"))
    blocked = keyed.join(taken, clash, "left_semi").select("seq").distinct()
    rounds = [blocked.select("seq", F.lit(False).alias("accepted"))]
    open_rows = _checkpoint(keyed.join(blocked, "seq", "left_anti"))
    while open_rows.limit(1).count() > 0:
        pos = F.struct("ts", "seq")
        first = open_rows.groupBy("key").agg(F.min(pos).alias("_first"))
        marked = open_rows.join(first, "key").withColumn("_is_first", pos == F.col("_first"))
        winners = marked.groupBy("seq").agg(F.min("_is_first").alias("_win")).filter("_win").select("seq")
        win_keys = open_rows.join(winners, "seq", "left_semi").select("key").distinct()
        losers = open_rows.join(win_keys, "key", "left_semi").join(winners, "seq", "left_anti").select("seq").distinct()
        decided = _checkpoint(winners.select("seq", F.lit(True).alias("accepted")).unionByName(
            losers.select("seq", F.lit(False).alias("accepted"))))
        rounds.append(decided)
        open_rows = _checkpoint(open_rows.join(decided, "seq", "left_anti"))
    result = rounds[0]
    for decided in rounds[1:]:
        result = result.unionByName(decided)
    return result


def resolve_signup_clashes(signups: DataFrame, merchants: DataFrame, customers: DataFrame) -> DataFrame:
    valid = clean_signups(signups, merchants).filter(F.col("check").isNull())
    return resolve_clashes(valid, customers)


def _one_card(customers: DataFrame, field: str, alias: str) -> DataFrame:
    """Per (merchant, value): how many cards hold it, and (meaningful when one) the card's id, serial and secret."""
    return customers.filter(F.col(field).isNotNull()).groupBy(
        F.col("merchant_id").alias("_m_" + alias), F.col(field).alias("_v_" + alias)
    ).agg(F.count("*").alias("_n_" + alias), F.min("card_serial").alias("_serial_" + alias),
          F.min("id").alias("_id_" + alias), F.min("access_secret").alias("_sec_" + alias))


def enroll_signups(signups: DataFrame, merchants: DataFrame, customers: DataFrame) -> DataFrame:
    """One verdict per sign-up, with the referral and the new card id of accepted rows."""
    df = clean_signups(signups, merchants)
    decided = resolve_clashes(df.filter(F.col("check").isNull()), customers)
    df = df.join(decided, "seq", "left")
    df = resolve_referrals(df, customers).withColumnRenamed("referred_by", "_ref")
    by_phone = _one_card(customers, "phone", "p")
    by_email = _one_card(customers, "email", "e")
    df = df.join(by_phone, (df["merchant_id"] == by_phone["_m_p"]) & (df["phone"] == by_phone["_v_p"]), "left")
    df = df.join(by_email, (df["merchant_id"] == by_email["_m_e"]) & (df["email"] == by_email["_v_e"]), "left")
    reason = F.coalesce(F.col("check"), F.when(F.col("accepted"), F.lit("ok")).otherwise(F.lit("already_enrolled")))
    ok = reason == "ok"
    referred = F.when(ok, F.col("_ref"))
    serial = F.when(F.col("phone").isNotNull(), F.when(F.col("_n_p") == 1, F.col("_serial_p"))).otherwise(
        F.when(F.col("_n_e") == 1, F.col("_serial_e")))
    return df.select(
        "seq", reason.alias("reason"), "merchant_id", referred.alias("referred_by"),
        F.when(ok, F.when(referred.isNotNull(), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("stamps"),
        F.when(reason == "already_enrolled", serial).alias("existing_serial"),
        F.when(ok, derived_id("card", F.col("seq"))).alias("customer_id"),
        "ts", "name", "phone", "email", "birthday",
    )


def new_cards(enrolled: DataFrame, key: str, token_life_s: int = 300) -> DataFrame:
    """Card rows for accepted sign-ups. Credentials are keyed hashes under a per-run secret key."""
    ok = enrolled.filter(F.col("reason") == "ok")
    digest = lambda purpose: F.sha2(F.concat(F.lit(key + ":" + purpose + ":"), F.col("seq").cast("string")), 256)
    uuid_text = lambda h: F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    code = F.upper(F.substring(F.conv(F.substring(digest("referral_code"), 1, 12), 16, 36), 1, 8))
    serial = F.concat(F.lit("LC"), F.lpad(F.conv(F.substring(digest("card_serial"), 1, 10), 16, 10), 13, "0"))
    secret = F.translate(F.regexp_replace(F.base64(F.unhex(digest("access_secret"))), "=+$", ""), "+/", "-_")
    return ok.select(
        F.col("customer_id").alias("id"), "merchant_id", "name", "phone", "email", "birthday", "referred_by",
        code.alias("referral_code"), serial.alias("card_serial"), F.col("stamps"),
        F.col("stamps").alias("lifetime_stamps"), F.lit(True).alias("active"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), uuid_text(digest("qr_token")).alias("qr_token"),
        (F.col("ts") + F.expr(f"INTERVAL {token_life_s} SECONDS")).alias("qr_expires_at"),
        uuid_text(digest("redeem_nonce")).alias("redeem_nonce"), F.lit(None).cast("timestamp").alias("last_redeemed_at"),
        secret.alias("access_secret"), F.lit(True).alias("consent_given"), F.col("ts").alias("consent_date"),
    )


FUNNEL_REASONS = ("ok", "already_enrolled", "no_name", "no_consent", "no_contact", "shop_not_found")


def enrolment_funnel(enrolled: DataFrame) -> DataFrame:
    return enrolled.groupBy("merchant_id").agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in FUNNEL_REASONS],
        F.count_if((F.col("reason") == "ok") & F.col("referred_by").isNotNull()).alias("referred"),
    )
