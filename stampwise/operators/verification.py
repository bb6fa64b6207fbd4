"""Card-recovery verification codes.

A code request names a shop and a phone and/or email; it matches the lowest
card id of that shop holding either contact (two equi-joins and a union,
never a join on ``phone = p OR email = e``, which would pair every card of a
shop with every request). Issuing voids every older unused code of the card,
so a card holds at most one live code: the replay is a per-card fold over a
three-field state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stampwise.operators.fold import keyed_fold
from stampwise.rules import DEFAULT_RULES, Rules


def match_contacts(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """``seq -> customer_id``: the lowest card id of the shop with that phone or email."""
    cards = customers.select("id", "merchant_id", "phone", "email").filter(F.col("merchant_id").isNotNull())
    by_phone = cards.filter(F.col("phone").isNotNull()).groupBy(
        F.col("merchant_id").alias("_m"), F.col("phone").alias("_v")).agg(F.min("id").alias("_id"))
    by_email = cards.filter(F.col("email").isNotNull()).groupBy(
        F.col("merchant_id").alias("_m"), F.col("email").alias("_v")).agg(F.min("id").alias("_id"))
    r = requests.select("seq", "merchant_id", "phone", "email")
    p = r.join(by_phone, (r["merchant_id"] == by_phone["_m"]) & (r["phone"] == by_phone["_v"])).select("seq", "_id")
    e = r.join(by_email, (r["merchant_id"] == by_email["_m"]) & (r["email"] == by_email["_v"])).select("seq", "_id")
    return p.unionByName(e).groupBy("seq").agg(F.min("_id").alias("customer_id"))


CODE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("code", T.StringType()),
    T.StructField("ts_us", T.LongType()), T.StructField("used_seq", T.LongType()),
])


def code_step(rules: Rules):
    resend = rules.code_resend_s * 1_000_000
    life = rules.code_life_s * 1_000_000

    def step(st: dict, batch, lo, hi, out):
        for seq, t, kind, cid, code in zip(*[batch.values(c)[lo:hi] for c in ("seq", "_t", "kind", "customer_id", "code")]):
            live = st.get("code_seq") is not None and not st["used"]
            used_seq = None
            if kind == "request":
                if live and st["issued"] <= t and t - st["issued"] < resend:
                    reason = "throttled"
                else:
                    reason = "issued"
                    if live:
                        used_seq = st["code_seq"]
                    st.update(code_seq=seq, code=code, issued=t, expires=t + life, used=False)
            else:
                if live and code is not None and st["code"] == code and st["expires"] > t:
                    reason = "verified"
                    st["used"] = True
                    used_seq = st["code_seq"]
                else:
                    reason = "bad_code"
            out.append((seq, kind, reason, cid, code, t, used_seq))
        return st

    return step


def matched_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Requests and verifies with the card they concern in ``customer_id`` (null: no such card)."""
    requests = events.filter(F.col("kind") == "request").drop("customer_id")
    matched = requests.join(match_contacts(requests, customers), "seq", "left")
    verifies = events.filter(F.col("kind") == "verify")
    return matched.select("seq", "ts", "kind", "customer_id", "code").unionByName(
        verifies.select("seq", "ts", "kind", "customer_id", "code"))


def replay_codes(matched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outcomes of ``matched_events``; ``used_seq`` names the code a row voided or consumed."""
    rows = matched.select("seq", F.unix_micros("ts").alias("_t"), "kind", "customer_id", "code")
    live = rows.filter(F.col("customer_id").isNotNull())
    folded = keyed_fold(live, "customer_id", ["_t", "seq"], code_step(rules), CODE_SCHEMA, init=lambda k: {})
    dead = rows.filter(F.col("customer_id").isNull()).select(
        "seq", "kind",
        F.when(F.col("kind") == "request", F.lit("no_account")).otherwise(F.lit("bad_code")).alias("reason"),
        "customer_id", "code", F.col("_t").alias("ts_us"), F.lit(None).cast("long").alias("used_seq"))
    return folded.unionByName(dead)


def code_ledger_rows(events: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replay requests and verifies against the card table."""
    return replay_codes(matched_events(events, customers), rules)


def verification_codes(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The code table after the replay: one row per issued code with its used flag."""
    issued = rows.filter(F.col("reason") == "issued").select(
        F.col("seq").alias("id"), "customer_id", "code", F.timestamp_micros("ts_us").alias("created_at"),
        F.timestamp_micros(F.col("ts_us") + rules.code_life_s * 1_000_000).alias("expires_at"))
    used = rows.filter(F.col("used_seq").isNotNull()).select(F.col("used_seq").alias("id")).distinct().withColumn(
        "used", F.lit(True))
    return issued.join(used, "id", "left").select(
        F.col("id").cast("string").alias("id"), "customer_id", "code", "expires_at",
        F.coalesce(F.col("used"), F.lit(False)).alias("used"), "created_at")


def latest_valid_code(events: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each verify, the newest matching live code of a stand-in code table.

    The stand-in table has one never-used code per matched request. The
    lookup is an equi-join on (customer, code) with the validity interval as
    a range condition, then ``max_by`` per verify.
    """
    requests = events.filter(F.col("kind") == "request").drop("customer_id")
    codes = requests.join(match_contacts(requests, customers), "seq").select(
        F.col("seq").alias("code_seq"), F.col("customer_id").alias("_cid"), F.col("code").alias("_code"),
        F.col("ts").alias("_from"))
    verifies = events.filter(F.col("kind") == "verify").select("seq", "ts", "customer_id", "code")
    life = F.expr(f"INTERVAL {rules.code_life_s} SECONDS")
    joined = verifies.join(
        codes,
        (verifies["customer_id"] == codes["_cid"]) & (verifies["code"] == codes["_code"])
        & (codes["_from"] <= verifies["ts"]) & (verifies["ts"] < codes["_from"] + life),
        "left",
    )
    return joined.groupBy("seq", "customer_id").agg(
        F.max_by("code_seq", F.struct("_from", "code_seq")).alias("code_seq"))


FUNNEL_REASONS = ("issued", "throttled", "no_account", "verified", "bad_code")


def verification_funnel(rows: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome counts per merchant: the request's shop, or the named card's shop for verifies."""
    cards = customers.select(F.col("id").alias("_cid"), F.col("merchant_id").alias("_cm"))
    ev = events.select("seq", F.col("merchant_id").alias("_rm"))
    df = rows.join(ev, "seq").join(cards, F.col("customer_id") == F.col("_cid"), "left")
    merchant = F.when(F.col("kind") == "request", F.col("_rm")).otherwise(F.col("_cm"))
    return df.groupBy(merchant.alias("merchant_id")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in FUNNEL_REASONS])
