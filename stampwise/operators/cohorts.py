"""Monthly shop reports, referral bonuses and a visit forecast over cards and scan history.

Months are UTC calendar months, given by their first day. Events are reduced
to one row per card and month before anything is joined, and gaps are filled
by a union with zero rows, so null merchants stay a group of their own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwise.functions.timefns import as_datetime, utc_date
from stampwise.operators.analytics import is_add, is_redeem, opening_balance, running_balances


def utc_month(ts: Column) -> Column:
    """First day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "MM")


def _months(first: Column, last) -> Column:
    """Every month from ``first`` to ``last``; rows must not have ``first`` after ``last``."""
    return F.explode(F.sequence(first, F.lit(last), F.expr("INTERVAL 1 MONTH")))


def cohort_retention(customers: DataFrame, scans: DataFrame) -> DataFrame:
    """Share of each merchant's cards of one enrolment month that had a scan in each later month."""
    cards = customers.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("customer_id"), "merchant_id", utc_month(F.col("created_at")).alias("cohort_month"))
    keys = ["merchant_id", "cohort_month"]
    latest = scans.agg(utc_month(F.max("created_at"))).first()[0]
    following = F.add_months("cohort_month", 1)
    sizes = cards.groupBy(*keys).agg(F.count("*").alias("cards")).filter(following <= F.lit(latest))
    grid = sizes.select(*keys, _months(following, latest).alias("month"), "cards", F.lit(0).cast("long").alias("active_cards"))
    visits = scans.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", utc_month(F.col("created_at")).alias("month")).distinct()
    active = visits.join(cards, "customer_id").filter(F.col("month") > F.col("cohort_month")).groupBy(*keys, "month").agg(
        F.count("*").alias("active_cards"))
    both = grid.unionByName(active.withColumn("cards", F.lit(0).cast("long")))
    return both.groupBy(*keys, "month").agg(F.sum("cards").alias("cards"), F.sum("active_cards").alias("active_cards")).withColumn(
        "retention", F.col("active_cards") / F.col("cards"))


def card_value_report(customers: DataFrame, scans: DataFrame) -> DataFrame:
    """Per merchant and month: stamps issued, rewards redeemed, and stamps outstanding on active cards at its end.

    The outstanding stamps are a running sum of what each card's balance
    changed by in a month, so no card is repeated for months without scans.
    """
    events = scans.select("id", "merchant_id", "action", "stamps_delta", "created_at").dropDuplicates(["id"])
    zero = F.lit(0).cast("long")
    flows = events.groupBy("merchant_id", utc_month(F.col("created_at")).alias("month")).agg(
        F.coalesce(F.sum(F.when(is_add(), F.col("stamps_delta"))), zero).alias("stamps_issued"),
        F.count_if(is_redeem()).alias("rewards_redeemed"))

    balances = running_balances(scans, customers).groupBy("customer_id", utc_month(F.col("created_at")).alias("month")).agg(
        F.max_by("stamps", F.struct("created_at", "id")).alias("stamps"), F.min("created_at").alias("first"))
    cards = customers.filter(F.col("active")).select(
        F.col("id").alias("customer_id"), "merchant_id", "created_at", opening_balance(F.col("referred_by")).alias("opening"))
    closing = cards.join(balances, "customer_id", "left")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("stamps").over(by_month)
    # A card counts from its creation or first scan; before its first scan it holds its opening balance.
    closing = closing.withColumn("change", F.col("stamps") - F.coalesce(before, F.col("opening"))).withColumn(
        "nth", F.row_number().over(by_month))
    start = F.when(F.col("nth") == 1, utc_month(F.least("created_at", "first")))
    changes = closing.select("merchant_id", F.inline(F.array(
        F.struct(start.alias("month"), F.col("opening").cast("long").alias("change")),
        F.struct(F.col("month"), F.col("change").cast("long").alias("change")),
    ))).filter(F.col("month").isNotNull() & F.col("change").isNotNull())

    created = customers.filter(F.col("created_at").isNotNull()).select("merchant_id", utc_month(F.col("created_at")).alias("month"))
    spans = created.unionByName(flows.select("merchant_id", "month")).groupBy("merchant_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"))
    latest = spans.agg(F.max("last")).first()[0]
    grid = spans.select("merchant_id", _months(F.col("first"), latest).alias("month"), F.lit(True).alias("listed"))

    rows = grid.unionByName(flows, allowMissingColumns=True).unionByName(
        changes.groupBy("merchant_id", "month").agg(F.sum("change").alias("change")), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), zero).alias(name)
    rows = rows.groupBy("merchant_id", "month").agg(
        total("stamps_issued"), total("rewards_redeemed"), total("change"), F.max("listed").alias("listed"))
    until = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("outstanding_stamps", F.sum("change").over(until)).filter("listed").select(
        "merchant_id", "month", "stamps_issued", "rewards_redeemed", "outstanding_stamps")


def referral_bonuses(customers: DataFrame, scans: DataFrame) -> DataFrame:
    """One row per referred card of the referrer's own shop that got a first stamp from a cashier."""
    referrers = customers.select(F.col("id").alias("referrer_id"), F.col("merchant_id").alias("_shop"))
    friends = customers.select(F.col("id").alias("friend_id"), F.col("referred_by").alias("referrer_id"), "merchant_id").join(
        referrers, "referrer_id").filter((F.col("merchant_id") == F.col("_shop")) & (F.col("friend_id") != F.col("referrer_id")))
    visits = scans.filter(is_add() & F.col("cashier_id").isNotNull() & F.col("customer_id").isNotNull())
    first = visits.groupBy(F.col("customer_id").alias("friend_id")).agg(F.min(F.struct("created_at", "id")).alias("visit"))
    return friends.join(first, "friend_id").select(
        "friend_id", "referrer_id", "merchant_id", F.col("visit.id").alias("event_id"), F.col("visit.created_at").alias("earned_at"))


def credit_bonuses(customers: DataFrame, bonuses: DataFrame) -> DataFrame:
    """The card table with one stamp added to a referrer for each bonus."""
    earned = bonuses.groupBy(F.col("referrer_id").alias("_rid")).agg(F.count("*").cast("int").alias("_n"))
    plus = lambda name: F.when(F.col("_n").isNotNull(), F.coalesce(F.col(name), F.lit(0)) + F.col("_n")).otherwise(F.col(name))
    credited = customers.join(earned, customers["id"] == earned["_rid"], "left")
    return credited.withColumns({name: plus(name) for name in ("stamps", "lifetime_stamps")}).select(*customers.columns)


FEATURES = ("log_scans", "log_recent", "log_rate", "log_idle", "log_age")


def _history(cards: DataFrame, scans: DataFrame, at, horizon: timedelta) -> DataFrame:
    """What is known of each card at ``at``: scans so far and lately, how often, how long ago, and its age."""
    known = scans.filter(F.col("created_at") <= F.lit(at))
    counts = known.groupBy("customer_id").agg(
        F.count("*").alias("past_scans"), F.count_if(F.col("created_at") > F.lit(at - 3 * horizon)).alias("recent"),
        F.max("created_at").alias("last"))
    df = cards.filter(F.col("created_at") <= F.lit(at)).join(counts, "customer_id", "left")
    days = lambda since: (F.unix_micros(F.lit(at)) - F.unix_micros(since)) / 86_400e6
    past, age = F.coalesce("past_scans", F.lit(0)), days(F.col("created_at"))
    return df.select(
        "customer_id", past.cast("long").alias("past_scans"), F.log1p(past).alias("log_scans"),
        F.log1p(F.coalesce("recent", F.lit(0))).alias("log_recent"), F.log((past + 0.5) / (age + 30)).alias("log_rate"),
        F.log1p(F.coalesce(days(F.col("last")), age)).alias("log_idle"), F.log1p(age).alias("log_age"))


def visit_forecast(customers: DataFrame, scans: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Chance of each active card to be scanned in the ``days`` after ``as_of``.

    A logistic regression learns from the ``days`` before ``as_of`` how a
    card's earlier history led to a visit, and is applied to the history up
    to ``as_of``. Without any card old enough to learn from, scores are 0.
    """
    at, horizon = as_datetime(as_of), timedelta(hours=24 * days)
    cards = customers.filter(F.col("active")).select(F.col("id").alias("customer_id"), "created_at")
    scans = scans.filter(F.col("customer_id").isNotNull()).select("id", "customer_id", "created_at").dropDuplicates(["id"])
    now = _history(cards, scans, at, horizon)
    came = scans.filter((F.col("created_at") > F.lit(at - horizon)) & (F.col("created_at") <= F.lit(at))).select("customer_id").distinct()
    past = _history(cards, scans, at - horizon, horizon).join(came.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if past.isEmpty():
        return now.select("customer_id", "past_scans", F.lit(0.0).alias("score"))
    model = LogisticRegression(regParam=1e-3).fit(vectors.transform(past).select("features", "label"))
    chance = vector_to_array("probability")
    score = F.get(chance, F.size(chance) - 1) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(vectors.transform(now)).select("customer_id", "past_scans", score.alias("score"))
