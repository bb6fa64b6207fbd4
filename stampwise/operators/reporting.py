"""Merchant dashboard reports over cards and scan events.

Each function is a pure DataFrame transformation. Period scoping uses a
literal lower bound on ``created_at`` so Parquet row groups outside the
period are skipped, and top-k lists use rank-limited windows so only k rows
per partition ever reach the final sort.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwise.functions.timefns import (
    as_datetime,
    local_date,
    month_day_label,
    month_day_time_label,
    period_bound,
    utc_date,
)
from stampwise.rules import DEFAULT_RULES

ADD_STAMP = "add_stamp"
REDEEM = "redeem_reward"


def round_half_up(x: Column) -> Column:
    """``floor(x + 0.5)`` in double precision, as the dashboard rounds."""
    return F.floor(x + F.lit(0.5))


def period_scope(df: DataFrame, period: str, as_of, tz: str = "UTC", merchant_id: str | None = None,
                 ts_col: str = "created_at") -> DataFrame:
    """Rows from the start of a dashboard period onwards, optionally of one merchant."""
    bound = period_bound(period, as_of, tz)
    if bound is not None:
        df = df.filter(F.col(ts_col) >= F.lit(bound))
    if merchant_id is not None:
        df = df.filter(F.col("merchant_id") == F.lit(merchant_id))
    return df


def daily_activity(scans: DataFrame) -> DataFrame:
    """Events and distinct customers per merchant, UTC day and action.

    Repeated event ids count once; the distinct counts are exact.
    """
    return (
        scans.groupBy("merchant_id", utc_date(F.col("created_at")).alias("scan_date"), "action")
        .agg(
            F.count_distinct("id").alias("event_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def active_merchants(merchants: DataFrame) -> DataFrame:
    """The admin's merchant selector: active merchants only."""
    return merchants.filter(F.col("active") == F.lit(True)).select("id", "name", "slug")


def period_scans(scans: DataFrame, period: str, as_of, tz: str = "UTC", merchant_id: str | None = None) -> DataFrame:
    """Distinct scan events of one merchant (or all) from the period start on."""
    return period_scope(scans, period, as_of, tz, merchant_id).dropDuplicates(["id"])


def card_target(total_stamps: Column, default: int = DEFAULT_RULES.default_target) -> Column:
    """Card size: the merchant's total_stamps, or the default when null or 0."""
    return F.coalesce(F.nullif(total_stamps, F.lit(0)), F.lit(default))


def initials(name: Column) -> Column:
    """First letters of the first two non-empty space-separated words, upper case."""
    words = F.filter(F.split(name, " "), lambda w: w != F.lit(""))
    firsts = F.transform(F.slice(words, 1, 2), lambda w: F.substring(w, 1, 1))
    return F.upper(F.array_join(firsts, ""))


def card_status(customers: DataFrame, merchants: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per card: target, percent (capped at 100), badge, initials, join label."""
    m = merchants.select(F.col("id").alias("_mid"), F.col("total_stamps").alias("_total"))
    df = customers.join(m, customers["merchant_id"] == m["_mid"], "left")
    target = card_target(F.col("_total"))
    stamps = F.col("stamps")
    percent = F.when(stamps.isNull(), F.lit(0)).otherwise(
        F.least(round_half_up(stamps.cast("double") / target * F.lit(100.0)), F.lit(100))
    )
    badge = (
        F.when(stamps >= target, F.lit("Ready"))
        .when(stamps > 0, F.lit("Active"))
        .otherwise(F.lit("New"))
    )
    return df.select(
        "id", "name", "stamps", "lifetime_stamps",
        target.cast("int").alias("target"),
        percent.cast("int").alias("percent"),
        badge.alias("badge"),
        initials(F.col("name")).alias("initials"),
        month_day_label(F.col("created_at"), tz).alias("joined"),
    )


def search_customers(customers: DataFrame, text: str) -> DataFrame:
    """Cards whose name contains ``text`` as a literal, case-insensitive substring."""
    if text == "":
        return customers.select("id", "merchant_id", "name")
    return customers.filter(F.lower(F.col("name")).contains(F.lit(text.lower()))).select(
        "id", "merchant_id", "name"
    )


def cards_registered(customers: DataFrame, period: str, as_of, tz: str = "UTC") -> DataFrame:
    return period_scope(customers, period, as_of, tz)


def dashboard_kpis(customers: DataFrame, scans: DataFrame, merchants: DataFrame, period: str, as_of,
                   tz: str = "UTC") -> DataFrame:
    """Headline numbers per merchant plus one all-merchants row (merchant_id null).

    One conditional aggregate per table; the small per-merchant aggregates are
    joined to the merchant list, and the total row sums the same aggregates so
    rows of unknown merchants are counted there too.
    """
    bound = period_bound(period, as_of, tz)
    in_period = F.lit(True) if bound is None else (F.col("created_at") >= F.lit(bound))
    cust = customers.groupBy("merchant_id").agg(
        F.count_if(in_period).alias("cards_registered"),
        F.count("referred_by").alias("referrals"),
    )
    scoped = scans.select("id", "merchant_id", "action", "created_at")
    if bound is not None:
        scoped = scoped.filter(in_period)
    scan = scoped.dropDuplicates(["id"]).groupBy("merchant_id").agg(
        F.count_if(F.col("action") == ADD_STAMP).alias("stamps_given"),
        F.count_if(F.col("action") == REDEEM).alias("rewards_redeemed"),
    )
    counts = ["cards_registered", "stamps_given", "rewards_redeemed", "referrals"]
    per_key = cust.join(scan, "merchant_id", "full_outer")
    per_merchant = merchants.select(F.col("id").alias("merchant_id")).join(
        per_key.filter(F.col("merchant_id").isNotNull()), "merchant_id", "left"
    )
    total = per_key.agg(*[F.sum(c).alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("merchant_id"), *counts
    )
    both = per_merchant.select("merchant_id", *counts).unionByName(total)
    both = both.select("merchant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    rate = F.when(
        F.col("cards_registered") == 0, F.lit(0)
    ).otherwise(round_half_up(F.col("rewards_redeemed").cast("double") / F.col("cards_registered") * F.lit(100.0)))
    return both.select(
        "merchant_id", "cards_registered", "stamps_given", "rewards_redeemed", "referrals",
        rate.cast("long").alias("completion_rate"),
    )


HISTOGRAM_BUCKETS = ("0 stamps", "1-3 stamps", "4-7 stamps", "Reward ready")


def histogram_position(stamps: Column) -> Column:
    """The 1-based bucket of a card; a card without a stamp count is in the second."""
    return (
        F.when(stamps == 0, F.lit(1))
        .when((stamps <= 3) | stamps.isNull(), F.lit(2))
        .when(stamps <= 7, F.lit(3))
        .otherwise(F.lit(4))
    )


def progress_histogram(customers: DataFrame, period: str, as_of, tz: str = "UTC",
                       merchant_id: str | None = None) -> DataFrame:
    """Cards registered in a period, bucketed by current stamps (edges 0, 3, 7)."""
    cards = period_scope(customers.select("merchant_id", "stamps", "created_at"), period, as_of, tz, merchant_id)
    bucket = histogram_position(F.col("stamps"))
    agg = cards.agg(*[F.count_if(bucket == i).alias(f"b{i}") for i in range(1, 5)], F.count("*").alias("total"))
    stacked = agg.select(
        "total",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(label).alias("bucket"), F.col(f"b{i}").alias("card_count"))
            for i, label in enumerate(HISTOGRAM_BUCKETS, start=1)
        ])),
    )
    return stacked.filter(F.col("total") > 0).select(
        F.col("position").cast("int"),
        "bucket",
        F.col("card_count").cast("long"),
        round_half_up(F.col("card_count").cast("double") / F.col("total") * F.lit(100.0)).cast("long").alias("percent"),
    )


def chart_axis(period: str, as_of, tz: str = "UTC") -> tuple[date, date, datetime]:
    """First and last local day of the stamp chart, and the time from which stamps count."""
    days = {"today": 1, "week": 7, "month": 30, "all": 30}[period]
    bound = period_bound(period, as_of, tz) if period != "all" else as_datetime(as_of) - timedelta(hours=720)
    end = as_datetime(as_of).astimezone(ZoneInfo(tz)).date()
    return end - timedelta(days=days - 1), end, bound


def daily_stamp_series(scans: DataFrame, period: str, as_of, tz: str = "UTC",
                       merchant_id: str | None = None) -> DataFrame:
    """Stamp events per local day over the chart axis, zero-filled, oldest first.

    The axis is the last 1, 7 or 30 local days ending on as_of's local date;
    ``all`` counts from as_of minus 720 hours.
    """
    start, end, bound = chart_axis(period, as_of, tz)
    rows = scans.select("id", "merchant_id", "action", "created_at").filter(
        (F.col("action") == ADD_STAMP) & (F.col("created_at") >= F.lit(bound))
    )
    if merchant_id is not None:
        rows = rows.filter(F.col("merchant_id") == F.lit(merchant_id))
    counted = (
        rows.dropDuplicates(["id"])
        .groupBy(local_date(F.col("created_at"), tz).alias("day"))
        .agg(F.count("*").alias("stamp_count"))
    )
    axis = scans.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    return (
        axis.join(counted, "day", "left")
        .select("day", F.coalesce(F.col("stamp_count"), F.lit(0)).cast("long").alias("stamp_count"))
        .orderBy("day")
    )


def _newest_first(ts: str = "created_at", key: str = "id"):
    return [F.col(ts).desc_nulls_last(), F.col(key).asc()]


def newest_customers(customers: DataFrame, merchants: DataFrame, k: int = 50, by_merchant: bool = False) -> DataFrame:
    """The newest k cards overall (scope ``all``) and, optionally, per merchant."""
    cols = ["id", "name", "stamps", "lifetime_stamps", "created_at", "referred_by", "merchant_id"]
    cards = customers.select(*cols)
    overall = cards.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first()))).filter(
        F.col("rank") <= k
    ).withColumn("scope", F.lit("all"))
    parts = [overall]
    if by_merchant:
        w = Window.partitionBy("merchant_id").orderBy(*_newest_first())
        per = cards.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
            "scope", F.col("merchant_id")
        )
        parts.append(per)
    ranked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    m = merchants.select(F.col("id").alias("_mid"), "total_stamps")
    return ranked.join(m, ranked["merchant_id"] == m["_mid"], "left").select(
        "scope", F.col("rank").cast("int"), "id", "name", "stamps", "lifetime_stamps", "created_at",
        "referred_by", "total_stamps",
    )


def recent_scans(scans: DataFrame, customers: DataFrame, period: str, as_of, tz: str = "UTC",
                 merchant_id: str | None = None, k: int = 12) -> DataFrame:
    """The k newest scans of a period with holder name, action label and local time.

    ``dense_rank`` gives exact copies of an event the same rank, so the
    rank-limited window keeps at most k distinct events per partition before
    the single final sort.
    """
    rows = period_scope(
        scans.select("id", "merchant_id", "customer_id", "action", "stamps_delta", "created_at"),
        period, as_of, tz, merchant_id,
    )
    top = (
        rows.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("created_at").desc(), F.col("id").asc())))
        .filter(F.col("rank") <= k)
        .dropDuplicates(["id"])
    )
    return with_scan_labels(top, customers).select(
        F.col("rank").cast("int"), "id", "name", "label",
        month_day_time_label(F.col("created_at"), tz).alias("when"), "created_at",
    )


def with_scan_labels(scans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the card holder's ``name`` and the action's ``label`` to scans."""
    names = customers.select(F.col("id").alias("_cid"), F.col("name").alias("_name"))
    name = F.when(F.col("_name").isNull() | (F.col("_name") == ""), F.lit("Unknown")).otherwise(F.col("_name"))
    label = F.when(
        F.col("action") == ADD_STAMP, F.concat(F.lit("+"), F.coalesce(F.col("stamps_delta").cast("string"), F.lit("null")), F.lit(" stamp"))
    ).otherwise(F.lit("\U0001f381 Reward"))
    joined = scans.join(names, scans["customer_id"] == names["_cid"], "left")
    return joined.withColumn("name", name).withColumn("label", label).drop("_cid", "_name")


def last_stamp_at(scans: DataFrame) -> DataFrame:
    """Latest add_stamp time and stamp count per card: the cooldown seed."""
    return (
        scans.filter((F.col("action") == ADD_STAMP) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("last_stamp_at"), F.count_distinct("id").alias("stamp_count"))
    )
