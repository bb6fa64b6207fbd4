"""The whole admin dashboard for every choice of its shop selector at once.

Each table is reduced per shop first; the choice of all shops is then made from these small results, so no table is read
or shuffled again for it. In every part, a null ``merchant_id`` stands for all shops together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwise.functions.timefns import local_date
from stampwise.operators import reporting as op


def _with_all(per_shop: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of known shops, and those that ``combine`` makes of every row for all shops together."""
    total = combine(per_shop).withColumn("merchant_id", F.lit(None).cast("string"))
    return per_shop.filter(F.col("merchant_id").isNotNull()).unionByName(total)


def progress(customers: DataFrame, period: str, as_of, tz: str = "UTC") -> DataFrame:
    """``merchant_id`` and ``progress``: the histogram of the shop's cards by current stamps."""
    cards = op.period_scope(customers.select("merchant_id", "stamps", "created_at"), period, as_of, tz)
    names = [f"b{i}" for i in range(1, len(op.HISTOGRAM_BUCKETS) + 1)]
    position = op.histogram_position(F.col("stamps"))
    counted = cards.groupBy("merchant_id").agg(*[F.count_if(position == i).alias(n) for i, n in enumerate(names, start=1)])
    both = _with_all(counted, lambda rows: rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]))
    total = sum((F.col(n) for n in names), F.lit(0))
    share = lambda n: op.round_half_up(F.col(n).cast("double") / total * F.lit(100.0)).cast("long")
    buckets = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("bucket"), F.col(n).alias("card_count"), share(n).alias("percent"))
        for i, (n, label) in enumerate(zip(names, op.HISTOGRAM_BUCKETS), start=1)
    ])
    return both.filter(total > 0).select("merchant_id", buckets.alias("progress"))


def stamp_days(scans: DataFrame, period: str, as_of, tz: str = "UTC") -> DataFrame:
    """``merchant_id`` and ``days``, a map from each local day of the chart with stamps to their number."""
    start, end, bound = op.chart_axis(period, as_of, tz)
    rows = scans.select("id", "merchant_id", "action", "created_at").filter(
        (F.col("action") == op.ADD_STAMP) & (F.col("created_at") >= F.lit(bound)))
    counted = rows.dropDuplicates(["id"]).groupBy("merchant_id", local_date(F.col("created_at"), tz).alias("day")).agg(
        F.count("*").alias("n")).filter(F.col("day").between(F.lit(start), F.lit(end)))
    both = _with_all(counted, lambda rows: rows.groupBy("day").agg(F.sum("n").alias("n")))
    return both.groupBy("merchant_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("days"))


def _newest(rows: DataFrame, k: int, rank: Callable[[], Column], order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each shop and, out of these, of all shops, with their ``rank``."""
    first = lambda df, *by: df.withColumn("rank", rank().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= k)
    return _with_all(first(rows, "merchant_id"), first)


def _listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Each shop's few ranked rows as one array."""
    row = F.struct(F.col("rank").cast("int").alias("rank"), *fields)
    return rows.groupBy("merchant_id").agg(F.sort_array(F.collect_list(row)).alias(name))


def recent_scans(scans: DataFrame, customers: DataFrame, period: str, as_of, tz: str = "UTC", k: int = 12) -> DataFrame:
    """``merchant_id`` and ``recent_scans``: the shop's ``k`` newest scans of the period."""
    rows = op.period_scope(scans.select("id", "merchant_id", "customer_id", "action", "stamps_delta", "created_at"), period, as_of, tz)
    # Copies of a scan share a dense rank.
    top = _newest(rows, k, F.dense_rank, [F.col("created_at").desc(), F.col("id").asc()]).dropDuplicates(["merchant_id", "id"])
    return _listed(op.with_scan_labels(top, customers), "recent_scans", "id", "name", "label", "created_at")


def newest_customers(customers: DataFrame, merchants: DataFrame, k: int = 50) -> DataFrame:
    """``merchant_id`` and ``newest_customers``: the shop's ``k`` newest cards."""
    cards = customers.select("id", "name", "stamps", "created_at", "merchant_id", F.col("merchant_id").alias("_shop"))
    top = _newest(cards, k, F.row_number, [F.col("created_at").desc_nulls_last(), F.col("id").asc()])
    sizes = merchants.select(F.col("id").alias("_mid"), "total_stamps")
    top = top.join(sizes, top["_shop"] == sizes["_mid"], "left")
    return _listed(top, "newest_customers", "id", "name", "stamps", "total_stamps", "created_at")


def shop_dashboards(merchants: DataFrame, customers: DataFrame, scans: DataFrame, period: str, as_of, tz: str = "UTC") -> DataFrame:
    """One row per active shop, and one with a null ``merchant_id`` for all shops, inactive and unknown ones included.

    Headline numbers stand beside arrays for the histogram, the stamp chart, recent scans and the newest cards. An array
    without rows is empty; the chart has every day of its axis.
    """
    shown = merchants.filter("active").select("id")
    board = op.dashboard_kpis(customers, scans, merchants, period, as_of, tz)
    board = board.join(shown, board["merchant_id"] == shown["id"], "left").filter(
        F.col("id").isNotNull() | F.col("merchant_id").isNull()).drop("id")
    arrays = ["progress", "recent_scans", "newest_customers"]
    for part in (
        progress(customers, period, as_of, tz),
        stamp_days(scans, period, as_of, tz),
        recent_scans(scans, customers, period, as_of, tz),
        newest_customers(customers, merchants),
    ):
        part = part.withColumnRenamed("merchant_id", "_of")
        board = board.join(part, board["merchant_id"].eqNullSafe(part["_of"]), "left").drop("_of")
    start, end, _ = op.chart_axis(period, as_of, tz)
    count = lambda day: F.coalesce(F.try_element_at("days", day), F.lit(0)).cast("long")
    series = F.transform(F.sequence(F.lit(start), F.lit(end)), lambda day: F.struct(day.alias("day"), count(day).alias("stamp_count")))
    filled = {name: F.coalesce(name, F.array().cast(board.schema[name].dataType)) for name in arrays}
    return board.select(
        "merchant_id", "cards_registered", "stamps_given", "rewards_redeemed", "referrals", "completion_rate",
        filled["progress"].alias("progress"), series.alias("stamp_series"),
        filled["recent_scans"].alias("recent_scans"), filled["newest_customers"].alias("newest_customers"),
    )
