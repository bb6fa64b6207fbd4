"""Gateway jobs over the raw request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.operators import gateway as op
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new
from stampwise.sources.tables import load, scan_table


def accept_repeated_keys(spark: SparkSession) -> None:
    """Bodies may repeat a key, of which the last counts; Spark's parser has a setting for that."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _requests(spark, root):
    accept_repeated_keys(spark)
    return load(spark, root, "gateway_requests")


def pseudonymize_requests(spark: SparkSession, root: str) -> DataFrame:
    return op.pseudonymize_requests(_requests(spark, root)).select("seq", "ip_hash")


def screen_origins(spark: SparkSession, root: str, allowed: Sequence[str] | None = None) -> DataFrame:
    """Screen by the given origin prefixes, or by the default ones."""
    requests = _requests(spark, root)
    return op.screen_origins(requests) if allowed is None else op.screen_origins(requests, allowed)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return op.validate_requests(_requests(spark, root))


def rate_limit(spark: SparkSession, root: str, max_calls: int = 200, window_s: int = 60) -> DataFrame:
    limited = op.rate_limit(op.pseudonymize_requests(_requests(spark, root)), "ip_hash", max_calls, window_s)
    return limited.select("seq", "key", "allowed")


def _write_request_log(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """Classify the requests once and append the outcomes to the date-partitioned request log."""
    requests = _requests(spark, root)
    log = op.request_log(op.gateway_verdicts(requests), requests)
    return append_new(log.withColumn("log_date", utc_date(F.col("created_at"))),
                      out or new_output_path(spark, "api_request_log"), ["seq"], ["log_date"])


def gateway_verdicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every request, write the request log, and return the verdicts from it."""
    written = _write_request_log(spark, root, out)
    return written.select("seq", "ip_hash", F.coalesce(F.col("error"), F.lit("forwarded")).alias("verdict"))


def request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the request log partitioned by date and return it."""
    return _write_request_log(spark, root, out).drop("log_date")


def heavy_hitter_addresses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    requests = scan_table(spark, root, "gateway_requests", ["seq", "x_forwarded_for", "cf_connecting_ip"])
    return op.heavy_hitter_addresses(requests, k)
