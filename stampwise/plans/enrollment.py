"""Enrolment jobs over a batch of sign-up submissions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.operators import enrollment as op
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new, path_exists, with_appended
from stampwise.sources.tables import CUSTOMER_COLUMNS, load, scan_table

RESULT = ["seq", "reason", "merchant_id", "referred_by", "stamps", "existing_serial", "customer_id"]


def fresh_key() -> str:
    """The secret from which a run derives the credentials of its new cards."""
    return secrets.token_hex(32)


def _enrolled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdicts on the sign-ups; with ``out`` only on those that no earlier run judged, and knowing the cards it added."""
    signups, customers = load(spark, root, "signups"), scan_table(spark, root, "customers")
    if out and path_exists(spark, f"{out}/signup_verdicts"):
        signups = signups.join(spark.read.parquet(f"{out}/signup_verdicts").select("seq"), "seq", "left_anti")
        customers = with_appended(customers, f"{out}/new_customers")
    return op.enroll_signups(signups, scan_table(spark, root, "merchants"), customers)


def enroll_signups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrol the batch: write the verdicts, append the new cards, return the verdicts.

    A later run with the same ``out`` knows the cards that this one added, and enrols nobody again.
    """
    out = out or new_output_path(spark, "enrolment")
    written = append_new(_enrolled(spark, root, out), f"{out}/signup_verdicts", ["seq"])
    append_new(op.new_cards(written, fresh_key()).select(*CUSTOMER_COLUMNS), f"{out}/new_customers", ["id"])
    return written.select(*RESULT)


def resolve_signup_clashes(spark: SparkSession, root: str) -> DataFrame:
    return op.resolve_signup_clashes(load(spark, root, "signups"), scan_table(spark, root, "merchants"),
                                     scan_table(spark, root, "customers"))


def enrolment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return op.enrolment_funnel(_enrolled(spark, root))


def recover_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card recovery for sign-ups whose contact already has a card at the shop.

    Each sign-up that resolves to a shop looks up the existing card by its
    trimmed phone (if given) or email; exactly one match returns the card's
    serial and access secret, as the enrolment page does for duplicates.
    """
    rows = op.clean_signups(load(spark, root, "signups"), scan_table(spark, root, "merchants")).filter(
        F.col("merchant_id").isNotNull() & (F.col("phone").isNotNull() | F.col("email").isNotNull()))
    found = op.recover_cards(rows.select("seq", "merchant_id", "phone", "email"), scan_table(spark, root, "customers"))
    return found.select("seq", "merchant_id", "found", "customer_id", "card_serial", "access_secret")
