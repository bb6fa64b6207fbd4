"""Declared schemas of the platform's tables and typed, projected readers.

Every table is read with its declared schema, never inferred, so a file with
an extra or retyped column fails loudly instead of changing results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, TS, D = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_FIELDS = (
    ("id", S), ("merchant_id", S), ("name", S), ("phone", S), ("email", S), ("birthday", D),
    ("referred_by", S), ("referral_code", S), ("card_serial", S), ("stamps", I),
    ("lifetime_stamps", I), ("active", B), ("created_at", TS), ("updated_at", TS),
    ("qr_token", S), ("qr_expires_at", TS), ("redeem_nonce", S), ("last_redeemed_at", TS),
    ("access_secret", S), ("consent_given", B), ("consent_date", TS),
)

SCAN_EVENT_FIELDS = (
    ("id", S), ("merchant_id", S), ("customer_id", S), ("cashier_id", S), ("action", S),
    ("stamps_delta", I), ("created_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "merchants": _schema(
        ("id", S), ("owner_id", S), ("name", S), ("slug", S), ("active", B), ("total_stamps", I),
        ("points_per_visit", I), ("reward_label", S), ("brand_color", S), ("stamp_emoji", S),
        ("created_at", TS),
    ),
    "cashiers": _schema(
        ("id", S), ("merchant_id", S), ("name", S), ("pin", S), ("active", B), ("created_at", TS)
    ),
    "cashier_sessions": _schema(
        ("id", S), ("created_at", TS), ("expires_at", TS), ("cashier_id", S), ("merchant_id", S),
        ("session_token", S), ("active", B),
    ),
    "cashier_logins": _schema(
        ("seq", L), ("ts", TS), ("merchant_slug", S), ("pin", S), ("name", S), ("next_token", S)
    ),
    "customers": _schema(*CUSTOMER_FIELDS),
    "customer_updates": _schema(
        ("seq", L), ("changed_at", TS), ("op", S), ("principal", S), ("id", S), ("merchant_id", S),
        ("name", S), ("phone", S), ("email", S), ("birthday", D), ("stamps", I),
        ("lifetime_stamps", I), ("active", B), ("consent_given", B),
    ),
    "scan_events": _schema(*SCAN_EVENT_FIELDS),
    "card_commands": _schema(
        ("seq", L), ("ts", TS), ("kind", S), ("merchant_id", S), ("customer_id", S),
        ("cashier_id", S), ("session_token", S), ("qr_token", S), ("access_secret", S),
        ("card_serial", S), ("next_token", S),
    ),
    "signups": _schema(
        ("seq", L), ("ts", TS), ("merchant_slug", S), ("name", S), ("phone", S), ("email", S),
        ("birthday", D), ("consent", B), ("ref_code", S),
    ),
    "gateway_requests": _schema(
        ("seq", L), ("ts", TS), ("method", S), ("origin", S), ("x_forwarded_for", S),
        ("cf_connecting_ip", S), ("body", S),
    ),
    "code_events": _schema(
        ("seq", L), ("ts", TS), ("kind", S), ("merchant_id", S), ("phone", S), ("email", S),
        ("customer_id", S), ("code", S),
    ),
    "erasure_requests": _schema(("seq", L), ("ts", TS), ("card_serial", S)),
    "access_log": _schema(
        ("seq", L), ("ts", TS), ("principal", S), ("op", S), ("table_name", S), ("row_id", S), ("merchant_id", S)
    ),
    "admin_users": _schema(("id", S), ("user_id", S), ("created_at", TS), ("active", B)),
}

# Logs whose rows carry a unique sequence number; exact copies share it.
SEQ_KEYED = {
    "cashier_logins", "customer_updates", "card_commands", "signups",
    "gateway_requests", "code_events", "erasure_requests", "access_log",
}

CUSTOMER_COLUMNS = [n for n, _ in CUSTOMER_FIELDS]
SCAN_EVENT_COLUMNS = [n for n, _ in SCAN_EVENT_FIELDS]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed read of one table; ``columns`` prunes the scan to what a job needs."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def distinct_log(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per key of a log whose repeated keys are exact copies."""
    return df.dropDuplicates([key])


def load(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table and collapse exact copies: logs by ``seq``, scans by ``id``."""
    df = scan_table(spark, root, name, columns)
    if name in SEQ_KEYED:
        return distinct_log(df, "seq")
    if name == "scan_events":
        return distinct_log(df, "id")
    return df
