"""Keeping the shops' tables from day to day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.operators import days as op
from stampwise.operators import ledger
from stampwise.operators.enrollment import new_cards
from stampwise.operators.sessions import open_cashier_sessions, sessions_from_logins
from stampwise.plans.enrollment import fresh_key
from stampwise.rules import DEFAULT_RULES, Rules
from stampwise.session import new_output_path
from stampwise.sources.commits import TableSet
from stampwise.sources.tables import CUSTOMER_COLUMNS, SCAN_EVENT_COLUMNS, SCHEMAS, distinct_log, scan_table, table_path

#: The logs that a day brings, and the column that says when.
LOGS = {"customer_updates": "changed_at", "cashier_logins": "ts", "signups": "ts", "card_commands": "ts", "erasure_requests": "ts"}
#: The tables that a day changes.
CARRIED = ("customers", "cashiers", "cashier_sessions", "scan_events")
WINDOWS = "key string, start_us long, count int"
RESULT = "log string, seq long, day date, reason string"


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def close_days(spark: SparkSession, root: str, out: str | None = None, until: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Close all days of the logs that are still open, up to ``until``, and return a verdict for each of their rows.

    A day applies its customer changes, cashier logins, sign-ups, card commands and erasures, in this order, to the
    tables that the day before left; the first day starts from those under ``root``. The new tables, the limiter's
    windows and the verdicts lie under ``out``, named by one commit. A later run starts behind the last closed day, so
    that closing a day again changes nothing, and rows that arrive for a closed day are left out.

    The result holds every closed day: ``log`` (login, signup, command or erasure), ``seq``, ``day``, ``reason``.
    """
    store = TableSet(spark, out or new_output_path(spark, "days"))
    before = store.current()
    logs = {name: scan_table(spark, root, name) for name in LOGS}
    for name, at in LOGS.items():
        if before:
            logs[name] = logs[name].filter(F.col(at) >= F.lit(_midnight(before.closed + timedelta(days=1))))
        if until:
            logs[name] = logs[name].filter(F.col(at) < F.lit(_midnight(until + timedelta(days=1))))
    last = [df.agg(F.max(utc_date(F.col(LOGS[name])))).first()[0] for name, df in logs.items()]
    last = max((day for day in last if day), default=None)
    if last:
        before = _close(spark, root, store, before, {name: distinct_log(df) for name, df in logs.items()}, last, rules)
    return spark.read.schema(RESULT).parquet(*before.tables["verdicts"]) if before else spark.createDataFrame([], RESULT)


def _close(spark, root, store, before, logs, last, rules):
    parts = dict(before.tables) if before else {name: [table_path(root, name)] for name in CARRIED}
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(*parts[name]) for name in CARRIED}
    merchants = scan_table(spark, root, "merchants")
    windows = spark.read.schema(WINDOWS).parquet(*parts["refresh_windows"]) if before else None
    run = store.new_run()
    keep = lambda name, df: spark.read.schema(df.schema).parquet(store.write(run, name, df))

    customers = tables["customers"]
    events = keep("card_events", op.card_events(customers, logs["customer_updates"], logs["erasure_requests"]))
    periods = keep("card_periods", op.card_periods(customers, events))

    logins, created = open_cashier_sessions(logs["cashier_logins"], merchants, tables["cashiers"], rules)
    logins, created = keep("logins", logins), keep("cashiers", created)
    opened = keep("cashier_sessions", sessions_from_logins(logins))
    signups = keep("signups", op.enroll_over_days(logs["signups"], merchants, periods))

    known = customers.unionByName(events.filter("valid_from < '1900-01-01'").select("id"), allowMissingColumns=True)
    inputs = ledger.LedgerInputs(
        logs["card_commands"], known, merchants, tables["cashiers"].unionByName(created), tables["cashier_sessions"].unionByName(opened),
        tables["scan_events"], periods, events)
    commands = keep("commands", ledger.ledger_rows(inputs, rules=rules, refresh_state=windows))
    erasures = op.judge_erasures(logs["erasure_requests"], periods)

    cards = op.close_cards(known, events, commands).unionByName(new_cards(signups, fresh_key()).select(*CUSTOMER_COLUMNS))
    # Only windows that reach into the next day can still matter.
    reaches = int(_midnight(last + timedelta(days=1)).timestamp() - rules.refresh_window_s) * 1_000_000
    windows = ledger.refresh_limiter_state(windows, commands).filter(F.col("start_us") >= reaches)
    verdicts = [df.select(F.lit(log).alias("log"), "seq", utc_date(F.col("ts")).alias("day"), "reason")
                for log, df in {"login": logins, "signup": signups, "command": commands, "erasure": erasures}.items()]
    verdicts = verdicts[0].unionByName(verdicts[1]).unionByName(verdicts[2]).unionByName(verdicts[3])

    parts |= {"customers": [store.write(run, "customers", cards)], "refresh_windows": [store.write(run, "refresh_windows", windows)]}
    added = {
        "cashiers": f"{store.path}/runs/{run}/cashiers", "cashier_sessions": f"{store.path}/runs/{run}/cashier_sessions",
        "scan_events": store.write(run, "scan_events", ledger.new_scan_events(commands).select(*SCAN_EVENT_COLUMNS)),
        "verdicts": store.write(run, "verdicts", verdicts)}
    parts |= {name: [*parts.get(name, []), path] for name, path in added.items()}
    return store.commit(before, last, parts)
