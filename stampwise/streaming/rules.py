"""The platform's rules as continuous jobs with engine state: limiter, gateway, codes and daily activity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from stampwise.functions.timefns import utc_date
from stampwise.operators.fold import Batch, anchored_windows
from stampwise.operators.gateway import address_hash, classified_requests, client_address, gateway_step
from stampwise.operators.verification import code_step
from stampwise.rules import DEFAULT_RULES, Rules
from stampwise.streaming.keyed import WindowedRule, frame


def with_address_hash(requests: DataFrame) -> DataFrame:
    """Hash every row's address where it is read: a stream can't look up each distinct address once."""
    return requests.withColumn("ip_hash", address_hash(client_address(F.col("x_forwarded_for"), F.col("cf_connecting_ip"))))


def _keyed(rows: DataFrame, key: str, columns: list[str], result: str, names: list[str], rule, window_s: int) -> DataFrame:
    rows = rows.withColumnsRenamed({c: c.strip("_") for c in columns})
    waiting = T.StructType([T.StructField(c.strip("_"), rows.schema[c.strip("_")].dataType) for c in columns])
    processor = WindowedRule(columns, waiting, names, rule, window_s)
    return rows.groupBy(key).transformWithStateInPandas(processor, result, "Append", "EventTime")


def rate_limit(requests: DataFrame, max_calls: int, window_s: int) -> DataFrame:
    """The anchored-window limiter over arriving requests: ``seq``, ``key``, ``allowed``."""

    def rule(windows: dict, batch: Batch, out: list) -> None:
        start, count = windows.get("calls", (None, 0))
        times = np.array(batch.values("_t"), np.int64)
        allowed, start, count = anchored_windows(times, window_s * 1_000_000, max_calls, start, count)
        windows["calls"] = (start, count)
        out.extend(zip(batch.values("seq"), batch.values("ip_hash"), allowed.tolist()))

    rows = with_address_hash(requests).select("ts", F.unix_micros("ts").alias("_t"), "seq", "ip_hash")
    return _keyed(rows, "ip_hash", ["_t", "seq", "ip_hash"], "seq long, key string, allowed boolean", ["seq", "key", "allowed"], rule, window_s)


def gateway_verdicts(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A verdict for every arriving request, with the fields of the request log."""
    step = gateway_step(rules)
    names = ["seq", "ip_hash", "verdict", "ts_us", "endpoint", "merchant_id"]

    def rule(windows: dict, batch: Batch, out: list) -> None:
        rows = batch.pdf
        free, verdicts = rows["stateless"].notna(), []
        step(windows, Batch(rows[~free]), 0, int((~free).sum()), verdicts)
        found = {row[0]: row[2] for row in verdicts} | dict(zip(rows["seq"][free], rows["stateless"][free]))
        out.extend((seq, ip, found[seq], t, action, shop) for seq, ip, t, action, shop in
                   rows[["seq", "ip_hash", "_t", "action", "body_merchant_id"]].itertuples(index=False, name=None))

    stateless = F.when(F.col("method") == "OPTIONS", "preflight").when(~F.col("allowed_origin"), "forbidden")
    columns = ["_t", "seq", "ip_hash", "stateless", "body_verdict", "action", "action_key", "body_merchant_id", "_seed", "_count"]
    rows = classified_requests(requests, rules, with_address_hash).withColumns(
        {"stateless": stateless, "_seed": F.lit(False), "_count": F.lit(None).cast("int")}).select("ts", *columns)
    result = "seq long, ip_hash string, verdict string, ts_us long, endpoint string, merchant_id string"
    return _keyed(rows, "ip_hash", columns, result, names, rule, rules.gateway_window_s)


class CodeReplay(StatefulProcessor):
    """Keeps each card's code events and replays the card when new ones arrive, however late.

    Outcomes of a card carry the number of its events so far: the highest one counts.
    """

    COLUMNS = ["t", "seq", "kind", "customer_id", "code"]
    RESULT = ["seq", "kind", "reason", "customer_id", "version"]

    def __init__(self, rules: Rules):
        self.step = code_step(rules)

    def init(self, handle) -> None:
        self.events = handle.getListState("events", "t long, seq long, kind string, customer_id string, code string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = {row[1]: tuple(row) for row in self.events.get()} if self.events.exists() else {}
        arrived = {row[1]: tuple(row) for pdf in rows for row in pdf[self.COLUMNS].astype(object).to_numpy().tolist()}
        new = [row for seq, row in arrived.items() if seq not in known]
        if not new:
            return
        self.events.appendList(new)
        events = sorted([*known.values(), *new], key=lambda row: row[:2])
        out: list = []
        self.step({}, Batch(pd.DataFrame.from_records(events, columns=self.COLUMNS).rename(columns={"t": "_t"}).astype(object)), 0, len(events), out)
        yield from frame([(*row[:4], len(events)) for row in out], self.RESULT)

    def close(self) -> None:
        pass


def verification_codes(events: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outcomes of arriving code events; ``newest_outcomes`` picks the current one of each."""
    cards = customers.filter(F.col("merchant_id").isNotNull())
    # One row for each contact of a shop; a request looks up its phone and its email in turn.
    held = lambda c: cards.filter(F.col(c).isNotNull()).groupBy(F.col("merchant_id").alias(f"_{c}_shop"), F.col(c).alias(f"_{c}")).agg(F.min("id").alias(f"_by_{c}"))
    request = F.col("kind") == "request"
    for c in ("phone", "email"):
        by = held(c)
        events = events.join(by, request & (events["merchant_id"] == by[f"_{c}_shop"]) & (events[c] == by[f"_{c}"]), "left")
    card = F.when(request, F.least("_by_phone", "_by_email")).otherwise(F.col("customer_id"))
    rows = events.select(F.unix_micros("ts").alias("t"), "seq", "kind", card.alias("customer_id"), "code")
    replayed = rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").transformWithStateInPandas(
        CodeReplay(rules), "seq long, kind string, reason string, customer_id string, version long", "Append", "None")
    lost = rows.filter(F.col("customer_id").isNull())
    return replayed.unionByName(lost.select("seq", "kind", F.when(request, "no_account").otherwise("bad_code").alias("reason"), "customer_id", F.lit(0).cast("long").alias("version")))


def newest_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("seq").agg(F.max_by(F.struct("kind", "reason", "customer_id"), "version").alias("_r")).select("seq", "_r.*")


def daily_activity(scans: DataFrame) -> DataFrame:
    """Counts of each shop, UTC day and action, given once the watermark has passed the day.

    Copies of an id are dropped, then events are counted by card, then by group: each step frees its state as days close.
    The engine drops rows behind the watermark from the second micro-batch after it moved; until then they still count.
    """
    scans = scans.select("id", "merchant_id", "customer_id", "action", "created_at").dropDuplicates(["id", "created_at"])
    day = F.window("created_at", "1 day")
    cards = scans.groupBy(day, "merchant_id", "action", "customer_id").agg(F.count("*").alias("events"))
    counts = cards.groupBy(F.window("window", "1 day"), "merchant_id", "action").agg(F.sum("events").alias("event_count"), F.count("customer_id").alias("unique_customers"))
    return counts.select("merchant_id", utc_date(F.col("window.start")).alias("scan_date"), "action", "event_count", "unique_customers")
