"""Edge-gateway decisions over a request log.

Stateless checks (origin, body parsing, token format, address hash) are
column expressions. The two rate limiters are anchored-window folds keyed by
client address hash: a gap of more than one window between two requests of
an address resets every window of that address, so an address's requests
split into independent runs at such gaps. Runs, not addresses, are the fold
keys, so a flooding address that pauses between bursts is spread over many
tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stampwise.functions.text import address_hash, client_address
from stampwise.operators.fold import anchored_windows, keyed_fold
from stampwise.rules import DEFAULT_RULES, Rules

UUID_RE = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
FORWARDED_ACTIONS = ("add_stamp", "redeem_reward")


def with_address_hash(requests: DataFrame) -> DataFrame:
    """Add ``ip_hash``, hashing each distinct client address once.

    The hash folds over UTF-16 code units with higher-order functions, which
    Spark interprets row by row; a log has far fewer distinct addresses than
    requests, so the hash runs on the distinct addresses (a map-side
    aggregate) and is joined back. Adaptive execution broadcasts the address
    table while it is small and splits a flooding address's rows in a
    shuffle join otherwise.
    """
    addressed = requests.withColumn("_addr", client_address(F.col("x_forwarded_for"), F.col("cf_connecting_ip")))
    hashes = addressed.select("_addr").distinct().withColumn("ip_hash", address_hash(F.col("_addr")))
    return addressed.join(hashes, "_addr").drop("_addr")


def pseudonymize_requests(requests: DataFrame) -> DataFrame:
    """Replace client addresses by the gateway's short address hash."""
    return with_address_hash(requests).drop("x_forwarded_for", "cf_connecting_ip")


def origin_flags(origin: Column, allowed=DEFAULT_RULES.allowed_origins) -> tuple[Column, Column]:
    """(allowed_origin, exact_origin) for a browser origin.

    allowed: empty or null, or starting with an allowed prefix (case matters;
    a look-alike host that merely starts with a prefix passes). exact: equal
    to a prefix or continuing it with ``/`` or ``:``.
    """
    starts = F.lit(False)
    exact = F.lit(False)
    for prefix in allowed:
        starts = starts | origin.startswith(prefix)
        exact = exact | (origin == prefix) | origin.startswith(prefix + "/") | origin.startswith(prefix + ":")
    passes = origin.isNull() | (origin == "") | F.coalesce(starts, F.lit(False))
    return passes, F.coalesce(exact, F.lit(False))


def screen_origins(requests: DataFrame, allowed=DEFAULT_RULES.allowed_origins) -> DataFrame:
    passes, exact = origin_flags(F.col("origin"), allowed)
    return requests.select("seq", passes.alias("allowed_origin"), exact.alias("exact_origin"))


def _truthy(v: Column) -> Column:
    """JavaScript truthiness of a parsed JSON value (missing counts as false)."""
    kind = F.schema_of_variant(v)
    falsy = (
        v.isNull()
        | F.is_variant_null(v)
        | ((kind == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(False)))
        | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit("")))
        | (F.try_variant_get(v, "$", "double") == F.lit(0.0)) & ~kind.isin("STRING", "BOOLEAN")
    )
    return ~F.coalesce(falsy, F.lit(False))


def parsed_body(requests: DataFrame) -> DataFrame:
    """Add ``_parsed``: the body as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value. So the text becomes the first
    element of an array with its own hash as the second: if anything follows
    the value, the second element is something else or missing.
    """
    mark = F.xxhash64("body")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), mark.cast("string"), F.lit("]")))
    df = requests.withColumn("_wrapped", wrapped)
    whole = F.array_size(F.try_variant_get("_wrapped", "$", "array<variant>")) == 2
    one = F.coalesce(whole & (F.try_variant_get("_wrapped", "$[1]", "long") == mark), F.lit(False))
    return df.withColumn("_parsed", F.when(one, F.try_variant_get("_wrapped", "$[0]", "variant"))).drop("_wrapped")


def body_fields(requests: DataFrame) -> DataFrame:
    """Add the validation verdict and the fields of each request's ``body``.

    ``body_verdict``: bad_json (null, empty, malformed or JSON null), missing
    (action, token or merchant_id absent or false-like), bad_format (token is
    not 8-4-4-4-12 hexadecimal text), else ok. ``action``, ``action_key`` and
    ``body_merchant_id``: texts of the body.

    The checks read each value many times. So the parsed body and its values
    are columns first; within one expression every use would parse again.
    """
    v = F.col("_parsed")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    names = {"_action": "action", "_token": "token", "_merchant": "merchant_id"}
    df = parsed_body(requests).withColumns(
        {c: F.when(is_object, F.try_variant_get(v, f"$.{name}", "variant")) for c, name in names.items()})
    action, token, merchant = (F.col(c) for c in names)
    action_is_text = F.coalesce(F.schema_of_variant(action) == "STRING", F.lit(False))
    token_text = F.when(F.schema_of_variant(token) == "STRING", F.try_variant_get(token, "$", "string"))
    well_formed = F.coalesce(token_text.rlike(UUID_RE), F.lit(False))
    verdict = (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("bad_json"))
        .when(~(_truthy(action) & _truthy(token) & _truthy(merchant)), F.lit("missing"))
        .when(~well_formed, F.lit("bad_format"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumns({
        "body_verdict": verdict,
        "action": F.when(action_is_text, F.try_variant_get(action, "$", "string")),
        "action_key": F.try_variant_get(action, "$", "string"),
        "body_merchant_id": F.when(action_is_text, F.try_variant_get(merchant, "$", "string")),
    }).drop("_parsed", *names)


def validate_requests(requests: DataFrame) -> DataFrame:
    return body_fields(requests.filter(F.col("method") != "OPTIONS")).select("seq", F.col("body_verdict").alias("verdict"), "action")


def runs(df: DataFrame, key: str, gap_us: int, strict: bool = True) -> DataFrame:
    """Number a key's rows into runs separated by gaps of more than ``gap_us``.

    A gap of at least ``gap_us`` when ``strict`` is false. Adds ``_fold``
    (key and run number, the fold key) and ``_single`` (the row is alone in
    its run). Rows within one slot of ``gap_us`` are never apart, so gaps are
    found between slots: only a key's slots are put in order, not its rows,
    however many it has. A row without a time is a run of its own.
    """
    slotted = df.withColumn("_slot", F.col("_t") - F.pmod("_t", F.lit(gap_us)))
    slots = slotted.filter(F.col("_slot").isNotNull()).groupBy(key, "_slot").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count("*").alias("_rows"))
    w = Window.partitionBy(key).orderBy("_slot")
    far = (lambda gap: gap > gap_us) if strict else (lambda gap: gap >= gap_us)
    start = F.coalesce(far(F.col("_first") - F.lag("_last").over(w)), F.lit(True))
    end = F.coalesce(far(F.lead("_first").over(w) - F.col("_last")), F.lit(True))
    slots = slots.select(key, "_slot", (start & end & (F.col("_rows") == 1)).alias("_alone"), start.cast("int").alias("_start"))
    slots = slots.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_start")
    return slotted.join(slots, [key, "_slot"], "left").withColumn("_single", F.coalesce("_alone", F.lit(True))).withColumn(
        "_fold", F.concat_ws("#", F.col(key), F.col("_run").cast("string"))).drop("_slot", "_alone")


RATE_LIMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("allowed", T.BooleanType()),
    T.StructField("start_us", T.LongType()), T.StructField("count", T.IntegerType()),
])


def rate_limit(requests: DataFrame, key: Column | str = "ip_hash", max_calls: int = 200, window_s: int = 60,
               state: DataFrame | None = None) -> DataFrame:
    """Anchored-window limiter per key over rows in (ts, seq) order.

    Window starts depend only on call times, so each run is one vectorised
    pass: ``anchored_windows`` loops once per window, not once per call.
    ``state`` (key, start_us, count) carries open windows from an earlier
    part of the log; the last row of each key and run reports the window
    state after it in ``start_us`` and ``count`` (null on other rows).
    """
    win_us = window_s * 1_000_000
    keyed = requests.select(
        "seq", F.unix_micros("ts").alias("_t"), (F.col(key) if isinstance(key, str) else key).alias("key"),
        F.lit(False).alias("_seed"), F.lit(None).cast("int").alias("_count"),
    ).filter(F.col("key").isNotNull())
    if state is not None:
        keyed = keyed.unionByName(state.select(
            F.lit(-1).cast("long").alias("seq"), F.col("start_us").alias("_t"), "key", F.lit(True).alias("_seed"),
            F.col("count").cast("int").alias("_count")))
    keyed = runs(keyed, "key", win_us)

    def step(st, batch, lo, hi, out):
        start, count = st
        seeds, times = batch.values("_seed"), batch.values("_t")
        while lo < hi and seeds[lo]:
            start, count = times[lo], batch.values("_count")[lo]
            lo += 1
        if lo == hi:
            return start, count
        seqs, keys = batch.values("seq"), batch.values("key")
        if hi - lo == 1 and (start is None or times[lo] > start + win_us):
            out.append((seqs[lo], keys[lo], True, times[lo], 1))
            return times[lo], 1
        allowed, start, count = anchored_windows(batch.array("_t")[lo:hi].astype(np.int64), win_us, max_calls,
                                                 start, count)
        flags = allowed.tolist()
        out.extend((seqs[i], keys[i], flags[i - lo], None, None) for i in range(lo, hi - 1))
        out.append((seqs[hi - 1], keys[hi - 1], flags[-1], start, count))
        return start, count

    alone = keyed.filter(F.col("_single") & ~F.col("_seed")).select(
        "seq", "key", F.lit(True).alias("allowed"), F.col("_t").alias("start_us"), F.lit(1).alias("count"))
    folded = keyed_fold(keyed.filter(~F.col("_single")).select("_fold", "_t", "_seed", "_count", "seq", "key"),
                        "_fold", ["_t", F.col("_seed").desc(), "seq"], step, RATE_LIMIT_SCHEMA,
                        init=lambda k: (None, 0))
    return alone.unionByName(folded)


def limiter_state(previous: DataFrame | None, verdicts: DataFrame, idle_before_us: int | None = None) -> DataFrame:
    """Window state per key after ``verdicts``; keys idle since ``idle_before_us`` are dropped."""
    latest = verdicts.filter(F.col("start_us").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct("start_us", "count"), F.struct(F.col("start_us"), F.col("seq"))).alias("_s")
    ).select("key", "_s.start_us", "_s.count")
    if previous is not None:
        latest = previous.join(latest, "key", "left_anti").unionByName(latest)
    if idle_before_us is not None:
        latest = latest.filter(F.col("start_us") >= F.lit(idle_before_us))
    return latest


VERDICT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ip_hash", T.StringType()), T.StructField("verdict", T.StringType()),
    T.StructField("_t", T.LongType()), T.StructField("g_start", T.LongType()), T.StructField("g_count", T.IntegerType()),
    T.StructField("a_key", T.StringType()), T.StructField("a_start", T.LongType()), T.StructField("a_count", T.IntegerType()),
])


def gateway_step(rules: Rules):
    """Row-wise gateway fold over one address run: the two limiters share state.

    The global check and the per-action check use one window per key text,
    so an action literally named ``global`` spends the global window, each
    check applying its own maximum. Seed rows (``_seed``) restore windows
    carried over from an earlier part of the log.
    """
    win_us = rules.gateway_window_s * 1_000_000
    action_max = dict(rules.gateway_action_max)

    def spend(windows: dict, key: str, t: int, maximum: int) -> bool:
        start, count = windows.get(key, (None, 0))
        if start is None or t > start + win_us:
            windows[key] = (t, 1)
            return True
        if count < maximum:
            windows[key] = (start, count + 1)
            return True
        return False

    def step(windows: dict, batch, lo, hi, out):
        cols = ["seq", "_t", "ip_hash", "body_verdict", "action", "action_key", "_seed", "_count"]
        for seq, t, ip, body_verdict, action, action_key, seed, seed_count in zip(
            *[batch.values(c)[lo:hi] for c in cols]
        ):
            if seed:
                windows[action_key] = (t, int(seed_count))
                continue
            a_key = None
            if not spend(windows, "global", t, rules.gateway_global_max):
                verdict = "global_limit"
            elif body_verdict in ("bad_json", "missing"):
                verdict = body_verdict
            else:
                a_key = str(action_key)
                if not spend(windows, a_key, t, action_max.get(action_key, rules.gateway_default_action_max)):
                    verdict = "action_limit"
                elif body_verdict == "bad_format":
                    verdict = "bad_format"
                elif action in FORWARDED_ACTIONS:
                    verdict = "forwarded"
                else:
                    verdict = "unknown"
            g = windows.get("global", (None, None))
            a = windows.get(a_key, (None, None)) if a_key is not None else (None, None)
            out.append((seq, ip, verdict, t, g[0], g[1], a_key, a[0], a[1]))
        return windows

    return step


def classified_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES, hashed=with_address_hash) -> DataFrame:
    """Requests with ip_hash (added by ``hashed``), origin flag and parsed body fields, ready for the verdict fold."""
    passes, _ = origin_flags(F.col("origin"), rules.allowed_origins)
    return body_fields(hashed(requests)).select(
        "seq", "ts", "method", F.unix_micros("ts").alias("_t"), "ip_hash",
        passes.alias("allowed_origin"), "body_verdict", "action", "action_key", "body_merchant_id",
    )


def gateway_fold(requests: DataFrame, rules: Rules = DEFAULT_RULES, state: DataFrame | None = None) -> DataFrame:
    """Verdict rows with the limiter windows after each row (for carrying state).

    preflight and forbidden are decided per row; the remaining rows run
    through the limiter fold, keyed by (address hash, run). ``state``
    (ip_hash, key_text, start_us, count) restores earlier windows.
    """
    # Bodies are parsed and addresses hashed once; every branch below reads the written result.
    rows = classified_requests(requests, rules).checkpoint()
    stateless = F.when(F.col("method") == "OPTIONS", F.lit("preflight")).when(
        ~F.col("allowed_origin"), F.lit("forbidden")
    )
    null_l, null_i, null_s = F.lit(None).cast("long"), F.lit(None).cast("int"), F.lit(None).cast("string")
    decided = rows.filter(stateless.isNotNull()).select(
        "seq", "ip_hash", stateless.alias("verdict"), "_t", null_l.alias("g_start"), null_i.alias("g_count"),
        null_s.alias("a_key"), null_l.alias("a_start"), null_i.alias("a_count"))
    limited = rows.filter(stateless.isNull()).select(
        "seq", "_t", "ip_hash", "body_verdict", "action", "action_key", F.lit(False).alias("_seed"),
        null_i.alias("_count"))
    if state is not None:
        limited = limited.unionByName(state.select(
            F.lit(-1).cast("long").alias("seq"), F.col("start_us").alias("_t"), "ip_hash",
            null_s.alias("body_verdict"), null_s.alias("action"), F.col("key_text").alias("action_key"),
            F.lit(True).alias("_seed"), F.col("count").cast("int").alias("_count")))
    limited = runs(limited, "ip_hash", rules.gateway_window_s * 1_000_000)
    folded = keyed_fold(
        limited.filter(~F.col("_single")).select(
            "_fold", "_t", "seq", "ip_hash", "body_verdict", "action", "action_key", "_seed", "_count"),
        "_fold", ["_t", F.col("_seed").desc(), "seq"], gateway_step(rules), VERDICT_SCHEMA, init=lambda k: {},
    )
    return decided.unionByName(_alone_verdicts(limited.filter(F.col("_single") & ~F.col("_seed")))).unionByName(folded)


def _alone_verdicts(rows: DataFrame) -> DataFrame:
    """Verdicts of requests alone in their run: every window they touch is fresh.

    The global check always passes; a body that reaches the action check
    opens a fresh action window too, which for an action named ``global`` is
    the same window, counted twice.
    """
    reaches = ~F.col("body_verdict").isin("bad_json", "missing")
    shared = reaches & (F.col("action_key") == "global")
    verdict = (
        F.when(~reaches, F.col("body_verdict"))
        .when(F.col("body_verdict") == "bad_format", F.lit("bad_format"))
        .when(F.col("action").isin(*FORWARDED_ACTIONS), F.lit("forwarded"))
        .otherwise(F.lit("unknown"))
    )
    return rows.select(
        "seq", "ip_hash", verdict.alias("verdict"), "_t", F.col("_t").alias("g_start"),
        F.when(shared, F.lit(2)).otherwise(F.lit(1)).alias("g_count"),
        F.when(reaches, F.col("action_key")).alias("a_key"), F.when(reaches, F.col("_t")).alias("a_start"),
        F.when(reaches, F.when(shared, F.lit(2)).otherwise(F.lit(1))).alias("a_count"),
    )


def gateway_verdicts(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First applicable verdict per request, in (ts, seq) order per address."""
    return gateway_fold(requests, rules).select("seq", "ip_hash", "verdict")


def request_log(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Request outcomes in the request-log shape; no raw address, header or body."""
    req = body_fields(requests).select(
        "seq", F.col("ts").alias("created_at"), F.col("action").alias("endpoint"),
        F.col("body_merchant_id").alias("merchant_id"),
    )
    return logged(verdicts.join(req, "seq"))


def logged(df: DataFrame) -> DataFrame:
    """Verdicts with the request's time, action and shop, as rows of the request log."""
    ok = F.col("verdict") == "forwarded"
    return df.select(
        "seq", "created_at", "ip_hash", "endpoint", "merchant_id", F.lit(None).cast("string").alias("customer_id"),
        ok.alias("success"), F.when(ok, F.lit(None).cast("string")).otherwise(F.col("verdict")).alias("error"),
    )


def heavy_hitter_addresses(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most requests, counted exactly.

    Distinct request numbers are counted per client address (repeated rows
    count once); Spark splits that distinct count by (address, seq), so a
    flooding address is spread over tasks. Only the counted addresses are
    hashed, and two addresses with the same hash are added together. Exact
    counts satisfy any approximate-count bound.
    """
    per_address = requests.groupBy(
        client_address(F.col("x_forwarded_for"), F.col("cf_connecting_ip")).alias("_addr")
    ).agg(F.count_distinct("seq").alias("_n"))
    counts = per_address.groupBy(address_hash(F.col("_addr")).alias("key")).agg(
        F.sum("_n").cast("long").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("key")).limit(k)
