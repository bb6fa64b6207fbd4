"""The card ledger: replaying card commands against the card snapshot.

Commands name a card in three ways: by id (``redeem_id``), by access secret
(``refresh``, ``lookup``) and by the card's current rotating QR token
(``stamp``, ``redeem_token``, ``preview``). Tokens change inside the replay:
every accepted stamp, redemption or refresh installs the command's
``next_token``. The replay therefore runs in two phases.

1. Routing (joins only). Each token is attached to the card whose token
   history could contain it: the snapshot tokens, the new tokens of
   refreshes and id-addressed redemptions (whose card is known), and the new
   tokens of token-addressed commands, which inherit the card of the token
   they presented. The last rule forms a forest of tokens; its roots are
   found by pointer jumping, a logarithmic number of self-joins with the
   lineage cut by reliable checkpoints.
2. The fold. Commands routed to a card are replayed per card in (ts, seq)
   order by ``keyed_fold``, together with one opening row carrying the
   snapshot state and the card's recent stamps from scan history (for the
   cooldown). A command presenting a token is accepted only if the token is
   the card's current one at that moment, so routing a stale token to a card
   never accepts it.

Commands that reach no card get their verdict from joins alone, so junk or
null tokens never form a hot fold key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stampwise.operators.fold import keyed_fold
from stampwise.operators.gateway import rate_limit
from stampwise.operators.sessions import STAFF_KINDS, authorize_cashiers, derived_id
from stampwise.rules import DEFAULT_RULES, Rules
from stampwise.sources.sinks import write_out

TOKEN_KINDS = ("stamp", "redeem_token", "preview")
SECRET_KINDS = ("refresh", "lookup")
ALL_KINDS = ("stamp", "redeem_token", "redeem_id", "refresh", "preview", "lookup")


@dataclass(frozen=True)
class LedgerInputs:
    commands: DataFrame      # distinct card_commands rows
    customers: DataFrame     # card snapshot
    merchants: DataFrame
    cashiers: DataFrame
    sessions: DataFrame
    scans: DataFrame         # scan history (for the stamp cooldown)
    # Where cards change during the log: the periods of every card, and its changes as ``card_periods`` and ``card_events`` give them.
    periods: DataFrame | None = None
    events: DataFrame | None = None


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def token_cards(edges: DataFrame, known: DataFrame) -> DataFrame:
    """``token`` and ``_card`` of every token that is ``known`` or descends from a known one.

    ``edges`` link each new token (``child``) to the one presented for it (``parent``). A chain ends at the first known
    token. Tokens that are still open skip over open ancestors, so the rounds grow with the logarithm of the longest
    chain. What is open after that many rounds for all edges is a cycle or a chain that no card reaches. A token with
    several parents follows all of them; if they lead to several cards, it gets the smallest.

    A round that finds no card for a token has tried all its parents. So a later round only looks among the tokens that
    the last one found.
    """
    known = latest = _checkpoint(known)
    opened = _checkpoint(edges.select("child", "parent").distinct().join(known.select(F.col("token").alias("child")), "child", "left_anti"))
    for _ in range(opened.count().bit_length() + 1):
        found = opened.join(latest, opened["parent"] == latest["token"]).groupBy("child").agg(F.min("_card").alias("_card"))
        found = latest = _checkpoint(found.select(F.col("child").alias("token"), "_card"))
        known = known.unionByName(found)
        left = opened.join(found, opened["child"] == found["token"], "left_anti")
        up = left.select(F.col("child").alias("_via"), F.col("parent").alias("_up"))
        resolved = found.select(F.col("token").alias("parent"), F.lit(True).alias("_done"))
        # An ancestor that just got its card stays; one that is no longer open leads nowhere.
        left = left.join(resolved, "parent", "left").join(up, left["parent"] == up["_via"], "left")
        left = left.where("_done or _up is not null").select("child", F.when(F.col("_done"), F.col("parent")).otherwise(F.col("_up")).alias("parent"))
        opened = _checkpoint(left.distinct())
        if opened.isEmpty():
            break
    return known


def _named_cards(cmds: DataFrame, kinds, column: str, cards: DataFrame) -> DataFrame:
    """``seq``, ``kind``, ``next_token`` and ``_card`` of the commands of ``kinds`` whose ``column`` is the ``_key`` of a card.

    Each kind names its card in one column and leaves the others empty. Only rows with a key take part, since an outer
    join would bring all rows without one into the same task.
    """
    named = cmds.filter(F.col("kind").isin(*kinds)).select("seq", "kind", "next_token", F.col(column).alias("_key"))
    return named.join(cards, "_key").select("seq", "kind", "next_token", "_card")


def _secret_holders(cmds: DataFrame, periods: DataFrame) -> DataFrame:
    """As ``_named_cards``: the active card that held the presented secret when the command came (lowest id)."""
    held = periods.filter(F.col("active") & F.col("access_secret").isNotNull()).select(
        F.col("id").alias("_card"), F.col("access_secret").alias("_secret"), "valid_from", "valid_to")
    found = cmds.join(held, (cmds["access_secret"] == held["_secret"]) & (cmds["ts"] >= held["valid_from"]) & (cmds["ts"] < held["valid_to"]))
    return found.groupBy("seq").agg(F.first("kind").alias("kind"), F.first("next_token").alias("next_token"), F.min("_card").alias("_card"))


def route_commands(inp: LedgerInputs, kinds=ALL_KINDS, profile: str = "session") -> DataFrame:
    """Attach ``card_id`` (the card each command may address) to every command.

    Under the ``direct`` profile stamps name their card by id; under
    ``token`` refreshes name it by card serial.
    """
    cmds = inp.commands.filter(F.col("kind").isin(*kinds))
    cards = inp.customers.select(F.col("id").alias("_card"), "active", "access_secret", "qr_token", "card_serial")
    live_cards = cards.filter(F.col("active") == F.lit(True))
    holders = lambda column: live_cards.groupBy(F.col(column).alias("_key")).agg(F.min("_card").alias("_card"))
    secret_kinds = ("lookup",) if profile == "token" else SECRET_KINDS
    id_kinds = ("redeem_id", "stamp") if profile == "direct" else ("redeem_id",)
    if inp.periods is None:
        found = _named_cards(cmds, secret_kinds, "access_secret", holders("access_secret"))
    else:
        found = _secret_holders(cmds.filter(F.col("kind").isin(*secret_kinds)), inp.periods)
    found = found.unionByName(_named_cards(cmds, id_kinds, "customer_id", cards.select(F.col("_card").alias("_key"), "_card")))
    if profile == "token":
        found = found.unionByName(_named_cards(cmds, ("refresh",), "card_serial", holders("card_serial")))
    token_kinds = [k for k in kinds if k in TOKEN_KINDS and not (profile == "direct" and k == "stamp")]
    if token_kinds:
        found = write_out(found, "named-cards")
        roots = cards.filter(F.col("qr_token").isNotNull()).select(F.col("qr_token").alias("token"), "_card")
        direct_new = found.filter(F.col("next_token").isNotNull() & F.col("kind").isin("refresh", *id_kinds)).select(
            F.col("next_token").alias("token"), "_card")
        roots = roots.unionByName(direct_new).groupBy("token").agg(F.min("_card").alias("_card"))
        edges = cmds.filter(F.col("kind").isin(*[k for k in ("stamp", "redeem_token") if k in token_kinds])
                            & F.col("qr_token").isNotNull() & F.col("next_token").isNotNull()).select(
            F.col("next_token").alias("child"), F.col("qr_token").alias("parent"))
        token_card = token_cards(edges, roots).withColumnRenamed("token", "_key")
        found = found.unionByName(_named_cards(cmds, token_kinds, "qr_token", token_card))
    return cmds.join(found.select("seq", F.col("_card").alias("card_id")), "seq", "left")


def refresh_checks(commands: DataFrame, rules: Rules, state: DataFrame | None = None) -> DataFrame:
    """bad_secret and the per-secret refresh limiter (known or unknown secrets alike).

    Also returns the limiter window after each row (``lim_*``) so a later part
    of the log can continue from it.
    """
    refresh = commands.filter(F.col("kind") == "refresh")
    bad = F.col("access_secret").isNull() | (F.char_length("access_secret") < rules.min_secret_len)
    limited = rate_limit(refresh.filter(~bad), "access_secret", rules.refresh_max_calls, rules.refresh_window_s,
                         state=state)
    return refresh.select("seq", bad.alias("_bad")).join(
        limited.select("seq", "allowed", F.col("key").alias("lim_key"), F.col("start_us").alias("lim_start"),
                       F.col("count").alias("lim_count")), "seq", "left").select(
        "seq",
        F.when(F.col("_bad"), F.lit("bad_secret")).when(~F.col("allowed"), F.lit("rate_limited")).alias("pre_reason"),
        "lim_key", "lim_start", "lim_count",
    )


def with_shops(commands: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the card rules of each command's shop: ``cmd_total``, ``cmd_points`` and ``cmd_open``.

    Commands without a shop find none, whatever their key: their number spreads them over the tasks.
    """
    shop = F.coalesce("merchant_id", F.col("seq").cast("string"))
    m = merchants.select(F.col("id").alias("_mid"), F.col("total_stamps").alias("cmd_total"),
                         F.col("points_per_visit").alias("cmd_points"), F.col("active").alias("cmd_open"))
    found = commands.join(m, (shop == F.col("_mid")) & F.col("merchant_id").isNotNull(), "left").drop("_mid")
    return found.withColumn("cmd_open", F.coalesce("cmd_open", F.lit(False)))


FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("stamps", T.IntegerType()),
    T.StructField("lifetime_stamps", T.IntegerType()), T.StructField("reward_ready", T.BooleanType()),
    T.StructField("ts_us", T.LongType()), T.StructField("card_id", T.StringType()),
    T.StructField("changed", T.BooleanType()), T.StructField("card_token", T.StringType()),
    T.StructField("card_expires_us", T.LongType()), T.StructField("card_redeemed_us", T.LongType()),
    T.StructField("card_merchant", T.StringType()),
    # Of the command, as it came.
    T.StructField("cmd_merchant", T.StringType()), T.StructField("auth_cashier", T.StringType()),
    T.StructField("cmd_points", T.IntegerType()), T.StructField("presented_token", T.StringType()),
    T.StructField("lim_key", T.StringType()), T.StructField("lim_start", T.LongType()), T.StructField("lim_count", T.IntegerType()),
])

# Changes of a card take effect between two days: erasures first, then edits, then the day's commands.
_ERASE, _EDIT, _SEED, _HISTORY, _COMMAND = -2, -1, 0, 1, 2


def _add(a, b):
    return None if a is None or b is None else a + b


def ledger_step(rules: Rules):
    """The per-card state machine; ``state`` is a dict of the card's live fields."""
    profile = rules.profile
    life = rules.token_life_s * 1_000_000
    stamp_grace = rules.stamp_grace_s * 1_000_000 if profile == "session" else 0
    preview_grace = rules.preview_grace_s * 1_000_000
    cooldown = rules.stamp_cooldown_s * 1_000_000
    redeem_gap = rules.redeem_cooldown_s * 1_000_000 if profile != "direct" else 0
    check_shop = profile in ("token", "direct")
    cols = ["_ord", "_t", "seq", "kind", "auth", "pre_reason", "cmd_merchant", "cmd_total", "cmd_points", "qr_token",
            "next_token", "s_id", "s_token", "s_expires", "s_stamps", "s_lifetime", "s_redeemed", "s_merchant",
            "s_active", "cmd_open", "auth_cashier", "lim_key", "lim_start", "lim_count"]

    def step(st: dict, batch, lo, hi, out):
        for (o, t, seq, kind, auth, pre, cm, total, pts, q, nxt, sid, stok, sexp, sst, slt, sred, smer,
             sact, cmd_open, cashier, *limiter) in zip(*[batch.values(c)[lo:hi] for c in cols]):
            if o == _SEED:
                st.update(id=sid, token=stok, expires=sexp, stamps=sst, lifetime=slt, redeemed=sred, merchant=smer,
                          active=bool(sact), last_stamp=None, exists=True)
                continue
            if o == _ERASE:
                st["active"] = False
                continue
            if o == _EDIT:
                if kind == "delete" or not st["exists"]:
                    st.update(token=None, expires=None, redeemed=None)
                st.update(exists=kind != "delete", stamps=sst, lifetime=slt, merchant=smer, active=bool(sact))
                continue
            if o == _HISTORY:
                if st.get("last_stamp") is None or t > st["last_stamp"]:
                    st["last_stamp"] = t
                continue
            if "id" not in st:
                continue
            found = True
            reason = None
            changed = False
            given = (cm, cashier, pts, q, *limiter)
            if not st["exists"] and (kind == "redeem_id" or kind == "stamp" and profile == "direct"):
                out.append((seq, kind, auth or "not_found", None, None, None, None, t, st["id"], False, None, None, None, None, *given))
                continue
            other_shop = cm is not None and st["merchant"] is not None and cm != st["merchant"]
            if kind == "stamp":
                by_token = profile != "direct"
                found = (q is not None and q == st["token"]) if by_token else True
                if auth is not None:
                    reason = auth
                elif not found:
                    reason = "bad_token"
                elif by_token and st["expires"] is not None and st["expires"] < t - stamp_grace:
                    reason = "token_expired"
                elif other_shop:
                    reason = "wrong_shop"
                elif check_shop and not cmd_open:
                    reason = "shop_not_found"
                elif st["last_stamp"] is not None and t - st["last_stamp"] < cooldown:
                    reason = "too_soon"
                elif st["stamps"] is not None and total is not None and st["stamps"] >= total:
                    reason = "reward_pending"
                else:
                    reason = "ok"
                    st["stamps"] = _add(st["stamps"], pts)
                    st["lifetime"] = _add(st["lifetime"], pts)
                    st["last_stamp"] = t
            elif kind in ("redeem_token", "redeem_id"):
                if kind == "redeem_token":
                    found = q is not None and q == st["token"]
                if auth is not None:
                    reason = auth
                elif not found:
                    reason = "bad_token"
                elif kind == "redeem_token" and st["expires"] is not None and st["expires"] < t:
                    reason = "token_expired"
                elif other_shop:
                    reason = "wrong_shop"
                elif st["stamps"] is not None and total is not None and st["stamps"] < total:
                    reason = "not_enough"
                elif st["redeemed"] is not None and st["redeemed"] > t - redeem_gap:
                    reason = "already_redeemed"
                else:
                    reason = "ok"
                    st["stamps"] = 0
                    st["redeemed"] = t
            elif kind == "refresh":
                if profile == "direct":
                    reason, found = "unsupported", False
                else:
                    reason = pre or "ok"
                    found = pre != "bad_secret"
            elif kind == "lookup":
                reason = pre or "ok"
                found = pre != "bad_secret"
            elif kind == "preview":
                found = (q is not None and q == st["token"] and st["active"] and cm is not None
                         and cm == st["merchant"])
                if q is None:
                    reason = "no_token"
                elif not found:
                    reason = "bad_token"
                elif st["expires"] is not None and st["expires"] < t - preview_grace:
                    reason = "token_expired"
                else:
                    reason = "ok"
            if reason == "ok" and kind in ("stamp", "redeem_token", "redeem_id", "refresh"):
                if profile != "direct":
                    st["token"] = nxt
                    st["expires"] = t + life
                changed = True
            ready = None
            if found and st["stamps"] is not None and total is not None:
                ready = st["stamps"] >= total
            out.append((
                seq, kind, reason, st["id"] if found else None, st["stamps"] if found else None,
                st["lifetime"] if found else None, ready, t, st["id"], changed, st["token"], st["expires"],
                st["redeemed"], st["merchant"], *given,
            ))
        return st

    return step


def _micros(c: str):
    return F.unix_micros(F.col(c))


def ledger_rows(inp: LedgerInputs, kinds=ALL_KINDS, rules: Rules = DEFAULT_RULES,
                refresh_state: DataFrame | None = None) -> DataFrame:
    """One result row per command of the given kinds (before sinks).

    Columns as ``FOLD_SCHEMA``; unrouted commands carry a null ``card_id``.
    """
    # Many steps read a few columns of the commands each, so their distinct rows are found once.
    cmds = write_out(inp.commands.filter(F.col("kind").isin(*kinds)), "commands")
    inp = replace(inp, commands=cmds)
    profile = rules.profile
    staff = [k for k in kinds if k in STAFF_KINDS] if profile == "session" else []
    routed = route_commands(inp, kinds, profile)
    if staff:
        auth = authorize_cashiers(cmds, inp.sessions, inp.cashiers).select(
            "seq", F.when(F.col("reason") != "ok", F.col("reason")).alias("auth"), F.col("cashier_id").alias("auth_cashier"))
        routed = routed.join(auth, "seq", "left")
    else:
        routed = routed.withColumn("auth", F.lit(None).cast("string")).withColumn("auth_cashier", F.lit(None).cast("string"))
    pre_parts = []
    if "refresh" in kinds and profile == "session":
        pre_parts.append(refresh_checks(cmds, rules, refresh_state))
    if "lookup" in kinds:
        look = cmds.filter(F.col("kind") == "lookup")
        bad = F.col("access_secret").isNull() | (F.char_length("access_secret") < rules.min_secret_len)
        pre_parts.append(look.select("seq", F.when(bad, F.lit("bad_secret")).alias("pre_reason"),
                                     F.lit(None).cast("string").alias("lim_key"),
                                     F.lit(None).cast("long").alias("lim_start"),
                                     F.lit(None).cast("int").alias("lim_count")))
    if pre_parts:
        pre = pre_parts[0]
        for p in pre_parts[1:]:
            pre = pre.unionByName(p)
        routed = routed.join(pre, "seq", "left")
    else:
        routed = routed.withColumns({"pre_reason": F.lit(None).cast("string"), "lim_key": F.lit(None).cast("string"),
                                     "lim_start": F.lit(None).cast("long"), "lim_count": F.lit(None).cast("int")})
    routed = with_shops(routed, inp.merchants)
    # A bad secret is rejected before any lookup, so such rows address no card.
    routed = routed.withColumn(
        "card_id", F.when(F.coalesce(F.col("pre_reason"), F.lit("")) == "bad_secret", F.lit(None)).otherwise(F.col("card_id"))
    )
    routed = write_out(routed.select("seq", "ts", "kind", "merchant_id", "qr_token", "next_token", "card_id", "auth", "auth_cashier", "pre_reason",
                                     "lim_key", "lim_start", "lim_count", "cmd_total", "cmd_points", "cmd_open"), "routed-commands")

    live = routed.filter(F.col("card_id").isNotNull())
    given = [F.col("merchant_id").alias("cmd_merchant"), "auth_cashier", "cmd_points", "lim_key", "lim_start", "lim_count"]
    command_rows = live.select(
        F.col("card_id").alias("_key"), F.lit(_COMMAND).alias("_ord"), _micros("ts").alias("_t"), "seq", "kind",
        "auth", "pre_reason", "cmd_total", "cmd_open", "qr_token", "next_token", *given)
    used = live.select(F.col("card_id").alias("_used")).distinct()
    no_seq = F.lit(-1).cast("long").alias("seq")
    seeds = inp.customers.join(used, inp.customers["id"] == used["_used"], "left_semi").select(
        F.col("id").alias("_key"), F.lit(_SEED).alias("_ord"), F.lit(-(2 ** 62)).cast("long").alias("_t"), no_seq,
        F.col("id").alias("s_id"), F.col("qr_token").alias("s_token"),
        _micros("qr_expires_at").alias("s_expires"), F.col("stamps").alias("s_stamps"),
        F.col("lifetime_stamps").alias("s_lifetime"), _micros("last_redeemed_at").alias("s_redeemed"),
        F.col("merchant_id").alias("s_merchant"), F.col("active").alias("s_active"),
    )
    parts = [seeds, command_rows]
    if inp.events is not None:
        edits = inp.events.join(used, inp.events["id"] == used["_used"], "left_semi")
        parts.append(edits.select(
            F.col("id").alias("_key"), F.when(F.col("kind") == "erase", _ERASE).otherwise(_EDIT).alias("_ord"),
            _micros("valid_from").alias("_t"), no_seq, "kind", F.col("stamps").alias("s_stamps"),
            F.col("lifetime_stamps").alias("s_lifetime"), F.col("merchant_id").alias("s_merchant"), F.col("active").alias("s_active")))
    if "stamp" in kinds:
        # Only history stamps inside the log's time span (plus one cooldown)
        # can matter; the two bounds are scalars, so the filter reaches the scan.
        lo, hi = live.filter(F.col("kind") == "stamp").agg(F.min("ts"), F.max("ts")).first()
        stamped = live.filter(F.col("kind") == "stamp").select(F.col("card_id").alias("_sc")).distinct()
        hist = inp.scans.filter((F.col("action") == "add_stamp") & F.col("customer_id").isNotNull())
        if lo is None:
            hist = hist.filter(F.lit(False))
        else:
            hist = hist.filter((F.col("created_at") >= F.lit(lo) - F.expr(
                f"INTERVAL {rules.stamp_cooldown_s} SECONDS")) & (F.col("created_at") <= F.lit(hi)))
        hist = hist.join(stamped, hist["customer_id"] == stamped["_sc"], "left_semi")
        parts.append(hist.select(
            F.col("customer_id").alias("_key"), F.lit(_HISTORY).alias("_ord"), _micros("created_at").alias("_t"), no_seq))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    folded = keyed_fold(rows, "_key", ["_t", "_ord", "seq"], ledger_step(rules), FOLD_SCHEMA, init=lambda k: {})

    dead = routed.filter(F.col("card_id").isNull())
    token_addressed = ["redeem_token"] + (["stamp"] if profile != "direct" else [])
    reason = (
        F.when(F.col("kind") == "preview", F.when(F.col("qr_token").isNull(), "no_token").otherwise("bad_token"))
        .when(F.col("auth").isNotNull(), F.col("auth"))
        .when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when((F.col("kind") == "refresh") & F.lit(profile == "direct"), F.lit("unsupported"))
        .when(F.col("kind").isin(*token_addressed), F.lit("bad_token"))
        .otherwise(F.lit("not_found"))
    )
    unrouted = dead.select("seq", "kind", reason.alias("reason"), _micros("ts").alias("ts_us"), F.lit(False).alias("changed"),
                           F.col("qr_token").alias("presented_token"), *given)
    return folded.unionByName(unrouted, allowMissingColumns=True).withColumn("ts", F.timestamp_micros("ts_us"))


def refresh_limiter_state(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per-secret refresh windows after ``rows`` (columns key, start_us, count)."""
    from stampwise.operators.gateway import limiter_state
    lim = rows.select("seq", F.col("lim_key").alias("key"), F.col("lim_start").alias("start_us"),
                      F.col("lim_count").alias("count"))
    return limiter_state(previous, lim)


def closing_snapshot(customers: DataFrame, rows: DataFrame) -> DataFrame:
    """The card snapshot after the replay: the state after each card's last changing row."""
    last = rows.filter(F.col("changed")).groupBy(F.col("card_id").alias("_cid")).agg(
        F.max_by(F.struct("stamps", "lifetime_stamps", "card_token", "card_expires_us", "card_redeemed_us", "ts_us"),
                 F.struct("ts_us", "seq")).alias("_s")
    )
    df = customers.join(last, customers["id"] == last["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    upd = lambda new, old: F.when(hit, new).otherwise(F.col(old))
    return df.withColumns({
        "stamps": upd(F.col("_s.stamps"), "stamps"),
        "lifetime_stamps": upd(F.col("_s.lifetime_stamps"), "lifetime_stamps"),
        "qr_token": upd(F.col("_s.card_token"), "qr_token"),
        "qr_expires_at": upd(F.timestamp_micros(F.col("_s.card_expires_us")), "qr_expires_at"),
        "last_redeemed_at": upd(F.timestamp_micros(F.col("_s.card_redeemed_us")), "last_redeemed_at"),
        "updated_at": upd(F.timestamp_micros(F.col("_s.ts_us")), "updated_at"),
    }).select(*customers.columns)


def new_scan_events(rows: DataFrame) -> DataFrame:
    """One scan event per accepted stamp or redemption; ids derive from the command seq."""
    ok = rows.filter((F.col("reason") == "ok") & F.col("kind").isin("stamp", "redeem_token", "redeem_id"))
    is_stamp = F.col("kind") == "stamp"
    return ok.select(
        derived_id("scan_event", F.col("seq")).alias("id"),
        F.coalesce(F.col("cmd_merchant"), F.col("card_merchant")).alias("merchant_id"),
        F.col("customer_id"), F.col("auth_cashier").alias("cashier_id"),
        F.when(is_stamp, F.lit("add_stamp")).otherwise(F.lit("redeem_reward")).alias("action"),
        F.when(is_stamp, F.col("cmd_points")).otherwise(F.lit(0)).cast("int").alias("stamps_delta"),
        F.col("ts").alias("created_at"),
    )


def token_reuse(rows: DataFrame) -> DataFrame:
    """Commands presenting a token that an earlier accepted command already consumed."""
    token_rows = rows.filter(F.col("kind").isin("stamp", "redeem_token") & F.col("presented_token").isNotNull())
    firsts = token_rows.filter(F.col("reason") == "ok").groupBy(F.col("presented_token").alias("_tok")).agg(
        F.min_by(F.struct(F.col("seq").alias("first_seq"), F.col("customer_id").alias("first_customer"),
                          F.col("ts_us").alias("first_t")), F.struct("ts_us", "seq")).alias("_f")
    )
    df = token_rows.join(firsts, token_rows["presented_token"] == firsts["_tok"])
    later = (F.col("ts_us") > F.col("_f.first_t")) | (
        (F.col("ts_us") == F.col("_f.first_t")) & (F.col("seq") > F.col("_f.first_seq")))
    details = F.to_json(F.struct(
        F.col("seq"), F.col("kind"), F.col("ts"), F.col("cmd_merchant").alias("merchant_id"),
        F.col("reason"), F.col("_f.first_seq").alias("first_seq"),
    ))
    return df.filter(later).select(
        "seq", F.lit("token_reuse").alias("event"), F.col("presented_token").alias("qr_token"),
        F.col("_f.first_seq").alias("first_seq"), F.col("_f.first_customer").alias("customer_id"),
        details.alias("details"),
    )


def lookup_cards(commands: DataFrame, customers: DataFrame, merchants: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Card-page lookups by access secret against the snapshot as given."""
    look = commands.filter(F.col("kind") == "lookup").select("seq", "access_secret")
    cards = customers.filter((F.col("active") == F.lit(True)) & F.col("access_secret").isNotNull())
    best = cards.groupBy(F.col("access_secret").alias("_secret")).agg(
        F.min_by(F.struct("id", "name", "stamps", "lifetime_stamps", "card_serial", "referral_code", "qr_token",
                          "qr_expires_at", "created_at", "merchant_id"), F.col("id")).alias("_c"))
    bad = F.col("access_secret").isNull() | (F.char_length("access_secret") < rules.min_secret_len)
    df = look.join(best, look["access_secret"] == best["_secret"], "left")
    m = merchants.select(F.col("id").alias("_mid"), F.col("name").alias("_mname"), F.col("slug").alias("_mslug"),
                         F.col("total_stamps").alias("_mtotal"))
    df = df.join(m, F.col("_c.merchant_id") == m["_mid"], "left")
    reason = F.when(bad, F.lit("bad_secret")).when(F.col("_c").isNull(), F.lit("not_found")).otherwise(F.lit("ok"))
    ok = reason == "ok"
    pick = lambda c, name: F.when(ok, c).alias(name)
    return df.select(
        "seq", reason.alias("reason"),
        *[pick(F.col(f"_c.{n}"), n) for n in ("id", "name", "stamps", "lifetime_stamps", "card_serial",
                                               "referral_code", "qr_token", "qr_expires_at", "created_at")],
        pick(F.col("_mid"), "merchant_id"), pick(F.col("_mname"), "merchant_name"),
        pick(F.col("_mslug"), "merchant_slug"), pick(F.col("_mtotal"), "total_stamps"),
    )


def preview_qr_scans(commands: DataFrame, customers: DataFrame, grace_s: int = DEFAULT_RULES.preview_grace_s) -> DataFrame:
    """Scanner previews of a QR token at a shop, with a grace period on expiry."""
    prev = commands.filter(F.col("kind") == "preview").select("seq", "ts", "merchant_id", "qr_token")
    cards = customers.filter((F.col("active") == F.lit(True)) & F.col("qr_token").isNotNull() &
                             F.col("merchant_id").isNotNull())
    best = cards.groupBy(F.col("qr_token").alias("_tok"), F.col("merchant_id").alias("_mid")).agg(
        F.min_by(F.struct("id", "name", "stamps", "lifetime_stamps", "created_at", "qr_expires_at"), F.col("id")).alias("_c"))
    df = prev.join(best, (prev["qr_token"] == best["_tok"]) & (prev["merchant_id"] == best["_mid"]), "left")
    expired = F.col("_c.qr_expires_at") < F.col("ts") - F.expr(f"INTERVAL {grace_s} SECONDS")
    reason = (
        F.when(F.col("qr_token").isNull(), F.lit("no_token"))
        .when(F.col("_c").isNull(), F.lit("bad_token"))
        .when(F.coalesce(expired, F.lit(False)), F.lit("token_expired"))
        .otherwise(F.lit("ok"))
    )
    ok = reason == "ok"
    return df.select("seq", reason.alias("reason"),
                     *[F.when(ok, F.col(f"_c.{n}")).alias(n) for n in ("id", "name", "stamps", "lifetime_stamps", "created_at")])


def card_ledger_result(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "kind", "reason", "customer_id", "stamps", "lifetime_stamps")


def apply_stamps_result(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "reason", "customer_id", "stamps", "lifetime_stamps", "reward_ready")


def redeem_by_id_result(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "reason", "customer_id", "stamps")


def rotate_tokens_result(rows: DataFrame) -> DataFrame:
    ok = F.col("reason") == "ok"
    return rows.select(
        "seq", "reason", F.when(ok, F.col("customer_id")).alias("customer_id"),
        F.when(ok, F.col("card_token")).alias("qr_token"),
        F.when(ok, F.timestamp_micros(F.col("card_expires_us"))).alias("qr_expires_at"),
    )
