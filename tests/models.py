"""Plain-Python statements of the sequential rules, row by row, for tests.

Each model reads the Parquet tables with DuckDB and replays the rules in the
simplest possible way, so the Spark jobs can be compared with it.
"""

from __future__ import annotations

import json
import re

import duckdb

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
ORIGINS = ("https://stampcard.example.net", "http://localhost", "http://127.0.0.1")


def rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("gateway_requests", "card_commands", "customers", "merchants", "cashiers", "cashier_sessions",
              "scan_events", "code_events", "signups", "cashier_logins"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def micros(ts) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def ip_hash(xff, cf) -> str:
    first = (xff or "").split(",")[0].strip() if xff is not None else ""
    addr = first or (cf if cf else "") or "unknown"
    h = 0
    units = addr.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    if h >= 2 ** 31:
        h -= 2 ** 32
    n, digits = abs(h), "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while True:
        out = digits[n % 36] + out
        n //= 36
        if n == 0:
            return out


def _truthy(v) -> bool:
    if v is None or v is False:
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
        return False
    if v == "":
        return False
    return True


def body_verdict(body):
    """(verdict, action text or None, action key) as JSON.parse would see the body."""
    if body is None or body == "":
        return "bad_json", None, None
    try:
        def reject(_):
            raise ValueError
        v = json.loads(body, parse_constant=reject)
    except Exception:
        return "bad_json", None, None
    if v is None:
        return "bad_json", None, None
    obj = v if isinstance(v, dict) else {}
    action, token, merchant = obj.get("action"), obj.get("token"), obj.get("merchant_id")
    action_text = action if isinstance(action, str) else None
    if not (_truthy(action) and _truthy(token) and _truthy(merchant)):
        return "missing", action_text, action_text
    if not (isinstance(token, str) and UUID.fullmatch(token)):
        return "bad_format", action_text, action_text if action_text is not None else json.dumps(action)
    return "ok", action_text, action_text if action_text is not None else json.dumps(action)


def requests(root: str) -> list[dict]:
    out = rows(root, "SELECT DISTINCT * FROM gateway_requests")
    for r in out:
        r["t"] = micros(r["ts"])
        r["ip_hash"] = ip_hash(r["x_forwarded_for"], r["cf_connecting_ip"])
    out.sort(key=lambda r: (r["t"], r["seq"]))
    return out


class Limiter:
    def __init__(self, window_us: int):
        self.window_us = window_us
        self.state = {}

    def spend(self, key, t, maximum) -> bool:
        start, count = self.state.get(key, (None, 0))
        if start is None or t > start + self.window_us:
            self.state[key] = (t, 1)
            return True
        if count < maximum:
            self.state[key] = (start, count + 1)
            return True
        return False


def rate_limit(root: str, max_calls=200, window_s=60) -> dict:
    lim = Limiter(window_s * 1_000_000)
    return {r["seq"]: (r["ip_hash"], lim.spend(r["ip_hash"], r["t"], max_calls)) for r in requests(root)}


def gateway_verdicts(root: str) -> dict:
    lim = Limiter(60_000_000)
    maxima = {"add_stamp": 60, "redeem_reward": 10, "refresh_token": 30}
    out = {}
    for r in requests(root):
        origin = r["origin"]
        allowed = origin is None or origin == "" or any(origin.startswith(p) for p in ORIGINS)
        bv, action, key = body_verdict(r["body"])
        ip = r["ip_hash"]
        if r["method"] == "OPTIONS":
            v = "preflight"
        elif not allowed:
            v = "forbidden"
        elif not lim.spend(ip + ":global", r["t"], 200):
            v = "global_limit"
        elif bv in ("bad_json", "missing"):
            v = bv
        elif not lim.spend(ip + ":" + key, r["t"], maxima.get(key, 30)):
            v = "action_limit"
        elif bv == "bad_format":
            v = "bad_format"
        elif action in ("add_stamp", "redeem_reward"):
            v = "forwarded"
        else:
            v = "unknown"
        out[r["seq"]] = (ip, v)
    return out


def ledger(root: str, kinds=("stamp", "redeem_token", "redeem_id", "refresh", "preview", "lookup")) -> dict:
    """Replay card commands one by one over the whole log in (ts, seq) order.

    Returns seq -> (kind, reason, customer_id, stamps, lifetime_stamps).
    """
    cards = {r["id"]: dict(r) for r in rows(root, "SELECT * FROM customers")}
    for c in cards.values():
        c["exp"] = micros(c["qr_expires_at"]) if c["qr_expires_at"] else None
        c["red"] = micros(c["last_redeemed_at"]) if c["last_redeemed_at"] else None
    merchants = {r["id"]: r for r in rows(root, "SELECT * FROM merchants")}
    sessions = rows(root, "SELECT * FROM cashier_sessions WHERE active")
    by_token = {}
    for s in sessions:
        by_token.setdefault(s["session_token"], []).append(s)
    active_cashiers = {r["id"] for r in rows(root, "SELECT id FROM cashiers WHERE active")}
    history = {}
    for r in rows(root, "SELECT DISTINCT customer_id, created_at FROM scan_events WHERE action = 'add_stamp'"):
        history.setdefault(r["customer_id"], []).append(micros(r["created_at"]))
    cmds = rows(root, "SELECT DISTINCT * FROM card_commands")
    cmds = [c for c in cmds if c["kind"] in kinds]
    for c in cmds:
        c["t"] = micros(c["ts"])
    cmds.sort(key=lambda c: (c["t"], c["seq"]))
    refresh_limiter = Limiter(60_000_000)
    last_ok_stamp = {}

    def auth(c):
        if c["session_token"] is None:
            return "no_session"
        valid = [s for s in by_token.get(c["session_token"], []) if micros(s["created_at"]) <= c["t"] < micros(s["expires_at"])]
        if not valid:
            return "bad_session"
        s = min(valid, key=lambda s: s["id"])
        if c["merchant_id"] is not None and s["merchant_id"] != c["merchant_id"]:
            return "session_wrong_shop"
        if s["cashier_id"] not in active_cashiers:
            return "cashier_inactive"
        return None

    def by_current_token(tok):
        hits = [cid for cid, card in cards.items() if tok is not None and card["qr_token"] == tok]
        return cards[min(hits)] if hits else None

    token_index = {}
    for cid in sorted(cards, reverse=True):
        if cards[cid]["qr_token"] is not None:
            token_index[cards[cid]["qr_token"]] = cid

    def current(tok):
        cid = token_index.get(tok) if tok is not None else None
        if cid is not None and cards[cid]["qr_token"] == tok:
            return cards[cid]
        return None

    def last_stamp(card, t):
        hs = [h for h in history.get(card["id"], []) if h <= t]
        cands = hs + ([last_ok_stamp[card["id"]]] if card["id"] in last_ok_stamp else [])
        return max(cands) if cands else None

    def install(card, tok, t):
        card["qr_token"] = tok
        card["exp"] = t + 300_000_000
        if tok is not None:
            token_index[tok] = card["id"]

    out = {}
    for c in cmds:
        k, t = c["kind"], c["t"]
        m = merchants.get(c["merchant_id"]) if c["merchant_id"] is not None else None
        total = m["total_stamps"] if m else None
        pts = m["points_per_visit"] if m else None
        card, reason = None, None
        if k in ("stamp", "redeem_token", "redeem_id"):
            card = current(c["qr_token"]) if k != "redeem_id" else cards.get(c["customer_id"])
            a = auth(c)
            other = card is not None and c["merchant_id"] is not None and card["merchant_id"] is not None \
                and c["merchant_id"] != card["merchant_id"]
            if a:
                reason = a
            elif card is None:
                reason = "bad_token" if k != "redeem_id" else "not_found"
            elif k == "stamp" and card["exp"] is not None and card["exp"] < t - 60_000_000:
                reason = "token_expired"
            elif k == "redeem_token" and card["exp"] is not None and card["exp"] < t:
                reason = "token_expired"
            elif other:
                reason = "wrong_shop"
            elif k == "stamp":
                ls = last_stamp(card, t)
                if ls is not None and t - ls < 30_000_000:
                    reason = "too_soon"
                elif card["stamps"] is not None and total is not None and card["stamps"] >= total:
                    reason = "reward_pending"
                else:
                    reason = "ok"
                    card["stamps"] = None if card["stamps"] is None or pts is None else card["stamps"] + pts
                    card["lifetime_stamps"] = None if card["lifetime_stamps"] is None or pts is None \
                        else card["lifetime_stamps"] + pts
                    last_ok_stamp[card["id"]] = t
                    install(card, c["next_token"], t)
            else:
                if card["stamps"] is not None and total is not None and card["stamps"] < total:
                    reason = "not_enough"
                elif card["red"] is not None and card["red"] > t - 10_000_000:
                    reason = "already_redeemed"
                else:
                    reason = "ok"
                    card["stamps"] = 0
                    card["red"] = t
                    install(card, c["next_token"], t)
        elif k in ("refresh", "lookup"):
            sec = c["access_secret"]
            if sec is None or len(sec) < 10:
                reason = "bad_secret"
            else:
                hits = [cid for cid, x in cards.items() if x["active"] and x["access_secret"] == sec]
                card = cards[min(hits)] if hits else None
                if k == "refresh" and not refresh_limiter.spend(sec, t, 20):
                    reason = "rate_limited"
                elif card is None:
                    reason = "not_found"
                else:
                    reason = "ok"
                    if k == "refresh":
                        install(card, c["next_token"], t)
        elif k == "preview":
            x = current(c["qr_token"])
            if x is not None and x["active"] and c["merchant_id"] is not None and x["merchant_id"] == c["merchant_id"]:
                card = x
            if c["qr_token"] is None:
                reason = "no_token"
            elif card is None:
                reason = "bad_token"
            elif card["exp"] is not None and card["exp"] < t - 60_000_000:
                reason = "token_expired"
            else:
                reason = "ok"
        out[c["seq"]] = (k, reason, card["id"] if card else None, card["stamps"] if card else None,
                         card["lifetime_stamps"] if card else None)
    return out


def open_sessions(root: str) -> dict:
    """seq -> (reason, merchant_id, created-or-matched flag, session_token, expires micros)."""
    shops = {}
    for m in rows(root, "SELECT id, slug FROM merchants WHERE active ORDER BY id DESC"):
        shops[m["slug"]] = m["id"]
    staff = {}
    for k in rows(root, "SELECT * FROM cashiers"):
        staff.setdefault(k["merchant_id"], []).append(dict(k))
    logins = rows(root, "SELECT DISTINCT * FROM cashier_logins")
    for r in logins:
        r["t"] = micros(r["ts"])
    logins.sort(key=lambda r: (r["t"], r["seq"]))
    out = {}
    for r in logins:
        mid = shops.get(r["merchant_slug"]) if r["merchant_slug"] is not None else None
        if mid is None:
            out[r["seq"]] = ("shop_not_found", None, None, None, None)
            continue
        team = staff.get(mid, [])
        hits = [k for k in team if k["active"] and r["pin"] is not None and k["pin"] == r["pin"]]
        if hits:
            kid = min(k["id"] for k in hits)
        elif not team:
            kid = ("created", r["seq"])
            staff[mid] = [{"id": kid, "pin": r["pin"], "active": True}]
        else:
            out[r["seq"]] = ("bad_pin", mid, None, None, None)
            continue
        out[r["seq"]] = ("ok", mid, kid, r["next_token"], r["t"] + 12 * 3600 * 1_000_000)
    return out


def contact_match(root: str) -> dict:
    cards = rows(root, "SELECT id, merchant_id, phone, email FROM customers")
    out = {}
    for r in rows(root, "SELECT DISTINCT * FROM code_events WHERE kind = 'request'"):
        hits = [c["id"] for c in cards if c["merchant_id"] is not None and c["merchant_id"] == r["merchant_id"] and (
            (r["phone"] is not None and c["phone"] == r["phone"]) or (r["email"] is not None and c["email"] == r["email"]))]
        out[r["seq"]] = min(hits) if hits else None
    return out


def code_ledger(root: str) -> dict:
    events = rows(root, "SELECT DISTINCT * FROM code_events")
    for e in events:
        e["t"] = micros(e["ts"])
    events.sort(key=lambda e: (e["t"], e["seq"]))
    match = contact_match(root)
    codes = {}
    out = {}
    for e in events:
        if e["kind"] == "request":
            cid = match[e["seq"]]
            if cid is None:
                out[e["seq"]] = ("request", "no_account", None)
                continue
            mine = [c for c in codes.get(cid, []) if not c["used"]]
            if any(e["t"] - c["issued"] < 60_000_000 for c in mine):
                out[e["seq"]] = ("request", "throttled", cid)
                continue
            for c in mine:
                c["used"] = True
            codes.setdefault(cid, []).append({"code": e["code"], "issued": e["t"], "exp": e["t"] + 600_000_000,
                                              "used": False})
            out[e["seq"]] = ("request", "issued", cid)
        else:
            cid = e["customer_id"]
            hit = [c for c in codes.get(cid, []) if not c["used"] and e["code"] is not None and c["code"] == e["code"]
                   and c["exp"] > e["t"]]
            if hit:
                hit[0]["used"] = True
                out[e["seq"]] = ("verify", "verified", cid)
            else:
                out[e["seq"]] = ("verify", "bad_code", cid)
    return out


def signups(root: str) -> dict:
    """seq -> (reason, merchant_id, referred_by, stamps) replaying the batch in (ts, seq) order."""
    import regex
    ws = regex.compile(r"^[\s\p{Z}\uFEFF]+|[\s\p{Z}\uFEFF]+$")

    def clean(v):
        if v is None:
            return None
        v = ws.sub("", v)
        return v or None

    shops = {}
    for m in rows(root, "SELECT id, slug FROM merchants WHERE active ORDER BY id DESC"):
        shops[m["slug"]] = m["id"]
    cards = rows(root, "SELECT * FROM customers")
    taken = set()
    for c in cards:
        if c["phone"] is not None:
            taken.add((c["merchant_id"], "p", c["phone"]))
        if c["email"] is not None:
            taken.add((c["merchant_id"], "e", c["email"]))
    refs = {}
    for c in cards:
        if c["referral_code"] is not None:
            refs.setdefault((c["merchant_id"], c["referral_code"]), []).append(c["id"])
    subs = rows(root, "SELECT DISTINCT * FROM signups")
    for s in subs:
        s["t"] = micros(s["ts"])
    subs.sort(key=lambda s: (s["t"], s["seq"]))
    out = {}
    for s in subs:
        mid = shops.get(s["merchant_slug"]) if s["merchant_slug"] is not None else None
        name, phone, email = clean(s["name"]), clean(s["phone"]), clean(s["email"])
        keys = [k for k in ((mid, "p", phone), (mid, "e", email)) if k[2] is not None]
        if mid is None:
            r = "shop_not_found"
        elif name is None:
            r = "no_name"
        elif s["consent"] is not True:
            r = "no_consent"
        elif not keys:
            r = "no_contact"
        elif any(k in taken for k in keys):
            r = "already_enrolled"
        else:
            r = "ok"
            taken.update(keys)
        ref = None
        if r == "ok":
            hits = refs.get((mid, s["ref_code"]), [])
            ref = hits[0] if len(hits) == 1 else None
        out[s["seq"]] = (r, mid, ref, (1 if ref else 0) if r == "ok" else None)
    return out
