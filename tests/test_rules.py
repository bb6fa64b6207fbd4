"""Hand-built cases at each rule's boundary. All names, tokens and contacts are made up for the tests."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from stampwise.operators import enrollment, ledger, privacy, reporting, sessions, tenancy, verification
from stampwise.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 1, 12, 0, 0, tzinfo=timezone.utc)
US = timedelta(microseconds=1)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def card(**kw):
    base = dict(id="c1", merchant_id="m1", name="Ada", stamps=0, lifetime_stamps=0, active=True, qr_token="tok0",
                qr_expires_at=at(600), access_secret="secret-secret-1", card_serial="S1", created_at=at(-86400))
    base.update(kw)
    return base


def world(spark, cards, commands, scans=(), merchant=None, sessions_rows=None, cashiers_rows=None):
    merchant = merchant or dict(id="m1", active=True, total_stamps=10, points_per_visit=1, slug="shop")
    sessions_rows = sessions_rows if sessions_rows is not None else [
        dict(id="s1", created_at=at(-3600), expires_at=at(3600 * 11), cashier_id="k1", merchant_id="m1",
             session_token="sess", active=True)]
    cashiers_rows = cashiers_rows if cashiers_rows is not None else [dict(id="k1", merchant_id="m1", active=True)]
    return ledger.LedgerInputs(
        commands=frame(spark, "card_commands", commands),
        customers=frame(spark, "customers", cards),
        merchants=frame(spark, "merchants", [merchant]),
        cashiers=frame(spark, "cashiers", cashiers_rows),
        sessions=frame(spark, "cashier_sessions", sessions_rows),
        scans=frame(spark, "scan_events", list(scans)).select("customer_id", "action", "created_at"),
    )


def stamp(seq, t, token, nxt=None, session="sess", merchant="m1"):
    return dict(seq=seq, ts=t, kind="stamp", merchant_id=merchant, session_token=session, qr_token=token,
                next_token=nxt or f"n{seq}")


def verdicts(inp, kinds=ledger.ALL_KINDS):
    rows = ledger.ledger_rows(inp, kinds).collect()
    return {r.seq: r for r in rows}


def test_stamp_without_session(spark):
    v = verdicts(world(spark, [card()], [stamp(1, at(0), "fake", session=None)]))
    assert v[1].reason == "no_session"


def test_stamp_grace_boundary(spark):
    cards = [card(id="c1", qr_token="a", qr_expires_at=at(-60)), card(id="c2", qr_token="b", qr_expires_at=at(-60) - US,
                                                                     card_serial="S2", access_secret="x" * 12)]
    v = verdicts(world(spark, cards, [stamp(1, at(0), "a"), stamp(2, at(0), "b")]))
    assert (v[1].reason, v[2].reason) == ("ok", "token_expired")


def test_same_token_twice_is_bad_token(spark):
    v = verdicts(world(spark, [card()], [stamp(1, at(0), "tok0"), stamp(2, at(1), "tok0")]))
    assert (v[1].reason, v[2].reason, v[2].customer_id) == ("ok", "bad_token", None)


def test_stamps_then_pending_then_redeem(spark):
    merchant = dict(id="m1", active=True, total_stamps=10, points_per_visit=3, slug="shop")
    cmds = [stamp(1, at(0), "tok0"), stamp(2, at(30), "n1"),
            dict(seq=3, ts=at(40), kind="redeem_id", merchant_id="m1", customer_id="c1", session_token="sess",
                 next_token="n3")]
    v = verdicts(world(spark, [card(stamps=9, lifetime_stamps=9)], cmds, merchant=merchant))
    assert (v[1].reason, v[1].stamps, v[1].lifetime_stamps, v[1].reward_ready) == ("ok", 12, 12, True)
    assert v[2].reason == "reward_pending"
    assert (v[3].reason, v[3].stamps, v[3].lifetime_stamps) == ("ok", 0, 12)


def test_stamp_cooldown_counts_history_and_accepted_stamps(spark):
    scans = [dict(id="e1", merchant_id="m1", customer_id="c1", action="add_stamp", stamps_delta=1, created_at=at(-10))]
    cmds = [stamp(1, at(0), "tok0"), stamp(2, at(20), "tok0"), stamp(3, at(25), "n2"), stamp(4, at(55), "n2")]
    v = verdicts(world(spark, [card()], cmds, scans=scans))
    assert [v[i].reason for i in (1, 2, 3, 4)] == ["too_soon", "ok", "too_soon", "ok"]


def test_redeem_token_expiry_has_no_grace(spark):
    full = dict(stamps=10, lifetime_stamps=10)
    cards = [card(id="c1", qr_token="a", qr_expires_at=at(0), **full),
             card(id="c2", qr_token="b", qr_expires_at=at(0) - US, card_serial="S2", access_secret="y" * 12, **full)]
    cmds = [dict(seq=i, ts=at(0), kind="redeem_token", merchant_id="m1", session_token="sess", qr_token=tok,
                 next_token=f"n{i}") for i, tok in ((1, "a"), (2, "b"))]
    v = verdicts(world(spark, cards, cmds))
    assert (v[1].reason, v[2].reason) == ("ok", "token_expired")


def test_redeem_cooldown_boundary_and_double_redeem(spark):
    full = dict(stamps=10, lifetime_stamps=10)
    cards = [card(id="c1", last_redeemed_at=at(-9), **full),
             card(id="c2", last_redeemed_at=at(-10), card_serial="S2", access_secret="z" * 12, qr_token="t2", **full)]
    cmds = [dict(seq=i, ts=at(0), kind="redeem_id", merchant_id="m1", customer_id=c, session_token="sess",
                 next_token=f"n{i}") for i, c in ((1, "c1"), (2, "c2"))]
    cmds.append(dict(seq=3, ts=at(60), kind="redeem_id", merchant_id="m1", customer_id="c2", session_token="sess",
                     next_token="n3"))
    v = verdicts(world(spark, cards, cmds))
    assert [v[i].reason for i in (1, 2, 3)] == ["already_redeemed", "ok", "not_enough"]


def test_session_expiring_at_command_time_is_rejected(spark):
    s = [dict(id="s1", created_at=at(-3600), expires_at=at(0), cashier_id="k1", merchant_id="m1",
              session_token="sess", active=True)]
    v = verdicts(world(spark, [card()], [stamp(1, at(0), "tok0")], sessions_rows=s))
    assert v[1].reason == "bad_session"


def test_refresh_secret_and_limit(spark):
    cmds = [dict(seq=0, ts=at(0), kind="refresh", access_secret="short", next_token="x0")]
    cmds += [dict(seq=i, ts=at(i), kind="refresh", access_secret="secret-secret-1", next_token=f"x{i}")
             for i in range(1, 22)]
    v = verdicts(world(spark, [card()], cmds), kinds=("refresh",))
    assert v[0].reason == "bad_secret"
    assert [v[i].reason for i in range(1, 22)] == ["ok"] * 20 + ["rate_limited"]


def test_token_reuse_is_logged(spark):
    cmds = [stamp(1, at(0), "tok0"), stamp(2, at(40), "tok0"), stamp(3, at(80), "n1")]
    rows = ledger.ledger_rows(world(spark, [card()], cmds))
    reuse = ledger.token_reuse(rows).collect()
    assert [(r.seq, r.first_seq, r.customer_id, r.event) for r in reuse] == [(2, 1, "c1", "token_reuse")]
    assert "secret" not in reuse[0].details


def test_code_throttle_and_verify_example(spark):
    customers = frame(spark, "customers", [card(phone="+15550000001")])
    events = frame(spark, "code_events", [
        dict(seq=1, ts=at(0), kind="request", merchant_id="m1", phone="+15550000001", code="111111"),
        dict(seq=2, ts=at(10), kind="request", merchant_id="m1", phone="+15550000001", code="222222"),
        dict(seq=3, ts=at(20), kind="verify", customer_id="c1", code="111111"),
        dict(seq=4, ts=at(30), kind="request", merchant_id="m1", phone="+15550000001", code="333333"),
        dict(seq=5, ts=at(31), kind="verify", customer_id="c1", code="111111"),
    ])
    got = {r.seq: r.reason for r in verification.code_ledger_rows(events, customers).collect()}
    assert [got[i] for i in range(1, 6)] == ["issued", "throttled", "verified", "issued", "bad_code"]


def test_histogram_and_rates(spark):
    cards = frame(spark, "customers", [dict(id=f"c{i}", stamps=s, created_at=at(-60)) for i, s in
                                       enumerate([0, 1, 3, 4, 7, 8])])
    got = [(r.card_count, r.percent) for r in reporting.progress_histogram(cards, "today", at(0)).orderBy(
        "position").collect()]
    assert got == [(1, 17), (2, 33), (2, 33), (1, 17)]
    rate = lambda r, c: spark.range(1).select(F.when(F.lit(c) == 0, 0).otherwise(
        reporting.round_half_up(F.lit(r).cast("double") / F.lit(c) * 100.0)).alias("x")).first().x
    assert (rate(23, 40), rate(3, 2), rate(3, 0)) == (57, 150, 0)


def test_card_status_example(spark):
    cards = frame(spark, "customers", [dict(id="c1", merchant_id="m1", name="ada b lovelace", stamps=12,
                                            created_at=datetime(2026, 1, 5, tzinfo=timezone.utc))])
    merchants = frame(spark, "merchants", [dict(id="m1", total_stamps=0)])
    r = reporting.card_status(cards, merchants).first()
    assert (r.initials, r.target, r.percent, r.badge, r.joined) == ("AB", 10, 100, "Ready", "Jan 5")


def test_retention_boundaries(spark):
    as_of = datetime(2026, 1, 15, 10, 0, tzinfo=timezone.utc)
    bound = datetime(2024, 1, 15, 10, 0, tzinfo=timezone.utc)
    scans = frame(spark, "scan_events", [dict(id="keep", created_at=bound), dict(id="drop", created_at=bound - US)])
    assert [r.id for r in privacy.expire_scan_events(scans, as_of).collect()] == ["keep"]
    stale = dict(id="c1", name="Ada", phone="1", email="a@b", birthday=date(1990, 1, 1), active=False,
                 updated_at=as_of - timedelta(days=400), card_serial="S1")
    cards = frame(spark, "customers", [stale])
    anon = privacy.anonymize_inactive(cards, as_of).first()
    assert (anon.name, anon.phone, anon.email, anon.birthday) == ("Deleted User", None, None, date(1990, 1, 1))
    requests = frame(spark, "erasure_requests", [dict(seq=1, ts=as_of, card_serial="S1"),
                                                 dict(seq=2, ts=as_of, card_serial="s1")])
    erased, misses = privacy.erase_customers(cards, requests)
    e = erased.first()
    assert (e.name, e.birthday, e.active) == ("Deleted User", None, False)
    assert [r.card_serial for r in misses.collect()] == ["s1"]


def test_first_login_creates_a_cashier(spark):
    merchants = frame(spark, "merchants", [dict(id="m1", slug="a", active=True), dict(id="m2", slug="b", active=True)])
    cashiers = frame(spark, "cashiers", [dict(id="k1", merchant_id="m2", pin="1234", active=False)])
    logins = frame(spark, "cashier_logins", [
        dict(seq=1, ts=at(0), merchant_slug="a", pin="0001", name="Bo", next_token="t1"),
        dict(seq=2, ts=at(1), merchant_slug="a", pin="0001", name="Bo", next_token="t2"),
        dict(seq=3, ts=at(2), merchant_slug="a", pin="9999", name="Cy", next_token="t3"),
        dict(seq=4, ts=at(3), merchant_slug="b", pin="1234", name="Di", next_token="t4"),
        dict(seq=5, ts=at(4), merchant_slug="B", pin="1234", name="Di", next_token="t5"),
    ])
    v, created = sessions.open_cashier_sessions(logins, merchants, cashiers)
    got = {r.seq: r for r in v.collect()}
    assert [got[i].reason for i in range(1, 6)] == ["ok", "ok", "bad_pin", "bad_pin", "shop_not_found"]
    assert got[1].cashier_id == got[2].cashier_id == created.first().id
    assert got[1].expires_at == (at(12 * 3600)).replace(tzinfo=None)


def test_tenant_scope_null_principal_sees_nothing(spark):
    merchants = frame(spark, "merchants", [dict(id="m1", owner_id="u1"), dict(id="m2", owner_id="u2")])
    cards = frame(spark, "customers", [card(id="c1", merchant_id="m1"), card(id="c2", merchant_id="m2")])
    assert tenancy.tenant_scope(cards, merchants, None).count() == 0
    assert [r.id for r in tenancy.tenant_scope(cards, merchants, "u1").collect()] == ["c1"]


def test_referrals_open_at_one_only_within_the_shop(spark):
    merchants = frame(spark, "merchants", [dict(id="m1", slug="a", active=True), dict(id="m2", slug="b", active=True)])
    cards = frame(spark, "customers", [card(id="r1", merchant_id="m1", referral_code="REF1", phone="p0")])
    signups = frame(spark, "signups", [
        dict(seq=1, ts=at(0), merchant_slug="a", name=" <b>Ann</b> ", phone="p1", consent=True, ref_code="REF1"),
        dict(seq=2, ts=at(1), merchant_slug="b", name="Ben", email="e2", consent=True, ref_code="REF1"),
        dict(seq=3, ts=at(2), merchant_slug="a", name="Cat", phone=" p1 ", consent=True),
    ])
    got = {r.seq: r for r in enrollment.enroll_signups(signups, merchants, cards).collect()}
    assert (got[1].reason, got[1].referred_by, got[1].stamps, got[1].name) == ("ok", "r1", 1, "<b>Ann</b>")
    assert (got[2].reason, got[2].referred_by, got[2].stamps) == ("ok", None, 0)
    assert (got[3].reason, got[3].existing_serial) == ("already_enrolled", None)


def test_appends_are_idempotent_and_read_only_touched_days(spark, tmp_path):
    from stampwise.sources.sinks import append_new
    rows = frame(spark, "scan_events", [dict(id=f"e{i}", created_at=at(86400 * i)) for i in range(3)])
    rows = rows.withColumn("scan_date", F.to_date("created_at"))
    path = str(tmp_path / "t")
    append_new(rows, path, ["id"], ["scan_date"])
    again = append_new(rows.filter("id = 'e1'"), path, ["id"], ["scan_date"])
    assert again.count() == 3


def test_recover_cards_by_phone_else_email(spark):
    cards = frame(spark, "customers", [
        card(id="c1", merchant_id="m1", phone="p1", email="e1", card_serial="S1", access_secret="s" * 12),
        card(id="c2", merchant_id="m1", phone="p2", email="e2", card_serial="S2", access_secret="t" * 12),
        card(id="c3", merchant_id="m1", phone="p3", email="e2", card_serial="S3", access_secret="u" * 12),
    ])
    req = spark.createDataFrame([(1, "m1", "p1", None), (2, "m1", None, "e1"), (3, "m1", "px", "e1"),
                                 (4, "m1", None, "e2"), (5, "m2", "p1", None)],
                                "seq long, merchant_id string, phone string, email string")
    from stampwise.operators.enrollment import recover_cards
    got = {r.seq: (r.found, r.card_serial) for r in recover_cards(req, cards).collect()}
    assert got == {1: (True, "S1"), 2: (True, "S1"), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_visible_rows_rules(spark):
    merchants = frame(spark, "merchants", [dict(id="m1", owner_id="u1", active=False), dict(id="m2", active=True)])
    assert {r.id for r in tenancy.visible_rows("merchants", merchants, merchants, "u1").collect()} == {"m1", "m2"}
    sess = frame(spark, "cashier_sessions", [dict(id="s1", merchant_id="m1")])
    assert tenancy.visible_rows("cashier_sessions", sess, merchants, "u1").count() == 0


def test_token_profile_needs_no_session_but_an_open_shop(spark):
    from stampwise.rules import Rules
    closed = dict(id="m2", active=False, total_stamps=10, points_per_visit=1, slug="closed")
    cards = [card(), card(id="c2", merchant_id="m2", qr_token="t2", card_serial="S2", access_secret="q" * 12)]
    cmds = [stamp(1, at(0), "tok0", session=None), stamp(2, at(0), "t2", session=None, merchant="m2"),
            dict(seq=3, ts=at(5), kind="refresh", card_serial="S1", next_token="r3"),
            stamp(4, at(40), "r3", session=None)]
    inp = world(spark, cards, cmds)
    inp = ledger.LedgerInputs(inp.commands, inp.customers,
                              inp.merchants.unionByName(frame(spark, "merchants", [closed])),
                              inp.cashiers, inp.sessions, inp.scans)
    got = {r.seq: r.reason for r in ledger.ledger_rows(inp, rules=Rules(profile="token")).collect()}
    assert got == {1: "ok", 2: "shop_not_found", 3: "ok", 4: "ok"}


def test_direct_profile_addresses_cards_by_id(spark):
    from stampwise.rules import Rules
    full = dict(stamps=10, lifetime_stamps=10, last_redeemed_at=at(-1))
    cmds = [dict(seq=1, ts=at(0), kind="redeem_id", merchant_id="m1", customer_id="c1", next_token="x1"),
            dict(seq=2, ts=at(60), kind="stamp", merchant_id="m1", customer_id="c1", next_token="x2"),
            dict(seq=3, ts=at(70), kind="stamp", merchant_id="m1", customer_id="nobody", next_token="x3")]
    rows = ledger.ledger_rows(world(spark, [card(**full)], cmds), rules=Rules(profile="direct")).collect()
    got = {r.seq: (r.reason, r.stamps) for r in rows}
    assert got == {1: ("ok", 0), 2: ("ok", 1), 3: ("not_found", None)}
