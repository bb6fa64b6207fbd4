"""Closing days: all days at once equals one day after the other, made of the single jobs. All rows are made up."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from stampwise.functions.timefns import utc_date
from stampwise.operators import enrollment, ingest, ledger, privacy, sessions
from stampwise.plans.days import CARRIED, LOGS, close_days
from stampwise.sources.commits import TableSet
from stampwise.sources.tables import CUSTOMER_COLUMNS, SCAN_EVENT_COLUMNS, SCHEMAS, distinct_log, scan_table

START, DAYS = datetime(2026, 5, 2, tzinfo=timezone.utc), 3
#: New cards get credentials from a key of the run.
SECRET = ("referral_code", "card_serial", "qr_token", "redeem_nonce", "access_secret")


def made_up_shops(seed):
    """Two shops with ten cards that are edited, deleted, brought back, erased and used over three days."""
    draw = random.Random(seed)
    when = lambda: START + timedelta(seconds=draw.choice([0, 86399, draw.randrange(86400)]), days=draw.randrange(DAYS))
    cards = [f"card{i}" for i in range(10)]
    shops = [{"id": f"m{i}", "slug": f"s{i}", "active": True, "total_stamps": 3, "points_per_visit": 1} for i in range(3)]
    contact = lambda: draw.choice([None, "1", "2", "3", "4"])
    customers = [{"id": c, "merchant_id": draw.choice(["m0", "m1"]), "name": c, "phone": contact(), "email": contact(), "card_serial": f"S{i}", "referral_code": f"R{i % 8}",
                  "stamps": draw.randrange(4), "lifetime_stamps": 5, "active": draw.random() < 0.8, "qr_token": f"t{i}", "access_secret": f"secret-{i % 9:05}",
                  "updated_at": START} for i, c in enumerate(cards[:8])]
    updates = [{"seq": i, "changed_at": when(), "op": draw.choice(["update", "update", "insert", "delete"]), "id": draw.choice(cards), "merchant_id": draw.choice(["m0", "m1"]), "name": "n",
                "phone": contact(), "email": contact(), "stamps": draw.randrange(4), "lifetime_stamps": 7, "active": draw.random() < 0.8} for i in range(14)]
    logins = [{"seq": i, "ts": when(), "merchant_slug": draw.choice(["s0", "s1", "s2", "x"]), "pin": draw.choice(["1", "2"]), "next_token": f"l{i}"} for i in range(12)]
    signups = [{"seq": i, "ts": when(), "merchant_slug": draw.choice(["s0", "s1"]), "name": "new", "phone": contact(), "email": contact(), "consent": True, "ref_code": f"R{i % 8}"} for i in range(20)]
    tokens = [f"t{i}" for i in range(8)]
    commands = []
    for i in range(150):
        kind = draw.choice(["stamp", "stamp", "stamp", "redeem_token", "redeem_id", "refresh", "refresh", "lookup", "preview"])
        commands.append({"seq": i, "ts": START + timedelta(seconds=i * 1720), "kind": kind, "merchant_id": draw.choice(["m0", "m1"]), "customer_id": draw.choice(cards), "qr_token": draw.choice(tokens[-20:]),
                         "session_token": draw.choice(["open0", "open1", "l1", "l2"]), "access_secret": f"secret-{draw.randrange(10):05}", "next_token": f"n{i}"})
        tokens.append(f"n{i}")
    # Bursts of refreshes around midnight, for the limiter's windows.
    midnight = START + timedelta(days=1, seconds=-2)
    commands += [{"seq": 200 + i, "ts": midnight + timedelta(milliseconds=100 * i), "kind": "refresh", "access_secret": "secret-00001", "next_token": f"b{i}"} for i in range(40)]
    opened = [{"id": f"o{i}", "created_at": START, "expires_at": START + timedelta(days=9), "cashier_id": f"k{i}", "merchant_id": f"m{i}", "session_token": f"open{i}", "active": True} for i in range(2)]
    return {
        "merchants": shops, "customers": customers, "customer_updates": updates, "cashier_logins": logins, "signups": signups, "card_commands": commands + commands[:5],
        "cashiers": [{"id": f"k{i}", "merchant_id": f"m{i}", "pin": "1", "active": True} for i in range(2)], "cashier_sessions": opened,
        "scan_events": [{"id": "e", "merchant_id": "m0", "customer_id": "card1", "action": "add_stamp", "stamps_delta": 1, "created_at": START + timedelta(seconds=1719)}],
        "erasure_requests": [{"seq": i, "ts": when(), "card_serial": f"S{draw.randrange(10)}"} for i in range(5)]}


def write_tables(spark, root, tables):
    for name, rows in tables.items():
        rows = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def day_by_day(spark, root):
    """The verdicts and tables after running each day's jobs in turn."""
    tables = {name: scan_table(spark, root, name) for name in CARRIED}
    merchants, windows, verdicts = scan_table(spark, root, "merchants"), None, []
    for number in range(DAYS):
        day = (START + timedelta(days=number)).date()
        logs = {name: distinct_log(scan_table(spark, root, name).filter(utc_date(F.col(at)) == F.lit(day))) for name, at in LOGS.items()}
        cards = ingest.merge_customer_updates(tables["customers"], logs["customer_updates"]).checkpoint()
        logins, created = sessions.open_cashier_sessions(logs["cashier_logins"], merchants, tables["cashiers"])
        tables["cashier_sessions"] = tables["cashier_sessions"].unionByName(sessions.sessions_from_logins(logins)).checkpoint()
        tables["cashiers"] = tables["cashiers"].unionByName(created).checkpoint()
        signups = enrollment.enroll_signups(logs["signups"], merchants, cards).checkpoint()
        cards = cards.unionByName(enrollment.new_cards(signups, "key").select(*CUSTOMER_COLUMNS)).checkpoint()
        rows = ledger.ledger_rows(ledger.LedgerInputs(logs["card_commands"], cards, merchants, tables["cashiers"], tables["cashier_sessions"], tables["scan_events"]), refresh_state=windows).checkpoint()
        windows = ledger.refresh_limiter_state(windows, rows).checkpoint()
        tables["scan_events"] = tables["scan_events"].unionByName(ledger.new_scan_events(rows).select(*SCAN_EVENT_COLUMNS)).checkpoint()
        cards, missed = privacy.erase_customers(ledger.closing_snapshot(cards, rows), logs["erasure_requests"])
        tables["customers"] = cards.checkpoint()
        missed = {r.seq for r in missed.collect()}
        verdicts += [("erasure", r.seq, day, "not_found" if r.seq in missed else "ok") for r in logs["erasure_requests"].collect()]
        verdicts += [(log, r.seq, day, r.reason) for log, df in (("login", logins), ("signup", signups), ("command", rows)) for r in df.collect()]
    return sorted(verdicts), tables


def comparable(df, known):
    """Rows without the credentials of cards that the run created."""
    hidden = {c: F.when(F.col("id").isin(known), F.col(c)) for c in SECRET if c in df.columns}
    return sorted(map(repr, df.withColumns(hidden).collect()))


def test_all_days_at_once_equal_one_after_the_other(spark, tmp_path):
    root, shops = f"file://{tmp_path}/tables", made_up_shops(seed=1)
    write_tables(spark, root, shops)
    want, tables = day_by_day(spark, root)
    once = sorted(map(tuple, close_days(spark, root, f"{root}/once").collect()))
    assert once == want
    for number in (0, 5, 5):
        steps = close_days(spark, root, f"{root}/steps", until=(START + timedelta(days=number)).date())
    assert sorted(map(tuple, steps.collect())) == want
    known = [row["id"] for row in shops["customers"]]
    for out in ("once", "steps"):
        commit = TableSet(spark, f"{root}/{out}").current()
        assert commit.number == (1 if out == "once" else 2)
        for name in CARRIED:
            found = spark.read.schema(SCHEMAS[name]).parquet(*commit.tables[name])
            assert comparable(found, known) == comparable(tables[name], known), (out, name)


def test_a_run_without_logs_closes_nothing(spark, tmp_path):
    root = f"file://{tmp_path}/tables"
    write_tables(spark, root, {name: [] for name in made_up_shops(0)})
    assert close_days(spark, root, f"{root}/out").count() == 0 and TableSet(spark, f"{root}/out").current() is None
