"""What one run appends, the next one knows. All rows are made up."""

from datetime import datetime, timedelta, timezone

from stampwise.plans.enrollment import enroll_signups
from stampwise.plans.sessions import open_cashier_sessions
from stampwise.sources.tables import SCHEMAS

START = datetime(2026, 5, 2, tzinfo=timezone.utc)


def add(spark, root, table, *rows):
    rows = [tuple(row.get(c) for c in SCHEMAS[table].names) for row in rows]
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_a_shop_gets_one_first_cashier(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, root, "merchants", {"id": "m", "slug": "s", "active": True})
    add(spark, root, "cashiers")
    for seq, pin in enumerate("121"):
        add(spark, root, "cashier_logins", {"seq": seq, "ts": START + timedelta(days=seq), "merchant_slug": "s", "pin": pin, "next_token": f"t{seq}"})
        found = open_cashier_sessions(spark, root, out).orderBy("seq").collect()
    assert [r.reason for r in found] == ["ok", "bad_pin", "ok"] and found[0].cashier_id == found[2].cashier_id
    assert spark.read.parquet(f"{out}/cashiers").count() == 1 and spark.read.parquet(f"{out}/cashier_sessions").count() == 2


def test_nobody_enrols_again_in_a_later_run(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, root, "merchants", {"id": "m", "slug": "s", "active": True})
    add(spark, root, "customers")
    for seq, phone in enumerate("112"):
        add(spark, root, "signups", {"seq": seq, "ts": START + timedelta(days=seq), "merchant_slug": "s", "name": "n", "phone": phone, "consent": True})
        found = enroll_signups(spark, root, out).orderBy("seq").collect()
    assert [r.reason for r in found] == ["ok", "already_enrolled", "ok"]
    assert spark.read.parquet(f"{out}/new_customers").count() == 2
