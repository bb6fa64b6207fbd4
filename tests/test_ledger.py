from collections import Counter

import pytest

from stampwise.operators import ledger as op
from stampwise.plans import ledger, ledger_sql
from tests import models
from tests.oracle import assert_same


def _diff(got, want):
    keys = set(got) | set(want)
    return {k: (got.get(k), want.get(k)) for k in keys if got.get(k) != want.get(k)}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_card_ledger_matches_replay(spark, data_dir, root_name, tmp_path):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: (r.kind, r.reason, r.customer_id, r.stamps, r.lifetime_stamps)
           for r in ledger.card_ledger(spark, root, str(tmp_path / "out")).collect()}
    want = models.ledger(root)
    diff = _diff(got, want)
    assert not diff, (len(diff), sorted(diff.items())[:6], Counter(v[1] for v in want.values()))


@pytest.mark.parametrize("job,kinds", [("apply_stamps", ("stamp",)), ("redeem_by_id", ("redeem_id",)),
                                       ("redeem_by_token", ("redeem_token",)), ("rotate_tokens", ("refresh",))])
def test_single_kind_replays_match_model(spark, data_dir, tmp_path, job, kinds):
    root = f"{data_dir}/sf0.01"
    want = models.ledger(root, kinds)
    rows = getattr(ledger, job)(spark, root, str(tmp_path / "out")).collect()
    got = {r.seq: r for r in rows}
    assert set(got) == set(want)
    for seq, (_kind, reason, customer, stamps, lifetime) in want.items():
        r = got[seq]
        assert r.reason == reason, (seq, r, want[seq])
        if job == "rotate_tokens":
            assert r.customer_id == (customer if reason == "ok" else None)
        else:
            assert (r.customer_id, r.stamps) == (customer, stamps), (seq, r, want[seq])


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_previews_match_duckdb(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    assert_same(ledger.preview_qr_scans(spark, root), root, ledger_sql.PREVIEW_QR_SCANS_SQL)


def test_preview_rules(spark):
    # Tokens made up for this test. The card's token runs out at second 1000.
    card = ("c1", "Ann", 3, 9, True, "tok", "m", 1000)
    customers = spark.createDataFrame([card, ("c0", "Off", 1, 1, False, "tok", "m", None)],
        "id string, name string, stamps int, lifetime_stamps int, active boolean, qr_token string, merchant_id string, until long"
    ).selectExpr("*", "timestamp_seconds(until) AS qr_expires_at", "timestamp_seconds(0) AS created_at")
    asked = [("m", "tok", 1060), ("m", "tok", 1061), ("m", "TOK", 0), ("m", None, 0), (None, "tok", 0), ("other", "tok", 0)]
    commands = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "seq long, merchant_id string, qr_token string, sec long").selectExpr(
        "*", "'preview' AS kind", "timestamp_seconds(sec) AS ts")
    got = [(r.reason, r.id) for r in op.preview_qr_scans(commands, customers).orderBy("seq").collect()]
    assert got == [("ok", "c1"), ("token_expired", None), ("bad_token", None), ("no_token", None), ("bad_token", None), ("bad_token", None)]
