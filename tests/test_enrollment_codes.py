import pytest

from stampwise.plans import enrollment, verification
from tests import models

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
def test_enrolment_matches_replay(spark, data_dir, root_name, tmp_path):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: (r.reason, r.merchant_id, r.referred_by, r.stamps)
           for r in enrollment.enroll_signups(spark, root, str(tmp_path / "e")).collect()}
    want = models.signups(root)
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, (len(diff), sorted(diff.items())[:5])


@pytest.mark.parametrize("root_name", ROOTS)
def test_code_ledger_matches_replay(spark, data_dir, root_name, tmp_path):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: (r.kind, r.reason, r.customer_id)
           for r in verification.verification_code_ledger(spark, root, str(tmp_path / "v")).collect()}
    want = models.code_ledger(root)
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, (len(diff), sorted(diff.items())[:5])


@pytest.mark.parametrize("root_name", ROOTS)
def test_clashes_match_replay(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    want = {s: r == "ok" for s, (r, *_rest) in models.signups(root).items() if r in ("ok", "already_enrolled")}
    got = {r.seq: r.accepted for r in enrollment.resolve_signup_clashes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("root_name", ROOTS)
def test_enrolment_funnel_counts(spark, data_dir, root_name):
    from collections import Counter
    root = f"{data_dir}/{root_name}"
    want = Counter((m, r) for r, m, _ref, _s in models.signups(root).values())
    got = enrollment.enrolment_funnel(spark, root).collect()
    reasons = ["ok", "already_enrolled", "no_name", "no_consent", "no_contact", "shop_not_found"]
    assert {(r.merchant_id, k): getattr(r, k) for r in got for k in reasons if getattr(r, k)} == dict(want)


@pytest.mark.parametrize("root_name", ROOTS)
def test_latest_valid_code_matches_duckdb(spark, data_dir, root_name):
    from stampwise.plans.verification_sql import LATEST_VALID_CODE_SQL
    from tests.oracle import assert_same
    root = f"{data_dir}/{root_name}"
    assert_same(verification.latest_valid_code(spark, root), root, LATEST_VALID_CODE_SQL)


def test_clash_chain_example(spark):
    from stampwise.operators.enrollment import resolve_clashes
    # Made-up contacts: A(p1,e1), B(p1,e2), C(p2,e2) in time order; A and C win, B loses.
    rows = [(1, 1, "m", "p1", "e1"), (2, 2, "m", "p1", "e2"), (3, 3, "m", "p2", "e2")]
    df = spark.createDataFrame(rows, "seq long, sec long, merchant_id string, phone string, email string")
    df = df.selectExpr("seq", "timestamp_seconds(sec) AS ts", "merchant_id", "phone", "email")
    cards = spark.createDataFrame([], "merchant_id string, phone string, email string")
    got = {r.seq: r.accepted for r in resolve_clashes(df, cards).collect()}
    assert got == {1: True, 2: False, 3: True}
