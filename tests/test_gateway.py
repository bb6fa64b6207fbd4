from collections import Counter

import pytest
from pyspark.sql import functions as F

from stampwise.functions.text import address_hash
from stampwise.operators import gateway as op
from stampwise.plans import gateway
from tests import models

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
def test_rate_limit_matches_model(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: (r.key, r.allowed) for r in gateway.rate_limit(spark, root).collect()}
    assert got == models.rate_limit(root)


@pytest.mark.parametrize("root_name", ROOTS)
def test_gateway_verdicts_match_model(spark, data_dir, root_name, tmp_path):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: (r.ip_hash, r.verdict) for r in gateway.gateway_verdicts(spark, root, str(tmp_path / "log")).collect()}
    want = models.gateway_verdicts(root)
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, (len(diff), list(diff.items())[:5], Counter(v for _, v in want.values()))


@pytest.mark.parametrize("root_name", ROOTS)
def test_pseudonyms_match_model(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    got = {r.seq: r.ip_hash for r in gateway.pseudonymize_requests(spark, root).collect()}
    assert got == {r["seq"]: r["ip_hash"] for r in models.requests(root)}


def test_validation_matches_json_parse(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.seq: (r.verdict, r.action) for r in gateway.validate_requests(spark, root).collect()}
    want = {r["seq"]: models.body_verdict(r["body"])[:2] for r in models.requests(root) if r["method"] != "OPTIONS"}
    assert got == want


def test_limiter_rule_example(spark):
    # Two calls per 60 s at 10, 11, 12, 70 and 71 s: allow, allow, deny, deny, allow.
    rows = [(i, 10 + s) for i, s in enumerate([0, 1, 2, 60, 61])]
    df = spark.createDataFrame(rows, "seq long, sec long").selectExpr(
        "seq", "timestamp_seconds(sec) AS ts", "'k' AS ip_hash")
    got = [r.allowed for r in op.rate_limit(df, "ip_hash", 2, 60).orderBy("seq").collect()]
    assert got == [True, True, False, False, True]


def test_body_rules(spark):
    token = "0f5719ef-38ab-4d6b-9d9c-2d4e4c8cf953"
    bodies = [
        None, "", "null", "{", "[1]", '{"action":"add_stamp","token":"%s","merchant_id":"m"}' % token,
        '{"action":"add_stamp","token":"%s\\n","merchant_id":"m"}' % token,
        '{"action":"add_stamp","token":"%s","merchant_id":0}' % token,
        '{"action":"add_stamp","token":"%s","merchant_id":"0"}' % token,
        '{"action":"x","token":"%s","merchant_id":[]} trailing' % token,
        '{"action":7,"token":"%s","merchant_id":[]}' % token.upper(),
    ]
    df = spark.createDataFrame([(i, "POST", b) for i, b in enumerate(bodies)], "seq long, method string, body string")
    got = [(r.verdict, r.action) for r in op.validate_requests(df).orderBy("seq").collect()]
    assert got == [models.body_verdict(b)[:2] for b in bodies]


def test_heavy_hitters_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = Counter(r["ip_hash"] for r in models.requests(root))
    got = {r.key: r.est_count for r in gateway.heavy_hitter_addresses(spark, root, 20).collect()}
    assert len(got) == 20 and all(counts[k] == v for k, v in got.items())
    assert min(got.values()) >= sorted(counts.values(), reverse=True)[19]


@pytest.mark.parametrize("name", ["pseudonymize_requests", "screen_origins", "heavy_hitter_addresses"])
def test_stateless_jobs_match_duckdb(spark, data_dir, name):
    from stampwise.plans import gateway_sql
    from tests.oracle import assert_same
    root = f"{data_dir}/sf0.01"
    assert_same(getattr(gateway, name)(spark, root), root, getattr(gateway_sql, name.upper() + "_SQL"))


def test_flooding_address_is_ordered_by_slots(spark):
    # One address sends every second request, with pauses of over a minute now and then; the others send a few each.
    step = lambda i: i * 7 + (i // 50) * 61
    rows = [(i, "flood" if i % 2 else f"other-{i % 40}", step(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "seq long, ip_hash string, sec long").selectExpr("seq", "timestamp_seconds(sec) AS ts", "ip_hash")
    verdicts = op.rate_limit(df, "ip_hash", 3, 60)
    windows, want = {}, {}
    for seq, key, t in rows:
        start, count = windows.get(key, (None, 0))
        if start is None or t > start + 60:
            start, count = t, 0
        want[seq] = count < 3
        windows[key] = (start, count + want[seq])
    assert {r.seq: r.allowed for r in verdicts.collect()} == want
    keyed = df.select("seq", F.unix_micros("ts").alias("_t"), F.col("ip_hash").alias("key"))
    found = op.runs(keyed, "key", 60_000_000)
    assert found.filter("key = 'flood'").select("_fold").distinct().count() == 4000 // 50
    # The ordered window sees one row for each slot of an address.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window [" in line)
    assert "_slot" in window and "seq" not in window


def test_address_hash_of_odd_texts(spark):
    texts = ["a", "203.0.113.7", "\n", "\u00e9\U0001F600 x", "z" * 300, "", None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i long, text string")
    got = [r[0] for r in df.orderBy("i").select(address_hash(F.col("text"))).collect()]
    assert got == [models.ip_hash(None, text) for text in texts[:5]] + ["0", None]
