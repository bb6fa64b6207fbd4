"""Token chains, request bodies and small rules, each on rows made up for the test."""

import pytest

from stampwise.operators import gateway, ledger
from stampwise.plans import gateway as gateway_jobs
from stampwise.plans import privacy


def cards_of(spark, edges, known):
    frame = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    found = ledger.token_cards(frame(edges, ["child", "parent"]), frame(known, ["token", "_card"]))
    return {r.token: r._card for r in found.collect()}


def test_chain_goes_on_from_a_known_token_in_its_middle(spark):
    assert cards_of(spark, [("n1", "old"), ("n2", "n1"), ("n3", "n2")], [("n1", "c")]) == {"n1": "c", "n2": "c", "n3": "c"}


def test_long_chain_reaches_its_card(spark):
    edges = [(f"t{i + 1}", f"t{i}") for i in range(40)]
    assert cards_of(spark, edges, [("t0", "c")]) == {f"t{i}": "c" for i in range(41)}


def test_cycle_ends_without_a_card(spark):
    assert cards_of(spark, [("a", "b"), ("b", "a"), ("x", "k")], [("k", "c")]) == {"k": "c", "x": "c"}


def test_repeated_next_token_follows_every_parent(spark):
    assert cards_of(spark, [("n", "junk"), ("n", "k"), ("m", "n")], [("k", "c")]) == {"k": "c", "n": "c", "m": "c"}


BODY = '{"action": "stamp", "token": "01234567-89ab-cdef-0123-456789abcdef", "merchant_id": "m"}'


@pytest.mark.parametrize("body,verdict", [
    (BODY, "ok"), (BODY + " \n", "ok"), (BODY + "]", "bad_json"), (BODY + "] x", "bad_json"), (BODY + "],[1", "bad_json"),
    (BODY + ",1", "bad_json"), (BODY[:-1], "bad_json"), ("", "bad_json"), ("null", "bad_json"), ("[]", "missing"),
    (BODY[:-1] + ', "action": "redeem"}', "ok"),
])
def test_bodies_are_one_json_value(spark, body, verdict):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = gateway.validate_requests(spark.createDataFrame([(1, "POST", body)], "seq long, method string, body string")).collect()
    assert [r.verdict for r in rows] == [verdict]
    if "redeem" in body:
        assert rows[0].action == "redeem"


def test_rate_limit_columns(spark, sf0001):
    assert gateway_jobs.rate_limit(spark, sf0001).columns == ["seq", "key", "allowed"]


def test_lookup_of_a_card_whose_shop_is_gone(spark, sf0001):
    from stampwise.sources.tables import load, scan_table
    commands, customers = load(spark, sf0001, "card_commands"), scan_table(spark, sf0001, "customers")
    merchants = scan_table(spark, sf0001, "merchants")
    found = ledger.lookup_cards(commands, customers, merchants.limit(0)).where("reason = 'ok'")
    assert found.count() and not found.where("merchant_id is not null").count()


def test_retention_twice_returns_no_doubled_rows(spark, sf0001, tmp_path):
    first, second = (privacy.expire_operational_rows(spark, sf0001, out=str(tmp_path)).count() for _ in range(2))
    assert first == second > 0
