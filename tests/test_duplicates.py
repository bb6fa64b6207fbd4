"""Merging the cards of one person. All people and contacts are made up."""

from datetime import datetime, timedelta, timezone

import pytest

from stampwise.operators.components import connected_components
from stampwise.plans.duplicates import merge_duplicate_cards
from stampwise.plans.duplicates_sql import MERGE_DUPLICATE_CARDS_SQL
from stampwise.sources.commits import TableSet
from stampwise.sources.tables import SCHEMAS
from tests.oracle import assert_same

START = datetime(2026, 5, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_dir, folder):
    assert_same(merge_duplicate_cards(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", MERGE_DUPLICATE_CARDS_SQL)


def write(spark, root, table, rows):
    rows = [tuple(row.get(c) for c in SCHEMAS[table].names) for row in rows]
    spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")


def card(name, phone=None, email=None, day=0, **more):
    created = None if day is None else START + timedelta(days=day)
    return {"id": name, "merchant_id": "m", "phone": phone, "email": email, "created_at": created, "stamps": 1, "lifetime_stamps": 2, "active": True, **more}


def test_chains_and_stars_end_on_one_card(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Neighbours in the chain share a phone or an email in turn; the last one is the oldest.
    chain = [card(f"c{i:02}", f"p{i // 2}", f"e{(i + 1) // 2}", day=50 - i) for i in range(40)]
    star = [card(f"s{i:02}", "  same　", day=None, stamps=None, active=i == 7) for i in range(30)] + [card("s99", "same", "mail", day=3, active=False)]
    alone = [card("x1", "", " "), card("x2", "", " "), card("x3", "same", merchant_id="other"), card("x4", "same", merchant_id=None),
             card("x5", "mail", referred_by="s05"), card("x6", "SAME")]
    write(spark, root, "customers", [*chain, *star, *alone])
    write(spark, root, "scan_events", [{"id": str(i), "customer_id": c} for i, c in enumerate(["c00", "c39", "s03", "x1", "gone", None])])
    found = {r.id: (r.survivor_id, r.group_size, r.stamps, r.lifetime_stamps) for r in merge_duplicate_cards(spark, root, out).collect()}
    assert found == {c["id"]: ("c39", 40, 40, 80) for c in chain} | {c["id"]: ("s99", 31, 1, 62) for c in star} | {c["id"]: (c["id"], 1, 1, 2) for c in alone}

    tables = TableSet(spark, out).current().tables
    cards = {r.id: r for r in spark.read.parquet(*tables["customers"]).collect()}
    assert cards.keys() == {"c39", "s99", *(c["id"] for c in alone)}
    assert (cards["c39"].stamps, cards["c39"].lifetime_stamps, cards["c39"].phone) == (40, 80, "p19")
    assert cards["s99"].active and cards["s99"].email == "mail" and cards["x5"].referred_by == "s99"
    scans = {r.id: r.customer_id for r in spark.read.parquet(*tables["scan_events"]).collect()}
    assert scans == {"0": "c39", "1": "c39", "2": "s99", "3": "x1", "4": "gone", "5": None}


def test_a_missing_contact_comes_from_the_earliest_card(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    write(spark, root, "customers", [card("a", "1", day=1), card("b", "1", "late", day=3), card("c", "1", "early", day=2)])
    write(spark, root, "scan_events", [])
    merge_duplicate_cards(spark, root, out)
    assert [(r.id, r.phone, r.email) for r in spark.read.parquet(*TableSet(spark, out).current().tables["customers"]).collect()] == [("a", "1", "early")]


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
