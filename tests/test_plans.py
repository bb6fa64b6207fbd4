"""Physical plans: filters reach the scan, no pairing of all rows, no row-at-a-time Python."""

import re

import pytest

from stampwise.plans import  reporting, sessions, streaming
from stampwise.operators import days
from stampwise.operators import ledger as ledger_op
from stampwise.operators.gateway import classified_requests
from stampwise.plans.ledger import ledger_inputs
from stampwise.sources.tables import SCHEMAS, scan_table
from stampwise.streaming import jobs, rules

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_rows_plan(spark, sf001):
    plan = _plan(ledger_op.ledger_rows(ledger_inputs(spark, sf001)))
    assert not [f for f in FORBIDDEN if f in plan]


def test_period_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(reporting.period_scans(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    plan = _plan(reporting.daily_activity(spark, sf001))
    assert "ReadSchema: struct<id:string,merchant_id:string,customer_id:string,action:string,created_at:timestamp>" in plan


def _outer_keys(df) -> set[str]:
    """The left keys of all outer joins in the plan of ``df``."""
    return set(re.findall(r"Join \[(\w+)#\d+L?\], \[[^\]]*\], LeftOuter", _plan(df)))


def test_commands_without_a_key_are_not_brought_together(spark, sf0001):
    inputs = ledger_inputs(spark, sf0001)
    for profile in ("session", "token", "direct"):
        assert _outer_keys(ledger_op.route_commands(inputs, profile=profile)) == {"seq"}


def test_commands_without_a_shop_are_not_brought_together(spark, sf001):
    inputs = ledger_inputs(spark, sf001)
    assert not _outer_keys(ledger_op.with_shops(inputs.commands, inputs.merchants))


def test_commands_without_a_session_are_not_brought_together(spark, sf001):
    assert _outer_keys(sessions.authorize_cashiers(spark, sf001)) <= {"seq"}


def test_streamed_commands_without_a_key_are_not_brought_together(spark, sf0001, tmp_path, monkeypatch):
    keys = set()

    def noted(write, at):
        def run(*args):
            keys.update(_outer_keys(args[at]))
            return write(*args)
        return run

    for owner, name, at in ((jobs.CardLedger, "write", 1), (ledger_op, "write_out", 0), (ledger_op, "_checkpoint", 0)):
        monkeypatch.setattr(owner, name, noted(getattr(owner, name), at))
    streaming.stream_card_ledger(spark, sf0001, str(tmp_path))
    # Every command has a number, every card an id and every link of a token chain a parent.
    assert keys == {"seq", "id", "parent"}


def test_closing_days_brings_the_cards_together_once(spark):
    table = lambda name: spark.createDataFrame([], SCHEMAS[name])
    events = days.card_events(table("customers"), table("customer_updates"), table("erasure_requests"))
    commands = spark.createDataFrame([], ledger_op.FOLD_SCHEMA)
    # A full outer join would leave the cards in no order that the next join by card could use.
    assert "FullOuter" not in days.close_cards(table("customers"), events, commands)._jdf.queryExecution().analyzed().toString()


def test_a_request_is_parsed_and_hashed_once(spark, sf0001):
    requests = scan_table(spark, sf0001, "gateway_requests")
    plan = classified_requests(requests, hashed=rules.with_address_hash)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("UTF-16BE") == 1
