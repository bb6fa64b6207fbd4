"""Merging the cards that a shop holds several times for one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import duplicates as op
from stampwise.session import new_output_path
from stampwise.sources.commits import TableSet
from stampwise.sources.sinks import write_out
from stampwise.sources.tables import scan_table


def merge_duplicate_cards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per card the one that survives, its group's size and all its stamps.

    The new card table and the scan history that points at surviving cards are written under ``out`` as one commit, since
    either is wrong without the other; ``TableSet(spark, out).current()`` names their folders.
    """
    customers = scan_table(spark, root, "customers")
    merged = write_out(op.merged_cards(customers), "merged-cards")
    tables = TableSet(spark, out or new_output_path(spark, "merged"))
    run = tables.new_run()
    cards = tables.write(run, "customers", op.surviving_cards(customers, merged))
    scans = tables.write(run, "scan_events", op.surviving_scans(scan_table(spark, root, "scan_events"), merged))
    tables.commit(tables.current(), None, {"customers": [cards], "scan_events": [scans]})
    return merged
