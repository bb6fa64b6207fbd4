"""Loading scan exports and applying the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.operators import ingest as op
from stampwise.session import new_output_path
from stampwise.sources.sinks import append_new, write_version
from stampwise.sources.tables import load, scan_table


def ingest_scan_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, deduplicate and append raw scan exports to a date-partitioned table.

    Invalid rows go to ``<out>-quarantine`` with a reason. Both appends skip
    ids already present, so loading the same files again adds nothing.
    """
    out = out or new_output_path(spark, "scan_events")
    clean, quarantine = op.validate_scans(scan_table(spark, root, "scan_events"))
    append_new(quarantine, f"{out}-quarantine", ["id"], ["scan_date"])
    return append_new(clean, out, ["id"], ["scan_date"])


def merge_customer_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the next card snapshot version with the change feed applied."""
    merged = op.merge_customer_updates(scan_table(spark, root, "customers"), load(spark, root, "customer_updates"))
    path = write_version(merged, out or new_output_path(spark, "customers"))
    return spark.read.parquet(path)
