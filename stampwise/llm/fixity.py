"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

Each record is hashed, then the records of each range of offsets in order, the ranges of each archive, the archives of
each shelf, and all shelves. Equal roots prove equal replicas. Otherwise only the children of differing nodes are compared, down to the
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stampwise.sources.sinks import write_out

RANGE_BYTES = 1 << 16
#: Ranges are numbered through all archives, 2 ** 24 for each. By so many bits a node's number is longer than its parent's:
#: from range to archive, to shelf of 4,096 archives, to root.
ARCHIVE_BITS = 24
STEPS = (ARCHIVE_BITS, 12, 28)
PAGES_PER_ARCHIVE = 1000
#: Records of one id are dealt out by their hash.
PARTS_PER_ID = 1024
KEY = ["archive", "offset", "record_id"]


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages (long ``page_id``, ``url``, ``html``) as WARC resource records: ``archive``, ``offset``, ``record_id``, ``record``.

    An archive holds the pages of a thousand neighbouring ids, in order; null ids share one more archive. Null urls and
    contents are written as empty ones.
    """
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    archive = F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1))
    records = pages.select(archive.alias("archive"), F.col("page_id").alias("record_id"), F.concat(head, html, F.lit("\r\n\r\n")).alias("record"))
    # Null and repeated ids can hold much of the data, so only the sizes of an archive's parts are summed in one place.
    part = ["archive", "id", "part"]
    records = records.withColumns({"id": F.coalesce("record_id", F.lit(0)), "part": F.pmod(F.xxhash64("record"), F.lit(PARTS_PER_ID))})
    sizes = records.groupBy(*part).agg(F.sum(F.octet_length("record")).alias("size"))
    starts = sizes.select(*part, _before(F.col("size"), Window.partitionBy("archive").orderBy("id", "part")).alias("start"))
    offset = F.col("start") + _before(F.octet_length("record"), Window.partitionBy(*part).orderBy("record"))
    return records.join(starts, part).select("archive", offset.alias("offset"), "record_id", "record")


def _before(size: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of a tree: ``archive``, ``offset``, ``record_id``, the ``node`` of their range, and ``hash``.

    Nulls in ``record`` count as empty records.
    """
    node = F.shiftleft(F.col("archive").cast("long"), ARCHIVE_BITS) + F.floor(F.col("offset") / RANGE_BYTES)
    digest = F.sha2(F.coalesce("record", F.lit("")).cast("binary"), 256)
    return write_out(records.select(*KEY, node.alias("node"), digest.alias("hash")), "record-hashes")


def _joined(parts: Column) -> Column:
    return F.sha2(F.to_json(F.sort_array(F.collect_list(parts))), 256).alias("hash")


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """``node`` and ``hash`` for every level above the records: ranges, archives, shelves, root."""
    levels = [write_out(leaves.groupBy("node").agg(_joined(F.struct("offset", "record_id", "hash"))), "ranges")]
    for bits in STEPS:
        children = levels[-1].select(F.shiftright("node", bits).alias("node"), F.struct("node", "hash").alias("child"))
        levels.append(write_out(children.groupBy("node").agg(_joined(F.col("child"))), "hash-tree"))
    return levels


def _differing(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    both = left.withColumnRenamed("hash", "left_hash").join(right.withColumnRenamed("hash", "right_hash"), key, "full")
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas differ: ``archive``, ``offset``, ``record_id``, ``state`` and both hashes.

    ``state`` is ``changed``, ``missing`` (in the replica) or ``added``. Both tables have the columns of
    ``warc_records``; offsets are those of the catalogue, so a damaged record doesn't move the ones behind it. Records
    at one offset with one id are compared as a set. Equal or empty replicas give no rows.
    """
    leaves = [record_hashes(x) for x in (original, replica)]
    trees = [hash_tree(x) for x in leaves]
    suspect = _differing(trees[0][-1], trees[1][-1], ["node"]).select("node")
    for bits, (left, right) in zip(STEPS[::-1], list(zip(*trees))[-2::-1]):
        under = suspect.withColumnRenamed("node", "parent")
        left, right = (x.join(under, F.shiftright(x["node"], bits) == under["parent"], "left_semi") for x in (left, right))
        suspect = _differing(left, right, ["node"]).select("node")
    suspect = write_out(suspect, "suspect-ranges")
    hashes = F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash")
    found = [x.join(suspect, "node", "left_semi").groupBy(*KEY).agg(hashes) for x in leaves]
    state = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "added").otherwise("changed")
    return _differing(*found, KEY).select(*KEY, state.alias("state"), "left_hash", "right_hash")
