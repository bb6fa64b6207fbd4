"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer in one of their halves. So each fingerprint is filed, for
both halves, under every value in a small Hamming ball around the half. Fingerprints that are close enough meet under a
shared value, where their full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.operators.components import connected_components
from stampwise.sources.sinks import write_out

SEED = 42
HALF = 32
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    ASCII letters are lower-cased; words are runs without ASCII white space; shingles are joined by single spaces and
    repeats count. A bit is set if it is set in more than half of the shingles' hashes. A text of fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), "<u8", min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of ``text``, for every row."""
    docs = docs.select("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.int64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found)], ["doc_id", "fp"])

    return docs.mapInArrow(run, docs.select("doc_id", F.lit(0).cast("long").alias("fp")).schema)


def _forest(fps: np.ndarray, names: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected by distances of up to ``max_bits``, one fewer than nodes in each part.

    Every node is compared with those not reached yet, so a crowd of close copies takes about one pass.
    """
    links = []
    left = np.arange(len(fps))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            # Unsigned: of a negative number, numpy would count the bits of its absolute value.
            close = np.bitwise_count((fps[left] ^ fps[at]).view(np.uint64)) <= max_bits
            if close.any():
                reached, left = left[close], left[~close]
                links.append((names[reached], np.full(len(reached), names[at])))
                queue.extend(reached)
    return links


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``doc_id`` of distinct fingerprints ``fp`` that differ in up to ``max_bits`` bits.

    Not every such pair is returned, but every pair is connected by the links. Ids are long integers.
    """
    # Of two halves, one differs in at most max_bits // 2 bits. Balls of half that radius around both then meet.
    radius = -(-(max_bits // 2) // 2)
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF), r)]
    low = F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fp", HALF)
    ball = F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    # The lower half's values are told from the upper half's by the sign.
    filed = fps.select("doc_id", "fp", F.explode(F.array(high, F.bitwise_not(low))).alias("half"))
    filed = filed.select("doc_id", "fp", "half", ball).select("doc_id", "fp", F.col("half").bitwiseXOR(F.col("mask")).alias("key"))
    filed = filed.repartition("key").sortWithinPartitions("key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rest = [np.concatenate([old, col.to_numpy()]) for old, col in zip(rest, batch.columns)]
            cut = int(np.searchsorted(rest[2], rest[2][-1])) if len(rest[2]) else 0
            yield from linked(*(x[:cut] for x in rest))
            rest = [x[cut:] for x in rest]
        yield from linked(*rest)

    def linked(names: np.ndarray, prints: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
        found = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                found += _forest(prints[start:end], names[start:end], max_bits)
        if found:
            yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return filed.mapInArrow(run, "a long, b long").distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component`` for every row of ``docs`` (long ``doc_id``, string ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component`` is the smallest
    ``doc_id`` that links lead to, the document's own included. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows are returned as often as they come. A row without an id links nothing and has
    no component.

    Equal fingerprints are merged first, so however many exact copies a text has, one of them is compared.
    """
    prints = write_out(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_out(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    parts = connected_components(close_pairs(distinct, max_bits))
    named = distinct.join(parts, distinct["doc_id"] == parts["node"], "left")
    named = named.select("fp", F.coalesce("component", "doc_id").alias("component"))
    out = prints.join(named, "fp", "left")
    return out.select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``, with all its columns.

    Rows without an id stay. Of rows that share the smallest id, one stays.
    """
    found = simhash_components(docs, shingle_words, max_bits)
    dropped = found.where(F.col("doc_id") != F.col("component")).select(F.col("doc_id").alias("dropped_id"))
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count()
    if repeated:
        numbered = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
        docs = numbered.unionByName(docs.where("doc_id is null"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
