"""Find test items, also edited ones, inside training documents.

A copy that keeps enough of an item also keeps a certain number of its neighbouring words as neighbours, close together.
How often each of these word pairs occurs in all documents is counted first. The rarest pairs of an item that no copy can
do without become its seeds, and a hash join of the texts' pairs with the seeds leads to every passage where a copy may
lie. Smith-Waterman alignment of the item with such a passage then tells how much of the item is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: these scripts have no spaces, so each character is a word.
SPACELESS = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{SPACELESS}]+|[{SPACELESS}]")
#: Lower-cases ASCII text and leaves only spaces between its words, which then split much faster than by pattern.
ASCII_WORDS = "".join(c.lower() if c.isalnum() or c == "_" else " " for c in map(chr, range(128)))
#: Items of fewer words only count when they occur word for word: a few common words in a row prove no copy.
SHORTEST_EDITED = 8
#: Items of fewer words only count when they are the whole document.
SHORTEST_PART = 3
#: The counts in ``Items`` follow from these costs.
GAP = MISMATCH = 0.5


def _words(text: str | None) -> list[str]:
    text = text or ""
    return text.translate(ASCII_WORDS).split() if text.isascii() else WORD.findall(text.lower())


@dataclass
class Items:
    """A block of test items: their words as numbers, and which items have a pair of neighbouring words as a seed.

    Say an alignment reaches a share ``least`` of an item of ``n`` words. Between two equal words that follow each other,
    it either goes on in both texts with at most one word added (a kept pair), or adds two words or more for a cost of at
    least 1, or leaves out words of the item for at least 0.5 each. So at least ``n * (4 * least - 1) / 3 - 1`` of its
    ``n - 1`` pairs are kept, and all lie within ``n * (3 - 2 * least)`` words.
    """

    names: list
    vocabulary: dict[str, int]
    ids: list[np.ndarray]
    least: np.ndarray  # the score that counts as a copy
    kept: np.ndarray  # pairs that a copy keeps at least
    reach: np.ndarray  # words that it covers at most
    whole: dict[bytes, list[int]]  # items that must be the whole document
    # One entry for each item and different pair, by pair:
    codes: np.ndarray
    item: np.ndarray
    times: np.ndarray  # in the item

    @classmethod
    def of(cls, rows: list[Row], least: float) -> Items:
        """All pairs of the items are seeds at first."""
        vocabulary: dict[str, int] = {}
        ids = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in _words(text)], np.int64) for _, text in rows]
        sizes = np.array([len(x) for x in ids])
        whole: dict[bytes, list[int]] = {}
        for k in np.flatnonzero((sizes > 0) & (sizes < SHORTEST_PART)):
            whole.setdefault(ids[k].tobytes(), []).append(int(k))
        empty = np.empty(0, np.int64)
        own = [np.unique(_pairs(x, 1, len(vocabulary))[1] if len(x) >= SHORTEST_PART else empty, return_counts=True) for x in ids]
        codes, times = (np.concatenate([empty, *parts]) for parts in zip(*own))
        item = np.repeat(np.arange(len(ids)), [len(x) for x, _ in own])
        order = np.argsort(codes, kind="stable")
        scores = np.where(sizes < SHORTEST_EDITED, 1.0, least)
        kept = np.ceil(sizes * (4 * scores - 1) / 3 - 1 - 1e-9).astype(np.int64)
        reach = np.ceil(sizes * (3 - 2 * scores)).astype(np.int64)
        return cls([name for name, _ in rows], vocabulary, ids, scores, kept, reach, whole, codes[order], item[order], times[order])

    def rarest(self, frequency: np.ndarray) -> Items:
        """The same items with only their rarest pairs as seeds; ``frequency`` belongs to the sorted different codes.

        A copy may lack ``n - 1 - kept`` pairs. Seeds are the rarest that cover this number and half of ``kept``, so that
        every copy keeps at least that half among them, and the most common pairs aren't looked up at all.
        """
        often = np.repeat(frequency, np.diff(np.append(self.firsts, len(self.codes))))
        order = np.lexsort((self.codes, often, self.item))
        item, times = self.item[order], self.times[order]
        before = np.cumsum(times) - times
        before -= before[np.searchsorted(item, item)]
        lacking = np.array([len(x) for x in self.ids]) - 1 - self.kept
        seeds = before < (lacking + (self.kept + 1) // 2)[item]
        covered = np.bincount(item[seeds], times[seeds], len(self.ids)).astype(np.int64)
        chosen = np.sort(order[seeds])
        return replace(self, codes=self.codes[chosen], item=self.item[chosen], times=self.times[chosen], kept=np.where(self.kept > 0, covered - lacking, 0))

    def __post_init__(self) -> None:
        self.seeds, self.firsts = np.unique(self.codes, return_index=True)

    def numbered(self, text: str | None) -> np.ndarray:
        words = _words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text, and the numbers of the seeds there; words of a pair may have one more between them."""
        place, codes = map(np.concatenate, zip(*(_pairs(ids, step, len(self.vocabulary)) for step in (1, 2))))
        at = np.searchsorted(self.seeds, codes)
        same = np.take(self.seeds, at, mode="clip") == codes if len(self.seeds) else np.zeros(len(codes), bool)
        return place[same], at[same]

    def places(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of every part of a text that may hold a copy."""
        for k in np.flatnonzero(self.kept < 1):  # a copy may keep no pair
            if len(self.ids[k]) >= SHORTEST_PART:
                yield int(k), 0, len(ids)
        place, at = self.hits(ids)
        if not len(at):
            return
        first = self.firsts[at]
        n = np.append(self.firsts, len(self.item))[at + 1] - first
        far = len(ids) + int(self.reach.max()) + 1
        # By item and place; the places of two items are further apart than any reach.
        hits = np.sort(self.item[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())] * far + np.repeat(place, n))
        item = hits // far
        last = np.arange(len(hits)) + np.maximum(self.kept[item], 1) - 1
        dense = np.take(hits, last, mode="clip") - hits <= self.reach[item]
        dense &= last < len(hits)
        hits, item = hits[dense], item[dense]
        if len(hits):
            cuts = np.flatnonzero(np.diff(hits) > self.reach[item[1:]]) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(hits)]):
                k = int(item[begin])
                yield k, max(0, int(hits[begin] % far - self.reach[k])), int(hits[end - 1] % far + self.reach[k])


def _pairs(ids: np.ndarray, step: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of the pairs of known words (ids from 1 to ``most``) that stand ``step`` words apart."""
    places = np.flatnonzero((ids[:-step] > 0) & (ids[step:] > 0))
    return places, ids[places] * (most + 1) + ids[places + step]


def alignment(item: np.ndarray, words: np.ndarray) -> float:
    """The best local alignment's score as a share of the item's length.

    An equal word counts 1; a replaced, missing or added word costs ``MISMATCH`` or ``GAP``.
    """
    slope = GAP * np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        moved = row - GAP
        np.maximum(moved[1:], row[:-1] + np.where(words == word, 1.0, -MISMATCH), out=moved[1:])
        # Words added in a row: the best earlier cell less the cost of the way from it.
        row = np.maximum(np.maximum.accumulate(np.maximum(moved, 0.0) + slope) - slope, 0.0)
        best = max(best, float(row.max()))
    return best / max(1, len(item))


def _found(items: Items, text: str | None) -> dict[int, float]:
    """The items that a text holds, with their scores."""
    ids = items.numbered(text)
    found = dict.fromkeys(items.whole.get(ids.tobytes(), []), 1.0)
    for k, start, end in items.places(ids):
        near = ids[start:end]
        if np.isin(items.ids[k], near).mean() >= items.least[k]:  # else no alignment can reach it
            found[k] = max(found.get(k, 0.0), alignment(items.ids[k], near))
    return {k: score for k, score in found.items() if score >= items.least[k]}


def _blocks(rows: Iterable[Row], most_items: int, most_chars: int) -> Iterator[list[Row]]:
    block, chars = [], 0
    for row in rows:
        block.append(row)
        chars += len(row[1] or "")
        if len(block) == most_items or chars >= most_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, block_items: int = 20_000, block_chars: int = 20_000_000) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for each test item whose alignment with a document reaches ``least``.

    ``score`` is 1 for a full copy; case and punctuation don't count. Every whole text is searched. Items of three to
    seven words must occur word for word, and shorter ones must be the whole document. The items are sent to all tasks in
    blocks, which end at ``block_items`` or with the item that reaches ``block_chars``; each block takes two passes over
    the texts, one to count its word pairs and one to search. Null and empty texts and items match nothing; repeated rows
    give repeated results.
    """
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"], StructField("score", DoubleType())])
    found = []
    for block in _blocks(benchmark.select("item_id", "text").toLocalIterator(), block_items, block_chars):
        items = Items.of(block, least)
        found.append(_search(docs, items.rarest(_frequency(docs, items)), schema))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def _frequency(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each pair of the items occurs in all documents. The result is as long as the block has pairs."""
    known = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(known.value.seeds), np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(times, known.value.hits(known.value.numbered(text.as_py()))[1], 1)
        seen = np.flatnonzero(times)
        yield pa.record_batch([pa.array(seen), pa.array(times[seen])], ["pair", "times"])

    totals = docs.select("text").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    frequency = np.zeros(len(items.seeds), np.int64)
    frequency[totals["pair"].to_numpy(np.int64)] = totals["times"]
    return frequency


def _search(docs: DataFrame, items: Items, schema: StructType) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, known.value.names[k], score) for row, text in enumerate(batch.column(1)) for k, score in _found(known.value, text.as_py()).items()]
            if found:
                row, name, score = zip(*found)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(name), pa.array(score)], ["doc_id", "item_id", "score"])

    return docs.mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns. Rows without an id stay."""
    found = find_items(docs, benchmark, least).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")
