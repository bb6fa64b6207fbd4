"""Language identification with unigram pieces, summed over all segmentations.

A language gives every piece of a fixed public vocabulary a probability. A word can be cut into pieces in many ways; its
probability is the sum over all of them, which the forward algorithm finds in one pass. A text's score is the product
over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Longer runs of letters, as in scripts without spaces, are scored one by one, and learned from in parts of this length.
LONGEST_WORD = 48
#: Letters of a long run whose pieces are looked up together.
STRETCH = 4096
#: Probability of a letter that no piece has.
RARE = 1e-7
#: Keeps the sums over a word's segmentations near 1; taken out again at the end.
LETTER_SCALE = 16.0
BASE = np.uint64(0x100000001B3)
#: Distinct words that a worker remembers.
REMEMBERED = 300_000


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, lower-cased, each with a mark for its start."""
    found = (w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w)))
    return ["▁" + w for w in found]


def _parts(word: str) -> list[str]:
    return [word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary that consist of letters, in lower case."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.lstrip("▁").isalpha() or p == "▁"})


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), int(lengths.max(initial=1))), np.uint64)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return letters, lengths


@dataclass
class PieceModel:
    """Piece hashes in ascending order, and a row of probabilities by language for each; a last row for no piece."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    longest: int  # letters of a piece

    @classmethod
    def even(cls, pieces: list[str], languages: list[str]) -> PieceModel:
        letters, lengths = _codes(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for k in range(letters.shape[1]):
            hashes = np.where(k < lengths, hashes * BASE + letters[:, k], hashes)
        chances = np.full((len(pieces) + 1, len(languages)), 1 / max(1, len(pieces)))
        chances[-1] = 0
        return cls(languages, np.sort(hashes), chances, int(lengths.max(initial=1)))

    def _pieces(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the piece that starts at each letter of each word, or the last row."""
        found, hashes = [], np.zeros_like(letters)
        for size in range(1, min(self.longest, letters.shape[1]) + 1):
            hashes = hashes[:, : letters.shape[1] - size + 1] * BASE + letters[:, size - 1 :]
            at = np.searchsorted(self.hashes, hashes)
            found.append(np.where(np.take(self.hashes, at, mode="clip") == hashes, at, len(self.hashes)))
        return found

    def _sums(self, pieces: list[np.ndarray], width: int) -> np.ndarray:
        """Scaled sums over the segmentations of each word's first letters: [letters, word, language]."""
        sums = np.zeros((width + 1, len(pieces[0]), len(self.languages)))
        sums[0] = 1
        for end in range(1, width + 1):
            for size in range(1, min(len(pieces), end) + 1):
                chance = self.chances[pieces[size - 1][:, end - size]]
                if size == 1:
                    chance = np.maximum(chance, RARE)
                sums[end] += sums[end - size] * chance * LETTER_SCALE**size
        return sums

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        out = np.zeros((len(words), len(self.languages)))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(sizes > LONGEST_WORD + 1):
            out[i] = self._long_chance(words[i])
        for low, high in ((0, 8), (8, 14), (14, 24), (24, LONGEST_WORD + 1)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.split(rows, range(20_000, len(rows), 20_000)):
                if len(part):
                    letters, lengths = _codes([words[i] for i in part])
                    sums = self._sums(self._pieces(letters), letters.shape[1])
                    out[part] = np.log(sums[lengths, np.arange(len(part))]) - lengths[:, None] * np.log(LETTER_SCALE)
        return out

    def _long_chance(self, word: str) -> np.ndarray:
        """The same for one word of any length. Only the sums that a further piece can follow are kept, the last one as 1."""
        letters, log = _codes([word])[0], np.zeros(len(self.languages))
        recent = np.zeros((self.longest, len(self.languages)))
        recent[0] = 1
        for start in range(0, len(word), STRETCH):
            first = max(0, start - self.longest + 1)
            pieces = [found[0] for found in self._pieces(letters[:, first : start + STRETCH])]
            for end in range(start + 1, min(start + STRETCH, len(word)) + 1):
                size = min(len(pieces), end - first)
                chance = self.chances[[pieces[n - 1][end - n - first] for n in range(1, size + 1)]]
                chance[0] = np.maximum(chance[0], RARE)
                total = (recent[:size] * chance).sum(axis=0)
                log += np.log(total)
                recent[1:] = recent[:-1] / total
                recent[0] = 1
        return log

    def trained(self, counts: pd.DataFrame) -> PieceModel:
        """One step of expectation maximisation on ``word``, ``lang`` and ``n``."""
        expected = np.zeros_like(self.chances)
        for lang, group in counts.groupby("lang"):
            k = self.languages.index(lang)
            own = PieceModel([lang], self.hashes, self.chances[:, [k]], self.longest)
            by_size = group.assign(size=group["word"].str.len())
            for size, same in by_size.groupby("size"):
                letters, _ = _codes(list(same["word"]))
                pieces = own._pieces(letters)
                before = own._sums(pieces, size)[:, :, 0]
                # Sums over the segmentations of each word's last letters.
                after = np.zeros_like(before)
                after[size] = 1
                for start in range(size - 1, -1, -1):
                    for n in range(1, min(len(pieces), size - start) + 1):
                        piece = pieces[n - 1][:, start]
                        chance = own.chances[piece, 0] if n > 1 else np.maximum(own.chances[piece, 0], RARE)
                        after[start] += after[start + n] * chance * LETTER_SCALE**n
                for n, found in enumerate(pieces, 1):
                    for start in range(size - n + 1):
                        piece = found[:, start]
                        share = before[start] * own.chances[piece, 0] * LETTER_SCALE**n * after[start + n] / before[size]
                        np.add.at(expected[:, k], piece, share * same["n"].to_numpy())
        expected[-1] = 0
        expected[:-1] += 0.01
        return PieceModel(self.languages, self.hashes, expected / expected.sum(axis=0), self.longest)


def fit(labelled: DataFrame, pieces: list[str], max_docs: int = 250, steps: int = 3) -> PieceModel | None:
    """Learn from ``text`` and ``lang``, without nulls: at most ``max_docs`` different texts of each language, chosen by hash.

    Returns nothing if there are no documents. The languages and their sampled texts must fit the driver's memory.
    """
    languages = sorted(row[0] for row in labelled.select("lang").distinct().collect())
    order = F.xxhash64("text")
    total = dict(map(tuple, labelled.groupBy("lang").agg(F.approx_count_distinct(order)).collect()))
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, 2.0 * max_docs / max(1, total[lang])).otherwise(share)
    likely = labelled.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text").distinct()
    counts: dict[str, Counter] = {lang: Counter() for lang in languages}
    taken: Counter = Counter()
    for lang, text in likely.orderBy(order).toLocalIterator():
        if taken[lang] < max_docs:
            taken[lang] += 1
            counts[lang].update(part for word in words_of(text) for part in _parts(word))
    table = pd.DataFrame([(w, lang, n) for lang in languages for w, n in counts[lang].items()], columns=["word", "lang", "n"])
    if table.empty:
        return None
    model = PieceModel.even(pieces, languages)
    for _ in range(steps):
        model = model.trained(table)
    return model


class _Memory(dict):
    """Numbers words as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def predict(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's share of the text's probability, for every row.

    Every whole text is scored. A text that is null or has no letter is ``und`` with score 0, as is any text without a
    model.
    """
    docs = docs.select("doc_id", "text")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = known.value
        memory, scores = _Memory(), np.empty((0, len(model.languages) if model else 1))
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                part = batch.iloc[start : start + 2_000]
                numbers = [np.fromiter(map(memory.__getitem__, words_of(t)), np.int64) for t in part["text"]] if model else []
                if len(memory) > len(scores):
                    scores = np.concatenate([scores, model.log_chances(list(islice(memory, len(scores), None)))])
                names, shares = [], []
                for own in numbers or [()] * len(part):
                    if not len(own):
                        names.append(UNKNOWN)
                        shares.append(0.0)
                        continue
                    total = scores[own].sum(axis=0)
                    names.append(model.languages[int(total.argmax())])
                    shares.append(float(1 / np.exp(total - total.max()).sum()))
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": shares})
                if len(memory) > REMEMBERED:
                    memory, scores = _Memory(), scores[:0]

    return docs.mapInPandas(run, docs.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
