"""Toxicity grades by ordinal regression.

One weight for each telling word serves all grades; the grades differ only in their thresholds (a cumulative-link model
with a logistic link). The expected grade is the severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    vocabulary: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def at_least(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text the probabilities of at least grade 1, 2 and so on."""
        known = self.vocabulary.keys()
        values = [sum(self.weights[self.vocabulary[w]] for w in sorted(words_of(t) & known)) for t in texts]
        return _sigmoid(np.array(values, float).reshape(-1, 1) - self.thresholds)


def telling_words(texts: list[set[str]], toxic: np.ndarray, most: int, least_docs: int = 5, least: float = 25.0) -> list[str]:
    """Words of ``least_docs`` documents or more whose share differs most between the two classes.

    Differences under a chi-square of ``least`` may well be chance and don't count.
    """
    inside = Counter(w for words, t in zip(texts, toxic) if t for w in words)
    total = Counter(w for words in texts for w in words)
    names = [w for w, n in total.items() if n >= least_docs]
    n, t = np.array([total[w] for w in names], float), np.array([inside[w] for w in names], float)
    share = max(toxic.mean(), 1e-9)
    strength = (t - n * share) ** 2 / (n * share * (1 - share) * (1 - n / (len(texts) + 1)) + 1e-9)
    return [names[i] for i in np.lexsort([names, -strength])[:most] if strength[i] >= least] if names else []


def severity_grades(texts: list[set[str]], toxic: np.ndarray, grades: int) -> np.ndarray:
    """Grade 0 for documents that aren't toxic, and 1 to ``grades`` for the others in equal parts.

    Toxic documents are ordered by how many of the words they have that hardly any other document uses.
    """
    inside = Counter(w for words, t in zip(texts, toxic) if t for w in words)
    outside = Counter(w for words, t in zip(texts, toxic) if not t for w in words)
    harsh = {w for w, n in inside.items() if n >= 5 and n > 20 * outside[w]}
    count = np.array([len(words & harsh) for words in texts])
    bounds = np.quantile(count[toxic], np.arange(1, grades) / grades) if toxic.any() else np.zeros(grades - 1)
    return np.where(toxic, 1 + (count[:, None] > bounds).sum(axis=1), 0)


def train(x: np.ndarray, grade: np.ndarray, steps: int = 2000, ridge: float = 3e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood for rows ``x`` and their grades, by gradient steps."""
    top = int(grade.max())
    weights = np.zeros(x.shape[1])
    above = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(1e-6, 1 - 1e-6)
    first = np.log((1 - above) / above)
    # Thresholds stay in order as a first one and positive steps, kept as logarithms.
    place = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, place)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([place[:1], np.exp(place[1:])]))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        value = x @ weights
        low, high = _sigmoid(bounds[grade] - value), _sigmoid(bounds[grade + 1] - value)
        low[grade == 0], high[grade == top] = 0, 1
        chance = np.maximum(high - low, 1e-12)
        d_low, d_high = low * (1 - low) / chance / len(x), high * (1 - high) / chance / len(x)
        d_threshold = np.array([d_low[grade == k].sum() - d_high[grade == k - 1].sum() for k in range(1, top + 1)])
        tail = np.cumsum(d_threshold[::-1])[::-1]
        d_place = np.concatenate([tail[:1], tail[1:] * np.exp(place[1:])])
        for p, g, m in zip((weights, place), (x.T @ (d_high - d_low) + ridge * weights, d_place), moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p -= 0.05 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return weights, np.cumsum(np.concatenate([place[:1], np.exp(place[1:])]))


def fit(docs: DataFrame, labels: DataFrame, grades: int = 3, max_docs: int = 6000, max_words: int = 500) -> OrdinalModel | None:
    """Learn from the ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels`` by their ``doc_id``.

    At most ``max_docs`` labels count, chosen by hash before any text is read; rows without a text or label don't.
    Returns nothing if what is left doesn't hold both labels.
    """
    lot = F.xxhash64("doc_id")
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Twice the expected number, of which the limit takes the first.
    share = min(1.0, 2 * max_docs / max(1, labels.count()))
    chosen = labels.where(F.pmod(lot, F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy(lot, "toxic").limit(max_docs)
    # The limit bounds what is broadcast, so the texts stay where they are.
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    rows.sort()
    texts, toxic = [words_of(row[0]) for row in rows], np.array([row[1] > 0 for row in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    vocabulary = {w: i for i, w in enumerate(telling_words(texts, toxic, max_words))}
    x = np.zeros((len(texts), len(vocabulary)))
    for row, words in zip(x, texts):
        row[[vocabulary[w] for w in words & vocabulary.keys()]] = 1
    return OrdinalModel(vocabulary, *train(x, severity_grades(texts, toxic, grades)))


def grade(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade), ``toxic_chance`` and ``toxic`` for every row of ``docs``.

    Every whole text is read; null and empty texts are judged as texts without telling words. Without a model all are 0.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = model.at_least(batch["text"]) if model else np.zeros((len(batch), 1))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": chances.sum(axis=1), "toxic_chance": chances[:, 0], "toxic": chances[:, 0] >= 0.5})

    number = F.lit(0.0)
    return docs.mapInPandas(run, docs.select("doc_id", number.alias("severity"), number.alias("toxic_chance"), F.lit(True).alias("toxic")).schema)
