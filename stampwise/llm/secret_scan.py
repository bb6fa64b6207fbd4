"""Find credentials in text: fixed patterns, and a small character network for everything that looks alike.

The patterns report what they match. Every other long run of letters, digits and signs is a candidate if it has a digit or
stands beside an assignment sign, as a value does. A convolutional network reads all of it with the text around it and
decides. The network learns from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.sources.sinks import write_out

#: The kinds of findings, in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: As long as the shortest value that the patterns take.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{12,}")
DIGIT = re.compile(r"[0-9]")
LETTER = re.compile(r"[A-Za-z]")

#: The network reads so many characters, this many of them before the candidate.
WIDTH, BEFORE = 96, 32
LETTERS, EMBED, REACH, FILTERS = 256, 8, 5, 24

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Kind, start and end of everything that the patterns match, by start and kind."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    small = text.lower()
    if any(word in small for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every run of at least 12 letters, digits and signs that has a digit or is assigned to a name."""
    return [m.span() for m in RUN.finditer(text) if DIGIT.search(m[0]) or LETTER.search(m[0]) and _has_sign(text, *m.span())]


def _has_sign(text: str, start: int, end: int) -> bool:
    """Whether an assignment sign stands in a run or before it, as far back as the network reads."""
    return "=" in text[start:end] or text[max(0, start - BEFORE) : start].rstrip("\"' ").endswith((":", "="))


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """What the network reads: the whole candidate and at least ``BEFORE`` characters on both sides, in windows.

    Letters of the candidate are marked.
    """
    out = []
    for first in range(start - BEFORE, end, WIDTH - BEFORE):
        codes = np.zeros(WIDTH, np.uint8)
        part = text[max(0, first) : first + WIDTH].encode("utf-32-le", "surrogatepass")
        shift = max(0, -first)
        letters = np.minimum(np.frombuffer(part, "<u4"), 127).astype(np.uint8)
        codes[shift : shift + len(letters)] = letters
        places = np.arange(first, first + WIDTH)
        out.append(codes + np.where((places >= start) & (places < end), np.uint8(128), np.uint8(0)))
    return out


@dataclass
class Network:
    """Embedding, one convolution, the largest answer of each filter, one weighted sum; calibrated to a probability."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape)
        return cls(normal(LETTERS, EMBED), normal(REACH * EMBED, FILTERS) / 2, np.zeros(FILTERS), normal(FILTERS), np.zeros(1))

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.weights, self.offset]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near = np.lib.stride_tricks.sliding_window_view(x, REACH, axis=1)
        answers = self.embed[near].reshape(len(x), -1, REACH * EMBED) @ self.filters + self.bias
        best = answers.argmax(axis=1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0], 0)
        return top @ self.weights + self.offset, top, best

    def logits(self, x: np.ndarray) -> np.ndarray:
        parts = [self._forward(x[i : i + 512])[0] for i in range(0, len(x), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(x) + self.shift, -30, 30)))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        logits, top, best = self._forward(x)
        wrong = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        back = wrong[:, None] * self.weights * (top > 0)
        letters = x[np.arange(len(x))[:, None, None], best[:, :, None] + np.arange(REACH)]  # [row, filter, place]
        seen = self.embed[letters].reshape(len(x), FILTERS, -1)
        embed = np.zeros_like(self.embed)
        np.add.at(embed, letters, (back[:, :, None] * self.filters.T).reshape(*letters.shape, EMBED))
        return [embed, np.einsum("nf,nfk->kf", back, seen), back.sum(axis=0), wrong @ top, wrong.sum(keepdims=True)]


def train(x: np.ndarray, y: np.ndarray, recall: float = 0.95, epochs: int = 12, seed: int = 0) -> Network | None:
    """Learn from windows ``x`` and labels ``y``; an eighth of the rows is left for calibration, another for the threshold.

    The threshold is the highest that still finds a share of ``recall`` of the true findings among its rows. Returns
    nothing if either label is missing from any part.
    """
    part = np.arange(len(y)) % 8
    held, judged = part == 0, part == 4
    if any(len(np.unique(y[rows])) < 2 for rows in (held, judged, ~(held | judged))):
        return None
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    rows, moments, step = np.flatnonzero(~(held | judged)), [[np.zeros_like(p), np.zeros_like(p)] for p in net.parameters()], 0
    for _ in range(epochs):
        rng.shuffle(rows)
        for batch in np.split(rows, range(128, len(rows), 128)):
            step += 1
            for p, g, m in zip(net.parameters(), net.gradients(x[batch], y[batch]), moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                p -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    logits = net.logits(x[held])
    for _ in range(200):  # a logistic regression of the held-out labels on the network's answers
        wrong = 1 / (1 + np.exp(-np.clip(net.slope * logits + net.shift, -30, 30))) - y[held]
        net.slope -= 0.1 * float((wrong * logits).mean()) / float(max(1.0, (logits**2).mean()))
        net.shift -= 0.1 * float(wrong.mean())
    net.threshold = float(np.quantile(net.chances(x[judged])[y[judged] == 1], 1 - recall, method="lower"))
    return net


def labelled_findings(docs: DataFrame, label: Callable[[str, int, int], bool], most: int) -> DataFrame:
    """``window`` and ``label`` of up to ``most`` different windows of each label, chosen by hash from all texts."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w.tobytes(), label(t, s, e)) for t in batch["text"] if t for s, e in candidates(t) for w in windows(t, s, e)]
            yield pd.DataFrame(rows, columns=["window", "label"])

    found = docs.select("text").mapInPandas(run, "window binary, label boolean").withColumn("order", F.xxhash64("window"))
    found = write_out(found, "labelled-windows").distinct()
    first = [found.where(F.col("label") == value).orderBy("order", "window").limit(most) for value in (False, True)]
    return first[0].unionByName(first[1])


def assigned(text: str, start: int, end: int) -> bool:
    """Whether a candidate is the value of a credential's name or an access key, judged by the fixed patterns."""
    near = text[max(0, start - BEFORE) : end]
    return any(m.end() == len(near) and len(m[2]) >= 12 for m in ASSIGN.finditer(near)) or bool(ACCESS.match(text, start, end))


def fit(docs: DataFrame, label: Callable[[str, int, int], bool] = assigned, most: int = 2000) -> Network | None:
    """Train on up to ``most`` different windows of each label, which ``label`` gives by text, start and end."""
    rows = labelled_findings(docs, label, most).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["order"], bytes(r["window"])))
    return train(np.stack([np.frombuffer(r["window"], np.uint8) for r in rows]), np.array([float(r["label"]) for r in rows]))


def scan(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` in code points, for every row.

    All pattern findings are kept. The network adds candidates that overlap none of them. Null and empty texts have no
    spans.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [base_spans(t) if t else [] for t in batch["text"]]
            if network:
                _add(batch["text"], spans)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans]})

    def _add(texts: Iterable[str | None], spans: list[list[Span]]) -> None:
        places, inputs = [], []
        for row, text in enumerate(texts):
            for start, end in candidates(text or ""):
                if not any(s < end and start < e for _, s, e in spans[row]):
                    for window in windows(text, start, end):
                        places.append((row, start, end))
                        inputs.append(window)
        if inputs:
            likely = network.chances(np.stack(inputs)) >= network.threshold
            for row, start, end in sorted({p for p, yes in zip(places, likely) if yes}):
                spans[row].append(("model", start, end))
            for row in {p[0] for p, yes in zip(places, likely) if yes}:
                spans[row].sort(key=lambda s: (s[1], KINDS.index(s[0])))

    kind = "array<struct<kind:string,start:int,end:int>>"
    return docs.mapInPandas(run, docs.select("doc_id", F.lit(None).cast(kind).alias("spans")).schema)
