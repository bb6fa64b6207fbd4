"""Sequential per-key folds over ordered logs.

Some rules depend on what was accepted before: a stamp cooldown restarts only
on accepted stamps, a limiter window opens at the first call after the last
window, a card's token changes with each accepted command. Those cannot be
written as independent window expressions, so they run as a fold: rows are
hash-partitioned on a key, sorted by (key, order) within each partition and
streamed through ``mapInPandas``. State is carried from one Arrow batch to
the next, so a key with any number of rows is processed in bounded memory;
different keys run in parallel tasks.

``greedy_chain`` and ``anchored_windows`` are vectorised (``numpy``) helpers
for the two chain rules used by several jobs: they loop once per accepted row
or per window, not per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_NO_KEY = object()


class Batch:
    """One Arrow batch of a fold's input, with cached per-column views.

    ``values(c)`` gives a Python list with None for nulls (nullable integers
    arrive from Arrow as floats and are turned back into ints); ``array(c)``
    gives the numpy column.
    """

    def __init__(self, pdf: pd.DataFrame):
        self.pdf = pdf
        self._values: dict = {}
        self._arrays: dict = {}

    def __len__(self) -> int:
        return len(self.pdf)

    def values(self, name: str) -> list:
        if name not in self._values:
            s = self.pdf[name]
            if s.dtype.kind == "f":
                out = [None if v != v else int(v) for v in s.tolist()]
            elif s.dtype.kind == "O":
                out = [None if (v is None or (isinstance(v, float) and v != v)) else v for v in s.tolist()]
            else:
                out = s.tolist()
            self._values[name] = out
        return self._values[name]

    def array(self, name: str) -> np.ndarray:
        if name not in self._arrays:
            self._arrays[name] = self.pdf[name].to_numpy()
        return self._arrays[name]


def keyed_fold(df: DataFrame, key: str, order: list, step: Callable, schema, init: Callable,
               partitions: int | None = None) -> DataFrame:
    """Run ``step(state, batch, lo, hi, out) -> state`` over each key's rows in order.

    ``key`` names one column (build composite keys as one text column).
    ``init(key_value)`` gives a key's opening state. ``batch.pdf.iloc[lo:hi]``
    are consecutive rows of one key inside one Arrow batch; a key's rows may
    arrive in several such segments, with the state carried across. ``step``
    appends result rows, as tuples in ``schema`` order, to ``out``; one pandas
    frame is built per Arrow batch.
    """
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = _NO_KEY
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            batch = Batch(pdf)
            keys = batch.values(key)
            out: list = []
            n = len(keys)
            lo = 0
            while lo < n:
                k = keys[lo]
                hi = lo + 1
                while hi < n and keys[hi] == k:
                    hi += 1
                if current is _NO_KEY or k != current:
                    current = k
                    state = init(k)
                state = step(state, batch, lo, hi, out)
                lo = hi
            if out:
                yield pd.DataFrame.from_records(out, columns=names)

    shuffled = df.repartition(partitions, key) if partitions else df.repartition(key)
    return shuffled.sortWithinPartitions(key, *order).mapInPandas(run, schema)


def greedy_chain(t: np.ndarray, gap: int, last: int | None) -> tuple[np.ndarray, int | None]:
    """Accept rows at least ``gap`` after the previously accepted one.

    ``t`` is sorted; ``last`` is the latest accepted time before ``t`` (or
    None). Returns a boolean mask and the new latest accepted time.
    """
    n = len(t)
    accepted = np.zeros(n, dtype=bool)
    i = 0 if last is None else int(np.searchsorted(t, last + gap, side="left"))
    while i < n:
        accepted[i] = True
        last = int(t[i])
        i = int(np.searchsorted(t, last + gap, side="left"))
    return accepted, last


def anchored_windows(t: np.ndarray, window: int, max_calls: int, start: int | None,
                     count: int) -> tuple[np.ndarray, int | None, int]:
    """Anchored-window limiter over sorted times ``t``.

    A window opens at a key's first call and at the first call strictly more
    than ``window`` after the current window's start; the opening call always
    passes, others pass while the count is under ``max_calls``. Denied calls
    change nothing. ``start`` and ``count`` are the carried window state.
    """
    n = len(t)
    allowed = np.zeros(n, dtype=bool)
    i = 0
    if start is not None:
        j = int(np.searchsorted(t, start + window, side="right"))
        take = max(0, min(j, max_calls - count))
        allowed[:take] = True
        count += take
        i = j
    while i < n:
        start = int(t[i])
        j = int(np.searchsorted(t, start + window, side="right"))
        take = max(1, min(j - i, max_calls))
        allowed[i:i + take] = True
        count = take
        i = j
    return allowed, start, count
