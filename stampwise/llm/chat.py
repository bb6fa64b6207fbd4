"""Chat turns as training text, assembled by columns.

A turn becomes ``<|im_start|>role``, a line feed, its text and ``<|im_end|>`` with a line feed. Every marker starts with
``<|``. Where a role or text has ``<|`` itself, also with backslashes between the two signs, one more backslash is put
there; reading takes one away. So no text can end its turn or start another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
ESCAPED = re.compile(r"<\\(\\*)\|")
LEARNED_ROLE = "assistant"


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), pattern=r"<(\\*)\|", replacement=r"<\\\1|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def _one_line(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.fill_null(roles.cast(pa.string()), ""), pattern="\\", replacement="\\\\")
    return pc.replace_substring(roles, pattern="\n", replacement="\\n")


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted conversation."""
    role_of = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(role_of(role), unescape(said)) for role, said in TURN.findall(text)]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and each text's length."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format turns into one string for each conversation; ``first`` has the rows where one starts.

    Returns the strings, and where each turn's text starts and ends in its string, in code points. All lengths are known
    before anything is copied, so every byte goes straight to its place in one buffer.
    """
    fixed = lambda part: (np.tile(np.frombuffer(part, np.uint8), len(roles)), np.full(len(roles), len(part)))
    parts = [fixed(START), _bytes(roles), fixed(MIDDLE), _bytes(texts), fixed(END)]
    lengths = np.stack([n for _, n in parts], axis=1)
    starts = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    buffer = pa.allocate_buffer(int(lengths.sum()))
    out = np.frombuffer(buffer, np.uint8)
    for k, (data, n) in enumerate(parts):
        out[np.repeat(starts[:, k] - np.cumsum(n) + n, n) + np.arange(len(data))] = data
    offsets = np.append(starts[first, 0], len(out))
    strings = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), buffer)
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    own = np.repeat(points[offsets[:-1]], np.diff(np.append(first, len(roles))))
    return strings, points[starts[:, 3]] - own, points[starts[:, 4]] - own


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations as training text, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``, the spans (``start``, ``end`` in code points of
    ``text``) to learn from: what the assistant says, without markers. Turns are ordered by ``turn``, then role and text;
    null turns come first, null roles and texts are empty, and repeated rows are repeated turns. Line feeds and
    backslashes in roles are escaped, too. A conversation that is longer than a batch comes in several parts, numbered from 0, which put
    together are its text; so no conversation needs to fit in memory.
    """
    turns = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(0)
            roles = _escape(_one_line(batch.column(2)))
            codes = names.dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            strings, begin, end = assemble(roles, _escape(batch.column(3)), first)
            part = part + 1 if names[:1].to_pylist() == last else 0
            numbers = np.zeros(len(first), np.int64)
            numbers[0] = part
            part = int(numbers[-1])
            last = names[-1:].to_pylist()
            learned = pc.fill_null(pc.equal(batch.column(2), LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
            spans = pa.StructArray.from_arrays([pa.array(begin[learned]), pa.array(end[learned])], ["start", "end"])
            bounds = np.append(0, np.cumsum(np.add.reduceat(learned.astype(np.int64), first))).astype(np.int32)
            counts = np.diff(np.append(first, batch.num_rows))
            columns = [names.take(pa.array(first)), pa.array(numbers), pa.array(counts), strings, pa.ListArray.from_arrays(pa.array(bounds), spans)]
            yield pa.record_batch(columns, ["conv_id", "part", "n_turns", "text", "loss"])

    number = F.lit(0).cast("long")
    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    return turns.mapInArrow(run, turns.select("conv_id", number.alias("part"), number.alias("n_turns"), F.lit("").alias("text"), spans.alias("loss")).schema)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, to compare them with their source.

    For each ``conv_id``: ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each turn; the number of
    code points and the digest of all text to learn from, ``loss_chars`` and ``loss_sha256``; and ``formatted_chars``.
    """
    chats = chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, sums, said, learned = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
        result = lambda: (last[0], sums[0], said.hexdigest(), sums[1], learned.hexdigest(), sums[2])
        for batch in batches:
            rows = []
            for conv, part, text, loss in zip(batch["conv_id"], batch["part"], batch["text"], batch["loss"]):
                if part == 0:
                    if last:
                        rows.append(result())
                    last, sums, said, learned = (conv,), [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                turns = turns_of(text)
                for role, words in turns:
                    said.update(f"{role}\n{words}\n".encode("utf-8", "surrogatepass"))
                spans = [unescape(text[span["start"] : span["end"]]) for span in loss]
                for words in spans:
                    learned.update(words.encode("utf-8", "surrogatepass"))
                sums = [sums[0] + len(turns), sums[1] + sum(map(len, spans)), sums[2] + len(text)]
            yield pd.DataFrame(rows, columns=["conv_id", *names])
        if last:
            yield pd.DataFrame([result()], columns=["conv_id", *names])

    number, text = F.lit(0).cast("long"), F.lit("")
    kinds = [number, text, number, text, number]
    return chats.mapInPandas(run, chats.select("conv_id", *[kind.alias(name) for kind, name in zip(kinds, names)]).schema)
