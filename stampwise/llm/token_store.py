"""Token ids in compressed binary shards.

A shard holds the ids of consecutive documents as blocks of a fixed number of ids. Each block is transposed, so that the
first bytes (or bits) of all its ids come first, then the second ones, and so on; these planes are compressed one by one
with zstandard. Behind the blocks lie an index of the documents, an index of the blocks and a fixed trailer::

    planes of block 0 | planes of block 1 | ... | documents | blocks | length of documents, of blocks | magic

Both indexes are Arrow streams: ``doc_id`` and ``n_tokens``; ``offset``, ``n_ids`` and ``plane_bytes``. A reader can
fetch any range of ids with the trailer, the indexes and the blocks that it touches.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stampwise.llm.common import split_words
from stampwise.sources.sinks import write_out

#: The last bytes of a shard, by whether its planes are made of bits.
MAGIC = {False: b"TOKBYTES", True: b"TOKBITPL"}
TRAILER = struct.Struct("<QQ8s")
#: Words whose ids a worker remembers, up to 100 MB.
REMEMBERED = 500_000
#: Documents that are handed to Spark at once.
DOCUMENTS = 500
#: A line feed without other white space beside it.
LONE_LINE_FEED = re.compile(r"(?<=\S)\n(?=\S)")


class _Spaced(Exception):
    """A space that stands beside other white space, where a text can't be cut."""


class _Alphabet(dict):
    """How a byte-level vocabulary spells each character, for ``str.translate``."""

    spell = staticmethod(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str)

    def __missing__(self, code: int) -> str:
        self[code] = self.spell(chr(code))[0][0]
        return self[code]


class _Words(dict):
    """The ids, as bytes, of words that follow a space, or that start a text or line."""

    def __init__(self, owner: WordIds, lead: str, most: int):
        self.owner, self.lead, self.most = owner, lead, most

    def __missing__(self, word: str) -> bytes:
        owner = self.owner
        if word.isalpha():
            # Letters with the space before them are one unit for the vocabulary, so the whole pipeline isn't needed.
            found = array("I", [token.id for token in owner.model.tokenize((self.lead + word).translate(owner.alphabet))]).tobytes()
        elif (letters := word.rstrip(punctuation)).isalpha():
            return self[letters] + owner.signs(word[len(letters) :])  # the signs are a unit, too
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _Spaced
        else:
            line, *rest = LONE_LINE_FEED.split(word)
            if rest:
                return owner.line_feed.join([self[line], *map(owner.first.__getitem__, rest)])
            found = owner.encode(self.lead + word)
        if len(self) < self.most:
            self[word] = found
        return found


class WordIds:
    """Encodes whole texts with a byte-level vocabulary, word by word.

    Such a vocabulary never joins what stands before and after a single space or line feed.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.alphabet = self.tokenizer.model, _Alphabet()
        self.signs = lru_cache(10_000)(self.encode)
        self.line_feed = self.encode("\n")
        self.first, self.later = _Words(self, "", REMEMBERED // 5), _Words(self, " ", REMEMBERED)

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each whole text of a batch without nulls.

        Every different word is looked up once. A text with other white space beside a space is encoded in one piece.
        """
        words, places, starts = split_words(texts)
        found, spaced = [b""] * len(words), set()
        for number, word in enumerate(words):
            try:
                found[number] = self.later[word]
            except _Spaced:
                spaced.add(number)
        for text, (start, end) in enumerate(pairwise(starts.tolist())):
            first, *rest = places[start:end].tolist()
            try:
                if spaced and not spaced.isdisjoint(rest):
                    raise _Spaced
                ids = self.first[words[first]] + b"".join(map(found.__getitem__, rest))
            except _Spaced:
                ids = self.encode(texts[text].as_py())
            yield np.frombuffer(ids, "<u4")


@lru_cache(1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def pack(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of a block of ids, lowest first, as far as the largest id needs them."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    width = max(1, int(ids.max(initial=0)).bit_length())
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T[:width], axis=1)
    else:
        planes = planes.T[: -(-width // 8)]
    squeeze = zstandard.ZstdCompressor(level=3)
    return [squeeze.compress(plane.tobytes()) for plane in planes]


def unpack(planes: list[bytes], n_ids: int, bits: bool = False) -> np.ndarray:
    rows = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    if bits:
        rows = np.packbits(np.unpackbits(np.stack(rows), axis=1, count=n_ids), axis=0, bitorder="little")
    out = np.zeros((n_ids, 4), np.uint8)
    for k, row in enumerate(rows):
        out[:, k] = row
    return out.reshape(-1).view("<u4")


def _files(path: str) -> tuple[pa.fs.FileSystem, str]:
    # Hadoop writes local paths with one slash, Arrow expects three or none.
    return pa.fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def _stream(table: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


class ShardWriter:
    def __init__(self, out: pa.NativeFile, block_ids: int, bits: bool):
        self.out, self.block_ids, self.bits = out, block_ids, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.offset = 0
        self.lengths: list[int] = []
        self.blocks: list[tuple[int, int, list[int]]] = []

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.lengths.append(len(ids))
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            ready = np.concatenate(self.waiting)
            whole = len(ready) - len(ready) % self.block_ids
            for start in range(0, whole, self.block_ids):
                self._write(ready[start : start + self.block_ids])
            self.waiting, self.n_waiting = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = pack(ids, self.bits)
        self.blocks.append((self.offset, len(ids), [len(p) for p in planes]))
        for plane in planes:
            self.out.write(plane)
        self.offset += sum(map(len, planes))
        self.n_ids += len(ids)

    def close(self, doc_ids: pa.ChunkedArray) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        documents = _stream(pa.table({"doc_id": doc_ids, "n_tokens": pa.array(self.lengths, pa.int64())}))
        kinds = pa.schema([("offset", pa.int64()), ("n_ids", pa.int64()), ("plane_bytes", pa.list_(pa.int64()))])
        blocks = _stream(pa.table([list(c) for c in zip(*self.blocks)] or [[], [], []], schema=kinds))
        self.out.write(documents)
        self.out.write(blocks)
        self.out.write(TRAILER.pack(documents.size, blocks.size, MAGIC[self.bits]))


def read_shard(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """Each document's id and token ids, in the shard's order, with one block and one document in memory."""
    files, at = _files(path)
    with files.open_input_file(at) as file:
        size = file.size()
        n_documents, n_blocks, magic = TRAILER.unpack(file.read_at(TRAILER.size, size - TRAILER.size))
        bits = magic == MAGIC[True]
        if magic not in MAGIC.values():
            raise ValueError(f"{path} is no token shard")
        tail = size - TRAILER.size - n_blocks
        blocks = pa.ipc.open_stream(file.read_at(n_blocks, tail)).read_all().to_pylist()
        documents = pa.ipc.open_stream(file.read_at(n_documents, tail - n_documents)).read_all()
        queue = iter(blocks)
        block = np.empty(0, "<u4")
        for doc_id, left in zip(documents["doc_id"], documents["n_tokens"]):
            left, parts = left.as_py(), []
            while left:
                if not len(block):
                    b = next(queue)
                    raw, ends = file.read_at(sum(b["plane_bytes"]), b["offset"]), np.cumsum([0, *b["plane_bytes"]])
                    block = unpack([raw[s:e] for s, e in zip(ends[:-1], ends[1:])], b["n_ids"], bits)
                parts.append(block[:left])
                block = block[left:]
                left -= len(parts[-1])
            yield doc_id.as_py(), np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, block_ids: int = 1 << 16, bits: bool = False) -> DataFrame:
    """Encode every whole ``text`` and write the ids to shards under ``folder``, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a byte-level vocabulary for the tokenizers library; ``end_id`` follows every document.
    A null text counts as empty; rows that share a ``doc_id`` are kept and ordered by text; null ids come first.
    ``folder`` is a location that Arrow and all executors reach. Returns one row for each shard, in order: ``shard``,
    ``path``, ``first_doc_id``, ``n_docs``, ``n_ids``, and ``start``, the number of ids before it.

    Every attempt of a task writes a file of its own. Only files of the returned table belong to the store, so lost and
    repeated tasks do no harm.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, writer = _word_ids(definition.value), [], None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tok"
        files, at = _files(path)
        for batch in batches:
            if batch.num_rows and writer is None:
                files.create_dir(at.rpartition("/")[0])
                writer = ShardWriter(files.open_output_stream(at), block_ids, bits)
            ids.append(batch.column(0))
            for own in words.ids(batch.column(1).fill_null("")):
                writer.add(np.append(own, np.uint32(end_id)))
        if writer:
            writer.close(pa.chunked_array(ids))
            writer.out.close()
            row = [[shard], [path], ids[0][:1], [len(writer.lengths)], [writer.n_ids]]
            yield pa.record_batch(row, ["shard", "path", "first_doc_id", "n_docs", "n_ids"])

    number = F.lit(0).cast("long")
    row = docs.select(number.alias("shard"), F.lit("").alias("path"), F.col("doc_id").alias("first_doc_id"), number.alias("n_docs"), number.alias("n_ids"))
    shards = write_out(docs.mapInArrow(run, row.schema), "token-shards")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return shards.withColumn("start", F.coalesce(before, F.lit(0)))


def read_tokens(shards: DataFrame) -> DataFrame:
    """The documents of a store given by its table of shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit numbers. Shards are
    read by as many tasks as there are shards, block by block.
    """
    number = F.lit(0).cast("long")
    row = shards.select(F.col("first_doc_id").alias("doc_id"), number.alias("start"), number.alias("n_tokens"), F.lit(b"").alias("ids"))
    shards = shards.select("path", "start").repartition(max(1, shards.count()))
    kind = to_arrow_type(row.schema["doc_id"].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                documents = read_shard(path)
                while some := list(islice(documents, DOCUMENTS)):
                    lengths = np.array([len(ids) for _, ids in some])
                    starts = start + np.cumsum(lengths) - lengths
                    start += int(lengths.sum())
                    columns = [pa.array([d for d, _ in some], kind), pa.array(starts), pa.array(lengths), pa.array([i.tobytes() for _, i in some], pa.binary())]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(run, row.schema)
