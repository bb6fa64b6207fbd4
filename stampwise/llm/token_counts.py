"""Token counts of whole texts, however long.

A text of ordinary length is counted word by word where the vocabulary drops the spaces between words, else in one piece.
A huge text is encoded in chunks that overlap, so that no more than one chunk's tokens are in memory. Two neighbouring
encodings are joined at a word that both hold whole, with equal ids and with words before and behind it: whatever could
change the words to its left lies in the first chunk, and whatever could change those to its right lies in the second,
because words are split from left to right without looking back. Where an overlap holds no such word, it is widened, at
last to all of the chunk before, which then grows by its own length.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from stampwise.llm.common import split_words

#: Words whose number of tokens a worker remembers, about 30 MB.
REMEMBERED = 300_000


class _Words(dict):
    """The number of tokens of words that stand alone."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.letters = str.maketrans({letter: normal(letter) for letter in ascii_letters})

    def __missing__(self, word: str) -> int:
        letters = word.rstrip(punctuation)
        if not (letters.isascii() and letters.isalpha()):
            found = len(self.tokenizer.encode(word, add_special_tokens=False))
        elif letters == word:
            # Letters are one unit for the vocabulary, so the whole pipeline isn't needed.
            found = len(self.model.tokenize(word.translate(self.letters)))
        else:
            return self[letters] + self[word[len(letters) :]]  # the signs are a unit, too
        if len(self) < REMEMBERED:
            self[word] = found
        return found


class TokenCounter:
    """Counts the tokens of texts with a vocabulary of the tokenizers library, without special tokens around them."""

    def __init__(self, definition: str, chunk_chars: int = 1 << 16, overlap_chars: int = 256):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self.words = _Words(self.tokenizer)
        split = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.splits = split is not None
        self.drops_spaces = self.splits and [part for part, _ in split.pre_tokenize_str("ab,. c\nd")] == ["ab", ",.", "c", "d"]
        self.drops_spaces &= not any(set(" \n") & set(token.content) or token.lstrip or token.rstrip for token in added)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text of a batch without nulls."""
        huge = pc.greater(pc.utf8_length(texts), self.chunk).to_numpy(zero_copy_only=False) & self.splits
        counts = np.zeros(len(texts), np.int64)
        if self.drops_spaces and not huge.all():
            words, places, starts = split_words(pc.replace_substring(texts.filter(~huge), "\n", " "))
            tokens = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            counts[~huge] = np.add.reduceat(tokens[places], starts[:-1])
        else:
            counts[~huge] = [len(self.encode(text.as_py())) for text in texts.filter(~huge)]
        counts[huge] = [self.count_in_chunks(text.as_py()) for text in texts.filter(huge)]
        return counts

    def encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count_in_chunks(self, text: str) -> int:
        total = counted = start = 0  # the tokens before position ``counted`` are in ``total``
        end = self.chunk
        left = self.encode(text[:end])
        while end < len(text):
            overlap, joint = self.overlap, None
            while joint is None and overlap < end - start:
                begin = end - overlap
                right = self.encode(text[begin : end + self.chunk])
                joint = shared_word(left, start, right, begin, max(counted, begin))
                overlap *= 2
            if joint is None:
                end += end - start
                left = self.encode(text[start:end])
                continue
            total += _token_at(left, joint - start) - _token_at(left, counted - start)
            left, start, counted, end = right, begin, joint, end + self.chunk
        return total + len(left) - _token_at(left, counted - start)


def _token_at(encoding: Encoding, position: int) -> int:
    return encoding.char_to_token(position) if position else 0


def shared_word(left: Encoding, start: int, right: Encoding, begin: int, least: int) -> int | None:
    """Where in the text the first word lies that both encodings hold whole, or None.

    ``start`` and ``begin`` are the positions of the encoded chunks; the word lies behind ``least``. The first and last
    word of a chunk don't count, since the cut may have changed them.
    """
    if not len(left) or not len(right):
        return None
    left_ids, right_ids = left.ids, right.ids
    last, last_right = left.token_to_word(len(left) - 1), right.token_to_word(len(right) - 1)
    reach = left.token_to_chars(len(left) - 1)[1] + start - begin
    token = right.word_to_tokens(right.token_to_word(0))[1]
    while token < len(right_ids):
        word = right.token_to_word(token)
        span, (token, behind) = right.word_to_chars(word), right.word_to_tokens(word)
        own = left.char_to_word(span[0] + begin - start)
        if own == last or word == last_right or span[1] > reach:
            return None
        if own is not None and span[0] + begin > least:
            a, b = left.word_to_tokens(own)
            same_place = left.word_to_chars(own) == (span[0] + begin - start, span[1] + begin - start)
            if same_place and a > 0 and left_ids[a:b] == right_ids[token:behind]:
                return span[0] + begin
        token = behind
    return None


@lru_cache(1)
def _counter(definition: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    return TokenCounter(definition, chunk_chars, overlap_chars)


def count_tokens(docs: DataFrame, tokenizer: str, chunk_chars: int = 1 << 16, overlap_chars: int = 256) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``tokenizer`` is the path of a vocabulary for the tokenizers library. Special strings inside a text count as the
    library reads them. A null text counts as empty and has no tokens. Each row is counted for itself: repeated rows and
    null ids are kept, an empty table gives no rows, and other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(definition.value, chunk_chars, overlap_chars).count(texts))

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
