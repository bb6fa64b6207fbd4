"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

All measures come from built-in functions, so a filter over them runs inside the scan's own stage, without a shuffle
and without Python. A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "dans", "de", "du", "elle", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` is under ``low`` or over ``high``; only texts of ``min_words`` or more are judged."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: A text that fails one of these has no usable length or mostly repeats itself.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_windows", "repeat_share", high=0.20),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=20),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("repeated_lines", "dup_line_share", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.01, min_words=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text, every occurrence counted."""

    def covered(starts: Column) -> Column:
        # Windows overlap: each adds what lies before the next one starts.
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def beside_equal(ordered: Column, key: Callable[[Column], Column]) -> Column:
        same = lambda x, i: F.coalesce(key(F.get(ordered, i)) == key(x), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def repeated_starts(windows: Column) -> Column:
        # Sorting plain numbers is far cheaper than sorting structs. So the upper bits of each hash are sorted with
        # the window's start in the lower ones, and only windows that agree in those bits are compared in full.
        low = F.lit((1 << 30) - 1)
        packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-1 << 30)).bitwiseOR(i.cast("long"))))
        likely = _let(packed, lambda p: beside_equal(p, lambda x: F.shiftright(x, 30)))
        starts = F.transform(likely, lambda p: p.bitwiseAND(low).cast("int"))
        ordered = F.sort_array(F.transform(starts, lambda i: F.struct(windows[i].alias("hash"), i.alias("start"))))
        return F.sort_array(F.transform(_let(ordered, lambda o: beside_equal(o, lambda x: x["hash"])), lambda x: x["start"]))

    def count(windows: Column) -> Column:
        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, F.lit(0)).otherwise(_let(repeated_starts(windows), covered))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))


def measures(text: Column) -> Column:
    """A struct of everything the rules may name; a null text counts as an empty one.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines
    with a word; ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in repeated five-word
    windows; ``n_stop_words``; and the shares derived from them, which are 0 for a text without words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def with_shares(m: Column) -> Column:
        share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
        return F.struct(
            *[m[name].alias(name) for name in names],
            share("word_chars", "n_words").alias("mean_word_chars"),
            share("n_symbols", "n_words").alias("symbols_per_word"),
            share("n_dup_lines", "n_lines").alias("dup_line_share"),
            share("n_repeat_words", "n_words").alias("repeat_share"),
            share("n_stop_words", "n_words").alias("stop_word_share"),
        )

    return _let(_let(words, lambda w: _let(lines, lambda x: counts(w, x))), with_shares)


def failures(m: Column, rules: Sequence[Rule]) -> Column:
    """The names of the rules that the measures ``m`` break, in the table's order."""

    def broken(rule: Rule) -> Column:
        value = m[rule.measure]
        bounds = [value < rule.low] if rule.low is not None else []
        bounds += [value > rule.high] if rule.high is not None else []
        return reduce(lambda a, b: a | b, bounds, F.lit(False)) & (m["n_words"] >= rule.min_words)

    return F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]), lambda name: name.isNotNull())


def judge(text: Column, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of ``measures``, ``base_failed`` and ``failed`` (names of broken rules) for a text."""
    return _let(measures(text), lambda m: F.struct(
        m.alias("measures"),
        failures(m, base).alias("base_failed"),
        failures(m, rules).alias("failed"),
    ))


def keep_good(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` breaks no rule, with all their columns.

    Null and empty texts break ``too_short`` and go; repeated rows are judged alike, and all stay or all go.
    """
    verdict = judge(F.col("text"), base, rules)
    return docs.where(_let(verdict, lambda v: (F.size(v["base_failed"]) == 0) & (F.size(v["failed"]) == 0)))
