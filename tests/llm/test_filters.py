"""Quality rules, near duplicates, test items and mixing, against plain Python on texts made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampwise.llm.decontamination import alignment, drop_contaminated, find_items
from stampwise.llm.mixing import copies, cyclic_weights, mix, source_targets, text_size
from stampwise.llm.quality import judge, keep_good
from stampwise.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, simhash_components
from stampwise.operators.components import connected_components

#: Columns that have the names of results, to show that they don't get in the way.
KIND = "doc_id long, text string, source string, fp string, component int, rate double, row int"
ODD = [None, "", " \n\t", "one", "a b c d e", "x " * 3000, "漢字 ß É é", "a b c d e f a b c d e\n\na b\na b", "### $$ <|x|> " * 9]


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "s" + str(i % 2) if i % 3 else None, "x", 1, 2.0, 3) for i, t in enumerate(texts)], KIND)


@pytest.fixture(scope="module")
def prose():
    rng = np.random.default_rng(5)
    words = [*["the", "of", "and"] * 40, *("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(900))]
    return [" ".join(rng.choice(words, 60)) for _ in range(40)]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark, prose):
    texts = [*ODD, *prose[:5], "\n".join(prose[:3] * 2)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs_of(spark, texts).select("doc_id", judge(F.col("text"))["measures"].alias("m")).select("doc_id", *[f"m.{n}" for n in names]).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_quality_filter_keeps_prose_and_columns(spark, prose):
    docs = docs_of(spark, [*ODD, *prose])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(ODD), len(ODD) + len(prose)))
    assert keep_good(docs.limit(0)).count() == 0


def near_groups(prints, bits):
    """Smallest id reachable over pairs of close fingerprints, by comparing all."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_equal_all_pairs(spark, prose):
    edited = [t.replace(t.split()[30], "changed", 1) for t in prose[:12]]
    docs = docs_of(spark, [*ODD, *prose, *edited, *prose[:4], None])
    rows = simhash_components(docs).collect()
    prints = {r.doc_id: r.fp for r in rows}
    assert prints == {r.doc_id: fingerprint(r.text, 4) for r in docs.collect()}
    assert {r.doc_id: r.component for r in rows} == near_groups(prints, 4)


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 6])
def test_close_fingerprints_are_linked_at_every_distance(spark, bits):
    rng = np.random.default_rng(bits)
    prints = {}
    for i in range(0, 120, 2):
        base = int(rng.integers(-(2**63), 2**63 - 1))
        flipped = np.array([base]).view(np.uint64)[0]
        for b in rng.choice(64, int(rng.integers(1, 9)), replace=False):
            flipped ^= np.uint64(1) << np.uint64(b)
        prints |= {i: base, i + 1: int(np.array([flipped]).view(np.int64)[0])}
    links = close_pairs(spark.createDataFrame(list(prints.items()), "doc_id long, fp long"), bits)
    group = {i: i for i in prints} | {r.node: r.component for r in connected_components(links).collect()}
    assert group == near_groups(prints, bits)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_one_of_each_group_stays(spark, prose):
    docs = docs_of(spark, [prose[0], prose[1], prose[0], None, "", prose[1]])
    docs = docs.unionByName(docs.where("doc_id = 0")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (True, 0)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    return table.max() / len(a)


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(1, 6, rng.integers(1, 20)), rng.integers(0, 6, rng.integers(1, 30))
        assert alignment(a, b) == pytest.approx(plain_alignment(a, b))


def test_copied_and_edited_items_are_found(spark, prose):
    items = [" ".join(t.split()[:30]) for t in prose[:6]]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    words = items[1].split()
    edited = " ".join([*words[:9], "new", "words", *words[10:20], *words[22:]])
    docs = docs_of(spark, [*ODD, *prose[10:], f"{prose[9]} {items[0].upper()}! {prose[8]}", f"{prose[7]} {edited}", " ".join(items[2:4])])
    last = len(ODD) + 30
    found = {(r.doc_id, r.item_id): r.score for r in find_items(docs, benchmark).collect()}
    assert found.keys() == {(last, 0), (last + 1, 1), (last + 2, 2), (last + 2, 3)}
    assert found[last, 0] == 1 and 0.6 < found[last + 1, 1] < 1
    in_blocks = {(r.doc_id, r.item_id): r.score for r in find_items(docs, benchmark, block_items=2).collect()}
    assert in_blocks == found
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == last
    assert find_items(docs, benchmark.limit(0)).count() == 0 and find_items(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("every, keep", [(6, False), (5, False), (4, False), (3, False), (2, True), (1, True)])
def test_items_with_regular_edits_are_found(spark, prose, every, keep):
    """One word in ``every`` is replaced, or followed by a new one; no text holds an unedited copy."""
    items = [t.split()[:36] for t in prose[:12]]
    edit = lambda i, word: [word] if i % every else [word, "new"] if keep else ["new"]
    texts = [" ".join([prose[20 + k], *(w for i, word in enumerate(words, 1) for w in edit(i, word)), prose[21 + k]]) for k, words in enumerate(items)]
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_items(docs_of(spark, texts), benchmark).collect()}
    scores = {(i, k): plain_alignment(words, text.split()) for k, words in enumerate(items) for i, text in enumerate(texts)}
    assert found == pytest.approx({key: score for key, score in scores.items() if score >= 0.5})
    assert {(k, k) for k in range(12)} <= found.keys()


def test_random_edits_are_found_beside_common_pairs(spark, prose):
    """Items share many common pairs with all texts; every copy that reaches the score must still be found."""
    rng = np.random.default_rng(3)
    common = "one of the most of the one of".split()
    items = [[*common, *prose[k].split()[:14], *common, *prose[k].split()[14:20]] for k in range(10)]
    texts = [" ".join(common * 20)] * 5
    for words in items * 6:
        kept = [w for w in words if rng.random() > 0.2]
        texts.append(" ".join([*prose[30].split()[:9], *(w if rng.random() > 0.15 else "new" for w in kept), *common]))
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    scores = {(i, k): plain_alignment(words, text.split()) for k, words in enumerate(items) for i, text in enumerate(texts)}
    expected = {key: score for key, score in scores.items() if score >= 0.5}
    assert len(expected) > 30
    assert {(r.doc_id, r.item_id): r.score for r in find_items(docs_of(spark, texts), benchmark).collect()} == pytest.approx(expected)


def test_short_items_must_be_exact(spark):
    items = ["two words", "three short words", "今日は天気がいいです", "word"]
    texts = ["Two words!", "these two words", "all three short words here", "three other short words", "昨日。今日は天気がいいですね", "今日は雨です", "word"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_items(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 0): 1, (2, 1): 1, (4, 2): 1, (6, 3): 1}


def test_targets_share_everything_within_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 90, "d": 0}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weights = cyclic_weights(sources, (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    found = {r.source: r.target for r in source_targets(sources, weights).collect()}
    assert sum(found.values()) == pytest.approx(1600)
    assert found["a"] == 30 and found["d"] == 0 and found[None] == 270
    assert found["b"] == pytest.approx(2 * found["c"])


def test_copies_have_the_rate_as_mean(spark):
    rows = spark.range(1000).select(copies(F.lit(1.25), F.col("id") / 1000).alias("n")).groupBy("n").count().collect()
    assert {r.n: r["count"] for r in rows} == {1: 750, 2: 250}


def test_mix_repeats_whole_rows_alike(spark, prose):
    docs = docs_of(spark, [*ODD, *prose])
    first, second = (Counter(r.doc_id for r in mix(docs, (5, 2, 1)).collect()) for _ in range(2))
    assert first == second and max(first.values()) <= 3
    assert mix(docs, (5, 2, 1)).columns == docs.columns and mix(docs.limit(0), (1,)).count() == 0


def test_few_documents_come_near_their_targets(spark):
    sizes = [(i, f"s{i % 5}" if i % 5 else None, 1 + i * 37 % 400) for i in range(250)]
    docs = spark.createDataFrame([(i, source, "word " * size) for i, source, size in sizes], "doc_id long, source string, text string")
    taken = {r.source: r for r in mix(docs, (5, 2, 1)).groupBy("source").agg(F.sum(text_size(F.col("text"))).alias("words")).collect()}
    own = docs.groupBy("source").agg(F.sum(text_size(F.col("text"))).alias("source_size"))
    for row in source_targets(own, cyclic_weights(own, (5, 2, 1))).collect():
        # At most half of the longest document's words too many or too few.
        assert abs(taken[row.source].words - row.target) <= 200
    times = Counter(r.doc_id for r in mix(docs, (5, 2, 1)).collect())
    assert max(times.values()) <= 3
