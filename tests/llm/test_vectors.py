"""Whitening, clustering and token counts against plain Python, on rows made up for the test."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stampwise.llm.clustering import cluster_vectors
from stampwise.llm.token_counts import TokenCounter, count_tokens
from stampwise.llm.whitening import whiten

VECTORS = "vec_id long, x array<long>, whitened int, weight int, cluster int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up(n, dims, seed=0):
    return np.random.default_rng(seed).integers(-300, 300, (n, dims))


def frame(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [None if v is None else int(v) for v in x], 0, 0, 0) for i, x in rows], VECTORS).repartition(3)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitened_vectors_equal_one_fit_over_all_rows(spark, weighted):
    x = made_up(1600, 6)
    x[:600] = x[0]  # a vector that many rows hold
    x[-2:] = x[700]
    broken = [(None, x[1]), (7, None), (8, []), (9, [1, 2, None, 4, 5, 6]), (10, [1, 2])]
    rows, model = whiten(frame(spark, [*enumerate(x), *broken]), components=4, weighted=weighted)
    x = np.vstack([x, x[1]])
    fit = x if weighted else np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    want = ((x - fit.mean(0)) @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    found = sorted(rows.collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [r.vec_id for r in found] == [*range(1600), None]
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(want))
    assert model.n == len(fit) and model.identity_error < 1e-9 and (model.sums == fit.sum(0)).all()
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum())


def test_whitening_without_variance_or_rows(spark):
    rows, model = whiten(frame(spark, [(1, [5, 5]), (1, [5, 5])]))
    assert [r.whitened for r in rows.collect()] == [[], []] and model.identity_error == 0
    rows, model = whiten(frame(spark, [(1, [1, 0]), (2, [3, 0])]))
    assert sorted(round(r.whitened[0], 9) for r in rows.collect()) == [-1, 1]
    rows, model = whiten(frame(spark, [(1, None)]))
    assert rows.count() == 0 and model is None


def plain_clusters(ids, x, clusters, turns):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    for turn in range(turns + 1):
        apart = ((x[:, None] - centroids) ** 2).sum(2)
        own = apart.argmin(1)
        for k in set(own.tolist()) if turn < turns else ():
            centroids[k] = x[own == k].sum(0) // (own == k).sum()
    return own.tolist(), apart.min(1).tolist(), centroids.tolist()


@pytest.mark.parametrize(("n", "dims", "clusters", "block_dims"), [(2600, 5, 7, 2), (30, 4, 40, 4), (200, 3, 9, 1)])
def test_clusters_equal_plain_python(spark, n, dims, clusters, block_dims):
    x = made_up(n, dims, n)
    if n == 200:
        x = x // 200  # many equal vectors, ties and empty clusters
    broken = [(5000, None), (5001, []), (5002, [1 << 40] * dims), (5003, [None] * dims)]
    rows, centroids = cluster_vectors(frame(spark, [*enumerate(x), *broken]), clusters, 3, block_dims=block_dims)
    own, apart, final = plain_clusters(range(n), x, clusters, 3)
    assert sorted(map(tuple, rows.collect())) == list(zip(range(n), own, apart))
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == final


def test_clustering_no_vectors(spark):
    rows, centroids = cluster_vectors(frame(spark, [(1, None)]))
    assert rows.count() == centroids.count() == 0 and rows.columns == ["vec_id", "cluster", "distance"]


#: Pieces that join or change each other where they meet.
PIECES = ["'s", "!", "'", "re", "ready", " ", "\n", "a", "é", "́", "̣̂", "<|endoftext|>", "<|", "漢字", "12", "ǂ", "\x1c", "　", "İ", "ᄀ", "ᅡ", "ᆨ", "the"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(40, 4), (100, 30)])
def test_chunks_give_the_count_of_the_whole_text(name, chunk, overlap):
    counter, whole, draw = TokenCounter(open(vocabulary(name)).read(), chunk, overlap), Tokenizer.from_file(vocabulary(name)), random.Random(chunk)
    texts = []
    for _ in range(500):
        some = draw.sample(PIECES, draw.choice([2, 5, len(PIECES)]))
        texts.append("".join(draw.choice(some) for _ in range(draw.randrange(300))))
    assert counter.count(pa.array(texts)).tolist() == [len(whole.encode(text, add_special_tokens=False)) for text in texts]


def test_counts_of_odd_and_huge_texts(spark):
    path = vocabulary("word_bpe_49k.json")
    texts = [None, "", " \n ", "x" * 70_000, "line\n" * 50_000, "漢字" * 30_000, "Some <|endoftext|> words, and more. " * 4_000, "a  b", "a  b"]
    docs = spark.createDataFrame([(i % 8 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    whole = Tokenizer.from_file(path)
    want = [(i % 8 or None, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(map(tuple, count_tokens(docs, path).collect()), key=key) == sorted(want, key=key)
    assert count_tokens(docs.where(F.lit(False)), path).count() == 0
