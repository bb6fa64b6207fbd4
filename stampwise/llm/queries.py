"""The corpus operators applied to the tables under a folder, each with the columns its readers expect."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwise.llm import secret_scan, toxicity
from stampwise.llm.clustering import cluster_vectors
from stampwise.llm.common import read_table
from stampwise.llm.decontamination import find_items
from stampwise.llm.language import fit, predict, read_pieces
from stampwise.llm.mixing import copies, draw, text_size, with_rates
from stampwise.llm.quality import judge
from stampwise.llm.simhash import simhash_components
from stampwise.llm.token_counts import count_tokens
from stampwise.llm.token_store import read_tokens, write_tokens
from stampwise.llm.whitening import whiten
from stampwise.session import new_output_path
from stampwise.sources.sinks import write_out

#: Weights that the sources get in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Tokens that fit a model's context.
CONTEXT_TOKENS = 2048
#: Embeddings with entries from here on count as broken: on a grid they could leave the range of whole numbers.
TOO_LARGE = 2.0**40


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document the measures behind the quality rules, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", judge(F.col("text")).alias("verdict"))
    base_failed = F.size("verdict.base_failed") > 0
    return docs.select(
        "doc_id",
        *[f"verdict.measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("verdict.failed") == 0)).alias("kept"),
        F.concat("verdict.base_failed", "verdict.failed").alias("broken_rules"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its SimHash of four-word shingles and the group of documents linked by up to four differing bits."""
    found = simhash_components(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document and test item that it holds, whole or edited: the alignment score, 1 for a full copy."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes from it."""
    docs = read_table(spark, root, "documents")
    docs = write_out(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), draw().alias("drawn")), "sizes")
    mixed = with_rates(docs, SOURCE_WEIGHTS, 3.0, F.col("doc_id"), F.col("size"), F.col("drawn"))
    times = copies(F.col("rate"), F.col("drawn"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("copies"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` and read them back: per document where its ids lie, their number and checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = read_tokens(write_tokens(docs, new_output_path(docs.sparkSession, "tokens"), path))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``token_digests`` of all documents."""
    return token_digests(read_table(spark, root, "documents"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its predicted language, learned from two thirds of the labelled documents; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = fit(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()), pieces)
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Per document its expected toxicity grade, from 0 to 3, learned from the labelled documents."""
    docs = read_table(spark, root, "documents")
    return toxicity.grade(docs, toxicity.fit(docs, read_table(spark, root, "labels")))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Per document the credentials found in it: counts and a digest of pattern findings, and all spans."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(docs))
    base = F.filter("spans", lambda s: s["kind"] != "model")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, its tokens, and whether it is too long for a model's context."""
    counted = count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _grid(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``x``, the embeddings on a grid of whole numbers, without those that hold nulls or no finite numbers."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift)
    return vectors.where(finite).select("vec_id", whole.alias("x"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding and component the whitened value, with the component's share of the variance and the fit's error.

    ``deviation`` is the squared distance to the mean, times ``n`` squared; it is null where a long can't hold it.
    """
    rows, model = whiten(_grid(read_table(spark, root, "embeddings"), 64, 1_000_000), components=32)
    number = "decimal(38,0)"
    if model is None:
        part, n, share, error, deviation = F.posexplode("whitened"), F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(0)
    else:
        part, n, error = F.posexplode("whitened"), F.lit(model.n), F.lit(model.identity_error)
        share = F.element_at(F.lit(model.explained.tolist()), F.col("component"))
        apart = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s).cast("decimal(19,0)"))
        deviation = F.aggregate(apart, F.lit(0).cast(number), lambda total, d: (total + d * d).cast(number))
    rows = rows.select("vec_id", deviation.try_cast("long").alias("deviation"), part.alias("at", "whitened"))
    rows = rows.withColumn("component", F.col("at") + 1)
    return rows.select("vec_id", "component", n.cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), error.alias("identity_error"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding of 64 components its cluster, the squared distance to the centroid, and the sums of these distances."""
    vectors = _grid(read_table(spark, root, "embeddings").where(F.size("embedding") == 64), 256)
    rows, centroids = cluster_vectors(vectors, clusters=40, turns=5, seed=2)
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = centroids.select("cluster", digest.alias("centroid_sha256")).join(sums, "cluster").join(F.broadcast(inertia))
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
