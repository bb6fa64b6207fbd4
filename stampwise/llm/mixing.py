"""Mixing sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwise.sources.sinks import write_out

#: Steps in which the draws of a source are added up; one holds a 4,096th of its documents.
BINS = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the weights in turn for the sources by code point, null last.

    One row for each source is numbered in one task.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.select("source", F.array(*[F.lit(float(w)) for w in weights])[turn].alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, max_rate: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` for each row of ``sources`` (``source``, ``source_size``).

    The sum of all sizes is shared by ``weight``. No target exceeds ``max_rate`` times its source's size; what is over
    goes to the others by weight until none exceeds it. Sources without a positive weight get nothing. If every
    weighted source reaches its limit, the mix is smaller than its sources.
    """
    weighted = weights.select(F.col("source").alias("of"), "weight")
    table = sources.join(weighted, F.col("source").eqNullSafe(F.col("of")), "left")
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    table = write_out(table.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_rate).alias("most")), "sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    # ``level`` is what a weight of 1 gets. It only rises, and only as long as it puts another source at its limit.
    level, limited = 0.0, None
    while True:
        at_limit = F.col("most") <= F.col("weight") * level
        fixed, free, n = table.agg(F.sum(F.when(at_limit, F.col("most"))), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if n == limited or not free:
            break
        level, limited = (total - (fixed or 0.0)) / free, n
    target = F.least("most", F.col("weight") * level) if level else F.lit(0.0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return table.select("source", "source_size", target.alias("target")).withColumn("rate", rate)


def draw(seed: int = 0) -> Column:
    """A number from 0 to 1 that depends only on a row's ``doc_id`` and ``text`` and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(1 << 53)


def copies(rate: Column, drawn: Column) -> Column:
    """How often to take a document: the whole part of ``rate``, and once more with the probability of its fraction."""
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def _drawn_shares(bins: DataFrame, rates: DataFrame) -> DataFrame:
    """``source`` and ``rate``, its fraction moved to where the draws reach the wanted words.

    In the order of their draws, a source's documents are taken once more up to the point at which their words come
    closest to the fraction of the source's words. By chance alone, a source of few documents could miss it by far.
    """
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    points = bins.select("source", ((F.col("bin") + 1) / BINS).alias("share"), F.sum("words").over(before).alias("words"))
    points = points.unionByName(rates.select(F.col("source"), F.lit(0.0).alias("share"), F.lit(0).cast("long").alias("words")))
    whole = F.floor("rate")
    wanted = rates.select(F.col("source").alias("of"), whole.alias("whole"), (F.col("rate") - whole).alias("fraction"), (F.col("target") - whole * F.col("source_size")).alias("wanted"))
    points = points.join(wanted, F.col("source").eqNullSafe(F.col("of")))
    off = F.struct(F.abs(F.col("words") - F.col("wanted")), F.abs(F.col("share") - F.col("fraction")))
    return points.groupBy("source").agg((F.first("whole") + F.min_by("share", off)).alias("rate"))


def with_rates(docs: DataFrame, weights: tuple[float, ...], max_rate: float, *extra: Column) -> DataFrame:
    """``docs``' own ``extra`` columns beside the ``source_size``, ``target`` and ``rate`` of their source.

    ``docs`` has the columns ``source``, ``size`` and ``drawn``; ``rate`` fits these draws.
    """
    bins = docs.groupBy("source", F.floor(F.col("drawn") * BINS).alias("bin")).agg(F.sum("size").alias("words"))
    bins = write_out(bins, "source-bins")
    sizes = write_out(bins.groupBy("source").agg(F.sum("words").alias("source_size")), "source-sizes")
    rates = source_targets(sizes, cyclic_weights(sizes, weights), max_rate)
    shares = _drawn_shares(bins, rates).withColumnRenamed("source", "of")
    # Written, so that Spark knows how small it is and leaves the documents where they are.
    rates = write_out(rates.drop("rate").join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("source"), "source-rates")
    return docs.join(rates, docs["source"].eqNullSafe(rates["of"])).select(*extra, "source_size", "target", "rate")


def mix(docs: DataFrame, weights: tuple[float, ...], max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` repeated or left out so that each source's words come near its target.

    The decision needs ``doc_id``, ``text`` and ``source``; all columns are returned. Repeated rows are decided alike.
    Rows with a null source form a source of their own, and documents without words are taken at their source's rate.
    """
    sized = docs.select("source", text_size(F.col("text")).alias("size"), F.struct("*").alias("row"), draw(seed).alias("drawn"))
    taken = with_rates(sized, weights, max_rate, F.col("row"), F.col("drawn"))
    times = F.array_repeat(F.lit(0), copies(F.col("rate"), F.col("drawn")))
    return taken.select("row", F.explode(times)).select("row.*")
