"""Reading tables and splitting texts, shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words between single spaces in a batch of texts, so that each needs to be looked at only once.

    Returns the words, the number of the word at each place, and the place where each text begins (and the last one
    ends). Every text has at least one word, which may be empty.
    """
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    starts = parts.offsets.to_numpy()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), starts - starts[0]
