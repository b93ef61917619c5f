"""A compact filter of known hashes that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, column: str, max_bits: int = 1 << 26) -> Broadcast:
    """Broadcast a bitmap with the bit of every 64-bit hash in ``column`` set.

    :func:`may_hold` then never says no to a hash of the table. The bitmap has
    about 32 bits for each hash and at most ``max_bits`` (8 MB), whatever the
    table's size: with more hashes it lets more rows through, and the exact
    join that follows it does more of the work.
    """
    spark = hashes.sparkSession
    bits = 1 << 12
    while bits < max_bits and bits < 32 * hashes.count():
        bits *= 8
    bits = min(bits, max_bits)
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (hashes.select(F.shiftright(at, 5).alias("word"), F.pow(F.lit(2.0), at.bitwiseAND(F.lit(31))).cast("long").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    bitmap = np.zeros(bits // 32, np.uint32)
    found = words.toArrow()
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not in the filter."""
    at = hashes.astype(np.uint64, copy=False) & np.uint64(32 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(5)).astype(np.int64)] >> (at & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)
