"""Spread documents over shards: a uniform shuffle with exact shard sizes.

Rows first lie in parts, chosen by a hash of the row. How many rows each part sends to
each bin is drawn at once, as a matrix with the multivariate hypergeometric distribution
that a uniform shuffle would produce; its column sums are the exact bin sizes. Each part
then permutes its rows locally and deals them out by its row of the matrix, and each bin
permutes what it receives. A shard is a run of bins, so positions in a shard follow from
the bin sizes, and no task ever holds a whole shard.

Rules: shard sizes differ by at most one row. Positions count from 0 without gaps. Nulls
and empty texts are ordinary values. Rows that are equal in every column are
interchangeable. The outcome depends only on the rows and the seed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts and bins bound the matrix on the driver to a few million numbers.
MOST_PARTS, MOST_BINS, ROWS_PER_BIN = 2048, 2048, 20_000


def bin_sizes(rows: int, shards: int, bins_per_shard: int) -> np.ndarray:
    """Rows of each bin: shards differ by at most one row, and so do a shard's bins."""
    shard = rows // shards + (np.arange(shards) < rows % shards)
    part = np.arange(bins_per_shard)
    return (shard[:, None] // bins_per_shard + (part < (shard % bins_per_shard)[:, None])).ravel()


def communication_matrix(parts: np.ndarray, bins: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of each part go to each bin, as in a uniform shuffle of all rows."""
    draw, left = np.random.default_rng(seed), bins.astype(np.int64)
    out = np.zeros((len(parts), len(bins)), np.int64)
    for i, n in enumerate(parts):
        rest, total = int(n), int(left.sum())
        if total < 10 ** 9:
            out[i] = draw.multivariate_hypergeometric(left, rest, method="marginals")
            left = left - out[i]
            continue
        for j in np.flatnonzero(left):
            if not rest:
                break
            others = total - int(left[j])
            take = _hypergeometric(draw, int(left[j]), others, rest)
            out[i, j], rest, total = take, rest - take, others
        left = left - out[i]
    return out


def _hypergeometric(draw, good: int, bad: int, sample: int) -> int:
    """A hypergeometric number; beyond numpy's limit of 10^9 by inverting the distribution itself.

    Only numbers within 12 standard deviations and 100 of the mean are listed; the others are
    too rare for double precision.
    """
    if bad == 0:
        return sample
    if good + bad < 10 ** 9:
        return int(draw.hypergeometric(good, bad, sample))
    mean = sample * good / (good + bad)
    reach = int(12 * (mean * bad / (good + bad) * (good + bad - sample) / (good + bad - 1)) ** 0.5) + 100
    low, high = max(0, sample - bad, int(mean) - reach), min(good, sample, int(mean) + reach)
    k = np.arange(low, high, dtype=np.float64)
    # Ratios of the probabilities of k + 1 and k.
    steps = np.log((good - k) / (k + 1) * ((sample - k) / (bad - sample + k + 1)))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    upto = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(upto, draw.random() * upto[-1], side="right"))


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 17, shard: str = "shard",
                        slot: str = "slot") -> DataFrame:
    """``docs`` with each row's shard (from 0) and position in it."""
    spark, columns = docs.sparkSession, docs.columns
    names = [f"c{i}" for i in range(len(columns))]
    row = F.xxhash64(F.lit(seed), *names)
    plain = docs.toDF(*names).withColumn("row", row)
    n_parts = min(MOST_PARTS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(n_parts)).cast("int")
    counts = np.zeros(n_parts, np.int64)
    for p, n in plain.groupBy(part.alias("part")).count().collect():  # at most MOST_PARTS rows
        counts[p] = n
    rows = int(counts.sum())
    per_shard = max(1, min(MOST_BINS // shards, -(-rows // (shards * ROWS_PER_BIN))))
    sizes = bin_sizes(rows, shards, per_shard)
    dealt = communication_matrix(counts, sizes, seed)
    # Position of a row in its permuted part -> bin: the cumulative row of the matrix.
    limits = spark.createDataFrame(
        [(int(p), np.cumsum(dealt[p]).tolist()) for p in range(n_parts)], "part int, limits array<bigint>")
    first = np.cumsum(sizes) - sizes
    start = (first.reshape(shards, per_shard) - first.reshape(shards, per_shard)[:, :1]).ravel()
    starts = F.array(*[F.lit(int(x)) for x in start]).cast("array<bigint>")
    local = Window.partitionBy("part").orderBy(F.xxhash64("row", F.lit(2)), *names)
    inside = Window.partitionBy("bin").orderBy(F.xxhash64("row", F.lit(3)), *names)
    to_bin = F.size(F.filter("limits", lambda limit: limit < F.col("place")))
    binned = (plain.withColumn("part", part)
              .withColumn("place", F.row_number().over(local).cast("bigint"))
              .join(F.broadcast(limits), "part")  # at most MOST_PARTS rows
              .withColumn("bin", to_bin).drop("limits", "place", "part"))
    placed = binned.withColumn("at", F.row_number().over(inside).cast("bigint") - 1)
    return placed.select(*names, F.floor(F.col("bin") / per_shard).cast("int").alias("to_shard"),
                         (F.element_at(starts, F.col("bin") + 1) + F.col("at")).alias("to_slot")
                         ).toDF(*columns, shard, slot)
