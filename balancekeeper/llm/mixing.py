"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture divided by its
share of the input, both in characters. Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at hash-seeded uniform
numbers, and the copies are shuffled globally. The draw depends only on the seed, the
document and its source, so a lost task repeats it exactly.

Rules: a null source is a source of its own. Without ``weights`` a source's share is its
size to the power ``flatten`` (1 keeps the input's mixture, 0 makes all sources equal).
Sources without a weight, or of size 0, get the rate 0 and 1 respectively. Null texts have
size 0. Rows equal in all columns draw alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancekeeper.llm.tables import written

# A rate is split into draws with a mean of at most this, whose distribution function
# reaches 1 in double precision well within MOST steps.
MEAN, MOST = 4.0, 40


def source_rates(docs: DataFrame, source: str = "source", text: str = "text",
                 weights: dict | None = None, flatten: float = 0.7) -> DataFrame:
    """(source, size, rate): the mean number of copies of each source's documents."""
    sizes = (docs.groupBy(F.col(source).alias("source"))
             .agg(F.sum(F.length(F.coalesce(F.col(text), F.lit("")))).cast("double").alias("size")))
    if weights is None:
        share = F.when(F.col("size") > 0, F.pow(F.col("size"), F.lit(float(flatten)))).otherwise(0.0)
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    sizes = sizes.withColumn("share", share)
    whole = Window.partitionBy(F.lit(0))  # one row per source
    rate = F.when(F.col("size") > 0, F.try_divide(F.col("share") * F.sum("size").over(whole),
                                                  F.sum("share").over(whole) * F.col("size")))
    return sizes.select("source", "size", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, ..., MOST as an array."""
    terms = [F.exp(-mean + F.lit(float(k)) * F.ln(mean) - F.lit(math.lgamma(k + 1)))
             for k in range(MOST + 1)]
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all"))
    return F.aggregate(F.array(*terms), start,
                       lambda acc, t: F.struct((acc["sum"] + t).alias("sum"),
                                               F.concat(acc["all"], F.array(acc["sum"] + t)).alias("all")),
                       lambda acc: acc["all"])


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text",
                weights: dict | None = None, flatten: float = 0.7, seed: int = 17,
                copy: str | None = None) -> DataFrame:
    """The mixed documents in random order, with the columns of ``docs``.

    ``copy`` names an additional column that numbers a document's copies from 0.
    """
    columns = docs.columns
    names = [f"c{i}" for i in range(len(columns))]
    plain = docs.toDF(*names)
    s, t = names[columns.index(source)], names[columns.index(text)]
    draws = F.greatest(F.ceil(F.col("rate") / F.lit(MEAN)).cast("int"), F.lit(1))
    rates = written(source_rates(plain, s, t, weights, flatten)
                    .filter("rate > 0")
                    .withColumn("draws", draws)
                    .select(F.col("source").alias("mix_source"), "draws",
                            _distribution(F.col("rate") / F.col("draws")).alias("steps")), "source-rates")
    identity = F.xxhash64(F.lit(seed), *[F.col(n) for n in names])

    def uniform(j: Column) -> Column:
        return (F.pmod(F.xxhash64(F.col("mix_row"), j), F.lit(1 << 53)) + F.lit(0.5)) / F.lit(float(1 << 53))

    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda acc, j: acc + F.size(F.filter(F.col("steps"), lambda step: step < uniform(j))))
    copies = (plain.withColumn("mix_row", identity)
              .join(rates, F.col(s).eqNullSafe(F.col("mix_source")))
              .withColumn("mix_count", count)
              .filter("mix_count > 0")
              .withColumn("mix_copy", F.explode(F.sequence(F.lit(0), F.col("mix_count") - 1)))
              .select(*names, "mix_copy", F.xxhash64(F.lit(seed + 1), "mix_row", "mix_copy").alias("mix_order")))
    mixed = copies.repartition("mix_order").sortWithinPartitions("mix_order")
    if copy:
        return mixed.select(*names, "mix_copy").toDF(*columns, copy)
    return mixed.select(*names).toDF(*columns)
