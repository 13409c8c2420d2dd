"""Prepare a corpus for training: filter, deduplicate twice, mix and pack.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept and
returns documents with the same columns; the last returns packed sequences. ``run`` writes
every step's result to the shared folder before the next reads it, so a lost executor never
repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancekeeper.llm import digest_index, jobs, mixing, near_copies, packing, toxicity
from balancekeeper.llm.tables import written
from balancekeeper.llm.tokens import tokenizer_file
from balancekeeper.runtime import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return digest_index.drop_exact_copies(docs, jobs.new_digest_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-identical texts."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated towards the sources' target weights, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
