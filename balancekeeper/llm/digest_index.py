"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's
SHA-256. A batch of documents is reduced to one row per text, compared with the index by
a sort-merge anti-join that reads the index bucket by bucket without moving it, and its
new texts are appended. The decision on a document is then a lookup of its digest.

Rules: texts are equal when their UTF-8 bytes are; null counts as the empty text. A text
that an earlier batch brought keeps that batch's row. Within a batch the row with the
greatest id stays; rows without an id stay only where no row of the text has one. Rows
that repeat an id and its text are copies of each other like any others. Adding a batch
again changes nothing and gives the same decisions, so a failed job can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIGEST, KEPT, COPIES = "text_digest", "keep_id", "group_size"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes, as lowercase hex; null is the empty text."""
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


class DigestIndex:
    """The index table ``name``, stored under ``path``.

    ``buckets`` is fixed when the index is first written; choose it so that one bucket of
    the final index fits a task comfortably. Opening an existing folder in a new session
    registers the table again with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64,
                 id_type: str = "bigint"):
        self.spark, self.name, self.path, self.buckets = spark, name, path, int(buckets)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name}
                ({DIGEST} STRING, {KEPT} {id_type}, {COPIES} BIGINT)
            USING parquet
            CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS
            LOCATION '{path}'""")

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Append the texts of ``docs`` that the index does not know yet."""
        batch = (docs.select(text_digest(text).alias(DIGEST), F.col(key).alias(KEPT))
                 .groupBy(DIGEST).agg(F.max(KEPT).alias(KEPT), F.count(F.lit(1)).alias(COPIES)))
        known = self.spark.table(self.name).select(DIGEST)
        new = batch.hint("merge").join(known.hint("merge"), DIGEST, "left_anti")
        (new.repartition(self.buckets, DIGEST)
            .write.bucketBy(self.buckets, DIGEST).sortBy(DIGEST)
            .format("parquet").option("path", self.path).mode("append").saveAsTable(self.name))

    def decisions(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs`` with the digest, the id that stays, the size of its group in the batch
        that brought the text, and ``is_kept``.

        The index is read as plain files here, so both sides are shuffled and Spark can
        split the partition of a text that a large share of the documents repeats.
        """
        index = self.spark.read.schema(self.spark.table(self.name).schema).parquet(self.path)
        rows = docs.withColumn(DIGEST, text_digest(text))
        found = rows.join(index, DIGEST, "left")
        return found.withColumn("is_kept", F.col(key).eqNullSafe(F.col(KEPT)))


def drop_exact_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The documents whose text is new and whose row stays, with their own columns only.

    Rows that repeat both the id and the text of the row that stays are reduced to one.
    """
    columns = docs.columns
    index.add(docs, key, text)
    names = [f"c{i}" for i in range(len(columns))]
    plain = docs.toDF(*names)
    id_name, text_name = names[columns.index(key)], names[columns.index(text)]
    kept = index.decisions(plain, id_name, text_name).filter("is_kept")
    return kept.dropDuplicates([DIGEST]).select(*names).toDF(*columns)
