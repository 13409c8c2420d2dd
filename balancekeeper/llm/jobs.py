"""Jobs that apply the operators to the tables ``documents``, ``labels`` and ``embeddings``
of a data folder. Each takes ``(spark, data_dir)`` and returns one row per document,
vector or packed piece, with digests in place of long outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancekeeper.llm import (digest_index, mixing, near_copies, packing, personal_data, repeated_bytes,
                               repeated_passages, shards, source_terms, target_sampling, token_files, toxicity,
                               vector_links)
from balancekeeper.llm.tokens import tokenizer_file
from balancekeeper.runtime import job_dir, table_path

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learned."""
    return F.pmod(F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = _table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and locate its offending sentences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into shards of equal row counts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    placed = shards.shuffle_into_shards(docs, SHARDS)
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return placed.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"),
                         F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def new_digest_index(spark: SparkSession) -> digest_index.DigestIndex:
    """An empty index in a new folder of the session's shared folder."""
    path = job_dir(spark, "digest-index")
    return digest_index.DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row with its text stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    index = new_digest_index(spark)
    index.add(docs)
    return index.decisions(docs).select(
        "doc_id", "keep_id", "group_size", F.col("is_kept").alias("kept"),
        F.col(digest_index.DIGEST).alias("text_sha256"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every document's place and checksum back."""
    path = job_dir(spark, "token-files")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), copy="copy")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens; one row per piece."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=False)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the embeddings of each label that point in nearly the same direction."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near-identical documents."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place of the corpus holds."""
    return repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that also start in an earlier document."""
    cut = repeated_bytes.drop_repeated_bytes(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document, with counts and a digest of the certain spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: its distance from the other sources of its language, and its own typical terms."""
    terms = source_terms.SourceTerms(_table(spark, data_dir, "documents"))
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, rows in (("pair", terms.source_distances()), ("term", terms.term_shares()))]
    return parts[0].union(parts[1])


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts the likeliest."""
    drawn = target_sampling.importance_draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
