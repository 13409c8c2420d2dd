"""How the sources of a corpus differ in their words, exactly and over all texts.

Terms are cut and counted batch by batch, so what travels is a row per term, source and batch, not
per occurrence. One exchange by language and term then brings the counts of all sources together.

For every (lang, source) group, ``term_shares`` gives the terms that the source uses more than its
language does, and ``source_distances`` its distance from every other source of the language.
Shares are smoothed whole numbers (parts of 10^9) and all arithmetic is exact.

Rules: null texts, languages and sources are ''. A term is a run of ASCII letters and non-ASCII
characters; only ASCII letters lose their case. A language keeps the terms that at least
``least_documents`` of its rows hold. Every row is a document, also if its id repeats. Groups
without terms take part with a smoothed share in each term. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import lower_case, slices, text_bytes
from balancekeeper.llm.tables import written

PARTS = 1_000_000_000
COUNT_BYTES = 8 << 20
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
# Letters in lower case and the bytes of non-ASCII characters; every other byte parts terms.
_TERM_BYTES = lower_case(np.arange(256, dtype=np.uint8))
_TERM_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def _cut(texts: pa.Array) -> pa.Array:
    """The terms of each text as a list, which may also hold empty strings."""
    raw, at = text_bytes(texts)
    at = at.astype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(at), pa.py_buffer(_TERM_BYTES[raw])]))


def _count_terms(batches):
    """Per batch, group and term: its occurrences and the documents that hold it."""
    for batch in slices(batches, "text", COUNT_BYTES):
        terms = _cut(batch.column("text"))
        count = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
        flat = terms.flatten().dictionary_encode()
        n = len(flat.dictionary)
        if not n:
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        pair, times = np.unique(np.repeat(np.arange(len(count)), count) * n + flat.indices.to_numpy(), return_counts=True)
        doc, term = np.divmod(pair, n)
        real = term != pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
        doc, term, times = doc[real], term[real], times[real]
        if not len(doc):
            continue
        order = np.argsort(group[doc] * n + term, kind="stable")
        doc, term = doc[order], term[order]
        new = np.ones(len(order), bool)
        new[1:] = (term[1:] != term[:-1]) | (group[doc[1:]] != group[doc[:-1]])
        first = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(doc[first])), batch.column("source").take(pa.array(doc[first])),
             flat.dictionary.take(pa.array(term[first])), pa.array(np.add.reduceat(times[order], first)),
             pa.array(np.diff(np.append(first, len(order))))],
            names=["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_documents: int = 3, text: str = "text") -> DataFrame:
    """(lang, term, by_source, all_n): every term that its language keeps, with its count ``n`` in each source."""
    if least_documents < 1:
        raise ValueError("least_documents must be at least 1")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                         for c, a in (("lang", "lang"), ("source", "source"), (text, "text"))])
    # Batches are counted already, so both groupings run behind this one exchange.
    counts = (rows.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("by_source"), F.sum("n").alias("all_n"), F.sum("docs").alias("docs")
    ).filter(F.col("docs") >= least_documents).drop("docs")


def term_counts(docs: DataFrame, least_documents: int = 3, text: str = "text") -> DataFrame:
    """(lang, source, term, n): occurrences of every term that its language keeps."""
    return kept_terms(docs, least_documents, text).select("lang", "term", F.inline("by_source")).select(
        "lang", "source", "term", "n")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)), in whole numbers of any size."""
    def divided(kind: str) -> Column:
        below = F.nullif((total + terms).cast(kind), F.lit(0).cast(kind))
        return F.call_function("div", (count + 1).cast(kind) * F.lit(PARTS).cast(kind), below)
    # Larger counts overflow 64 bits; decimals are exact too, but slow.
    return F.when(count < 9_000_000_000, divided("bigint")).otherwise(divided("decimal(19,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q), which fits 64 bits for shares."""
    return F.call_function("div", (p - q) * (p - q), q)


class SourceTerms:
    """Counts of a corpus, from which both reports follow.

    Every kept term is one row with its count in each source, so comparing the sources of a
    term takes no join. The row grows with the number of sources, not with the corpus.
    """

    def __init__(self, docs: DataFrame, least_documents: int = 3, text: str = "text"):
        self.terms = written(kept_terms(docs, least_documents, text), "kept-terms")
        langs = self.terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_n").alias("all_total"))
        own = (self.terms.select("lang", F.inline("by_source")).groupBy("lang", "source")
               .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held")))
        groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        zero = F.lit(0).cast("long")
        groups = groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "held", "terms", "all_total")])
        self.groups = written(groups.withColumn("p0", F.coalesce(_share(zero, F.col("total"), F.col("terms")), F.lit(1))),
                              "term-groups")
        self.shares = self.terms.select("lang", "term", "all_n", "by_source", F.inline("by_source")).join(
            self.groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    def term_shares(self, most: int | None = 200) -> DataFrame:
        """(lang, source, item, value, rank): terms with a greater share in the source than in its language."""
        terms = (self.shares.withColumn("q", _share(F.col("all_n"), F.col("all_total"), F.col("terms"))).filter("p > q")
                 .select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")))
        ranked = _ranked(terms)
        return ranked.filter(F.col("rank") <= most) if most else ranked

    def source_distances(self) -> DataFrame:
        """(lang, source, item, value, rank): every other source of the language, the farthest first.

        The value sums the gap of all kept terms. Terms that neither source holds have equal gaps, and
        those that one holds depend on its count alone; only terms of both sources are compared.
        """
        a, b = (self.groups.select("lang", F.col("source").alias(s), F.col("held").alias(f"held_{s}"),
                                   F.col("p0").alias(f"zero_{s}"), *(["terms"] if s == "a" else [])) for s in "ab")
        pairs = a.join(b, "lang").filter("a <> b")
        p0, q0 = F.col("zero_a"), F.col("zero_b")
        neither = pairs.select("lang", "a", "b", (F.col("terms") - F.col("held_a") - F.col("held_b")).alias("n"),
                               _gap(p0, q0).alias("gap"))
        alike = written(self.shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n")), "equal-shares")
        one = [pairs.join(alike.withColumnRenamed("source", s), ["lang", s]).select(
            "lang", "a", "b", "n", gap.alias("gap"))
            for s, gap in (("a", _gap(F.col("p"), q0)), ("b", _gap(p0, F.col("p"))))]
        others = self.groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"),
                                    F.col("p0").alias("zero_b"))
        both = (self.shares.select("lang", F.col("source").alias("a"), "terms", F.col("p").alias("p_a"),
                                   F.col("p0").alias("zero_a"), F.inline("by_source").alias("b", "n_b"))
                .filter("a <> b").join(others, ["lang", "b"])
                .withColumn("p_b", _share(F.col("n_b"), F.col("total_b"), F.col("terms"))))
        p, q = F.col("p_a"), F.col("p_b")
        both = both.select("lang", "a", "b", F.lit(1).cast("long").alias("n"),
                           (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)).alias("gap"))
        summed = neither.union(one[0]).union(one[1]).union(both).groupBy("lang", "a", "b").agg(
            F.sum(F.col("n") * F.col("gap")).alias("value"))
        return _ranked(summed.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"))


def _ranked(rows: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best))
