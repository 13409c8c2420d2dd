"""Toxicity from document labels by multiple-instance learning.

Only whole documents are labelled, but toxicity sits in sentences. Each sentence gets a
probability from its words by a logistic model, and the document's probability is their
noisy-or: it is toxic unless every sentence is clean. Fitting this to the document labels
teaches the sentence model which sentences offend, so it can point to them later.

The model is fitted on a bounded sample of labelled documents (``most_documents``), from
which the tasks return only the known words of each sentence. Scoring reads every whole
text in one pass without a shuffle.

Rules: words are runs of letters and digits, and ASCII case does not count. Sentences end
at ``.``, ``!``, ``?`` or a line break. A null or empty text scores like a document without
known words. Without a labelled document of either kind, every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import slices, text_bytes, words
from balancekeeper.llm.tables import written

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord("!"), ord("?"), ord("\n")]] = True


@dataclass
class ToxicityModel:
    """Hashes of the known words in ascending order, their weights and the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(column: pa.Array, vocabulary: np.ndarray):
    """Known words of a column of texts: (document, sentence, word, begin and end of each sentence)."""
    raw, offsets = text_bytes(column)
    start, _, code, at = words(raw, offsets, letters_only=True)
    doc = np.repeat(np.arange(len(column)), np.diff(at))
    stops = np.union1d(np.flatnonzero(_STOP[raw]) + 1, offsets)
    sentence = np.searchsorted(stops, start, side="right") - 1
    word = np.searchsorted(vocabulary, code)
    known = vocabulary[np.minimum(word, len(vocabulary) - 1)] == code if len(vocabulary) else np.zeros(len(code), bool)
    return doc[known], sentence[known], word[known], stops, offsets


def _word_sets(batches):
    """The distinct words of each document with its label, for counting."""
    for batch in slices(batches, "text"):
        raw, offsets = text_bytes(batch.column("text"))
        _, _, code, at = words(raw, offsets, letters_only=True)
        label = batch.column("label").to_numpy(zero_copy_only=False)
        sets = [np.unique(code[a:b]) for a, b in zip(at[:-1], at[1:])]
        flat = np.concatenate(sets) if sets else code[:0]
        toxic = np.repeat(label, [len(s) for s in sets])
        word, which = np.unique(flat, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(word.view(np.int64)), pa.array(np.bincount(which, minlength=len(word)).astype(np.int64)),
             pa.array(np.bincount(which, weights=toxic, minlength=len(word)).astype(np.int64))],
            names=["word", "n", "n_toxic"])


def _instances(vocabulary: np.ndarray):
    def run(batches):
        for batch in slices(batches, "text"):
            doc, sentence, word, _, _ = _sentences(batch.column("text"), vocabulary)
            at = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            offsets = pa.array(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(sentence.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(word.astype(np.int32)))],
                names=["label", "sentence", "word"])
    return run


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_noisy_or(label: np.ndarray, doc: np.ndarray, sentence: np.ndarray, word: np.ndarray, n_words: int,
                 rounds: int = 300, rate: float = 0.1, penalty: float = 2e-4) -> tuple[np.ndarray, float]:
    """Word weights and bias that explain the labels; ``sentence`` numbers count over all documents.

    Sentences without known words count as clean. Full-batch Adam from a clean start.
    """
    sentences, which = np.unique(sentence, return_inverse=True)
    owner = np.zeros(len(sentences), np.int64)
    owner[which] = doc
    weights, bias = np.zeros(n_words), -4.0
    first, second = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for step in range(1, rounds + 1):
        p = _sigmoid(np.bincount(which, weights=weights[word], minlength=len(sentences)) + bias)
        clean = np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(label))
        toxic = np.clip(1 - np.exp(clean), 1e-6, 1 - 1e-9)
        # d(log likelihood)/d(score of a sentence) = p * (label / toxic - 1)
        slope = p * (label / toxic - 1)[owner]
        gradient = np.append(np.bincount(word, weights=slope[which], minlength=n_words), slope.sum()) / len(label)
        gradient[:-1] -= penalty * np.sign(weights)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_documents: int = 12_000, most_words: int = 2_000, least_documents: int = 5) -> ToxicityModel:
    """Fit the model to the documents whose ``key`` has the label 0 or 1 in ``labels``.

    At most ``most_documents`` labels are used, chosen by a hash of the key. The vocabulary
    holds the words of at least ``least_documents`` of these documents whose presence tells
    most about the label, at most ``most_words``.
    """
    sample = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & F.col("id").isNotNull())
              .orderBy(F.xxhash64("id"), "id", "label").limit(most_documents))
    rows = written(docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                   .join(F.broadcast(sample), "id")  # at most most_documents rows
                   .select("text", "label"), "labelled-texts")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total or toxic in (0, total):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    base = toxic / total
    with_word, share = F.col("n"), F.col("n_toxic") / F.col("n")
    # How far the toxic share among a word's documents lies from the usual, in standard errors.
    signal = F.abs(share - F.lit(base)) * F.sqrt(with_word) / F.lit((base * (1 - base)) ** 0.5)
    chosen = (rows.mapInArrow(_word_sets, "word bigint, n bigint, n_toxic bigint")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
              .filter(with_word >= least_documents)
              .orderBy(signal.desc(), "word").limit(most_words).select("word").toArrow())
    vocabulary = np.sort(chosen["word"].to_numpy().astype(np.int64).view(np.uint64))
    found = (rows.mapInArrow(_instances(vocabulary), "label int, sentence array<int>, word array<int>")
             .toArrow().combine_chunks())
    labels = found["label"].to_numpy().astype(float)
    lists = [x for x in found["word"].chunks]
    size = np.concatenate([np.diff(x.offsets.to_numpy()) for x in lists]) if lists else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(labels)), size)
    flat = lambda name: np.concatenate([x.flatten().to_numpy() for x in found[name].chunks] or [np.zeros(0, np.int32)])
    sentence = doc.astype(np.int64) << 31 | flat("sentence")
    weights, bias = fit_noisy_or(labels, doc, sentence, flat("word").astype(np.int64), len(vocabulary))
    return ToxicityModel(vocabulary, weights, bias)


def _score(model: ToxicityModel, key_names: list[str], text: str, threshold: float):
    def run(batches):
        for batch in slices(batches, text):
            doc, sentence, word, stops, offsets = _sentences(batch.column(text), model.vocabulary)
            found, which = np.unique(sentence, return_inverse=True)
            owner = np.zeros(len(found), np.int64)
            owner[which] = doc
            p = _sigmoid(np.bincount(which, weights=model.weights[word], minlength=len(found)) + model.bias)
            clean = np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=batch.num_rows)
            bad = np.flatnonzero(p >= threshold)
            at = np.searchsorted(owner[bad], np.arange(batch.num_rows + 1)).astype(np.int32)
            base = offsets[owner[bad]]
            spans = pa.StructArray.from_arrays(
                [pa.array((stops[found[bad]] - base).astype(np.int64)),
                 pa.array((stops[np.minimum(found[bad] + 1, len(stops) - 1)] - base).astype(np.int64)),
                 pa.array(p[bad])], names=["start", "end", "score"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in key_names), pa.array(1 - np.exp(clean)),
                 pa.ListArray.from_arrays(pa.array(at), spans)], names=[*key_names, "score", "offending"])
    return run


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          threshold: float = 0.5) -> DataFrame:
    """Columns ``keep``, the document's ``score`` and its ``offending`` sentences.

    Sentences are given as byte ranges of the UTF-8 text with their own scores, for those
    that reach ``threshold``.
    """
    names = [f"k{i}" for i in range(len(keep))]
    source = names[keep.index(text)] if text in keep else "text"
    rows = docs.select(*[F.col(k).alias(n) for k, n in zip(keep, names)],
                       *([] if text in keep else [F.col(text).alias("text")]))
    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in names]
    scored = rows.mapInArrow(_score(model, names, source, threshold), ", ".join(
        [*kinds, "score double", "offending array<struct<start: bigint, end: bigint, score: double>>"]))
    return scored.toDF(*keep, "score", "offending")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    scored = score(docs, model, text, keep=tuple(docs.columns)).toDF(*names, "toxicity_score", "toxicity_spans")
    return scored.filter(F.col("toxicity_score") < threshold).select(*names).toDF(*docs.columns)
