"""Classes of near-identical documents by weighted minwise hashing.

A document is the bag of its shingles, runs of five words with their counts. Its
BagMinHash signature comes from Poisson processes over the discretised counts: every
shingle has one process for each of the count ranges 1, 2, 3-4, 5-8, ...; points arrive in
order of time, each belongs to one of the signature's components and to one count within
the range, and counts for the bag if the shingle occurs that often. A component keeps its
earliest point. Two signatures agree in a component with a probability equal to the
weighted Jaccard similarity of the bags (shared shingles over all, both with repeats).

Components are banded to find candidates, and every candidate is verified on the texts.
Classes are the connected components of the verified links. In each band's groups all
documents are first compared with one of them, which joins most copies without any pairs
among them. Groups whose documents are then still in different classes are compared block
against block: a task gets two blocks of texts and reports only links that join classes, so a
text travels once for each block it meets and pairs are never listed.

With the default bands, a pair at the threshold goes unseen once in 300,000 times. The
first comparison skips pairs whose whole signatures rule the similarity out, which is wrong
for one in 20,000 of such pairs; the second compares texts only.

Rules: words are separated by white space and compared exactly. A text of one to four words
is a single shingle. Equal texts are in one class, also empty ones; a text without words is
similar to no other text. Null counts as empty. Rows that repeat an id share a class. Rows
without an id get the class of their text, which is null if no row of the class has an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import mix, run_ends, slices, text_bytes, whole_groups, words
from balancekeeper.llm.components import components
from balancekeeper.llm.tables import written

COMPONENTS, ROWS, BANDS = 256, 6, 42
BLOCK_SHINGLES = 1 << 18  # about two megabytes of text
SKETCH = [f"s{i}" for i in range(COMPONENTS // 32)]
_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)


def shingles(raw: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in a row and the document of each."""
    _, _, word, at = words(raw, offsets)
    n = np.diff(at)
    doc = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(word)) - at[:-1][doc]
    keep = place < np.maximum(n - size + 1, 1)[doc]
    padded, out = np.concatenate((word, np.zeros(size, _U64))), np.zeros(len(word), _U64)
    for j in range(size):
        inside = place + j < n[doc]
        out = mix(out + _STEP) ^ np.where(inside, padded[j:j + len(word)], _U64(0))
    return mix(out)[keep], doc[keep]


def bags(shingle: np.ndarray, doc: np.ndarray):
    """Distinct (document, shingle) with counts; the first 20 of 64 bits hold the document."""
    key, count = np.unique((doc.astype(_U64) << _U64(44)) | (shingle >> _U64(20)), return_counts=True)
    return (key >> _U64(44)).astype(np.int64), key, count


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_docs: int,
               size: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures: for each document the arrival times of the components' first points."""
    first = np.full(n_docs * size, np.inf)
    total = np.bincount(doc, weights=count, minlength=n_docs)
    horizon = (np.log(size) + 4) / np.maximum(total, 1)
    todo = np.arange(len(doc))
    while len(todo):
        d, h, c = doc[todo], shingle[todo], count[todo]
        level = 0
        while len(d):
            low = 0 if level == 0 else 1 << (level - 1)
            width = max(low, 1)
            state, time, owner, most = mix(mix(h) + _U64(level)), np.zeros(len(d)), d, c
            while len(owner):
                state = mix(state + _STEP)
                time = time - np.log(((state >> _U64(11)).astype(float) + 0.5) / 2.0 ** 53) / (size * width)
                alive = time < horizon[owner]
                state, time, owner, most = state[alive], time[alive], owner[alive], most[alive]
                mark = mix(state ^ _STEP)
                part = (mark & _U64(size - 1)).astype(np.int64)
                counts = low + 1 + ((mark >> _U64(32)) % _U64(width)).astype(np.int64) <= most
                np.minimum.at(first, owner[counts] * size + part[counts], time[counts])
            level += 1
            more = c > (1 << (level - 1))
            d, h, c = d[more], h[more], c[more]
        # Rarely a component has no point yet: look further ahead for its document.
        open_docs = np.isinf(first.reshape(n_docs, size)).any(axis=1) & (total > 0)
        horizon = np.where(open_docs, horizon * 2, horizon)
        todo = np.flatnonzero(open_docs[doc])
    return first.reshape(n_docs, size)


def _sketches(size: int):
    def run(batches):
        for batch in slices(batches, "text"):
            n = batch.num_rows
            doc, key, count = bags(*shingles(*text_bytes(batch.column("text")), size))
            value = mix(signatures(doc, key << _U64(20), count, n).view(_U64))
            sketch = np.bitwise_or.reduce((value >> _U64(62)).reshape(n, len(SKETCH), 32)
                                          << (_U64(2) * np.arange(32, dtype=_U64)), axis=2)
            band = np.tile(np.arange(1, BANDS + 1, dtype=_U64), (n, 1))
            for i in range(ROWS):
                band = mix(band + _STEP) ^ value[:, i:BANDS * ROWS:ROWS]
            total = np.bincount(doc, weights=count, minlength=n).astype(np.int64)
            full = total > 0
            at = np.concatenate(([0], np.cumsum(np.where(full, BANDS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(total),
                 *(pa.array(np.where(full, sketch[:, i].view(np.int64), 0)) for i in range(len(SKETCH))),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(mix(band[full]).ravel().view(np.int64)))],
                names=["id", "digest", "n", *SKETCH, "bands"])
    return run


def _overlap(size: int, least: float):
    """Keep the pairs of texts whose shingle bags overlap enough."""
    def run(batches):
        for batch in slices(batches, "text_a", also="text_b"):
            n = batch.num_rows
            (da, ka, ca), (db, kb, cb) = (bags(*shingles(*text_bytes(batch.column(c)), size))
                                          for c in ("text_a", "text_b"))
            _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
            shared = np.bincount(da[ia], weights=np.minimum(ca[ia], cb[ib]), minlength=n)
            both = np.bincount(da, weights=ca, minlength=n) + np.bincount(db, weights=cb, minlength=n) - shared
            good = pa.array((both > 0) & (shared >= least * both - 1e-9))
            yield batch.select(["a", "b"]).filter(good)
    return run


def _links_between_classes(size: int, least: float):
    """Links that join the classes of each cell; rows come by cell and class.

    A link between classes that earlier links of the cell have joined would change nothing
    and is left out, so a cell yields fewer links than it has classes.
    """
    def run(batches):
        for part in whole_groups(batches, "cell"):
            n = part.num_rows
            doc, key, count = bags(*shingles(*text_bytes(part.column("text")), size))
            known, unit = np.unique(key & _U64((1 << 44) - 1), return_inverse=True)
            at = np.searchsorted(doc, np.arange(n + 1))
            total = np.bincount(doc, weights=count, minlength=n)
            cell_end, class_end = (run_ends(*(part.column(c) for c in keys))
                                   for keys in (("cell",), ("cell", "component")))
            cell_start = np.searchsorted(cell_end, cell_end)
            joined = class_end.copy()  # rows of a cell with equal numbers are in one class by now
            mine, a, b = np.zeros(len(known), np.int64), [], []
            for i in np.flatnonzero(class_end < cell_end):
                own, start, end = slice(at[i], at[i + 1]), class_end[i], cell_end[i]
                rest = slice(at[start], at[end])
                mine[unit[own]] = count[own]
                shared = np.add.reduceat(np.minimum(mine[unit[rest]], count[rest]), at[start:end] - at[start])
                mine[unit[own]] = 0
                found = start + np.flatnonzero((joined[start:end] != joined[i]) & (
                    shared >= least * (total[i] + total[start:end] - shared) - 1e-9))
                if len(found):
                    others, first = np.unique(joined[found], return_index=True)
                    a.append(np.full(len(first), i))
                    b.append(found[first])
                    cell = joined[cell_start[i]:end]
                    cell[np.isin(cell, others)] = joined[i]
            if a:
                digest = part.column("digest")
                yield pa.RecordBatch.from_arrays([digest.take(pa.array(np.concatenate(x))) for x in (a, b)],
                                                 names=["a", "b"])
    return run


def _cells(placed: DataFrame) -> DataFrame:
    """(cell, component, digest): texts of one band group and different classes meet in a cell.

    A group is cut into blocks, those of its largest class apart from the others. Every block
    of the largest class meets every other block, and the others meet each other; blocks of the
    largest class never meet, however large it is. Groups of the same texts count once.
    """
    same = [F.bit_xor(F.xxhash64("digest", F.lit(seed))).alias(f"h{seed}") for seed in (0, 1)]
    groups = (placed.groupBy("band", "component").agg(F.sum("n").alias("n"), *same)
              .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                   F.max("n").alias("inner"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("classes"),
                                   F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1"))
              .filter("classes > 1").groupBy("h0", "h1")
              .agg(F.min_by(F.struct("band", "main", "inner", "all"), "band").alias("g")).select("g.*"))
    inner_blocks, outer_blocks = (F.ceil(n / BLOCK_SHINGLES).cast("int")
                                  for n in (F.col("inner"), F.col("all") - F.col("inner")))
    is_inner = F.col("component") == F.col("main")
    own = F.pmod(F.xxhash64("digest", F.lit(2)), F.when(is_inner, inner_blocks).otherwise(outer_blocks)).cast("int")
    apart = placed.join(groups, "band").select(
        "band", "component", "digest", is_inner.alias("is_inner"), own.alias("own"),
        F.sequence(F.lit(0), inner_blocks - 1).alias("inner"), F.sequence(F.lit(0), outer_blocks - 1).alias("outer"))
    cell = lambda kind, i, j: F.xxhash64("band", F.lit(kind), i, j)
    own = F.col("own")
    met = F.when(F.col("is_inner"), F.transform("outer", lambda j: cell(0, own, j))).otherwise(F.concat(
        F.transform("inner", lambda i: cell(0, i, own)),
        F.transform(F.filter("outer", lambda j: j != own), lambda j: cell(1, F.least(own, j), F.greatest(own, j)))))
    return apart.select(F.explode(met).alias("cell"), "component", "digest")


def _may_be_similar(least: float) -> Column:
    """Whether two sketches and text lengths (of aliases l and r) allow the similarity."""
    wrong = F.lit(0)
    for s in SKETCH:
        x = F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))
        wrong = wrong + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    p = (1 - least) * 0.75  # two bits of a component also agree by chance
    most = COMPONENTS * p + 4 * (COMPONENTS * p * (1 - p)) ** 0.5
    return ((F.least("l.n", "r.n") >= F.greatest("l.n", "r.n") * F.lit(least) - 1e-6) & (wrong <= F.lit(most)))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8,
                size: int = 5) -> DataFrame:
    """(key, class_id, kept) for every row: the smallest key of its class, and whether it is this row's."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), whole.alias("text"),
                       F.unhex(F.sha2(F.encode(whole, "UTF-8"), 256)).alias("digest"))
    kind = rows.schema["id"].dataType.simpleString()
    sketch_schema = ", ".join([f"id {kind}, digest binary, n bigint", *(f"{s} bigint" for s in SKETCH),
                               "bands array<bigint>"])
    # Equal texts have equal sketches, so they become one row here and are compared once.
    texts = written(rows.select("id", "digest", "text").mapInArrow(_sketches(size), sketch_schema)
                    .groupBy("digest", "n", *SKETCH, "bands").agg(F.min("id").alias("id")), "sketches")
    bands = texts.select("digest", "n", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("digest").alias("first"), F.count(F.lit(1)).alias("members"))
                     .filter("members > 1").select("band", "first"), "shared-bands")
    members = written(bands.join(shared, "band"), "band-members")
    involved = members.select("digest").distinct()
    # One row per distinct text of a candidate; the only time that all texts move.
    bodies = written(rows.select("digest", "text").join(involved, "digest", "left_semi")
                     .dropDuplicates(["digest"]), "candidate-texts")
    sketches = texts.select("digest", "n", *SKETCH)

    star = (members.filter("digest != first").select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
            .join(sketches.alias("l"), F.col("a") == F.col("l.digest"))
            .join(sketches.alias("r"), F.col("b") == F.col("r.digest"))
            .filter(_may_be_similar(least)).select("a", "b"))
    links = written(star.join(bodies.toDF("b", "text_b"), "b").join(bodies.toDF("a", "text_a"), "a")
                    .select("a", "b", "text_a", "text_b")
                    .mapInArrow(_overlap(size, least), "a binary, b binary"), "first-links")
    # Groups whose documents are not all in one class yet: compare across classes.
    classes = components(links).withColumnRenamed("id", "digest")
    placed = written(members.join(classes, "digest", "left")
                     .select("band", "digest", "n", F.coalesce("component", "digest").alias("component")), "placed")
    across = (_cells(placed).join(bodies, "digest").repartition("cell").sortWithinPartitions("cell", "component")
              .mapInArrow(_links_between_classes(size, least), "a binary, b binary"))
    links = links.union(written(across, "more-links"))
    named = (texts.select("digest", "id").join(components(links).withColumnRenamed("id", "digest"), "digest", "left")
             .select("digest", "id", F.coalesce("component", "digest").alias("component")))
    names = named.groupBy("component").agg(F.min("id").alias("class_id"))
    by_text = written(named.join(names, "component").select("digest", "class_id"), "text-classes")
    return (rows.select("id", "digest").join(by_text, "digest")
            .select(F.col("id").alias(key), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """The documents with the smallest key of each class, with their own columns."""
    kept = near_copies(docs, key, text, least).filter("kept").select(F.col(key).alias("kept_key")).distinct()
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    return (plain.join(kept, F.col(names[docs.columns.index(key)]).eqNullSafe(F.col("kept_key")), "left_semi")
            .toDF(*docs.columns))
