"""Links between similar vectors: a subspace pigeonhole join in tiles.

Unit vectors with a cosine of at least ``c`` lie within the squared distance ``2 - 2c``.
After a random rotation the coordinates are cut into blocks. If two vectors are that close,
then in at least one block their squared distance is within the block's share of the
budget, in proportion to its width. So each block is joined alone, and the union of these
candidates is then verified exactly in double precision. Nothing is missed.

The vectors of a label are dealt into tiles of bounded size, and each pair of tiles meets in
one group. There a block is joined by matrix products over runs of vectors that are sorted
by the block's first coordinate and lie no further apart in it than the block's radius. The
number of comparisons is still quadratic in a label's different vectors, but each costs
about a nanosecond. A group reports no pairs, only each vector's number of links and one
vector that its links reach, so large groups of similar vectors stay small.

Rules: vectors link only if their labels are equal and not null and their lengths agree.
Vectors that are null, empty or zero or hold null or non-finite components link with
nothing. Equal vectors link with each other; they are compared once and counted as often
as they occur. Rows that repeat an id count as separate vectors of that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancekeeper.llm.components import components
from balancekeeper.llm.tables import written

WIDTH = 16  # coordinates in a block
TILE = 4096  # vectors in a tile, about
RUN = 256  # vectors compared at once with a tile


def _candidates(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``x`` and ``y``, rotated unit vectors, are close in at least one block."""
    near = np.zeros((len(x), len(y)), bool)
    d = x.shape[1]
    for low in range(0, d, WIDTH):
        a, b = x[:, low:low + WIDTH], y[:, low:low + WIDTH]
        budget = (2 - 2 * cosine) * a.shape[1] / d + 1e-5  # room for single precision
        i, j = np.argsort(a[:, 0]), np.argsort(b[:, 0])
        a, b = a[i], b[j]
        # |a - b|^2 <= budget, put as one product.
        half_a, half_b = (a * a).sum(1, keepdims=True) / 2, (b * b).sum(1, keepdims=True) / 2
        left = np.hstack([a, -half_a, np.ones_like(half_a)]).astype(np.float32)
        right = np.hstack([b, np.ones_like(half_b), -half_b]).astype(np.float32)
        for s in range(0, len(a), RUN):
            run = a[s:s + RUN, 0]
            first, end = np.searchsorted(b[:, 0], [run[0] - budget ** 0.5, run[-1] + budget ** 0.5])
            hits = np.flatnonzero(left[s:s + RUN] @ right[first:end].T >= -budget / 2)
            if len(hits):
                near[i[s + hits // (end - first)], j[first + hits % (end - first)]] = True
    return near


def _verify(near: np.ndarray, x: np.ndarray, y: np.ndarray, cosine: float) -> None:
    """Keep the candidates whose cosine, in double precision, reaches the limit."""
    def norm(v):
        return np.sqrt(np.add.accumulate(v * v, axis=1)[:, -1])
    norm_x, norm_y = norm(x), norm(y)
    for s in range(0, len(x), RUN):
        rows = s + np.flatnonzero(near[s:s + RUN].any(1))
        columns = np.flatnonzero(near[rows].any(0))
        if not len(columns):
            continue
        at = np.ix_(rows, columns)
        found = (x[rows] @ y[columns].T) / (norm_x[rows, None] * norm_y[columns])
        # Products may be summed in any order; at the limit itself the plain order decides.
        u, v = np.nonzero(near[at] & (np.abs(found - cosine) < 1e-12))
        found[u, v] = np.add.accumulate(x[rows[u]] * y[columns[v]], axis=1)[:, -1] / (norm_x[rows[u]] * norm_y[columns[v]])
        near[at] &= found >= cosine


def _reached(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, a row that their links reach, or -1."""
    row, column = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for start in np.flatnonzero(near.any(1)):
        if row[start] >= 0:
            continue
        row[start], front = start, np.array([start])
        while len(front):
            new = np.flatnonzero(near[front].any(0) & (column < 0))
            column[new] = start
            front = np.flatnonzero(near[:, new].any(1) & (row < 0))
            row[front] = start
    return row, column


def _compare_tiles(cosine: float, seed: int):
    """The links within a pair of tiles: (node, m, reached) for each vector that has any."""
    rotations = {}

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        second = group["second"].to_numpy()
        d = group["size"][0].as_py()
        vectors = pc.list_flatten(group["vector"]).to_numpy().astype(np.float64).reshape(-1, d)
        if d not in rotations:
            rotations[d] = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, d)))[0]
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotations[d]
        own = group["tile"][0].as_py() == group["other"][0].as_py()
        a = np.flatnonzero(~second)
        b = a if own else np.flatnonzero(second)
        near = _candidates(units[a], units[b], cosine)
        if own:
            np.fill_diagonal(near, False)
        _verify(near, vectors[a], vectors[b], cosine)
        # Within one tile a row and the column of the same vector belong together.
        n, (row, column) = group["n"].to_numpy(), _reached(near | np.eye(len(a), dtype=bool) if own else near)
        ends = [(a, near, n[b], row)] if own else [(a, near, n[b], row), (b, near.T, n[a], column)]
        out = []
        for at, links, weights, to in ends:
            some = np.flatnonzero(links.any(1))
            m = np.array([weights[links[i]].sum() for i in some], np.int64)
            out.append(pa.table({"node": group["node"].take(pa.array(at[some])), "m": m,
                                 "reached": group["node"].take(pa.array(a[to[some]]))}))
        return pa.concat_tables(out)
    return run


def _norm(v: str):
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.93, seed: int = 17) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    key that links reach, and ``kept`` marks the row that bears it.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & (
        F.coalesce(_norm("vector"), F.lit(0.0)) > 0)
    groups = written(rows.filter(usable).groupBy("label", "vector")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    # A vector is known by the smallest id that bears it; ids that bear several get a number each.
    groups = groups.withColumn("node", F.struct("id", F.xxhash64("label", "vector").alias("hash")))
    kind = groups.schema["node"].dataType
    sized = groups.withColumn("size", F.size("vector"))
    tiles = sized.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE)).cast("int").alias("tiles"))
    dealt = (sized.join(tiles, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "size", F.least("own", "met").alias("tile"), F.greatest("own", "met").alias("other"),
                     (F.col("own") > F.col("met")).alias("second"), "node", "n", "vector"))
    links = written(dealt.groupBy("label", "size", "tile", "other").applyInArrow(
        _compare_tiles(cosine, seed), T.StructType().add("node", kind).add("m", "long").add("reached", kind)), "vector-links")
    others = links.groupBy("node").agg(F.sum("m").alias("m"))
    reached = links.select(F.col("node").alias("a"), F.col("reached").alias("b"))
    found = written(groups.join(others, "node", "left")
                    .join(components(reached).withColumnRenamed("id", "node"), "node", "left")
                    .select("label", "vector", (F.coalesce("m", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                            F.coalesce(F.col("component.id"), F.col("id")).alias("component_id")), "vector-groups")
    joined = (rows.withColumn("ok", usable).join(found.withColumn("ok", F.lit(True)), ["ok", "label", "vector"], "left"))
    root = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         root.alias("component_id"), F.col("id").eqNullSafe(root).alias("kept"))
