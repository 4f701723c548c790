"""Hard negatives for contrastive training: rows of another label that look nearly like an anchor.

Anchors and candidates meet in tiles of bounded size. A tile's scores are one
integer matrix product, computed by Strassen's recursion: seven products of
half the size in place of eight, padded with zeros where a side is odd. Sums
and products of 64-bit integers wrap around, so the result is exact whenever it
fits. Each tile keeps a bounded heap of best rows for every anchor, and Spark
merges the heaps. A first pass finds the positives, a second one the negatives
within the window that each positive's score opens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whisker.llm.common import hash_share, staged
from whisker.runtime import ship_package

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive's score.
WINDOW = (30, 90)
#: Rows of a tile on either side, anchors whose scores are held at one time, and sides small enough for a plain product.
ANCHOR_BLOCK, CANDIDATE_BLOCK, SCORED, LEAF = 16_384, 16_384, 256, 32
POSITIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long"
NEGATIVE_SCHEMA = f"{POSITIVE_SCHEMA}, negative_id long, negative_score long"
NEGATIVE_ARROW = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")])


def integer_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """`id`, `label` and `vector` with each component x as floor(256 * x).

    Rows without an id, a label or a complete, finite vector are left out, and
    so are vectors so long that a product might not fit in 64 bits. Of several
    rows with one id, that with the smallest label, then vector, counts.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * SCALE)
    broken = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~broken & (square < 2.0 ** 62)
    return (vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                         F.transform(scaled, lambda x: F.floor(x)).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))


def _plain_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles are faster, and exact as long as no sum can pass 2**53."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Exact product of two int64 matrices."""
    if min(*a.shape, b.shape[1]) <= leaf:
        return _plain_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, leaf)
    m2 = strassen(a21 + a22, b11, leaf)
    m3 = strassen(a11, b12 - b22, leaf)
    m4 = strassen(a22, b21 - b11, leaf)
    m5 = strassen(a11 + a12, b22, leaf)
    m6 = strassen(a21 - a11, b11 + b12, leaf)
    m7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _scored(anchors: pa.Table, candidates: pa.Table):
    """Each anchor's place with its scores of all candidates, a few anchors at a time."""
    left, right = _matrix(anchors["vector"]), np.ascontiguousarray(_matrix(candidates["vector"]).T)
    for start in range(0, len(left), SCORED):
        yield from enumerate(strassen(left[start:start + SCORED], right), start)


def _best_positives(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("id")       # ties go to the smaller id
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    found = [np.zeros((3, 0), np.int64)]
    for i, scores in _scored(anchors, candidates):
        near = same.get(anchor_labels[i], np.zeros(0, np.int64))
        near = near[ids[near] != anchor_ids[i]]
        near = near[np.argsort(-scores[near], kind="stable")[:k]]
        found.append(np.stack((np.full(len(near), anchor_ids[i]), ids[near], scores[near])))
    return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], schema=pa.schema(list(NEGATIVE_ARROW)[:3]))


def _window_negatives(anchors: pa.Table, candidates: pa.Table, k: int, window: tuple[int, int]) -> pa.Table:
    candidates = candidates.sort_by("id")
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    anchor_ids, anchor_labels, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
    found = [np.zeros((5, 0), np.int64)]
    for i, scores in _scored(anchors, candidates):
        order = np.argsort(-scores, kind="stable")
        order = order[labels[order] != anchor_labels[i]]
        falling = -scores[order]
        for positive in positives[i]:
            score = positive["positive_score"]
            lowest, highest = -(-window[0] * score // 100), window[1] * score // 100
            first, last = np.searchsorted(falling, -highest, "left"), np.searchsorted(falling, -lowest, "right")
            near = order[first:min(last, first + k)]
            found.append(np.stack((np.full(len(near), anchor_ids[i]), np.full(len(near), positive["positive_id"]),
                                   np.full(len(near), score), ids[near], scores[near])))
    return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], schema=NEGATIVE_ARROW)


def _first(heaps: DataFrame, k: int, keys: list[str], score: str, candidate: str) -> DataFrame:
    """Merge the heaps of all tiles: the best `k` rows of each key, with their `rank`."""
    best: Column = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), candidate))
    return heaps.withColumn("rank", best).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Training triples: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both tables are those of `integer_vectors`. An anchor's positives are its
    best other rows of the same label by inner product. Its negatives for each
    of them are the best rows of another label that score between `window[0]`
    and `window[1]` hundredths of the positive. Ties go to the smaller id.
    Vectors are compared with those of their own length. Every anchor meets
    every row; anchors without positives, and positives without negatives,
    have no rows in the result.
    """
    ship_package(vectors.sparkSession)
    vectors, anchors = staged(vectors, "candidates"), staged(anchors, "anchors")
    blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, CANDIDATE_BLOCK), (anchors, ANCHOR_BLOCK)))
    keys = ["size", "block", "anchor_block"]
    spread = vectors.select("*", F.size("vector").alias("size"), hash_share(blocks, F.col("id")).cast("long").alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks - 1).cast("long"))).alias("anchor_block"))

    def tiles(asked: DataFrame, best, schema: str) -> DataFrame:
        asked = asked.select("*", F.size("vector").alias("size"), hash_share(anchor_blocks, F.col("id")).cast("long").alias("anchor_block"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

        def tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return best(left, right) if left.num_rows and right.num_rows else NEGATIVE_ARROW.empty_table().select(range(schema.count(",") + 1))

        return asked.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(tile, schema)

    heaps = tiles(anchors, lambda left, right: _best_positives(left, right, positives), POSITIVE_SCHEMA)
    own = (_first(heaps, positives, ["anchor_id"], "positive_score", "positive_id").groupBy(F.col("anchor_id").alias("id"))
           .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = staged(anchors.join(own, "id"), "positives")
    heaps = tiles(asked, lambda left, right: _window_negatives(left, right, negatives, window), NEGATIVE_SCHEMA)
    return _first(heaps, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
