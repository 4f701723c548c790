"""Nearest neighbours by a permutation index.

Every vector is described by the order in which it sees a fixed set of
pivots, nearest first. Vectors near each other see the pivots in nearly the
same order. An index block holds one inverted file per pivot: at which rank
each of its vectors sees that pivot. A query reads the files, sums up how far
its own ranks are from each vector's (the footrule distance), and the exact
measure orders the vectors with the smallest sums.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whisker.llm.common import hash_share, staged
from whisker.runtime import ship_package, table

PIVOTS = 256
#: Rows that one task compares at a time, and the share it reranks exactly.
INDEX_BLOCK = 8_192
QUERY_BLOCK = 32_768
RERANKED = 1 / 16


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`id` and `vector` of the rows that can be compared: finite, complete and not zero."""
    broken = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~broken
                         & F.exists(F.col(vector), lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very small or large numbers stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _ranks(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """At which place each vector sees each pivot."""
    order = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.uint8)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.uint8)[None], axis=1)
    return ranks


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Up to `count` (at most 256) different vectors from a hash sample of eight times as many."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(8 * count).collect()
    found = np.array([r["vector"] for r in sample if len(r["vector"]) == len(sample[0]["vector"])])
    if not len(found):
        return found.reshape(0, 0)
    _, first = np.unique(_unit(found), axis=0, return_index=True)
    return _unit(found[np.sort(first)[:count]])


def _search_block(queries: pa.Table, index: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """The best `k` of one index block for each query of one query block."""
    index = index.sort_by("id")  # among equals the smaller id stays
    ids, vectors = index["id"].to_numpy(), _unit(_matrix(index["vector"]))
    files = np.ascontiguousarray(_ranks(vectors, pivots))
    starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # different vectors under one id are one candidate
    repeated = len(starts) < len(ids)
    sizes = np.diff(np.append(starts, len(ids)))
    kept = min(len(starts), max(64, int(len(starts) * RERANKED)))
    found: list[tuple] = []
    query_ids, query_vectors = queries["id"].to_numpy(), _unit(_matrix(queries["vector"]))
    places = np.arange(len(starts))
    for query, vector, ranks in zip(query_ids, query_vectors, _ranks(query_vectors, pivots)):
        footrule = (np.maximum(files, ranks) - np.minimum(files, ranks)).sum(axis=1, dtype=np.uint32).astype(np.int64)
        if repeated:
            footrule = np.minimum.reduceat(footrule, starts)
        near = np.argpartition(footrule * len(starts) + places, kept - 1)[:kept]
        if repeated:
            near = np.flatnonzero(np.repeat(np.isin(places, near), sizes))
        near = near[ids[near] != query]
        scores = vectors[near] @ vector
        # rounding differs by position in a product, so equal vectors are compared by rounded scores
        best = near[np.lexsort((ids[near], -np.round(scores, 12)))]
        if repeated:
            best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
        best = best[:k]
        found.append((np.full(len(best), query), ids[best], np.einsum("ij,j->i", vectors[best], vector)))
    query, neighbour, score = map(np.concatenate, zip(*found))
    return pa.table({"query_id": query, "vec_id": neighbour, "score": score})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest `vectors` of each query by cosine: `query_id`, `rank`, `vec_id`, `score`.

    Both tables are those of `usable_vectors`; a query is compared with the
    vectors of its own length. A query's own id never answers it, ties go to the smaller id, and rows repeated under one
    id count once. All vectors are indexed. Queries and vectors meet in
    blocks of bounded size; a block passes on `k` rows for each query.
    """
    vectors, queries = staged(vectors.distinct(), "vectors"), queries.distinct()
    lengths = sorted(r[0] for r in vectors.select(F.size("vector")).distinct().collect()) or [0]
    return reduce(DataFrame.unionAll, (_nearest(*(df.where(F.size("vector") == n) for df in (vectors, queries)), k) for n in lengths))


def _nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`nearest` for vectors of one length."""
    spark = vectors.sparkSession
    pivots = choose_pivots(vectors)
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, INDEX_BLOCK), (queries, QUERY_BLOCK)))
    shared: Broadcast = spark.sparkContext.broadcast(pivots)
    index = vectors.select("id", "vector", hash_share(blocks, F.col("id")).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           hash_share(query_blocks, F.col("id")).cast("int").alias("query_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search_block(left, right, shared.value, k)

    keys = ("block", "query_block")
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    ship_package(spark)
    vectors = usable_vectors(table(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where("id % 50 = 0"))
