"""Exact top-k search by inner product as a Voronoi join.

Vectors are lifted by one coordinate so that all have the same length; the largest inner products with a query are
then its nearest vectors. A few vectors serve as pivots, and queries and vectors belong to the group of their nearest
pivot. How far a group's vectors lie from its pivot bounds how near any of them can be to a group of queries. A group
of vectors goes only to those query groups for which it can matter, and each query group is solved for itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.graph import saved

PIVOTS = 64  # at most; one for every PIVOT_QUERIES queries, as each group of queries gets its own copies of vectors
PIVOT_QUERIES = 500
GROUP_QUERIES = 2_000  # queries solved together; larger groups are dealt out
SLICE_VECTORS = 50_000  # vectors that one task compares with a group of queries
_BLOCK = 256
_OWN = -(1 << 62)  # marks the query itself, below any score


def quantised(vector: Column, scale: float) -> Column:
    """Turn each component x into floor(scale * x); null if the vector or a component is null or not finite."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, numbers)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that brings each vector to the length of the longest."""
    return np.hstack([points, np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0))[:, None]])


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors for each query but itself, ties to the smaller id, by comparing all given ones."""
    order = np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64  # sums of whole numbers are exact up to there
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    parts = []
    for at in range(0, len(queries), _BLOCK):
        scores = (queries[at : at + _BLOCK] @ vectors.T).astype(np.int64)
        # One number that sorts by score, then by smaller id.
        keys = scores * len(ids) + np.arange(len(ids) - 1, -1, -1)
        keys[query_ids[at : at + _BLOCK, None] == ids] = _OWN
        top = np.argpartition(-keys, min(k, len(ids)) - 1, axis=1)[:, :k]
        rows = np.repeat(np.arange(len(top)), top.shape[1])
        found = pd.DataFrame({"query_id": query_ids[at : at + _BLOCK][rows], "vec_id": ids[top.ravel()], "score": scores[rows, top.ravel()]})
        parts.append(found[keys[rows, top.ravel()] != _OWN])
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, exactly: query_id, rank, vec_id and score.

    `vectors` has vec_id and vector, an array of whole numbers as doubles, all of one length; rows where either is
    null take no part. `queries` is a condition on vec_id that chooses the queries, which are compared with every
    vector but their own. Rows that repeat a vec_id count once, with the greatest vector. Ties go to the smaller
    vec_id. Queries with fewer than k others get them all.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    usable = saved(usable.withColumn("is_query", queries), "top-k")
    result = T.StructType([T.StructField(n, T.LongType()) for n in ("query_id", "vec_id", "score")])
    size, n_queries, longest = usable.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    ).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = float(np.sqrt(longest))
    chosen = usable.orderBy(F.xxhash64("vec_id")).limit(min(PIVOTS, 1 + n_queries // PIVOT_QUERIES)).toPandas()
    pivots = _lifted(_matrix(chosen["vector"]), longest)

    @F.pandas_udf("group int, distance double")
    def nearest(points: pd.Series, is_query: pd.Series) -> pd.DataFrame:
        flat = _matrix(points)
        lifted = np.where(is_query.to_numpy()[:, None], np.hstack([flat, np.zeros((len(flat), 1))]), _lifted(flat, longest))
        apart = _distances(lifted, pivots)
        return pd.DataFrame({"group": apart.argmin(1).astype(np.int32), "distance": apart.min(1)})

    # A query lies at height 0, the same vector as data at its own height: they can belong to different groups.
    data = saved(usable.withColumn("near", nearest("vector", F.lit(False))).select("vec_id", "vector", "near.*"), "top-k")
    asked = saved(usable.where("is_query").withColumn("near", nearest("vector", F.lit(True))).select("vec_id", "vector", "near.*"), "top-k")

    # Summaries, a row per group: how many queries or vectors it has, and how far from the pivot.
    query_sides = {r.group: r for r in asked.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()}
    data_sides = data.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()
    between = _distances(pivots, pivots)
    routes = []
    for group, side in query_sides.items():
        # Enough vectors lie within this distance of every query of the group: whole groups, nearest first.
        reach, enough = np.inf, 0
        for bound, n in sorted((between[group, d.group] + side.far + d.far, d.n) for d in data_sides):
            enough += n
            if enough > k:  # one of them can be the query itself
                reach = bound
                break
        dealt = -(-side.n // GROUP_QUERIES)
        for d in data_sides:
            if between[group, d.group] - side.far - d.far <= reach * (1 + 1e-9) + 1e-6:
                routes += [(group, d.group, part, dealt) for part in range(dealt)]
    slices = -(-size // SLICE_VECTORS)
    routes = F.broadcast(spark.createDataFrame(routes, "asked int, group int, part int, dealt int"))  # at most PIVOTS ** 2 pairs for each part
    sent = data.join(routes, "group").select(F.col("asked").alias("group"), "part", F.pmod(F.hash("vec_id"), F.lit(slices)).alias("slice"), "vec_id", "vector")
    parts = F.broadcast(spark.createDataFrame([(g, -(-s.n // GROUP_QUERIES)) for g, s in query_sides.items()], "group int, dealt int"))
    placed = asked.join(parts, "group").select("group", F.pmod(F.xxhash64("vec_id"), F.col("dealt")).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "vec_id", "vector")

    def solve(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best(_matrix(own["vector"]), own["vec_id"].to_numpy(), _matrix(others["vector"]), others["vec_id"].to_numpy(), k)

    keys = ["group", "part", "slice"]
    found = placed.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, result)
    # Each slice gives its k best, which are few enough to rank together.
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    merged = found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
    ranks = merged.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranks.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
