"""Exact top-k search by inner product, with MaxScore pruning.

Components are the terms of a vector.  In every shard of vectors each term has a bound on what
it can add to a score.  The terms that matter most are scored for all vectors; the others are
looked up only for vectors that can still reach the best k.  The shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import read, saved

K = 5
SCALE = 256
SHARD_VECTORS = 4096
QUERY_VECTORS = 1024
PROBED_TERMS = 8     # terms looked up between two tests of who can still win
HITS = "array<struct<query_id long, vec_id long, score long>>"


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """`vec_id` and `terms`, the components times `scale`, rounded down.

    Vectors that are null, or hold a null or non-finite component, are left out, and so are
    rows without an id.  An id that repeats counts once, with the least of its vectors.
    """
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.where(usable & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("terms"))
            .groupBy("vec_id").agg(F.min("terms").alias("terms")))


def _packed(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """Blocks of about `size` vectors, one row each."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // size))))
    return (vectors.groupBy(block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("vec_id", "terms"))).alias("rows"))
            .select("block", "rows.vec_id", "rows.terms"))


def best_of_shard(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of at least the `k` best vectors of a shard, without the query itself."""
    at_low, at_high = query * vectors.min(0), query * vectors.max(0)
    least, most = np.minimum(at_low, at_high), np.maximum(at_low, at_high)
    order = np.argsort(least - most, kind="stable")
    alive = np.flatnonzero(ids != query_id)
    # the first vectors give a score that the best k reach in any case
    reached = np.sort(vectors[alive[:max(4 * k, 64)]] @ query)[::-1]
    needed = reached[k - 1] if len(reached) >= k else least.sum()
    # terms are non-essential if all of them together cannot lift a score from the least to `needed`
    lift = np.cumsum((most - least)[order][::-1])[::-1]
    essential = max(int(np.count_nonzero(lift >= needed - least.sum())), 1)
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    score, done = vectors[alive][:, order[:essential]] @ query[order[:essential]], essential
    while True:
        keep = score + rest[done] >= needed
        alive, score = alive[keep], score[keep]
        if done == len(order):
            return ids[alive], score
        terms = order[done:done + PROBED_TERMS]
        score = score + vectors[np.ix_(alive, terms)] @ query[terms]
        done += len(terms)


def _matrix(rows: pa.ListScalar, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lists = rows.values
    out = np.zeros((len(lists), width), dtype=np.int64)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    # doubles hold the sums exactly, unless components are huge
    top = int(np.abs(out).max(initial=0))
    return out.astype(np.float64) if top * top * width < 2 ** 53 else out


def _search(ids: pa.Array, vectors: pa.Array, query_ids: pa.Array, queries: pa.Array, k: int) -> pa.Array:
    out = []
    for pair in range(len(ids)):
        width = max(int(pc.max(side[pair].values.value_lengths()).as_py() or 0) for side in (vectors, queries))
        names, matrix = ids[pair].values.to_numpy(), _matrix(vectors[pair], max(width, 1))
        asked = _matrix(queries[pair], max(width, 1))
        if matrix.dtype != asked.dtype:
            matrix, asked = matrix.astype(np.int64), asked.astype(np.int64)
        hits = []
        for query_id, query in zip(query_ids[pair].values.to_pylist(), asked):
            found, score = best_of_shard(matrix, names, query, query_id, k)
            for i in np.lexsort((found, -score))[:k]:
                hits.append({"query_id": query_id, "vec_id": int(found[i]), "score": int(score[i])})
        out.append(hits)
    return pa.array(out, pa.list_(pa.struct([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The `k` best vectors for each query: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both tables have `vec_id` and `terms`, as `whole_vectors` makes them.  Equal scores go to
    the smaller id; a query never finds its own id.  Fewer rows come back if there are fewer
    vectors, and none from an empty table.  Vectors may differ in length; missing terms are 0.
    """
    shards = saved(_packed(vectors, SHARD_VECTORS, vectors.count()), "vector-shards")
    asked = saved(_packed(queries, QUERY_VECTORS, queries.count()), "query-blocks").select(
        F.col("vec_id").alias("query_ids"), F.col("terms").alias("queries"))

    @F.arrow_udf(HITS)
    def search(ids: pa.Array, terms: pa.Array, query_ids: pa.Array, queries: pa.Array) -> pa.Array:
        return _search(ids, terms, query_ids, queries, k)

    # every block of queries meets every shard once; a row holds thousands of vectors
    hits = (shards.repartition("block").join(asked, how="cross")
            .select(F.explode(search("vec_id", "terms", "query_ids", "queries")).alias("hit")).select("hit.*"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every fiftieth one, among all."""
    vectors = saved(whole_vectors(read(spark, folder, "embeddings")), "vectors")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
