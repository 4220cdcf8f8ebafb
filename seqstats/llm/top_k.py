"""Exact nearest vectors by inner product: tiles of queries and shards, merged top lists.

Queries are dealt into blocks and all vectors into shards, both of bounded
size, by a hash of their id.  Every (block, shard) tile is one matrix product in
one task, which keeps the best ``k`` per query; the short lists of all tiles are
then merged per query, first within tasks, then across them.

Components are scaled and rounded down to integers, so scores are exact and do
not depend on the order of additions.

Rows: a vector that is NULL or has a NULL, infinite or NaN component takes no
part; vectors are compared only with vectors of the same length.  A query never
finds rows with its own id.  Ties go to the smaller id.  A score beyond 64 bits
is an error.  Other columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.batches import ship

ship(__name__)

QUERIES_PER_BLOCK, VECTORS_PER_SHARD = 4096, 32768
#: Vectors multiplied at once: bounds the score matrix of a tile.
STRIP = 4096


def _integers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """(n, length) matrix of scaled components, as floats without fractions."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: floats as long as every sum stays below 2^53, else Python integers."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1)
    if most < 2**53:
        return queries @ vectors.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries) @ whole(vectors).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query (id, vector) its k best of ``vectors`` (id, vector): (query_id, rank, id, score)."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.transform("vector", lambda x: x.cast("double"))
        odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(odd, F.lit(True)) & (F.size("vector") > 0)).select("id", "vector", F.size("vector").alias("length"))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    queries, vectors = usable(queries), usable(vectors)
    blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    shards = -(-vectors.count() // VECTORS_PER_SHARD) or 1
    dealt = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), each(shards).alias("shard"))
    spread = vectors.select("*", each(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))

    def tile(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            query_ids, q = asked["id"].to_numpy(), _integers(asked["vector"], scale)
            ids, v = held["id"].to_numpy(), _integers(held["vector"], scale)
            tops = [(np.empty(0), np.empty(0, ids.dtype))] * len(q)
            for start in range(0, len(v), STRIP):
                strip = _products(q, v[start : start + STRIP])
                names = ids[start : start + STRIP]
                for i, row in enumerate(strip):
                    other = names != query_ids[i]
                    scores, near = np.concatenate([tops[i][0], row[other]]), np.concatenate([tops[i][1], names[other]])
                    at = _best(scores, near, k)
                    tops[i] = scores[at], near[at]
            found = [(np.full(len(s), query_ids[i]), n, s) for i, (s, n) in enumerate(tops)]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({n: pa.array([int(x) for x in c] if n == "score" else c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns, strict=True)})

    keys = ("length", "block", "shard")
    lists = dealt.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(tile, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
