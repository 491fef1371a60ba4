"""Exact nearest vectors by inner product, with bounds from segment statistics.

Every vector is summarised at several resolutions: its components are cut into
segments, and each segment is described by its mean and its deviation.  From
these alone follows the closest that two vectors can be.  Pairs are tested
coarse to fine; only those that could still enter a query's best k are
computed in full, so the answer is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (4, 16)
FOUND = "query_id long, query_key long, vec_id long, score long"


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).

    Rows whose id or vector is NULL, or whose vector holds a NULL, NaN or infinite
    component or none at all, are left out.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    whole = F.transform(vector_column, lambda x: F.floor(scale * x.cast("double")))
    return usable.select(F.col(id_column).alias("vec_id"), whole.alias("vector"))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, weighted so that the inner product of two
    summaries is at least that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([p.mean(1) * math.sqrt(p.shape[1]) for p in parts], 1)
    return np.concatenate([means, np.stack([p.std(1) * math.sqrt(p.shape[1]) for p in parts], 1)], 1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int, step: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, vector id, inner product) of each query's k best, ties to smaller ids."""
    order = np.lexsort((ids, -np.square(vectors.astype(float)).sum(1)))
    vectors, ids = vectors[order], ids[order]
    levels = [(segment_statistics(queries.astype(float), n), segment_statistics(vectors.astype(float), n)) for n in RESOLUTIONS]
    slack = 1 + 1e-9 * np.abs(levels[0][0]).sum(1, keepdims=True) * np.abs(levels[0][1]).sum(1).max(initial=0)
    row, found, score = np.zeros(0, np.int64), ids[:0], np.zeros(0, np.int64)
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), step):
        (coarse_q, coarse_v), *finer = levels
        q, v = np.nonzero((coarse_q @ coarse_v[at:at + step].T + slack >= least[:, None]) & (query_ids[:, None] != ids[at:at + step]))
        v += at
        for part in np.array_split(np.arange(len(q)), max(1, len(q) // 200_000)):
            a, b = q[part], v[part]
            for fine_q, fine_v in finer:
                near = np.einsum("ij,ij->i", fine_q[a], fine_v[b]) + slack[a, 0] >= least[a]
                a, b = a[near], b[near]
            exact = np.einsum("ij,ij->i", queries[a], vectors[b])
            good = exact >= least[a]
            row, found, score = (np.concatenate(x) for x in ((row, a[good]), (found, ids[b[good]]), (score, exact[good])))
        best = np.lexsort((found, -score, row))
        row, found, score = row[best], found[best], score[best]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, found, score, place = (x[place < k] for x in (row, found, score, place))
        least[row[place == k - 1]] = score[place == k - 1]
    return row, found, score


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, block: int = 16_384, query_block: int = 2_048) -> DataFrame:
    """Each query's k highest inner products over all vectors but its own, ties to smaller ids.

    Both tables have vec_id and vector (whole numbers).  They are dealt into
    blocks of bounded size, and every pair of blocks is one piece of work; a
    query's best of all blocks are merged at the end.  Vectors are only compared
    with queries of the same length.  A row that repeats a query is the same
    query; repeated candidates each count.  Returns query_id, rank (from 1),
    vec_id and score; fewer than k rows if there are fewer vectors.
    """
    queries = queries.dropDuplicates(["vec_id", "vector"]).withColumn("query_key", F.xxhash64("vector"))
    parts = max(1, math.ceil(vectors.count() / block))
    query_parts = max(1, math.ceil(queries.count() / query_block))
    part, query_part = (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int") for n in (parts, query_parts))
    spread_queries = (queries.withColumn("query_part", query_part).withColumn("size", F.size("vector"))
                             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    spread_vectors = (vectors.withColumn("part", part).withColumn("size", F.size("vector"))
                             .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")
        row, found, score = best_in_block(np.stack(asked["vector"]), asked["vec_id"].to_numpy(),
                                          np.stack(there["vector"]), there["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[row], "query_key": asked["query_key"].to_numpy()[row],
                             "vec_id": found, "score": score})

    cell = ["size", "query_part", "part"]
    best = spread_queries.groupBy(cell).cogroup(spread_vectors.groupBy(cell)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
