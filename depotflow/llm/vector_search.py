"""Exact search for the highest inner products, with pivots to skip candidates.

Each block of vectors stores its distances to pivots taken from the block. By the
triangle inequality they bound every candidate's distance to a query from below,
and so its inner product from above. Candidates are scored in the order of their
bounds until no bound can reach the best ones found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import tasks_for
from depotflow.session import ship_package

PIVOTS = 32
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 512
#: Candidates that are scored at a time, in the order of their bounds.
STEP = 4096
BLOCK = "width int, block int, ids binary, vectors binary, distances binary"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2.0 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _pack_block(pivots: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors = np.array(rows["vector"].to_list(), np.int64).reshape(len(rows), -1)
        real = vectors.astype(float)
        return pd.DataFrame({
            "width": [rows["width"].iloc[0]], "block": [rows["block"].iloc[0]],
            "ids": [rows["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
            "distances": [_distances(real, real[:pivots]).tobytes()]})
    return pack


def top_of_block(bounds: np.ndarray, ids: np.ndarray, score: Callable[[np.ndarray], np.ndarray],
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates with a bound, ties to smaller ids.

    ``score`` gives the exact scores of some candidates. Those with the highest
    bounds come first; then only those whose bound reaches the k-th best score.
    """
    first = np.flatnonzero(bounds > -np.inf)
    if len(first) > 8 * k:
        first = np.argpartition(bounds, -8 * k)[-8 * k:]
    rest = bounds.copy()
    rest[first] = -np.inf
    best_ids, best, part = np.zeros(0, np.int64), np.zeros(0, np.int64), first
    while len(part):
        found_ids, found = np.concatenate([best_ids, ids[part]]), np.concatenate([best, score(part)])
        if len(found) > k:
            worst = np.partition(found, -k)[-k]
            found_ids, found = found_ids[found >= worst], found[found >= worst]
        order = np.lexsort((found_ids, -found))[:k]
        best_ids, best = found_ids[order], found[order]
        open_ = np.flatnonzero(rest >= (best[-1] if len(best) == k else np.finfo(float).min))
        part = open_ if len(open_) <= STEP else open_[np.argpartition(rest[open_], -STEP)[-STEP:]]
        rest[part] = -np.inf
    return best_ids, best


def _search(k: int, pivots: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                vectors = np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1)
                queries = np.frombuffer(row.queries, np.int64).reshape(len(query_ids), -1)
                real, asked = vectors.astype(float), queries.astype(float)
                to_pivots = np.ascontiguousarray(np.frombuffer(row.distances).reshape(len(ids), -1).T, "f4")
                apart = np.empty_like(to_pivots)
                asked_to_pivots = _distances(asked, real[:pivots]).astype("f4")
                # distances in single precision are off by less than this in the bounds
                slack = 1e-6 * (float(to_pivots.max()) ** 2 + float(asked_to_pivots.max()) ** 2) + 1e-6
                squares = (real * real).sum(1)
                exact = max(squares.max(), (asked * asked).sum(1).max()) < 2**53  # no sum of products rounds
                out = []
                for i, query in enumerate(queries):
                    np.subtract(to_pivots, asked_to_pivots[i][:, None], out=apart)
                    near = np.abs(apart, out=apart).max(0)
                    limit = squares + (asked[i] * asked[i]).sum()
                    bounds = (limit - near.astype(float) ** 2) / 2 + 1e-6 * limit + slack
                    bounds[ids == query_ids[i]] = -np.inf  # never its own neighbour
                    if exact:
                        scores = lambda part, q=asked[i]: (real[part] @ q).astype(np.int64)
                    else:
                        scores = lambda part, q=query: vectors[part] @ q
                    best_ids, best = top_of_block(bounds, ids, scores, k)
                    out.append((np.full(len(best), query_ids[i]), best_ids, best))
                yield pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))
    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query.

    Both tables have ``id`` (long) and ``vector`` (array of long, without nulls).
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores go by id. A
    candidate with the query's own id is left out, and vectors of another length
    than the query's take no part. Every block of queries meets every block of
    vectors once; a repeated query id counts once.
    """
    ship_package(vectors.sparkSession)
    blocked = lambda rows, size: rows.select(
        "id", "vector", F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id"), F.lit(-(-rows.count() // size) or 1)).cast("int").alias("block")
    ).where("width > 0").groupBy("width", "block").applyInPandas(_pack_block(pivots), BLOCK)
    n_blocks = -(-vectors.count() // BLOCK_ROWS)
    asked = blocked(queries.dropDuplicates(["id"]), BLOCK_QUERIES).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1))).alias("block"))
    pairs = blocked(vectors, BLOCK_ROWS).join(asked, ["width", "block"])
    found = pairs.repartition(tasks_for(vectors), F.xxhash64("block", "query_ids")).mapInPandas(
        _search(k, pivots), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
