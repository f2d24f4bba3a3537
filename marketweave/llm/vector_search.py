"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in blocks, one array column per dimension.  Scores accumulate
over a few dimensions at a time; after each step the remaining dimensions can
add no more than the product of the remaining norms, so pairs that cannot reach
a query's k-th best score are dropped and the rest is compacted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.operators.shipping import ship_by_value


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and integer ``v``: floor(scale * x) per component; unusable vectors are left out."""
    v = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * F.lit(float(scale)))
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x)).alias("v")))


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _remaining(matrix: np.ndarray, step: int) -> np.ndarray:
    """Norm of each row's dimensions behind every step, one row per step."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, matrix.shape[1], step), axis=1)
    return np.sqrt(np.maximum(squares.sum(1, keepdims=True) - np.cumsum(squares, 1), 0)).T


def best_in_block(query_ids, queries, ids, vectors, k: int, step: int = 16, tile: int = 1024) -> pd.DataFrame:
    """Each query's ``k`` best rows of one block; ties go to the smaller id."""
    dims = queries.shape[1]
    left_q, left_v = _remaining(queries, step), _remaining(vectors, step)
    columns = np.ascontiguousarray(vectors.T)
    worst = np.full(len(queries), -np.inf)
    top = pd.DataFrame({"q": np.array([], dtype=np.int64), "c": np.array([], dtype=np.int64), "score": []})
    steps = range(0, dims, step)
    for at in range(0, len(ids), tile):
        here = slice(at, at + tile)
        score, pairs = np.zeros((len(queries), len(ids[here]))), None
        score[query_ids[:, None] == ids[None, here]] = -np.inf
        for number, start in enumerate(steps):
            if pairs:
                q, c = pairs
                for dim in range(start, min(start + step, dims)):
                    score += queries[q, dim] * columns[dim, c]
                # A margin covers the rounding of the norms; scores are exact integers.
                keep = score + left_q[number][q] * left_v[number][c] + 0.5 >= worst[q]
                pairs, score = (q[keep], c[keep]), score[keep]
                continue
            score += queries[:, start:start + step] @ columns[start:start + step, here]
            if number == len(steps) - 1 and score.shape[1] > k:
                worst = np.maximum(worst, np.partition(score, -k, axis=1)[:, -k])
            alive = score + np.outer(left_q[number], left_v[number][here]) + 0.5 >= worst[:, None]
            # The block is compacted to single pairs once few of them are left.
            if number == len(steps) - 1 or np.count_nonzero(alive) * 16 < alive.size:
                q, c = np.nonzero(alive & (score > -np.inf))
                pairs, score = (q, c + at), score[q, c]
        q, c = pairs
        top = pd.concat([top, pd.DataFrame({"q": q, "c": c, "score": score})])
        order = np.lexsort((ids[top["c"]], -top["score"], top["q"]))
        top = top.iloc[order]
        rank = top.groupby("q").cumcount().to_numpy()
        last = top[rank == k - 1]
        worst[last["q"]] = last["score"]
        top = top[rank < k]
    return pd.DataFrame({"query_id": query_ids[top["q"]], "vec_id": ids[top["c"]], "score": top["score"].to_numpy()})


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 64, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query, but for the query's own id.

    Components are first turned into the integers floor(scale * x), so scores are
    exact.  Every query meets every block of candidates; a task holds one block
    of each side.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors that are null or hold null or
    non-finite components take no part, shorter ones count as zero behind their
    end, and empty tables give no rows.
    """
    ship_by_value(__name__)
    wanted, rows = (quantised(x, id_col, vector_col, scale) for x in (queries, vectors))
    sides = rows.count() // block_rows + 1, wanted.count() // query_rows + 1
    kind = vectors.schema[id_col].dataType.simpleString()

    def cut(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))
        return side.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_parts)), other: F.explode(others)})

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        dims = max(left["v"].map(len).max(), right["v"].map(len).max(), 1)
        found = best_in_block(left["id"].to_numpy(), _matrix(left["v"], dims),
                              right["id"].to_numpy(), _matrix(right["v"], dims), k)
        return found.astype({"score": "int64"})

    pairs = (cut(wanted, "part", sides[1], "block", sides[0]).groupBy("part", "block")
             .cogroup(cut(rows, "block", sides[0], "part", sides[1]).groupBy("part", "block")))
    found = pairs.applyInPandas(search, f"query_id {kind}, vec_id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
