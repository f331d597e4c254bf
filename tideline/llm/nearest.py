"""Exact top-k inner products by a dual-tree search over cover trees.

Rows are dealt to blocks of bounded size. For each block and each group of queries, a task
builds a cover tree of either side and descends both at once: a pair of nodes is dropped when
even the best pair of vectors within their radii can't beat the worst k-th score of the queries
in it. The best of all blocks are merged at the end. Nothing is approximate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 20_000
QUERIES = 5_000
LEAF = 256
CHILDREN = 8


@dataclass
class Node:
    """Vectors within ``radius`` of ``center``; ``rows`` of a leaf, or children."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split by centres that are far apart, each taking the vectors nearest to it, down to leaves."""
    own = vectors[rows]
    center = own[0]
    far = np.sqrt(((own - center) ** 2).sum(axis=1))
    node = Node(center, float(far.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = far, np.zeros(len(rows), np.int64)
    for k in range(1, CHILDREN):
        pick = int(nearest.argmax())
        if nearest[pick] == 0:
            break
        away = np.sqrt(((own - own[pick]) ** 2).sum(axis=1))
        closer = away < nearest
        nearest, owner = np.where(closer, away, nearest), np.where(closer, k, owner)
    node.children = [cover_tree(vectors, rows[owner == k]) for k in range(int(owner.max()) + 1)]
    return node


class Search:
    """The k best rows of one block for each query of one group."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids = queries, query_ids, vectors, ids
        self.best = np.full((len(queries), k), -np.inf)
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.descend(cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors))))

    def bound(self, a: Node, b: Node) -> float:
        """No pair of vectors from both nodes has a larger inner product."""
        size_a, size_b = np.linalg.norm(a.center), np.linalg.norm(b.center)
        most = float(a.center @ b.center) + size_a * b.radius + size_b * a.radius + a.radius * b.radius
        return most + 1e-9 * (size_a + a.radius) * (size_b + b.radius)

    def descend(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < self.best[a.rows, -1].min():
            return
        if not a.children and not b.children:
            self.compare(a.rows, b.rows)
            return
        pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
        for x, y in sorted(pairs, key=lambda pair: -self.bound(*pair)):
            self.descend(x, y)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        k = self.best.shape[1]
        for part in np.array_split(b, -(-len(b) // 4096)):
            scores = self.queries[a] @ self.vectors[part].T
            scores[self.query_ids[a][:, None] == self.ids[part]] = -np.inf
            scores = np.concatenate([self.best[a], scores], axis=1)
            ids = np.concatenate([self.best_ids[a], np.broadcast_to(self.ids[part], (len(a), len(part)))], axis=1)
            order = np.lexsort((ids, -scores), axis=1)[:, :k]
            self.best[a] = np.take_along_axis(scores, order, axis=1)
            self.best_ids[a] = np.take_along_axis(ids, order, axis=1)


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_matches(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector",
                block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of the ``k`` rows with the largest inner product with each query.

    A row is no match of its own key. Ties go to the smaller key, and a query has fewer matches
    only if there are fewer rows. Rows with a null key or vector take no part; a shorter vector
    counts as filled up with zeros. Scores are exact while they stay below 2**53.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        "id is not null and vector is not null")
    n, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks, groups = 1 + n // block, 1 + asked // QUERIES
    dealt = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    asking = rows.where("asks").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), max(1, width)))
        for row, x in zip(out, vectors, strict=True):
            row[: len(x)] = x
        return out

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(queries):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        queries = queries.drop_duplicates("id")
        found = Search(matrix(queries["vector"]), queries["id"].to_numpy(), matrix(data["vector"]), data["id"].to_numpy(), k)
        real = np.isfinite(found.best)
        return pd.DataFrame({"query_id": np.repeat(found.query_ids, real.sum(axis=1)), "id": found.best_ids[real],
                             "score": found.best[real].astype(np.int64)})

    best = dealt.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_matches(rows, F.col("vec_id") % 50 == 0)
