"""Exact search for the vectors with the highest inner products, by metric trees.

Adding one coordinate gives all vectors of a tree the same length; the nearest
vectors to a query are then those with the highest inner products, and distances
obey the triangle inequality.  Pages of a tree hold near vectors, with the page's
centre, its covering radius and each vector's distance to the centre.

The table itself is laid out in the same way: vectors go to the nearest of a few
pivots, each of which has a covering radius.  A query is answered in its own tree
first, and then only where the radius leaves room for a better score.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from driftsync.session import new_run_dir

PAGE = 256
#: The most pivots, which are held by the driver and every worker.
PIVOTS = 4096
_SLACK = 1e-6


class MetricTree:
    """Two levels of pages over integer vectors: nodes of pages, and pages of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length2 = float(squares.max(initial=0))
        points = np.column_stack([self.vectors, np.sqrt(self.length2 - squares)])
        self.pages = self._grouped(points, PAGE)
        self.centres = np.array([points[c] for _, c, _, _ in self.pages])
        self.nodes = self._grouped(self.centres, max(2, round(len(self.pages) ** 0.5)))

    @staticmethod
    def _grouped(points: np.ndarray, size: int) -> list[tuple[np.ndarray, int, np.ndarray, float]]:
        """(members, centre, distances to it, radius) of groups of about ``size`` points; centres are points."""
        centres = np.random.Generator(np.random.PCG64(len(points))).permutation(len(points))[: -(-len(points) // size)]
        squares = np.einsum("ij,ij->i", points, points)
        near = np.concatenate([(squares[centres] - 2 * part @ points[centres].T).argmin(axis=1) for part in np.array_split(points, -(-len(points) // 4096))])
        groups = []
        for k, c in enumerate(centres):
            members = np.flatnonzero(near == k)
            if len(members):
                away = np.sqrt(np.square(points[members] - points[c]).sum(axis=1))
                order = np.argsort(away, kind="stable")
                groups.append((members[order], int(c), away[order], float(away.max())))
        return groups

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of the tree, ties to the smaller id, without the id ``own``.

        The queue gives the node or page with the least possible distance first.
        A page is left out once that distance exceeds the k-th best one, and so
        is a vector whose distance to its centre rules it out.
        """
        point = np.append(query.astype(np.float64), 0.0)
        base = float(query.astype(np.float64) @ query) + self.length2
        best: list[tuple[int, int]] = []  # (score, -id), the worst first

        def limit() -> float:
            return np.inf if len(best) < k else np.sqrt(max(0.0, base - 2 * best[0][0])) * (1 + _SLACK) + _SLACK

        queue = []
        to_nodes = np.sqrt(np.square(self.centres[[c for _, c, _, _ in self.nodes]] - point).sum(axis=1))
        for n, (node, away) in enumerate(zip(self.nodes, to_nodes.tolist())):
            heapq.heappush(queue, (max(0.0, away - node[3] - self._reach(node[0])), 0, n, away))
        while queue and queue[0][0] <= limit():
            _, level, n, away = heapq.heappop(queue)
            if level == 0:
                members, _, distances, _ = self.nodes[n]
                reach = np.array([self.pages[m][3] for m in members])
                open_ = members[np.abs(away - distances) - reach <= limit()]
                to_pages = np.sqrt(np.square(self.centres[open_] - point).sum(axis=1)) if len(open_) else []
                for page, d in zip(open_.tolist(), to_pages):
                    heapq.heappush(queue, (max(0.0, d - self.pages[page][3]), 1, page, d))
                continue
            members, _, distances, _ = self.pages[n]
            low, high = np.searchsorted(distances, [away - limit(), away + limit()])
            members = members[low : high + 1]
            scores = np.rint(self.vectors[members] @ query).astype(np.int64)
            if len(best) == k:
                chosen = np.flatnonzero(scores >= best[0][0])
                members, scores = members[chosen], scores[chosen]
            for score, id_ in zip(scores.tolist(), self.ids[members].tolist()):
                if id_ != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -id_))
        return [(score, -id_) for score, id_ in sorted(best, reverse=True)]

    def _reach(self, pages: np.ndarray) -> float:
        return max(self.pages[p][3] for p in pages)


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(vectors) and len(queries):
            tree = MetricTree(vectors["id"].to_numpy(np.int64), np.stack(vectors["vector"]))
            for own, query in zip(queries["id"], queries["vector"]):
                rows += [(own, id_, score) for score, id_ in tree.search(np.asarray(query, np.float64), own, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return search


def _home_search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The queries of one tree with the k-th best score they find there, or no score if it holds fewer."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        queries = rows[rows["asked"]]
        if len(queries):
            tree = MetricTree(rows["id"].to_numpy(np.int64), np.stack(rows["vector"]))
            found = [tree.search(np.asarray(q, np.float64), own, k) for own, q in zip(queries["id"], queries["vector"])]
            queries = queries.assign(enough=[float(f[-1][0]) if len(f) == k else None for f in found])
        return queries.reindex(columns=["id", "vector", "width", "tree", "enough"])

    return search


def _placer(pivots: dict[int, tuple[int, np.ndarray]]):
    """Number of the nearest pivot of a vector's length, and the distance to it; -1 if there is no such pivot."""

    @F.pandas_udf(StructType().add("cell", "integer").add("away", "double"))
    def place(vectors: pd.Series) -> pd.DataFrame:
        widths = vectors.map(len).to_numpy()
        out = pd.DataFrame({"cell": np.full(len(vectors), -1, np.int32), "away": np.zeros(len(vectors))})
        for width in np.unique(widths):
            if width in pivots:
                first, centres = pivots[width]
                chosen = np.flatnonzero(widths == width)
                points = np.stack(vectors.iloc[chosen]).astype(np.float64)
                near = (np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T).argmin(axis=1)
                out.loc[chosen, "cell"] = first + near
                out.loc[chosen, "away"] = np.sqrt(np.square(points - centres[near]).sum(axis=1))
        return out

    return place


def _router(pivots: dict[int, tuple[int, np.ndarray]], cells: dict[int, tuple[int, int, float]]):
    """The trees that may hold a vector whose product with the query is at least ``enough``."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def route(vectors: pd.Series, enough: pd.Series) -> pd.Series:
        out = []
        for vector, least in zip(vectors, enough):
            query, open_ = np.asarray(vector, np.float64), [-1]
            if len(query) in pivots:
                first, centres = pivots[len(query)]
                radius = np.array([cells[first + c][2] if first + c in cells else -np.inf for c in range(len(centres))])
                reach = centres @ query + np.sqrt(query @ query) * radius
                open_ += (first + np.flatnonzero((radius >= 0) & ~(reach * (1 + np.sign(reach) * _SLACK) + 1 < least))).tolist()
            out.append([tree for c in open_ if c in cells for tree in range(cells[c][0], cells[c][0] + cells[c][1])])
        return pd.Series(out)

    return route


def nearest_by_product(vectors: DataFrame, is_query: str, k: int = 10, tree_rows: int = 20000, query_rows: int = 2000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` vectors with the highest inner product.

    ``vectors`` has id (long) and vector (array of whole numbers); rows that meet
    the SQL condition ``is_query`` are the queries.  A query never finds its own
    id.  Equal scores go to the smaller id.  Vectors of another length than the
    query's are no candidates.  Scores are exact below 2^53.

    Trees hold about ``tree_rows`` vectors; those near one pivot are dealt over
    as many trees as they need.  Queries are sent on in blocks of about
    ``query_rows``, and a tree's vectors go only where a block needs them.  So no
    task holds all vectors or all queries.

    Null and empty vectors take no part.  Repeated rows are separate candidates.
    Fewer than ``k`` candidates give fewer rows, an empty table none.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "nearest")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = vectors.select("id", "vector", F.size("vector").alias("width"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asked"))
    usable = usable.where("id IS NOT NULL AND width > 0")
    rows, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, max(1, -(-rows // tree_rows)))).select("vector").collect()
    pivots: dict[int, tuple[int, np.ndarray]] = {}
    for width in sorted({len(r.vector) for r in sample}):
        pivots[width] = (sum(len(c) for _, c in pivots.values()), np.array([r.vector for r in sample if len(r.vector) == width], np.float64))

    placed = written(usable.withColumn("place", _placer(pivots)("vector")).select("id", "vector", "width", "asked", "place.*"), "placed")
    cells, trees = {}, 0
    for cell, count, radius in placed.groupBy("cell").agg(F.count("*"), F.max("away")).orderBy("cell").collect():
        cells[cell] = (trees, -(-count // tree_rows), radius)
        trees += cells[cell][1]
    numbers = spark.createDataFrame([(c, first, parts) for c, (first, parts, _) in cells.items()], "cell int, first int, parts int")
    tree = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = placed.join(F.broadcast(numbers), "cell").select("id", "vector", "width", "asked", tree.alias("tree"))

    home = dealt.groupBy("tree", "width").applyInPandas(_home_search(k), "id long, vector array<double>, width int, tree int, enough double")
    together = max(1, trees * query_rows // max(1, asked))  # so many neighbouring trees' queries make a block
    block = F.floor(F.col("tree") / together).cast("int").alias("block")
    written(home.select("id", "vector", "width", block, _router(pivots, cells)("vector", "enough").alias("trees")), "queries")
    # Read twice: the two sides below must not share columns.
    queries, listed = (spark.read.parquet(f"{folder}/queries").withColumn("tree", F.explode("trees")).drop("trees") for _ in range(2))
    wanted = dealt.join(listed.select("tree", "block", "width").distinct(), ["tree", "width"])
    keys = ["tree", "block", "width"]
    found = wanted.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_searcher(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
