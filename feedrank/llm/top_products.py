"""Exact top-k search by inner product over KD-trees, one a shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.vectors import matrix, packed, usable_vectors
from feedrank.session import cut_lineage, ship_library

LEAF = 128
SHARD = 16_384    # vectors in a tree
QUERIES = 8192    # queries searched together; each vector is sent once for so many
_EXACT = 2.0**53  # whole numbers below are exact as doubles
_LONG = 2.0**63 - 1024


class KdTree:
    """Vectors in leaves by median splits of the widest side, with the tight box of every node."""

    def __init__(self, x: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(x))
        self.low, self.high, self.spans, self.children = [], [], [], []
        waiting = [(0, len(x), -1)]
        while waiting:
            a, b, parent = waiting.pop()
            part = x[self.order[a:b]]
            low, high = part.min(0), part.max(0)
            node = len(self.spans)
            self.low.append(low)
            self.high.append(high)
            self.spans.append((a, b))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            side = int((high - low).argmax())
            if b - a > leaf and high[side] > low[side]:
                middle = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(part[:, side], middle)]
                waiting += [(a, a + middle, node), (a + middle, b, node)]
        self.low, self.high, self.points = np.array(self.low), np.array(self.high), x[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the largest product that any point of the node's box gives."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, least: float) -> list[tuple[float, int]]:
        """The ``k`` best ``(score, -id)`` of at least ``least``, in no order; ``own`` is left out.

        Nodes are opened from the highest bound down, until it falls below the
        k-th score found so far or known from other trees.
        """
        best: list[tuple[float, int]] = []
        slack = 1 - 1e-9
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < (least * slack if least > 0 else least / slack):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            a, b = self.spans[node]
            scores = self.points[a:b] @ query
            for i in np.flatnonzero(scores >= least).tolist():
                entry = scores[i], -int(ids[a + i])
                if entry[1] == -own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                least = max(least, float(best[0][0]))
        return best


def _searcher(scale: int, k: int):
    whole = lambda v: np.clip(np.floor(scale * matrix(v)), -_LONG, _LONG)

    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, int]] = []
        points = points.drop_duplicates(["id", "vector"])  # all rows of an id are in one shard
        if len(points) and len(queries):
            x, q = whole(points["vector"]), whole(queries["vector"])
            tree, ids, asked = KdTree(x), points["id"].to_numpy(), queries["query"].tolist()
            ids, bounds = ids[tree.order], tree.bounds(q)
            if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] >= _EXACT:
                q, tree.points = q.astype(np.int64), tree.points.astype(np.int64)
            for i, (own, least) in enumerate(zip(queries["id"].tolist(), queries["least"].fillna(-np.inf).tolist())):
                found += [(asked[i], own, -name, int(score)) for score, name in tree.search(q[i], bounds[i], ids, own, k, least)]
        return pd.DataFrame(found, columns=["query", "query_id", "id", "score"]).astype("int64")

    return run


def top_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query: ``query_id, rank, id, score``.

    Components ``x`` count as ``floor(scale * x)``, so scores are whole numbers and
    exact; ties go to the smaller id.  A query never finds the row with its own id.

    Rows are dealt into shards of bounded size and queries into blocks.  Each block
    searches one shard first; the k-th scores it finds there bound the search in all
    other shards, where whole boxes below them are skipped.  A task holds one tree and
    one block and returns ``k`` rows a query.

    Vectors that are null or hold null or non-finite components take no part, as row or
    as query, and only vectors of one length are compared.  With fewer than ``k`` rows all
    are returned.  Rows that repeat both id and vector count once; if an id has several
    vectors, each is a candidate, and as a query each has a list of its own.  Scores must
    fit a long.  Other columns are ignored.
    """
    ship_library(rows.sparkSession)
    points = usable_vectors(rows, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    sized = lambda v: packed(v.where(F.size("vector") > 0)).withColumn("length", F.length("vector"))
    points = cut_lineage(sized(points), "points")
    asked = cut_lineage(sized(asked).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    n, m = points.count(), asked.count()
    shards, blocks = math.ceil(n / SHARD) or 1, math.ceil(m / QUERIES) or 1
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    points = points.withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    asked = asked.withColumn("block", deal(blocks))
    keys = ["length", "shard", "block"]

    def search(some: DataFrame, wanted: DataFrame) -> DataFrame:
        return (some.groupBy(*keys).cogroup(wanted.groupBy(*keys))
                .applyInPandas(_searcher(scale, k), "query long, query_id long, id long, score long"))

    first = cut_lineage(search(points.where("shard = 0"), asked.withColumns({"shard": F.lit(0), "least": F.lit(None).cast("double")})), "found")
    found = first
    if shards > 1:
        known = first.groupBy("query").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
        bound = asked.join(known.select("query", "least"), "query", "left")
        found = first.union(search(points.where("shard > 0"), bound.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
