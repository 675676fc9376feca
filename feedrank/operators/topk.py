"""Top-k items per user of a latent-factor model, over the whole catalog.

score(user, item) = user vector . item vector + user bias + item bias, in
double precision.  Each task keeps a block of users and the best items found
for them so far, while its share of the catalog streams past with the longest
vectors first.  A user's k-th best score so far rules out nearly all items that
follow, and whole runs of them unseen, since no score exceeds the product of
both lengths plus the biases.  So the users x items score matrix never
exists as rows, memory depends on the block of users alone, and a user has k
candidates for each share of the catalog.  There are only as many shares as it
takes to keep all cores busy; a final window (planned as a per-partition group
limit) merges them.

Ties are broken by item id ascending, so the lists are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import ship_library

SCORES = 1 << 19        # scores that a task computes at a time (4 MiB)
NAMES = 1 << 20         # item ids that a task holds before it drops those on no list
PRODUCTS = 1 << 22      # numbers multiplied at a time when scores are summed in a fixed order
OUTPUT_ROWS = 1 << 16


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)


class BestItems:
    """The ``k`` best items of a block of users, among all that were added."""

    def __init__(self, k: int, items_at_once: int) -> None:
        self.k, self.items_at_once = k, items_at_once
        self.users: list[pa.RecordBatch] = []
        self.ready = False

    def add_users(self, users: pa.RecordBatch) -> None:
        self.users.append(users)

    def _begin(self) -> None:
        users = pa.Table.from_batches(self.users)
        self.user_id = users["user_id"].to_numpy()
        self.vectors = np.concatenate([_matrix(b["features"]) for b in self.users])
        self.bias = users["bias"].to_numpy().astype(np.float64)
        self.length = np.sqrt((self.vectors ** 2).sum(1))
        self.by_id = np.argsort(self.user_id, kind="stable")
        self.floor = np.full(len(self.bias), -np.inf)      # the k-th best score so far
        self.found = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]   # user's row, item's place in names, score
        self.names, self.groups = [], []
        self.named = self.waiting = self.passed = 0
        self.users, self.ready = [], True

    def add_items(self, items: pa.RecordBatch) -> None:
        if not self.ready:
            self._begin()
        at = 0
        while at < len(items):
            # few at first, since everything is a candidate until lists are full
            n = min(max(2 * self.k, self.passed), self.items_at_once)
            self._compare(items.slice(at, n))
            at += n
            self.passed += n

    def _compare(self, items: pa.RecordBatch) -> None:
        vectors, bias = _matrix(items["features"]), items["bias"].to_numpy().astype(np.float64)
        longest = np.sqrt((vectors ** 2).sum(1).max())
        # scores summed in another order differ by less than this
        slack = 1e-9 * (self.length * longest + np.abs(self.bias) + np.abs(bias).max())
        open_rows = np.flatnonzero(~(self.length * longest + self.bias + bias.max() + slack < self.floor))
        if not len(open_rows):
            return
        seen = self._seen_keys(items["seen"], len(items))
        self._name(items)
        step = max(1, SCORES // len(items))
        for first in range(0, len(open_rows), step):
            rows = open_rows[first:first + step]
            scores = self.vectors[rows] @ vectors.T
            scores += bias
            near = np.flatnonzero(scores >= (self.floor - self.bias - slack)[rows, None])
            row, column = rows[near // len(items)], near % len(items)
            if len(seen):
                left = ~np.isin(row * len(items) + column, seen)
                row, column = row[left], column[left]
            score = self._scores(row, column, vectors, bias)
            good = score >= self.floor[row]
            self.found.append((row[good].astype(np.int32), column[good] + (self.named - len(items)), score[good]))
            self.waiting += int(good.sum())
            if self.waiting >= max(self.k * len(self.floor), SCORES):
                self._cut()
                self._name(items)
        if self.named > NAMES or self.passed == 0:
            self._cut()

    def _scores(self, row: np.ndarray, column: np.ndarray, vectors: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Each pair's score, summed in a fixed order, so that equal vectors tie wherever they stand."""
        step = max(1, PRODUCTS // max(1, vectors.shape[1]))
        dots = [np.einsum("ij,ij->i", self.vectors[row[i:i + step]], vectors[column[i:i + step]]) for i in range(0, len(row), step)]
        return np.concatenate([np.empty(0), *dots]) + self.bias[row] + bias[column]

    def _seen_keys(self, seen: pa.Array, n: int) -> np.ndarray:
        """``row * n + column`` of the pairs to leave out."""
        if seen.null_count == len(seen):
            return np.empty(0, np.int64)
        user, column = seen.flatten().to_numpy(), pc.list_parent_indices(seen).to_numpy()
        place = np.searchsorted(self.user_id, user, sorter=self.by_id)
        row = self.by_id[np.minimum(place, len(self.by_id) - 1)]
        known = self.user_id[row] == user
        return row[known] * n + column[known]

    def _name(self, items: pa.RecordBatch) -> None:
        self.names.append(items["item_id"])
        self.groups.append(items["grp"])
        self.named += len(items)

    def _cut(self) -> None:
        """Keep each user's ``k`` best and the names of these items only, in order."""
        row, item, score = (np.concatenate(x) for x in zip(*self.found))
        used = np.zeros(self.named, bool)
        used[item] = True
        place = np.flatnonzero(used)
        names = pa.chunked_array(self.names, pa.string()).take(pa.array(place)).combine_chunks()
        groups = pa.chunked_array(self.groups, pa.string()).take(pa.array(place)).combine_chunks()
        by_name = pc.sort_indices(names).to_numpy()        # strings in the order of their UTF-8 bytes
        number = np.empty(self.named, np.int64)
        number[place[by_name]] = np.arange(len(place))
        names, groups, item = names.take(pa.array(by_name)), groups.take(pa.array(by_name)), number[item]
        if groups.null_count < len(groups):
            group = pc.fill_null(pc.dictionary_encode(groups).indices, -1).to_numpy().astype(np.int64)
            group = np.where(group < 0, len(groups) + np.arange(len(groups)), group)[item]
            order = np.lexsort((item, -score, group, row))
            row, item, score, group = row[order], item[order], score[order], group[order]
            best = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
            row, item, score = row[best], item[best], score[best]
        order = np.lexsort((item, -score, row))
        row, item, score = row[order], item[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == self.k - 1
        self.floor[row[last]] = score[last]
        kept = rank < self.k
        self.found = [(row[kept], item[kept], score[kept])]
        self.names, self.groups, self.named, self.waiting = [names], [groups], len(names), 0

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.ready:
            return
        self._cut()
        row, item, score = self.found[0]
        for i in range(0, len(row), OUTPUT_ROWS):
            part = slice(i, i + OUTPUT_ROWS)
            yield pa.record_batch({"user_id": pa.array(self.user_id[row[part]], pa.int64()), "item_id": self.names[0].take(pa.array(item[part])),
                                   "score": pa.array(score[part])})


def _best_of_cells(k: int, items_at_once: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done():
            for rows in lists.rows():
                yield rows.append_column("model", pa.array(np.full(len(rows), cell[0], np.int32)))

        cell, lists = None, BestItems(k, items_at_once)
        for batch in batches:
            kind = np.stack([batch["model"].to_numpy(), batch["cell"].to_numpy(), batch["length"].is_valid().to_numpy(zero_copy_only=False)], 1)
            starts = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]).any(1)]) if len(kind) else []
            for start, end in zip(starts, [*starts[1:], len(kind)]):
                if cell != tuple(kind[start, :2]):
                    yield from done()
                    cell, lists = tuple(kind[start, :2]), BestItems(k, items_at_once)
                part = batch.slice(start, end - start)
                if not kind[start, 2]:
                    lists.add_users(part)
                elif lists.ready or lists.users:
                    lists.add_items(part)
        yield from done()
    return best


def block_counts(n_users: int, n_items: int, user_block_rows: int, min_cells: int) -> tuple[int, int]:
    """Blocks per side: no more users in one than its limit, and just enough cells to use the cluster."""
    bu = max(1, math.ceil(n_users / user_block_rows))
    return bu, max(1, min(n_items, math.ceil(min_cells / bu)))


def _group_sizes(df: DataFrame, model_col: str | None) -> tuple[int, int]:
    """The number of models and the rows of the largest."""
    if model_col is None:
        return 1, df.count()
    row = df.groupBy(model_col).count().agg(F.count("*"), F.max("count")).first()
    return max(1, row[0]), row[1] or 0


def factor_topk(users: DataFrame, items: DataFrame, k: int = 100, user_block_rows: int = 32_768,
                item_block_rows: int = 16_384, min_cells: int | None = None,
                model_col: str | None = None, seen: DataFrame | None = None, group_col: str | None = None) -> DataFrame:
    """``[model,] user_id, rank, item_id, score`` for ranks 1..min(k, number of items).

    ``users`` holds ``user_id, features, bias`` and ``items`` holds
    ``item_id, features, bias``.  A task gets about ``user_block_rows`` users, fewer
    where that leaves cores idle, and compares them with up to
    ``item_block_rows`` items at a time.

    With ``model_col`` (an integer column on both sides), several models are
    scored in the same pass: cells never mix models, and every model's users
    are ranked over that model's items only.

    ``seen`` names distinct ``user_id, item_id`` pairs to leave out (not with
    ``model_col``).  They travel with their item, so a list is
    complete however many of the best items its user has seen.  With
    ``group_col``, items that share a non-null value of this column of ``items``
    count as one, and a list holds only the best of them.  Values must not be
    item ids.  Such items are dealt to one block.
    """
    spark = users.sparkSession
    ship_library(spark)
    (models, n_users), (_, n_items) = _group_sizes(users, model_col), _group_sizes(items, model_col)
    if min_cells is None:
        min_cells = spark.sparkContext.defaultParallelism
    bu, bi = block_counts(n_users, n_items, user_block_rows, math.ceil(min_cells / models))
    model = (F.col(model_col) if model_col else F.lit(0)).cast("int").alias("model")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block_of = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    group = F.col(group_col) if group_col else F.lit(None).cast("string")
    # fresh aliases keep the two sides distinct when both derive from one table
    u = users.select(model, F.col("user_id").alias("user_id"), F.col("features").alias("features"), F.col("bias").alias("bias"),
                     block_of("user_id", bu).alias("ub"), blocks(bi).alias("ib"))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    i = items.select(model, F.col("item_id").alias("item_id"), F.col("features").alias("features"), F.col("bias").alias("bias"),
                     group.alias("grp"), length.alias("length"), block_of(F.coalesce(group, "item_id"), bi).alias("ib"), blocks(bu).alias("ub"))
    if seen is None:
        i = i.withColumn("seen", F.lit(None).cast("array<long>"))
    else:
        by_item = (seen.join(users.select("user_id"), "user_id", "left_semi")
                   .groupBy("item_id", block_of("user_id", bu).alias("ub")).agg(F.collect_list("user_id").alias("seen")))
        i = i.join(by_item, ["item_id", "ub"], "left")
    cells = (u.unionByName(i, allowMissingColumns=True).withColumn("cell", F.col("ub") * bi + F.col("ib")).drop("ub", "ib")
             .repartitionById(models * bu * bi, F.col("model") * (bu * bi) + F.col("cell"))
             .sortWithinPartitions("model", "cell", F.desc_nulls_first("length")))
    keys = [model_col] if model_col else []
    cand = (cells.mapInArrow(_best_of_cells(k, item_block_rows), "user_id long, item_id string, score double, model int")
            .select(*[F.col("model").alias(c) for c in keys], "user_id", "item_id", "score"))
    w = Window.partitionBy(*keys, "user_id").orderBy(F.desc("score"), F.asc("item_id"))
    return (cand.withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= k)
                .select(*keys, "user_id", "rank", "item_id", "score"))


FACTOR_TOPK_SQL = """
WITH s AS (
  SELECT u.user_id, i.recording_msid AS item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))
           + CAST(u.bias AS DOUBLE) + CAST(i.bias AS DOUBLE) AS score
  FROM user_factors u CROSS JOIN item_factors i
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM s QUALIFY rank <= 100
"""

RECOMMENDED_IDS_SQL = f"""
WITH top AS ({FACTOR_TOPK_SQL})
SELECT user_id, list(item_id ORDER BY rank) AS items FROM top GROUP BY user_id
"""
