"""Items that share listeners."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.dictionary import dense_number
from feedrank.session import cut_lineage, ship_library

BLOCK = 4096        # items whose numbers of listeners travel as one row
PAIRS = 1 << 21     # pairs of a listener and an item for each task, about
PIECE = 1 << 22     # listened items counted at a time


def _heaviest(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the most items: ``user_id, bit``, each with a bit of its own."""
    top = pairs.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(n)
    return top.select("user_id", F.row_number().over(Window.orderBy(F.desc("count"), "user_id")).alias("bit"))


def _counts(lists: list[np.ndarray], n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The items in any of the lists and how many lists have each, in memory bounded by the catalog."""
    size = sum(map(len, lists))
    if size < n_items // 4:
        return np.unique(np.concatenate(lists), return_counts=True)
    total, part, held = np.zeros(n_items, np.int64), [], 0
    for items in [*lists, None]:
        if part and (items is None or held + len(items) > PIECE):
            total += np.bincount(np.concatenate(part), minlength=n_items)
            part, held = [], 0
        if items is not None:
            part.append(items)
            held += len(items)
    found = np.flatnonzero(total)
    return found, total[found]


def _most_similar(more_than: int, k: int, tasks: int):
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, blocks = [], {}
        for batch in batches:
            for block, items, heavy in zip(batch["block"].to_pylist(), batch["items"], batch["heavy"]):
                task, values = batch["task"][0].as_py(), items.values.to_numpy()
                if block is None:
                    lists.append(values)
                else:
                    blocks[block] = values, heavy.values.to_numpy()
        if not lists:
            return
        users, heavy = (np.concatenate([blocks[b][i] for b in sorted(blocks)]) for i in (0, 1))
        mine = [x[x % tasks == task] for x in lists]
        item, of = np.concatenate(mine), np.repeat(np.arange(len(lists)), [len(x) for x in mine])
        by = np.argsort(item, kind="stable")
        item, of = item[by], of[by]
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        out, held = [], 0
        for start, end in zip(starts, [*starts[1:], len(item)]):
            x = item[start]
            if end - start + int(heavy[x]).bit_count() <= more_than:
                continue
            other, common = _counts([lists[i] for i in of[start:end]], len(users))
            near = (common + int(heavy[x]).bit_count() > more_than) & (other != x)
            other, common = other[near], common[near]
            common = common + np.bitwise_count(heavy[other] & heavy[x])
            other, common = other[common > more_than], common[common > more_than]
            # for one item the order of similarities is that of common^2 / users of the other; long doubles tell these apart
            best = np.lexsort((other, -(common.astype(np.longdouble) ** 2 / users[other])))[:k]
            out.append((np.full(len(best), x), np.arange(1, len(best) + 1), other[best], common[best], common[best] / np.sqrt(users[x] * users[other[best]].astype(np.float64))))
            held += len(best)
            if held > PIECE // 64:
                yield _rows(out)
                out, held = [], 0
        if out:
            yield _rows(out)
    return of_task


def _rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    types = {"x": pa.int32(), "rank": pa.int32(), "y": pa.int32(), "num_common": pa.int64(), "similarity": pa.float64()}
    return pa.record_batch({name: pa.array(np.concatenate(column), t) for (name, t), column in zip(types.items(), zip(*parts))})


def similar_items(pairs: DataFrame, more_than: int = 5, k: int = 100) -> DataFrame:
    """For each item, the ``k`` most similar ones: ``item_id, rank, similar_id, num_common, similarity``.

    ``pairs`` holds distinct ``user_id, item_id``.  Two items are similar if more
    than ``more_than`` users have both; their similarity is that number over the
    root of the product of both items' users.  Ties go to the smaller id.

    A user with many items has a pair for any two of them, far more than the
    input, so these pairs never exist as rows.  Items are dealt to tasks, a
    task receives the whole list of every user with one of its items, and
    counts for one item after the other what its users have.  So only lists travel, and an
    item's best ones are known at once.

    The heaviest users would be most of the work.  But ``more_than`` users alone make no
    two items similar.  So lists come from all other users, and what the
    ``more_than`` heaviest have in common is added to the pairs so found: each
    item carries a bit for each of them.
    """
    spark = pairs.sparkSession
    ship_library(spark)
    pairs = cut_lineage(pairs.select("user_id", "item_id"), "listeners")
    top = F.broadcast(_heaviest(pairs, more_than))  # more_than rows
    marked = pairs.join(top, "user_id", "left")
    bits = F.coalesce(F.bit_or(F.expr("shiftleft(1L, bit - 1)")), F.lit(0).cast("long"))
    items = cut_lineage(marked.groupBy("item_id").agg(F.count("*").cast("int").alias("users"), bits.alias("heavy"))
                        .where(F.col("users") > more_than), "items")
    items = cut_lineage(items.join(dense_number(items, "item_id", "idx", 0), "item_id"), "numbered-items")
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(pairs.count() / PAIRS))
    lists = (marked.where("bit is null").join(items.select("item_id", "idx"), "item_id").groupBy("user_id").agg(F.collect_list("idx").alias("items"))
             .select(F.explode(F.array_distinct(F.transform("items", lambda x: x % tasks))).alias("task"), F.lit(None).cast("int").alias("block"),
                     "items", F.array().cast("array<long>").alias("heavy")))
    sizes = (items.groupBy(F.floor(F.col("idx") / BLOCK).cast("int").alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("idx", "users", "heavy"))).alias("of"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "block", "of.users", "of.heavy"))
    found = (lists.union(sizes).repartitionById(tasks, "task")
             .mapInArrow(_most_similar(more_than, k, tasks), "x int, rank int, y int, num_common long, similarity double"))
    name = lambda idx, column: items.select(F.col("idx").alias(idx), F.col("item_id").alias(column))
    return (found.join(name("x", "item_id"), "x").join(name("y", "similar_id"), "y")
            .select("item_id", "rank", "similar_id", "num_common", "similarity"))


SIMILAR_RECORDINGS_SQL = """
WITH c AS (SELECT DISTINCT user_id, recording_msid AS item_id FROM listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL),
kept AS (
  SELECT * FROM c WHERE item_id IN (SELECT item_id FROM c GROUP BY 1 HAVING count(*) > 5)
                    AND user_id IN (SELECT user_id FROM c GROUP BY 1 HAVING count(*) > 5)
),
size AS (SELECT item_id, count(*) AS n FROM kept GROUP BY 1),
met AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS num_common
  FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL HAVING count(*) > 5
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
         ORDER BY CAST(num_common * num_common AS DOUBLE) / t.n DESC, similar_id) AS INTEGER) AS rank,
       similar_id, num_common, num_common / sqrt(s.n * t.n) AS similarity
FROM met JOIN size s USING (item_id) JOIN size t ON t.item_id = similar_id QUALIFY rank <= 100
"""
