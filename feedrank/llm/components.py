"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedrank.llm.joins import BROADCAST_ROWS
from feedrank.session import cut_lineage, release


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _with_nearest(links: DataFrame, number: int) -> DataFrame:
    """Each link with the smallest neighbour of ``a``; while links are few, these are broadcast, so no task gets a whole star."""
    least = _nearest(links)
    return links.join(F.broadcast(least) if number <= BROADCAST_ROWS else least, "a")


def _stored(links: DataFrame) -> tuple[DataFrame, int, int]:
    """The links written to the shared folder, their number, and a sum that only equal link tables share."""
    seen = Observation()
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    out = cut_lineage(links.observe(seen, F.count(F.lit(1)).alias("n"), mark.alias("mark")), "links")
    return out, seen.get["n"], seen.get["mark"]


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id that occurs in ``links`` (two columns of ids, any order).

    ``component`` is the smallest id that links lead to.  Each round points
    both ends of every link at the smallest neighbour of one of them (first
    the larger, then the smaller neighbours), which turns every component into
    a star in a number of rounds that grows with the logarithm of its size.
    Rounds are written to the shared checkpoint folder, so a lost executor
    repeats one round.  Links with a null end, and from an id to itself, count
    for nothing.
    """
    a, b = links.columns
    state, number, mark = _stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                                  .where(f"`{a}` is not null and `{b}` is not null").where("a != b").distinct())
    while number:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = cut_lineage(_with_nearest(both, 2 * number).where("b > a")
                            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")), "links")
        others = _with_nearest(large, number).select(F.col("b").alias("a"), F.col("least").alias("b"))
        new, number, now = _stored(others.union(_nearest(large)).where("a != b").distinct())
        release(large)
        release(state)
        state = new
        if now == mark:
            break
        mark = now
    ends = state.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.union(state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
