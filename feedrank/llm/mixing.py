"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all sizes by them.  No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight.  That settles where
    the capped sources are those with the least size per weight, so one running
    sum over the sources gives the level at which the rest are served.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    s = (sizes.withColumn("place", F.row_number().over(ordered) - 1).withColumn("weight", weight)
         .withColumn("room", most * F.col("source_size") / F.col("weight")))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    s = (s.withColumn("left", share * F.sum("source_size").over(everything)
                      - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
         .withColumn("level", F.col("left") / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("served", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything)))
    target = F.least(most * F.col("source_size"), F.coalesce("served", F.lit(float("inf"))) * F.col("weight"))
    return s.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, copies, taken``.

    A document's size is its number of words.  Every document of a source is
    expected ``target / source_size`` times.  These expectations are summed up
    along the source's documents, ordered by size; a document is taken once for
    each whole number that the sum, shifted by one random offset, passes in it.
    So a source's taken words differ from its target by about one document.
    Of 16 random offsets for a source the one that comes nearest is used.

    The order comes from a range partitioning by source, size and id, which
    spreads a large source over many tasks; only counts for each partition and
    source are summed up over all.  Texts are read once and never shuffled.
    Null and empty texts have size 0 and are taken as often as others, with no
    words.  Rows without a source form a source.  Repeated rows count each.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    dealt = cut_lineage(cut_lineage(sized, "sizes").repartitionByRange("source", "size", "id")
                        .sortWithinPartitions("source", "size", "id")
                        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "order")
    runs = cut_lineage(dealt.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"),
                                                           F.min("place").alias("first")), "runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.select("source", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
            .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
            .select("r.*", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected")))
    rows = (dealt.alias("d").join(runs.alias("r"), F.expr("d.source <=> r.source and d.part = r.part"))
            .select("d.id", "d.source", "size", "source_size", "target", "expected",
                    (F.col("before") + F.col("place") - F.col("first")).alias("rank")))

    def copies(offset: Column) -> Column:
        passed = lambda rank: F.floor(offset + F.col("expected") * rank)
        return passed(F.col("rank") + 1) - passed(F.col("rank"))

    def offset(k: int | Column) -> Column:
        drawn = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.lit(seed), F.lit(k) if isinstance(k, int) else k)
        return F.pmod(drawn, F.lit(1 << 32)) / float(1 << 32)

    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(offset(k))) - F.first("target")).alias("miss"), F.lit(k).alias("k"))
              for k in range(OFFSETS)]
    chosen = rows.groupBy("source").agg(F.least(*misses)["k"].alias("k")).withColumn("offset", offset(F.col("k")))
    return (rows.alias("d").join(chosen.alias("c"), F.expr("d.source <=> c.source"))
            .withColumn("copies", copies(F.col("offset")))
            .select("d.id", "d.source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
