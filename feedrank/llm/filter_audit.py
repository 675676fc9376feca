"""What each filter of a chain removes in any order, from sorted lists of the rows that fail it."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.joins import small_side
from feedrank.session import cut_lineage, ship_library

RANGE_BITS = 16  # a list covers 65,536 consecutive row numbers at most
WORD = r"[^\x20\x09-\x0D]+"


def text_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, part, A, B, C, D, E``: the source of each document and which of five filters it fails.

    * A: it has under 200 words;
    * B: less than half of its words are distinct;
    * C: more than 2 % of its characters are capitals A-Z;
    * D: it holds one of the characters ``#$%&*|``;
    * E: a document with a smaller id has the same text.

    Null texts and sources count as empty.  A row without an id never fails E
    and makes no other row fail it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words, length = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.length("text")
    capitals = length - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    read = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
            .select("id", "part", "text", words.alias("words"))
            .select("id", "part", (F.size("words") < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
                    (100 * capitals > 2 * length).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"), F.unhex(F.sha2("text", 256)).alias("digest")))
    read = cut_lineage(read, "filters")
    repeated = cut_lineage(read.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    return (read.join(small_side(repeated), "digest", "left")
            .select("id", "part", "A", "B", "C", "D", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E")))


def posting_lists(rows: DataFrame, lists: Sequence[str]) -> DataFrame:
    """``part, range, list, rows``: per part and range of row numbers, the sorted numbers of the rows for which a boolean column holds."""
    held = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in lists]), lambda x: x.isNotNull())
    return (rows.select("part", "row", F.explode(held).alias("list"))
            .groupBy("part", F.shiftright("row", RANGE_BITS).alias("range"), "list").agg(F.sort_array(F.collect_list("row")).alias("rows")))


def found_in(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """For each number of a sorted list whether another sorted list holds it.

    Sorted searches gallop: each starts where the one before ended.
    """
    at = np.searchsorted(many, few)
    return many[np.minimum(at, len(many) - 1)] == few if len(many) else np.zeros(len(few), bool)


def union_of(lists: Sequence[np.ndarray]) -> np.ndarray:
    """The union of sorted lists as one: into the longest go the others' numbers that it lacks, each at its place."""
    first, *others = sorted(lists, key=len, reverse=True) or [np.zeros(0, np.int64)]
    for other in others:
        new = other[~found_in(other, first)]
        first = np.insert(first, np.searchsorted(first, new), new)
    return first


def _removals(filters: Sequence[str], labels: Sequence[str]):
    def run(lists: pd.DataFrame) -> pd.DataFrame:
        """What each filter removes after each set of earlier ones, in one part and range."""
        held = {name: np.asarray(rows, np.int64) for name, rows in zip(lists["list"], lists["rows"])}
        none, out = np.zeros(0, np.int64), []
        for earlier in range(1 << len(filters)):
            gone = union_of([held[f] for k, f in enumerate(filters) if earlier >> k & 1 and f in held])
            for k, name in enumerate(filters):
                if not earlier >> k & 1 and name in held:
                    removed = held[name][~found_in(held[name], gone)]
                    if len(removed):
                        out.append((earlier, name, len(removed), *[int(found_in(removed, held.get(x, none)).sum()) for x in labels]))
        found = pd.DataFrame(out, columns=["earlier", "filter", "removed", *labels])
        found.insert(0, "part", lists["part"].iloc[0])
        return found

    return run


def filter_interactions(rows: DataFrame, filters: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """The effect of every filter at every step of every order in which the filters can run, for each part.

    ``rows`` has a string column ``part`` and a boolean column for each filter
    (true: the row fails it) and label; nulls count as false.  Returns ``part,
    filter_order, step, filter, kept, removed, redundant, unique_fails``, a
    column ``<label>_lost`` for each label, and ``shapley``:

    * kept, removed: rows left after the step, and rows that it takes out;
    * redundant: rows that fail the filter but are gone already;
    * unique_fails: rows that fail no other filter;
    * ``<label>_lost``: removed rows with that label;
    * shapley: the rows that the filter removes, summed over all orders.

    Each filter's failing rows are kept as sorted lists of row numbers, by part
    and range.  Unions and differences of lists give what is left to remove
    after any set of earlier filters, and their sizes add up over the ranges.
    Rows are numbered here, so repeated and missing ids do no harm, and no list
    grows beyond its range however large the part.
    """
    ship_library(rows.sparkSession)
    lists = [*filters, *labels]
    numbered = cut_lineage(rows.select(F.coalesce("part", F.lit("")).alias("part"), *lists, F.monotonically_increasing_id().alias("row")), "numbered")
    schema = "part string, earlier int, filter string, removed long" + "".join(f", {x} long" for x in labels)
    removals = (posting_lists(numbered, lists).groupBy("part", "range").applyInPandas(_removals(filters, labels), schema)
                .groupBy("part", "earlier", "filter").agg(*[F.sum(c).alias(c) for c in ("removed", *labels)]))
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": name, "earlier": sum(1 << filters.index(f) for f in order[:i])}
             for order in permutations(filters) for i, name in enumerate(order)]
    every = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: string, earlier: int>>"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    table = (numbered.groupBy("part").agg(F.count("*").alias("n")).select("part", "n", every.alias("s")).select("part", "n", "s.*")
             .join(removals, ["part", "earlier", "filter"], "left")
             .select("part", "n", "filter_order", "step", "filter", zero("removed"), *[zero(x) for x in labels]))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("part", "filter")
    at_step: Column = lambda k: F.max(F.when(F.col("step") == k, F.col("removed"))).over(same)
    return table.select("part", "filter_order", "step", "filter", (F.col("n") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                        (at_step(1) - F.col("removed")).alias("redundant"), at_step(len(filters)).alias("unique_fails"),
                        *[F.col(x).alias(f"{x}_lost") for x in labels], F.sum("removed").over(same).alias("shapley"))
