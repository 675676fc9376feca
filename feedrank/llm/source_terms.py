"""How the wording of sources differs: terms are counted by sorting pointers to their starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.joins import small_side
from feedrank.llm.words import text_slices
from feedrank.session import cut_lineage, ship_library

SLICE_BYTES = 4 << 20  # text sorted at once
CELLS = 250_000        # numbers in one block of terms by sources
SCALE = 1_000_000_000  # a share of 1 in the results

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[97:123] = _IN_TERM[128:] = True
# the first 0 to 8 bytes of a big-endian number
_FIRST = np.array([((1 << 8 * k) - 1) << 8 * (8 - k) for k in range(9)], np.uint64)


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, and where each term begins, its length and the row it is in.

    A term is a run of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
    """
    texts = texts.fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), " ")[0].as_buffer()
    data = np.concatenate([_LOWER[np.frombuffer(joined, np.uint8)], np.zeros(8, np.uint8)])
    edges = np.flatnonzero(np.diff(_IN_TERM[data], prepend=False))
    begins = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    return data, edges[::2], edges[1::2] - edges[::2], np.searchsorted(begins, edges[::2], "right")


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in the order of their groups and terms, and where each run of equal ones begins.

    A multikey quicksort that takes eight bytes at a time: only runs that agree
    so far and go on are sorted by their next bytes.  Equal terms keep their order.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(group, kind="stable")
    new = np.diff(group[order], prepend=-1) != 0
    window, depth = np.lib.stride_tricks.sliding_window_view(data, 8), 0
    while True:
        firsts = np.flatnonzero(new)
        sizes = np.diff(firsts, append=len(order))
        open_runs = (sizes > 1) & (np.maximum.reduceat(lengths[order], firsts) > depth)
        at = np.flatnonzero(np.repeat(open_runs, sizes))
        if not len(at):
            return order, firsts
        run, pointers = np.repeat(np.flatnonzero(open_runs), sizes[open_runs]), order[at]
        left = np.clip(lengths[pointers] - depth, 0, 8)
        key = window[np.where(left > 0, starts[pointers] + depth, 0)].view(">u8")[:, 0].astype(np.uint64) & _FIRST[left]
        by = np.lexsort((key, run))
        order[at], key = pointers[by], key[by]
        new[at[1:]] |= key[1:] != key[:-1]
        depth += 8


def _terms_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data[places]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, uses, docs`` of each slice of texts."""
    for part in (s for b in batches for s in text_slices(b, "text", SLICE_BYTES)):
        lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        langs, sources = (c.indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in (lang, source))
        data, starts, lengths, rows = term_pointers(part.column("text"))
        order, firsts = sort_pointers(data, starts, lengths, langs[rows])
        if not len(order):
            continue
        row, run = rows[order], np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(order)))
        another = np.diff(row, prepend=-1) != 0
        another[firsts] = True
        cells, cell, uses = np.unique(run * len(source.dictionary) + sources[row], return_inverse=True, return_counts=True)
        runs, source_at = np.divmod(cells, len(source.dictionary))
        lead = order[firsts]
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(langs[rows[lead]][runs])), source.dictionary.take(pa.array(source_at)),
            _terms_at(data, starts[lead], lengths[lead]).take(pa.array(runs)), pa.array(uses.astype(np.int64)),
            pa.array(np.bincount(cell, another).astype(np.int64))], ["lang", "source", "term", "uses", "docs"])


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, uses, docs``: how often each source uses each term, and in how many documents.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased.  Null texts, languages and sources count as empty; texts
    without a term add nothing.  Every row counts, repeated ones too.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    return (texts.mapInArrow(_count, "lang string, source string, term string, uses long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def _share(uses: Column, size: Column) -> Column:
    """1 + floor(SCALE * (uses + 2) / size), exact for any count."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (uses + 2).cast("decimal(20,0)"), size.cast("decimal(20,0)")) + 1


def _differ(cells: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all sources of a language over one block of terms."""
    base = cells[cells["term"].isna()].sort_values("place")
    cells = cells[cells["term"].notna()]
    term, terms = pd.factorize(cells["term"])
    share = np.repeat(base["share"].to_numpy(np.int64)[None, :], len(terms), 0)
    share[term, cells["place"].to_numpy(np.int64) - 1] = cells["share"]
    n, out = len(base), []
    for i in range(n):
        gap = share - share[:, i:i + 1]
        out.append((gap * gap // (share + share[:, i:i + 1])).sum(0))
    names = base["source"].to_numpy()
    found = pd.DataFrame({"lang": base["lang"].iloc[0], "source": np.repeat(names, n), "item": np.tile(names, n), "value": np.concatenate(out)})
    return found[np.repeat(np.arange(n), n) != np.tile(np.arange(n), n)]


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of a language differ in wording, and by which terms: ``lang, source, part, item, value, rank``.

    A language keeps the terms that occur in ``least_docs`` of its documents.  A
    source's share ``p`` of a kept term is ``1 + floor(10^9 * (uses + 2) / (all
    its uses + 2 * kept terms))``.  Two shares differ by ``floor((p - q)^2 / (p + q))``.

    * part ``pair``: for each other source of the language, the difference summed over all kept terms;
    * part ``term``: the ``top`` terms that the source uses more than its language as a whole.

    Ranks go by value, then item in binary order.  All numbers are exact.  A
    source without any term has rows too, and a language without kept terms
    differs by 0.  Nulls count as empty.  Counts are summed inside the tasks
    first, so a common term or a large source is a few rows a task.  Pairs are
    compared in blocks of terms; the work grows with the square of the sources
    of one language, as the result does.
    """
    counts = cut_lineage(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    kept = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"))
                       .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    used = cut_lineage(counts.drop("docs").join(small_side(kept), ["lang", "term"]), "used-terms")
    text = lambda c, n: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_uses"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = (docs.select(text(lang_col, "lang"), text(source_col, "source")).distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("source_uses")), ["lang", "source"], "left")
              .join(langs, "lang", "left").select("lang", "source", zero("source_uses"), zero("terms"), zero("lang_uses"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
              .withColumn("size", F.col("source_uses") + 2 * F.col("terms"))
              .withColumn("blocks", F.ceil((F.col("terms") * F.count("*").over(Window.partitionBy("lang")) + 1) / CELLS)))
    groups = cut_lineage(groups, "sources")
    rows = used.join(small_side(groups), ["lang", "source"]).withColumn("share", _share(F.col("uses"), F.col("size")))
    columns = ["lang", "block", "place", "source", "term", "share"]
    unused = (groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("share", F.when(F.col("size") > 0, _share(F.lit(0), F.greatest("size", F.lit(1)))).otherwise(0))
              .withColumn("term", F.lit(None).cast("string")).select(columns))
    pairs = (rows.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).select(columns).union(unused)
             .groupBy("lang", "block").applyInPandas(_differ, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    gap = F.col("share") - F.col("usual")
    terms = (rows.withColumn("usual", _share(F.col("all_uses"), F.col("lang_uses") + 2 * F.col("terms"))).where(gap > 0)
             .select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("share") + F.col("usual")).alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", place).select(columns)
            .union(terms.withColumn("part", F.lit("term")).withColumn("rank", place).where(F.col("rank") <= top).select(columns)))
