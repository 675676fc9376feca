"""Near-duplicate texts: MinHash with tensored banding, confirmed on whole shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.components import components
from feedrank.llm.joins import small_side
from feedrank.llm.words import find_words, hash_spans, mix, shingles, text_slices
from feedrank.session import cut_lineage, ship_library

GROUP = 384                # texts compared in one block
GROUP_SHINGLES = 1_000_000  # and their shingles, about
PACK = 3000                # texts of small groups handled by one task


def collections_needed(similarity: float, depth: int = 2, miss: float = 1e-4) -> int:
    """Half-keys per side so that two texts at ``similarity`` share no table with probability ``miss`` at most.

    A half-key is ``depth`` minhashes.  A pair meets in a table when it agrees on a
    half-key of each side: ``(1 - (1 - s^depth)^m)^2``.
    """
    return max(1, math.ceil(math.log(miss / 2) / math.log(max(1e-9, 1 - min(similarity, 0.999) ** depth))))


def _signer(width: int, halves: int, depth: int = 2):
    rng = np.random.Generator(np.random.PCG64(11))
    scale = rng.integers(0, 1 << 31, (2, 2 * depth * halves), np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in text_slices(b, "text")):
            words = find_words(part.column("text"))
            hashes = hash_spans(words.data, words.starts, words.ends)
            sets = [shingles(hashes[i:j], width) for i, j in zip(words.firsts[:-1], words.firsts[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = [int.from_bytes(xxhash.xxh3_128_digest(s.tobytes()), "little") for s in sets]
            full = np.flatnonzero(sizes)
            keys: list = [None] * len(sets)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                low, high = every.astype(np.uint32), (every >> np.uint64(32)).astype(np.uint32)
                at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                least = np.stack([np.minimum.reduceat(low * a + high * b, at) for a, b in scale.T], 1).astype(np.uint64)
                joint = np.uint64(1)
                for k in range(depth):
                    joint = mix(joint + least[:, k::depth])
                for i, row in zip(full, joint.view(np.int64)):
                    keys[i] = row
            signed = lambda x: x - (1 << 64) if x >> 63 else x
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(sizes),
                pa.array([signed(d & (1 << 64) - 1) for d in digests], pa.int64()),
                pa.array([signed(d >> 64) for d in digests], pa.int64()),
                pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "d1", "d2", "halves"])

    return sign


def exact_links(sets: list[np.ndarray], num: int, den: int, side: np.ndarray | None = None) -> np.ndarray:
    """Pairs ``i, j`` of sets with ``den * intersection >= num * union``; with ``side``, only between differing sides."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row = np.repeat(np.arange(n), sizes)[shared]
    column = (np.cumsum(times > 1) - 1)[column[shared]]
    both = np.zeros((n, n), np.int64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(64, 4_000_000 // n)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        i, j = np.searchsorted(column, (begin, begin + step))
        block = np.zeros((n, min(step, int(column[-1]) + 1 - begin)), np.float32)
        block[row[i:j], column[i:j] - begin] = 1
        both += (block @ block.T).astype(np.int64)
    linked = np.triu(den * both >= num * (sizes[:, None] + sizes[None, :] - both), 1)
    if side is not None:
        linked &= side[:, None] != side[None, :]
    return np.argwhere(linked)


def forest(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that ``pairs`` connect it with."""
    parent = list(range(n))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in pairs.tolist():
        i, j = top(i), top(j)
        if i != j:
            parent[max(i, j)] = min(i, j)
    return np.array([top(x) for x in range(n)], np.int64)


def _text_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    words = find_words(pa.array(texts, pa.string()))
    hashes = hash_spans(words.data, words.starts, words.ends)
    return [shingles(hashes[i:j], width) for i, j in zip(words.firsts[:-1], words.firsts[1:])]


def _few_links(ids: np.ndarray, sets: list[np.ndarray], num: int, den: int, side: np.ndarray | None = None) -> pd.DataFrame:
    """Links between texts, as few as connect what is linked."""
    root = forest(len(ids), exact_links(sets, num, den, side)) if len(ids) > 1 else np.arange(len(ids))
    child = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[child].astype(np.int64), "b": ids[root[child]].astype(np.int64)})


def _comparer(width: int, num: int, den: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within each group of texts of one task."""
        sets, ids = _text_sets(rows["text"], width), rows["id"].to_numpy()
        found = [_few_links(ids[at], [sets[i] for i in at], num, den) for at in rows.groupby("grp", sort=False).indices.values()]
        return pd.concat(found, ignore_index=True)

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    Returns ``id, n_shingles, component_id, kept``, a row per input row:
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that represents its group.

    1. Each text gets a few collections of minhashes.  Tables are keyed by
       every combination of a half-key of the first side with one of the
       second, so ``m * m`` tables cost ``4 * m`` minhashes
       (:func:`collections_needed`).  Texts with equal sets are one class and
       only its representative goes on.
    2. In each table every class is tied to the smallest id of its bucket, and
       the connected ties give candidate groups; no bucket is expanded to pairs.
       Chance ties of loosely similar texts can chain into large groups, so the
       members of groups larger than a block are grouped anew by keys of twice
       the length.
    3. Groups are compared on whole sets, in blocks of bounded size that report
       only as many links as connect what they found.  A group that is still larger
       than a block is dealt into blocks twice, by different hashes, which joins
       nearly all of it; then whatever stands outside its largest component is
       compared with all of the group, so no link between components is lost.
       For that, texts travel as packs of shingle sets, a row each.

    Texts without words (null, empty, white space) are linked with nothing.
    Rows without an id are kept and have no component.  Rows that repeat an id
    share its component, each with its own set size.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    m = collections_needed(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(_signer(width, m), "id long, n_shingles long, d1 long, d2 long, halves array<long>"),
                         "minhash")
    classes = cut_lineage(signed.where("n_shingles > 0 and id is not null").groupBy("d1", "d2")
                          .agg(F.min(F.struct("id", "n_shingles", "halves")).alias("x"))
                          .select("d1", "d2", "x.*"), "classes")
    groups = _candidates(classes, m)
    large = groups.where("blocks > 1")
    if large.first():
        longer = collections_needed(percent / 100, 4)
        again = cut_lineage(_texts_of(texts, large).select("id", "text")
                            .mapInArrow(_signer(width, longer, 4), signed.schema), "longer-minhash")
        groups = cut_lineage(groups.where("blocks = 1").unionByName(_candidates(again, longer)), "groups")
    compare = _comparer(width, percent, 100)
    wanted = cut_lineage(_texts_of(texts, groups), "texts")

    def linked(key: Column, rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.withColumn("task", key).groupBy("task").applyInPandas(compare, "a long, b long"), "near-links")

    size = wanted.agg(F.count("*"), F.sum("n_shingles"), F.max("blocks")).first()
    packs = math.ceil(max(size[0] / PACK, (size[1] or 0) / GROUP_SHINGLES)) or 1
    dealt = lambda salt: F.xxhash64("grp", F.pmod(F.xxhash64("id", F.lit(salt)), F.col("blocks")))
    links = linked(F.when(F.col("blocks") > 1, dealt(1)).otherwise(F.pmod(F.xxhash64("grp"), F.lit(packs))), wanted)
    if (size[2] or 0) > 1:
        several = wanted.where("blocks > 1")
        links = links.union(linked(dealt(2), several))
        links = links.union(_left_over(several, components(links), width, percent, 100))
    found = components(links)
    with_words = F.col("n_shingles") > 0
    known = (signed.where(with_words & F.col("id").isNotNull()).select("id", "n_shingles", "d1", "d2")
             .join(classes.select("d1", "d2", F.col("id").alias("class_id")), ["d1", "d2"])
             .join(found.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
             .select("id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    alone = signed.where(~with_words | F.col("id").isNull()).select("id", "n_shingles", F.col("id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def _candidates(signed: DataFrame, m: int) -> DataFrame:
    """``id, grp, n_shingles, blocks``: texts connected by equal table keys, and how many blocks their group fills."""
    tables = (signed.select("id", F.posexplode(F.slice("halves", 1, m)).alias("i", "first"), "halves")
              .select("id", "i", "first", F.posexplode(F.slice("halves", m + 1, m)).alias("j", "second"))
              .select("id", F.xxhash64("i", "j", "first", "second").alias("key")))
    shared = cut_lineage(tables.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                         .where("least < most").drop("most"), "shared-keys")
    ties = tables.join(small_side(shared), "key").where("id != least").select("id", "least").distinct()
    groups = cut_lineage(components(ties).withColumnRenamed("component", "grp").join(signed.select("id", "n_shingles"), "id"), "groups")
    sizes = (groups.groupBy("grp").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
             .select("grp", F.ceil(F.greatest(F.col("members") / GROUP, F.col("shingles") / GROUP_SHINGLES)).alias("blocks")))
    return cut_lineage(groups.join(sizes, "grp").select("id", "grp", "n_shingles", "blocks"), "groups")


def _texts_of(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` with their text; of rows that repeat an id, the one whose set has the stated size."""
    return texts.join(small_side(groups), "id").dropDuplicates(["id"])


_PACK = "grp long, place long, ids binary, sides binary, sizes binary, sets binary"


def _packer(width: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """The shingle sets of one block of texts as one row."""
        sets = _text_sets(rows["text"], width)
        data = [rows["id"].to_numpy(np.int64), rows["side"].to_numpy(np.int64), np.array([len(s) for s in sets], np.int64), np.concatenate(sets)]
        return pd.DataFrame([[rows["grp"].iloc[0], rows["place"].iloc[0], *[d.tobytes() for d in data]]], columns=["grp", "place", "ids", "sides", "sizes", "sets"])

    return pack


def _across(num: int, den: int):
    def compare(pairs: pd.DataFrame) -> pd.DataFrame:
        """Links between texts of two packs that are not connected yet."""
        row = pairs.iloc[0]
        joined = lambda c, kind: np.frombuffer(row[c] + (row[f"other_{c}"] if row["place"] != row["other"] else b""), kind)
        sizes = joined("sizes", np.int64)
        sets = np.split(joined("sets", np.uint64), np.cumsum(sizes)[:-1])
        return _few_links(joined("ids", np.int64), sets, num, den, joined("sides", np.int64))

    return compare


def _left_over(texts: DataFrame, found: DataFrame, width: int, num: int, den: int) -> DataFrame:
    """Links between what is outside a group's largest component and all of the group.

    Texts outside fill the first packs of their group and all others the rest;
    each pack from outside meets those after it and itself.
    """
    state = cut_lineage(texts.join(found, "id", "left").withColumn("side", F.coalesce("component", "id")).drop("component"), "left-over")
    most = (state.groupBy("grp", "side").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks")).groupBy("grp")
            .agg(F.max(F.struct("n", "side")).alias("top"), F.sum("n").alias("members"), F.max("blocks").alias("blocks"))
            .withColumn("outside", F.col("members") - F.col("top.n"))
            .select("grp", F.col("top.side").alias("main"), F.ceil(F.col("blocks") * F.col("outside") / F.col("members")).alias("outer"),
                    F.ceil(F.col("blocks") * F.col("top.n") / F.col("members")).alias("inner")))
    dealt, out = F.xxhash64("id", F.lit(3)), F.col("side") != F.col("main")
    place = F.when(out, F.pmod(dealt, F.greatest("outer", F.lit(1)))).otherwise(F.col("outer") + F.pmod(dealt, F.col("inner")))
    packs = (state.drop("blocks").join(small_side(most.where("outer > 0")), "grp").withColumn("place", place)
             .groupBy("grp", "place").applyInPandas(_packer(width), _PACK))
    packs = cut_lineage(packs, "packs").join(small_side(most.select("grp", "outer", "inner")), "grp")
    outer = packs.where("place < outer").withColumn("other", F.explode(F.sequence("place", F.col("outer") + F.col("inner") - 1))).drop("outer", "inner")
    others = packs.select("grp", F.col("place").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("ids", "sides", "sizes", "sets")])
    return cut_lineage(outer.join(others, ["grp", "other"]).groupBy("grp", "other", "place").applyInPandas(_across(num, den), "a long, b long"), "near-links")
