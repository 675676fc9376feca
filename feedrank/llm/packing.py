"""Packing token sequences of documents into windows of one size, by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.joins import small_side
from feedrank.llm.token_files import _encoder as library_encoder
from feedrank.llm.words import text_slices
from feedrank.session import cut_lineage, ship_library

MOST_OPEN = 1024  # partially filled windows kept by a task
_LAST = 1 << 62   # windows put together from what the tasks left over are numbered from here


class Packer:
    """Places pieces of up to ``width`` tokens into windows as they come.

    ``levels[h]`` counts the open windows filled to ``h``.  A piece goes to the
    level where it leaves the smallest sum of squared counts, which keeps the
    levels even, so that a window with just enough room is likely at hand;
    among equally good levels the fullest is taken.  :meth:`add` returns the
    pieces of windows that are complete.
    """

    def __init__(self, width: int):
        self.width, self.windows = width, 0
        # what taking a window from a level saves, and what adding one to it costs
        self.saves = np.full(width + 1, -(1 << 40), np.int64)
        self.costs = np.ones(width + 1, np.int64)
        self.saves[0] = self.costs[width] = 0
        self.open: dict[int, list[list]] = {}
        self.count = 0

    def _level(self, level: int, change: int) -> None:
        n = (self.costs[level] - 1) // 2 + change
        self.costs[level], self.saves[level] = 2 * n + 1, 2 * n - 1 if n else -(1 << 40)
        self.count += change

    def add(self, piece: tuple, size: int) -> list:
        """Place ``piece``, of which ``size`` tokens; whole windows come back as lists of pieces."""
        change = self.costs[size:] - self.saves[: self.width + 1 - size]
        level = self.width - size - int(change[::-1].argmin())
        window = self.open[level].pop() if level else []
        if level:
            self._level(level, -1)
        window.append((size, piece))
        if level + size == self.width:
            return [window]
        self.open.setdefault(level + size, []).append(window)
        self._level(level + size, 1)
        return self.settle() if self.count > MOST_OPEN else []

    def settle(self) -> list:
        """Fill the fullest windows with pieces of the emptiest, cut where needed; at most one window stays open."""
        open_now = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        for level in {sum(size for size, _ in w) for w in open_now}:
            self._level(level, -len(self.open[level]))
        self.open, done, low = {}, [], len(open_now) - 1
        for high, window in enumerate(open_now):
            room = self.width - sum(size for size, _ in window)
            while room and low > high:
                size, piece = open_now[low].pop()
                taken = min(size, room)
                window.append((taken, (piece[0], piece[1], piece[2][: 4 * taken], piece[3])))
                if taken < size:
                    open_now[low].append((size - taken, (piece[0], piece[1] + taken, piece[2][4 * taken:], piece[3])))
                room -= taken
                low -= not open_now[low]
            if room:
                if window:
                    self.open[self.width - room] = [window]
                    self._level(self.width - room, 1)
                break
            done.append(window)
        return done


_PIECES = "shard int, window long, whole boolean, id {}, start long, ids binary, doc_tokens long, place long"


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, width: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of ``width``: ``id, start, ids, doc_tokens, sequence_id, offset``.

    A row is a piece of a document: ``ids`` (little-endian unsigned 32-bit) are
    its tokens from ``start`` on, placed at ``offset`` of sequence
    ``sequence_id``.  ``doc_tokens`` counts the document's tokens, ``end_id`` included.

    Each task cuts full windows off documents that are longer, and places the
    rest by the sum-of-squares rule (:class:`Packer`).  At its end it fills its
    open windows from each other, which leaves one at most; these are strung
    together over all tasks and cut again.  So only the very last sequence is
    shorter than ``width``.  Texts are read once and not shuffled.  A null or empty
    text is its end id alone; rows without an id or with a repeated one are
    packed like all others.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        shard, packer, windows, id_type = TaskContext.get().partitionId(), Packer(width), 0, None

        def table(done: list, whole: bool) -> pa.RecordBatch:
            nonlocal windows
            rows = []
            for window in done:
                place = 0
                for size, (name, start, ids, total) in window:
                    rows.append((shard, windows, whole, name, start, ids, total, place))
                    place += size
                windows += 1
            types = [pa.int32(), pa.int64(), pa.bool_(), id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              ["shard", "window", "whole", "id", "start", "ids", "doc_tokens", "place"])

        for part in (s for b in batches for s in text_slices(b, "text")):
            done, id_type = [], part.column("id").type
            for name, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                full = total - total % width
                done += [[(width, (name, k, ids[4 * k: 4 * (k + width)], total))] for k in range(0, full, width)]
                if full < total:
                    done += packer.add((name, full, ids[4 * full:], total), total - full)
            if done:
                yield table(done, True)
        if done := packer.settle():
            yield table(done, True)
        if rest := [w for windows_there in packer.open.values() for w in windows_there]:
            yield table(rest, False)

    pieces = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                         .mapInArrow(run, _PIECES.format(kind)), "pieces")
    size = (F.length("ids") / 4).cast("long")
    left = pieces.where("not whole").groupBy("shard").agg(F.sum(size).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    left = left.select("shard", F.lit(False).alias("whole"), F.coalesce(before, F.lit(0)).alias("before"))
    at = F.col("place") + F.coalesce("before", F.lit(0))
    cuts = F.explode(F.sequence(F.floor(at / width), F.floor((at + size - 1) / width)))
    begin, stop = F.greatest(at, F.col("k") * width), F.least(at + size, (F.col("k") + 1) * width)
    number = F.when(F.col("whole"), F.shiftleft(F.col("shard").cast("long"), 32) + F.col("window")).otherwise(F.col("k") + _LAST)
    return (pieces.join(small_side(left), ["shard", "whole"], "left").select("*", cuts.alias("k"))
            .select("id", (F.col("start") + begin - at).alias("start"),
                    F.substring("ids", (4 * (begin - at) + 1).cast("int"), (4 * (stop - begin)).cast("int")).alias("ids"),
                    "doc_tokens", number.alias("sequence_id"), (begin - F.col("k") * width).alias("offset")))
