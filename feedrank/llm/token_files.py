"""Token ids of a corpus in succinct files: one wavelet matrix a segment, one compressed Parquet file a shard."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrank.llm.bpe import TextEncoder
from feedrank.llm.joins import small_side
from feedrank.llm.words import text_slices
from feedrank.session import ship_library

SEGMENT_TOKENS = 1 << 20
SLICE_BYTES = 4 << 20  # text encoded in one go; each of its different words is looked up once
_STEP = 512  # bits between two stored ranks
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of ids as bit planes, from the highest bit down.

    Each plane holds one bit of every id; before the next plane the ids are
    dealt stably into those with 0 and those with 1.  With the number of ones
    before every 512th bit stored beside a plane, an id, the number of times a
    token occurs before a place, and the place of its k-th occurrence each take
    one step a plane.
    """

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.length, self.zeros = length, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else ids.dtype)  # less to move
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones)
            counts = np.add.reduceat(_ONES[plane], np.arange(0, max(len(plane), 1), _STEP // 8), dtype=np.int64) if len(plane) else np.zeros(0)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros.append(len(ids) - int(ones.sum()))
        return cls(len(ids), planes, ranks, zeros)

    def _ones_before(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        block = i // _STEP
        plane, begin = self.planes[k], block * _STEP // 8
        n = int(self.ranks[k][block]) + int(_ONES[plane[begin:i >> 3]].sum())
        return n + (int(_ONES[plane[i >> 3] >> (8 - (i & 7))]) if i & 7 else 0)

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, zeros in enumerate(self.zeros):
            bit = int(self.planes[k][i >> 3]) >> (7 - (i & 7)) & 1
            ones = self._ones_before(k, i)
            value, i = value << 1 | bit, zeros + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order keeps the occurrences of ``token`` among the first ``end`` ids."""
        begin = 0
        if token >> len(self.zeros):
            return 0, 0
        for k, zeros in enumerate(self.zeros):
            low, high = self._ones_before(k, begin), self._ones_before(k, end)
            begin, end = (zeros + low, zeros + high) if token >> (len(self.zeros) - 1 - k) & 1 else (begin - low, end - high)
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` among the first ``end`` ids (all by default)."""
        begin, end = self._range(token, self.length if end is None else end)
        return end - begin

    def places(self, token: int) -> np.ndarray:
        """Every place at which ``token`` occurs, ascending."""
        begin, end = self._range(token, self.length)
        at = np.arange(begin, end)
        for k in range(len(self.zeros) - 1, -1, -1) if len(at) else ():
            ones = np.unpackbits(self.planes[k], count=self.length).astype(bool)
            at = np.flatnonzero(ones)[at - self.zeros[k]] if token >> (len(self.zeros) - 1 - k) & 1 else np.flatnonzero(~ones)[at]
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        values = np.zeros(self.length, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            back = np.empty_like(values)
            back[~ones] = values[:zeros]
            back[ones] = values[zeros:] | values.dtype.type(1 << bit)
            values = back
        return values.astype("<u4")


_ENCODERS: dict[int, TextEncoder] = {}
_TOGETHER = 500  # new pieces in one call of the tokenizers library


def _encoder(text: str) -> TextEncoder:
    """The text encoder of a tokenizer file in this worker; the tokenizers library encodes what is new to it.

    New pieces go to the library many at a time, as one text of words.  The last
    token of each carries the word-end suffix, which tells where its ids end.
    """
    if (key := hash(text)) not in _ENCODERS:
        tokenizer, suffix = Tokenizer.from_str(text), json.loads(text)["model"]["end_of_word_suffix"]
        vocab = tokenizer.get_vocab()
        last = np.zeros(max(vocab.values()) + 1, bool)
        last[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

        def encode(pieces: list[str]) -> list[bytes]:
            if not pieces:
                return []
            texts = [" ".join(pieces[i:i + _TOGETHER]) for i in range(0, len(pieces), _TOGETHER)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            data, ends = ids.tobytes(), ((np.flatnonzero(last[ids]) + 1) * 4).tolist()
            return [data[a:b] for a, b in zip([0, *ends], ends)]

        _ENCODERS[key] = TextEncoder(text, encode)
    return _ENCODERS[key]


_SEGMENT = ("shard int, segment int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
            "planes array<binary>, ranks array<binary>, zeros array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and store the ids at ``path`` in ascending id order.

    A range partitioning by id gives the shards; each becomes one file, compressed
    with zstandard, whose rows are segments of about a million tokens of whole
    documents.  A null or empty text is stored as the end id alone.  Rows without
    an id come first; rows that repeat an id are stored one after the other.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def segment(shard: int, number: int, names: list, coded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(coded), "<u4")
        m = WaveletMatrix.of(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
        row = {"shard": shard, "segment": number, "doc_ids": names, "doc_tokens": [len(c) // 4 for c in coded], "n_tokens": len(ids),
               "planes": [p.tobytes() for p in m.planes], "ranks": [r.tobytes() for r in m.ranks], "zeros": m.zeros}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
            ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4").tobytes()
        shard, number, size = TaskContext.get().partitionId(), 0, 0
        names: list = []
        coded: list[bytes] = []
        for part in (s for b in batches for s in text_slices(b, "text", SLICE_BYTES)):
            new = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
            names += part.column("id").to_pylist()
            coded += new
            size += sum(map(len, new)) // 4
            if size >= SEGMENT_TOKENS:
                yield segment(shard, number, names, coded)
                number, size, names, coded = number + 1, 0, [], []
        if names:
            yield segment(shard, number, names, coded)

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, _SEGMENT)
     .write.option("compression", "zstd").parquet(path))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT).parquet(path)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``shard, segment, before``: the number of ids in all earlier segments, from the files' small columns."""
    sizes = _segments(spark, path).select("shard", "segment", "n_tokens")
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select("shard", earlier(Window.orderBy("shard")).alias("above"))
    return (sizes.withColumn("within", earlier(Window.partitionBy("shard").orderBy("segment"))).join(shards, "shard")
            .select("shard", "segment", (F.col("above") + F.col("within")).alias("before")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it and ``ids`` holds its
    own, the end id included, as little-endian unsigned 32-bit integers.
    """
    ship_library(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            ids, ends = _matrix(row).ids(), np.cumsum(row["doc_tokens"])
            for i in range(0, len(ends), 1000):
                stops = ends[i:i + 1000]
                begins = stops - row["doc_tokens"][i:i + 1000]
                n = len(stops)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                    pa.array(row["doc_ids"][i:i + 1000], pa.int64()), pa.array(begins, pa.int64()), pa.array(stops - begins, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, stops)], pa.binary())],
                    ["shard", "segment", "id", "place", "n_tokens", "ids"])

    docs = _segments(spark, path).mapInArrow(run, "shard int, segment int, id long, place long, n_tokens long, ids binary")
    return docs.join(small_side(segment_starts(spark, path)), ["shard", "segment"]).select("id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``place`` of every occurrence of a token in the stored sequence, looked up without rebuilding it."""
    ship_library(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            found = _matrix(row).places(token)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row["shard"], np.int32)), pa.array(np.full(len(found), row["segment"], np.int32)),
                                              pa.array(found, pa.int64())], ["shard", "segment", "place"])

    found = _segments(spark, path).mapInArrow(run, "shard int, segment int, place long")
    return found.join(small_side(segment_starts(spark, path)), ["shard", "segment"]).select((F.col("before") + F.col("place")).alias("place"))
