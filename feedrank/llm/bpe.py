"""Word-level BPE: encoding whole texts to token ids and decoding them again."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrank.llm.words import text_slices
from feedrank.session import ship_library

CACHED_WORDS = 1_000_000
LONG_PIECE = 64  # bytes; longer pieces are merged one by one
_WHITE = regex.compile("[\t-\r \x85\xa0  -     　]+")
_SIMPLE = re.compile("[\\0-\u024f]*").fullmatch
_PLAIN = re.compile("[\\0-\x84\x86-\x9f\xa1-\u024f]*").fullmatch  # no white space beyond ASCII
_NONE = 1 << 62


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def merge(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge adjacent symbols, always the leftmost pair of the lowest rank, until no pair has a rank.

    The leaves of a segment tree hold ``rank * size + position`` of the pair
    that begins there, so its root names the next merge.  A merge changes
    three leaves, each followed up to the root.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)
    get = ranks.get
    for i in range(n - 1):
        rank = get(symbols[i] << 20 | symbols[i + 1])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    symbols = symbols[:]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(leaf: int, value: int) -> None:
        i = size + leaf
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                break
            tree[i] = value

    while (best := tree[1]) < _NONE:
        rank, i = divmod(best, size)
        gone = after[i]
        j = after[i] = after[gone]
        symbol = symbols[i] = merged[rank]
        symbols[gone] = -1
        put(gone, _NONE)
        rank = get(symbol << 20 | symbols[j]) if j < n else None
        if j < n:
            before[j] = i
        put(i, _NONE if rank is None else rank * size + i)
        h = before[i]
        if h >= 0:
            rank = get(symbols[h] << 20 | symbol)
            put(h, _NONE if rank is None else rank * size + h)
    return [s for s in symbols if s >= 0]


class MergeTable:
    """Ranks and results of merges, also for many short pieces at once."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.merged = merged
        self.ranks = {a << 20 | b: rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.keys = np.array(sorted(self.ranks), np.int64)
        self.key_ranks = np.array([self.ranks[k] for k in self.keys.tolist()], np.int64)
        self.results = np.array(merged, np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 20 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], -1)

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """:func:`merge` of every row at once: a segment tree for each row, one merge of each row a step.

        Rows are padded with -1 to a power of two, and so are the results, in place of merged symbols too.
        """
        n, size = symbols.shape
        bits = size.bit_length() - 1
        out = symbols
        symbols = np.concatenate([symbols, np.full((n, 1), -1)], 1)
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        tree = np.full((n, 2 * size), _NONE)

        def value(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank < 0, _NONE, rank << bits | at)

        tree[:, size:] = value(self.rank(symbols[:, :-1], symbols[:, 1:]), np.arange(size))
        for i in range(size - 1, 0, -1):
            tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])
        rows = np.arange(n)
        while True:
            going = tree[:, 1] < _NONE
            if not going.all():
                out[rows[~going]] = symbols[~going, :-1]
                if not going.any():
                    return out
                rows, symbols, after, before, tree = rows[going], symbols[going], after[going], before[going], tree[going]
            w, best = np.arange(len(rows)), tree[:, 1]
            i = best & (size - 1)
            gone = after[w, i]
            j, h = after[w, gone], before[w, i]
            new = self.results[best >> bits]
            symbols[w, i], symbols[w, gone] = new, -1
            after[w, i], before[w, j] = j, i
            for leaf, x in ((gone, _NONE), (i, value(self.rank(new, symbols[w, j]), i)),
                            (h % size, value(self.rank(np.where(h < 0, -1, symbols[w, h]), new), h))):
                node = leaf + size
                tree[w, node] = x
                for _ in range(bits):
                    node >>= 1
                    tree[w, node] = np.minimum(tree[w, 2 * node], tree[w, 2 * node + 1])


class TextEncoder:
    """Token ids of whole texts, word by word, with a bounded cache of the words already seen.

    It fits tokenizer files that lower-case a text, drop its white space and
    split it by one pattern, with special tokens free of white space.  No piece
    then spans white space, so that a text's ids are those of its words in
    order, and a word's those of its pieces.  Each different word of a call is
    looked up once.  ``encode_pieces`` gives the ids of pieces.  Characters beyond
    the Latin blocks are normalised and split by the file's own rules.
    """

    def __init__(self, text: str, encode_pieces: Callable[[list[str]], list[bytes]]):
        spec = json.loads(text)
        library = Tokenizer.from_str(text)
        self.encode_pieces = encode_pieces
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.fixed = special | {"\n": b""}
        self.codes = {c: i for i, c in enumerate(byte_letters())}
        self.pieces_of_lines = re.compile(_latin(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) + "|\n").findall
        self.cache: dict[str, bytes] = {}

    def spaced(self, text: str) -> str:
        """The text with ASCII white space alone, also around special tokens; in lower case unless that would make new ones."""
        if _PLAIN(text) and not (self.cut and "<" in text and self.cut.search(text.lower())):
            return text.lower()
        return _WHITE.sub(" ", " ".join(self.cut.split(text)) if self.cut else text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from those of its normalised pieces."""
        lower = [w.lower() for w in words]
        other = [] if _SIMPLE("".join(lower)) else [i for i, w in enumerate(lower) if not _SIMPLE(w)]
        latin = sorted(set(range(len(words))).difference(other)) if other else list(range(len(words)))
        pieces = self.pieces_of_lines("".join([lower[i] + "\n" for i in latin]))
        for i in other:
            found = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(words[i]))
            pieces += [*(bytes(self.codes[c] for c in p).decode() for p, _ in found), "\n"]
        pieces = pa.array(pieces, pa.large_string())
        ends = np.flatnonzero(pc.equal(pieces, "\n").to_numpy(zero_copy_only=False))
        ids = dict(zip(latin + other, self.look_up(pieces, np.append(0, ends), self.encode_pieces)))
        return [ids[i] for i in range(len(words))]

    def look_up(self, strings: pa.Array, cuts: np.ndarray, encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Ids of each run of words or pieces between two ``cuts``; ``encode`` gives those of strings not seen yet."""
        each = strings.dictionary_encode()
        different = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.cache.get, different))
        new = [i for i, known in enumerate(found) if known is None]
        for i, ids in zip(new, encode([different[i] for i in new]) if new else []):
            self.cache[different[i]] = found[i] = ids
        coded = pa.array(found, pa.large_binary()).take(each.indices)
        if not len(coded):
            return [b""] * (len(cuts) - 1)
        # the ids of all strings in a row are those of all runs in a row
        places, data = np.frombuffer(coded.buffers()[1], np.int64, len(coded) + 1)[cuts].tolist(), memoryview(coded.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(places, places[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; none for null."""
        words = pc.ascii_split_whitespace(pa.array([self.spaced(t) if t else "" for t in texts], pa.large_string()))
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self.cache.update(self.fixed)
        return self.look_up(words.flatten(), words.offsets.to_numpy(), self.encode_words)


def _latin(pattern: str) -> str:
    """The splitting pattern for texts below U+0250, with its letter and number classes spelled out."""
    below = [chr(i) for i in range(0x250)]
    for kind in "LN":
        pattern = pattern.replace(f"\\p{{{kind}}}", "".join(c for c in below if unicodedata.category(c)[0] == kind))
    return pattern.replace("\\s", "\t-\r \x85\xa0")


class WordBpe:
    """A BPE model with word ends from a tokenizer file: :func:`merge` to encode, a lookup to decode."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("a BPE tokenizer with word ends and without a decoder is needed")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = MergeTable([(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs])
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters])
        self.last = np.array([vocab.get(c + end, -1) for c in letters])
        every = vocab | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(every.values()) + 1)
        for token, i in every.items():
            self.tokens[i] = token
        self.encoder = TextEncoder(text, self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; short ones are merged together, by size of their trees."""
        coded = [p.encode() for p in pieces]
        lengths = np.array([len(c) for c in coded], np.int64)
        out: list = [b""] * len(pieces)
        sizes = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            if size > LONG_PIECE:
                for i in rows:
                    data = np.frombuffer(coded[i], np.uint8)
                    symbols = np.append(self.inner[data[:-1]], self.last[data[-1]]).tolist()
                    out[i] = np.array(merge(symbols, self.merges.ranks, self.merges.merged), "<u4").tobytes()
                continue
            data = np.frombuffer(b"".join(coded[i].ljust(size, b"\0") for i in rows), np.uint8).reshape(-1, size)
            places, ends = np.arange(size), lengths[rows, None] - 1
            symbols = self.merges.merge_rows(np.where(places < ends, self.inner[data], np.where(places == ends, self.last[data], -1)))
            left = symbols >= 0
            ids, stops = symbols[left].astype("<u4").tobytes(), np.cumsum(left.sum(1)) * 4
            for i, a, b in zip(rows.tolist(), [0, *stops.tolist()], stops.tolist()):
                out[i] = ids[a:b]
        return out

    def decode(self, ids: bytes) -> str:
        """Tokens joined by single spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


_MODELS: dict[int, WordBpe] = {}


def _model(text: str) -> WordBpe:
    """One model for each tokenizer file in a worker, with its cache."""
    if (key := hash(text)) not in _MODELS:
        _MODELS[key] = WordBpe(text)
    return _MODELS[key]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids, decoded`` for every row: the ids of the whole text and what they decode to.

    ``tokenizer`` is the content of a tokenizer file (:func:`tokenizer_json`);
    it travels to the executors once.  ``ids`` holds little-endian unsigned
    32-bit integers.  A null text counts as empty: no ids, and an empty string.
    Repeated rows and null ids give a row each; other columns are ignored.
    There is no shuffle, and a task holds about a megabyte of text at a time.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _model(shared.value)
        for part in (s for b in batches for s in text_slices(b, "text")):
            ids = bpe.encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array([bpe.decode(x) for x in ids], pa.string())], ["id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, n_tokens long, ids binary, decoded string"))
