"""Words of whole Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and tab to carriage return, read with
A-Z lower-cased.  Words are hashed in bulk: the hash of a word is a polynomial
over its bytes, cut out of a running sum over the column's buffer, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of a run of texts: byte spans in ``data`` and, per text, where its words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # length texts + 1


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each (one row at least)."""
    lengths = np.cumsum(byte_lengths(batch.column(column)))
    row = 0
    while row < batch.num_rows:
        before = lengths[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(lengths, before + most, "right")))
        yield batch.slice(row, end - row)
        row = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of every text; 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset at which each begins (one more at the end)."""
    lengths = byte_lengths(texts)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, places, data = texts.buffers()
    begin = int(np.frombuffer(places, width, 1, texts.offset * np.dtype(width).itemsize)[0])
    return np.frombuffer(data, np.uint8, int(offsets[-1]), begin), offsets


def find_words(texts: pa.Array) -> Words:
    """Words of every text; null and empty texts have none."""
    data, offsets = buffer_of(texts)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    while len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            have = _POWERS[k]
            with np.errstate(over="ignore"):
                _POWERS[k] = np.concatenate([have, have * (have[-1] * base)])
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = SLICE_BYTES) -> np.ndarray:
    """64-bit hashes of byte spans in ascending order, with A-Z read as a-z."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + most, "right")))
        stop = ends[j - 1]
        power, inverse = _powers(int(stop - begin) + 1)
        total = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(_LETTER[data[begin:stop]] * power[: stop - begin], out=total[1:])
        out[i:j] = (total[ends[i:j] - begin] - total[starts[i:j] - begin]) * inverse[starts[i:j] - begin]
        i = j
    return mix(out)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` consecutive words of one text, ascending; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(width, len(hashes))):
        out = mix(out * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k : k + n] + np.uint64(k + 1))
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
