"""Text quality by compression: how much better good or bad examples help to compress a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.session import ship_library

LEVEL = 3
DICTIONARY_BYTES = 1 << 17
CHUNK = 2000
DICTIONARY_CHUNKS = 6000   # chunks that a dictionary is trained on, at most


def chunks(text: str) -> list[bytes]:
    """The whole text in pieces short enough for a dictionary to matter in each."""
    data = text.encode()
    return [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]


def evenly(items: list, most: int) -> list:
    """At most ``most`` of the items, at even distances."""
    return items if len(items) <= most else [items[i * len(items) // most] for i in range(most)]


def dictionary(texts: list[str], most: int = DICTIONARY_CHUNKS) -> bytes:
    """A zstandard dictionary of example texts; the texts themselves where they are too few to train one.

    It is trained on at most ``most`` chunks.  If there are more, all texts give the
    same number, at even distances, and shorter ones all they have.  By default the
    trainer would learn from the first three quarters only; here it learns from all.
    """
    parts = [chunks(t) for t in texts]
    sizes = np.array([len(p) for p in parts], int)
    if sizes.sum() > most:
        low, high = 1, int(sizes.max())
        while low < high:
            share = (low + high + 1) // 2
            low, high = (share, high) if np.minimum(sizes, share).sum() <= most else (low, share - 1)
        parts = [evenly(p, low) for p in parts]
    parts = evenly([c for p in parts for c in p], most)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts, split_point=1.0, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


class Compressors:
    """Compressed sizes of chunks with the good and with the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.both = []
        for data in (good, bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=LEVEL)
            self.both.append(zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False))

    def features(self, text: str) -> list[float]:
        """Size difference over size, on average and in the worst chunk, and the compression ratio with the good dictionary.

        The ratio tells texts that repeat themselves, for which no dictionary matters.
        """
        parts = chunks(text)
        if not parts:
            return [0.0, 0.0, 0.0]
        lengths = np.array([len(p) for p in parts], float)
        good, bad = (np.array([len(c.compress(p)) for p in parts], float) for c in self.both)
        difference = (good - bad) / np.maximum(good, bad)
        return [float(difference @ lengths / lengths.sum()), float(difference.max()), float(good.sum() / (lengths.sum() + 20))]


def _design(x: np.ndarray) -> np.ndarray:
    mean, worst, ratio = x.T
    return np.stack([np.ones(len(x)), mean, worst, ratio, ratio**2, mean * ratio], 1)


@dataclass
class QualityModel:
    """Two dictionaries and the logistic calibration of their difference."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of good quality."""
        return 1 / (1 + np.exp(-np.clip((_design(features) - self.centre) / self.spread @ self.weights, -50, 50)))


def fit_quality(sample: pd.DataFrame, most: int = DICTIONARY_CHUNKS) -> QualityModel:
    """Fit a :class:`QualityModel` to ``text, label, weight``.

    Every other row goes into the dictionaries and the rest calibrates them,
    as texts that a dictionary holds compress better than new ones.  Each dictionary is
    trained on at most ``most`` chunks of 2,000 bytes, drawn evenly from its texts.  Without
    labels of both classes every text scores the share of good ones (0.5 if there
    are none).
    """
    y = sample["label"].to_numpy()
    built = np.arange(len(sample)) % 2 == 0
    centre, spread = np.zeros(6), np.ones(6)
    if len({*y[built]}) < 2 or len({*y[~built]}) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 1e-9), 1 - 1e-9)
        return QualityModel(b"good", b"bad", centre, spread, np.append(np.log(share / (1 - share)), np.zeros(5)))
    good, bad = (dictionary(sample["text"][built & (y == k)].tolist(), most) for k in (1, 0))
    sizes = Compressors(good, bad)
    rest = sample[~built]
    x = _design(np.array([sizes.features(t) for t in rest["text"]]))
    centre[1:], spread[1:] = x[:, 1:].mean(0), x[:, 1:].std(0) + 1e-9
    x, y, weight = (x - centre) / spread, y[~built], rest["weight"].to_numpy(float)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (weight * (p - y)) + 0.01 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return QualityModel(good, bad, centre, spread, w)


_COMPRESSORS: dict[int, Compressors] = {}


def quality_of(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The chance that each whole text is of good quality; only the text goes to Python."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        m = shared.value
        if (key := hash((m.good, m.bad))) not in _COMPRESSORS:
            _COMPRESSORS.clear()
            _COMPRESSORS[key] = Compressors(m.good, m.bad)
        features = [_COMPRESSORS[key].features(t.as_py() or "") for t in texts]
        return pa.array(m.score(np.array(features).reshape(-1, 3)), pa.float64())

    return F.arrow_udf(run, "double")(text.cast("string"))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: the chance that each whole text is of good quality.

    Null and empty texts score as a text that no dictionary changes.  Repeated
    rows and null ids give a row each; other columns are ignored.  The model has a
    fixed size and there is no shuffle.
    """
    return docs.select(F.col(id_col).alias("id"), quality_of(docs.sparkSession, F.col(text_col), model).alias("score"))
