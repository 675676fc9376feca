"""Toxic documents by their sentences: multiple-instance learning with a noisy-or."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.words import buffer_of, find_words, hash_spans, text_slices
from feedrank.session import ship_library

BUCKETS = 1 << 22
STEMS = (4, 5, 6, 7, 8)  # leading bytes of a word that are features beside the word itself
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Features of each word, the first word of each sentence and the first sentence of each text."""

    features: np.ndarray  # words x (1 + stems)
    sentences: np.ndarray
    texts: np.ndarray
    spans: np.ndarray


def read_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences, which end after ``.``, ``!``, ``?`` or a line; words lose outer punctuation."""
    words = find_words(texts)
    data, starts, ends = words.data, words.starts, words.ends
    last = np.zeros(len(starts), bool)
    if len(starts):
        lines = np.flatnonzero(data == 10)
        last[:-1] = _END[data[ends[:-1] - 1]] | (np.searchsorted(lines, starts[1:]) > np.searchsorted(lines, ends[:-1]))
    begins = np.concatenate([[True], last[:-1]]) if len(starts) else last
    begins[words.firsts[:-1][words.firsts[:-1] < len(starts)]] = True
    plain = np.concatenate([[-1], np.flatnonzero(~_MARK[data]), [len(data)]])  # a word of marks only keeps its last one
    bare_starts = np.minimum(plain[np.searchsorted(plain, starts)], ends - 1)
    bare_ends = np.maximum(plain[np.searchsorted(plain, ends) - 1] + 1, bare_starts + 1)
    features = np.empty((len(starts), 1 + len(STEMS)), np.int32)
    for k, n in enumerate((None, *STEMS)):
        hashes = hash_spans(data, bare_starts, np.minimum(bare_ends, bare_starts + n) if n else bare_ends)
        features[:, k] = (hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(BUCKETS)
    sentences = np.flatnonzero(begins)
    return Sentences(features, sentences, np.searchsorted(sentences, words.firsts),
                     np.stack([starts[sentences], ends[np.append(sentences[1:], len(starts)) - 1]], 1) if len(starts) else np.empty((0, 2), int))


def sums(values: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """Sums of runs of ``values`` that begin at ``firsts`` (``n`` runs; the last ends with the values)."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    edges = np.append(firsts[:n], len(values)) if len(firsts) <= n else firsts
    return total[edges[1:]] - total[edges[:-1]]


@dataclass
class ToxicityModel:
    """Weights of hashed words and stems, and a sentence's score without any."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, s: Sentences) -> np.ndarray:
        return self.bias + sums(self.weights[s.features].sum(1), s.sentences, len(s.sentences))

    def score(self, s: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Of each text: one minus the product of its sentences' chances to be clean; and each sentence's chance to be toxic."""
        logits = np.clip(self.sentence_logits(s), -50, 50)
        return -np.expm1(-sums(np.logaddexp(0, logits), s.texts, len(s.texts) - 1)), 1 / (1 + np.exp(-logits))


def telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Features that toxic documents hold more often than chance explains, given how many features are tried.

    ``toxic`` and ``clean`` count the documents with a feature.  The likelihood
    ratio of its rate in toxic documents to the overall rate must exceed what the
    best of all equally common features would reach if they meant nothing.
    """
    share = n_toxic / (n_toxic + n_clean)
    as_common = np.cumsum(np.bincount(toxic + clean)[::-1])[::-1]  # features with at least so many documents
    tried = np.flatnonzero(toxic > 1)
    toxic_n, clean_n = toxic[tried], clean[tried]
    held = toxic_n + clean_n
    part = lambda n, p: np.where(n > 0, n * np.log(np.maximum(n, 1) / held / p), 0.0)
    ratio = 2 * (part(toxic_n, share) + part(clean_n, 1 - share))
    found = np.zeros(len(toxic), bool)
    found[tried[(toxic_n > share * held) & (ratio > 2 * np.log(np.maximum(2, as_common[held])))]] = True
    return found


def fit_toxicity(sample: pd.DataFrame, rounds: int = 300, penalty: float = 1e-6) -> ToxicityModel:
    """Fit a :class:`ToxicityModel` to ``text, label, weight`` by proximal gradient steps with an L1 penalty.

    Only documents have labels: a toxic one needs one toxic sentence, a clean one
    none.  Features enter if they are :func:`telling`; sentences without any have
    the same chance, so they are only counted.  Without labels of both classes
    every sentence has the share of toxic labels as its chance.
    """
    y, weight = sample["label"].to_numpy(float), sample["weight"].to_numpy(float)
    if not len(sample) or y.min() == y.max():
        share = min(max(float(y.mean()) if len(y) else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    held = np.zeros((2, BUCKETS), np.int32)
    rows = pa.RecordBatch.from_arrays([pa.array(sample["text"], pa.string()), pa.array(y)], ["text", "label"])
    for part in text_slices(rows, "text"):
        s = read_sentences(part.column("text"))
        edges = np.append(s.sentences, len(s.features))[s.texts]
        for label, i, j in zip(part.column("label").to_pylist(), edges[:-1], edges[1:]):
            held[int(label), np.unique(s.features[i:j])] += 1
    kept = telling(held[1], held[0], int(y.sum()), int((1 - y).sum()))
    names = np.flatnonzero(kept)
    places = np.cumsum(kept, dtype=np.int32) - 1
    parts, plain, n = [], np.zeros(len(sample)), 0
    for part in text_slices(rows, "text"):
        s = read_sentences(part.column("text"))
        word, column = np.nonzero(kept[s.features])
        marked, of_sentence = np.unique(np.searchsorted(s.sentences, word, "right") - 1, return_inverse=True)
        owner = n + np.searchsorted(s.texts, marked, "right") - 1
        parts.append((owner, of_sentence.astype(np.int32), places[s.features[word, column]]))
        plain[n : n + part.num_rows] = np.diff(s.texts)
        n += part.num_rows
        plain -= np.bincount(owner, minlength=len(sample))
    w, bias, scale, bias_scale = np.full(len(names), 3.0), -6.0, np.full(len(names), 1e-8), 1e-8
    weight = weight / weight.sum()
    for _ in range(rounds):
        chances, doubt = [], plain * np.logaddexp(0, bias)
        for owner, of_sentence, features in parts:
            logits = np.clip(bias + np.bincount(of_sentence, w[features], len(owner)), -50, 50)
            doubt += np.bincount(owner, np.logaddexp(0, logits), len(sample))
            chances.append(1 / (1 + np.exp(-logits)))
        clean = np.exp(-doubt)
        pull = weight * np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        gradient, bias_gradient = np.zeros(len(names)), pull @ plain / (1 + np.exp(-bias))
        for (owner, of_sentence, features), chance in zip(parts, chances):
            slope = pull[owner] * chance
            gradient += np.bincount(features, slope[of_sentence], len(names))
            bias_gradient += slope.sum()
        scale += gradient**2
        step = 0.5 / np.sqrt(scale)
        w -= step * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        bias_scale += bias_gradient**2
        bias -= 0.5 * bias_gradient / np.sqrt(bias_scale)
    weights = np.zeros(BUCKETS, np.float32)
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel, located: float = 0.3) -> Column:
    """``score, sentences`` of each whole text as a struct; only the text goes to Python."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        s = read_sentences(texts)
        scores, chances = shared.value.score(s)
        data = buffer_of(texts)[0]
        found: list[list[str]] = [[] for _ in scores]
        for i in np.flatnonzero(chances >= located).tolist():
            a, b = s.spans[i]
            found[int(np.searchsorted(s.texts, i, "right")) - 1].append(data[a:b].tobytes().decode())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))], ["score", "sentences"])

    def run(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([judge(part.column("text")) for part in text_slices(rows, "text")] or [judge(texts)])

    return F.arrow_udf(run, "score double, sentences array<string>")(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   located: float = 0.3) -> DataFrame:
    """``id, score, sentences``: each whole text's chance to be toxic, and its sentences with a chance of ``located`` or more.

    Null and empty texts have no sentence and score 0.  Repeated rows and null
    ids give a row each; other columns are ignored.  The model has a fixed size
    and there is no shuffle.
    """
    judged = docs.select(F.col(id_col).alias("id"), toxicity_of(docs.sparkSession, F.col(text_col), model, located).alias("found"))
    return judged.select("id", "found.score", "found.sentences")
