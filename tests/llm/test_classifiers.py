"""Classifiers on made-up texts: accuracy on held-out rows, and rows without text or labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedrank.llm import quality
from feedrank.llm.labels import fit_on, held_out, labelled_sample
from feedrank.llm.quality import fit_quality, score_quality
from feedrank.llm.toxicity import fit_toxicity, read_sentences, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, of which a fifth is turned into junk and another fifth gets one sentence with an insult invented here."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    docs, labels = [], []
    for i in range(1500):
        sentences = [" ".join(rng.choices(words, k=8)) + "." for _ in range(rng.randrange(2, 20))]
        junk, toxic = i % 5 == 0, i % 5 == 1
        if toxic:
            sentences[rng.randrange(len(sentences))] = f"You are a zorgblat{rng.choice(words)} and that is all."
        text = " ".join(sentences)
        docs.append((i, text.upper().replace(" ", " !! ") if junk else text, "x"))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(2000, None, "x"), (2001, "", "x"), (None, "a b", "x"), (2002, words[0] * 50_000, "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("label, fit, score", [("quality", fit_quality, score_quality), ("toxic", fit_toxicity, score_toxicity)])
def test_held_out_accuracy(corpus, label, fit, score):
    docs, labels = corpus
    sample = labelled_sample(docs, labels, label, 600)
    scored = score(docs, fit_on(sample, fit))
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    tested = scored.withColumnRenamed("id", "doc_id").where(held_out(scored["id"])).join(labels, "doc_id").toPandas()
    assert ((tested["score"] >= 0.5) == (tested[label] == 1)).mean() > 0.97


def test_toxic_sentences_are_located(corpus):
    docs, labels = corpus
    found = score_toxicity(docs, fit_on(labelled_sample(docs, labels, "toxic", 600), fit_toxicity)).where("score > 0.5").collect()
    assert found and all(any("zorgblat" in s for s in r["sentences"]) for r in found)


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_without_labels(corpus, fit, score):
    docs, labels = corpus
    sample = labelled_sample(docs, labels.where("false"), "toxic", 10)
    assert sample.count() == 0 and score(docs, fit_on(sample, fit)).count() == docs.count()


def test_dictionary_learns_from_all_texts():
    """One very long text of random letters comes before many short ones; all are made up for the test."""
    letters = np.random.default_rng(1).integers(97, 123, 13_000_000, np.uint8).tobytes().decode()
    texts = [letters] + [f"{i} the quiet harbour wakes before the bell {i * 7919}" for i in range(1500)]
    assert b"quiet harbour wakes" in quality.dictionary(texts)


def test_words_lose_all_outer_punctuation():
    s = read_sentences(pa.array(["word !!!!!!!word,,,,,,,, wo-rd ?????? ? x", None, ""]))
    assert (s.features[0] == s.features[1]).all() and (s.features[0] != s.features[2]).any()
    assert (s.features[3] == s.features[4]).all() and len(s.features) == 6


def test_the_fit_holds_bounded_text(spark):
    """Made-up texts, one of them longer than the task may hold."""
    rows = [(i, "é" * (500 if i == 3 else 10), i % 2, 1.0) for i in range(20)]
    sample = spark.createDataFrame(rows, "id long, text string, label int, weight double")
    fitted = fit_on(sample, lambda rows: rows[["id", "label", "weight"]], most_bytes=400)
    assert fitted["id"].tolist() == [i for i in range(20) if i != 3]
    assert fitted.groupby("label")["weight"].sum().round(9).tolist() == [10, 10]
    assert len(fit_on(sample, lambda rows: rows, most_bytes=100)) == 5
    assert fit_on(sample.limit(0), len) == 0
