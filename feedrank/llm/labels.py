"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import ship_library

FIT_BYTES = 1 << 28  # text that a classifier is fitted on, at most


def held_out(id_column: Column) -> Column:
    """Rows kept back for testing: a quarter, by the checksum of the id's text."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, text, label, weight`` of at most ``most`` labelled rows of each class outside the held-out quarter.

    Rows are drawn by a hash of the id, so the sample is the same on every run.
    ``weight`` makes up for a class that was cut.  Labels that are null, repeated
    or without a text row drop out or count once.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    usable = usable.groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
    drawn = [usable.where(F.col("label") == k).orderBy(F.xxhash64(id_col), id_col).limit(most) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    weight = lambda k: float(counts.get(k, 0) / min(most, max(1, counts.get(k, 0))))
    chosen = drawn[0].union(drawn[1]).select(F.col(id_col).alias("id"), "label")
    return (texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])
            .withColumn("weight", F.when(F.col("label") == 0, weight(0)).otherwise(weight(1))))


def fit_on(sample: DataFrame, fit: Callable[[pd.DataFrame], Any], most_bytes: int = FIT_BYTES) -> Any:
    """Call ``fit`` with a labelled sample in one task, so that neither its texts nor the work reach the driver.

    The task holds at most ``most_bytes`` of text.  Rows come in the order of a hash of
    the id; one whose text no longer fits is left out, and the ``weight`` of the others of
    its class makes up for it.
    """
    ship_library(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, seen = [], 0, Counter()
        for rows in (b.to_pandas() for b in batches):
            seen.update(rows["label"])
            fits = []
            for size in rows["text"].str.encode("utf-8").str.len():
                fits.append(held + size <= most_bytes)
                held += size * fits[-1]
            parts.append(rows[fits])
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        rows["weight"] *= rows["label"].map(seen) / rows.groupby("label")["label"].transform("size")
        model = fit(rows.sort_values("id", ignore_index=True))
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(pickle.dumps(model), 1)], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    found = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(zlib.decompress(found["model"])) if found else fit(pd.DataFrame(columns=sample.columns))
