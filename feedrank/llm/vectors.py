"""Vector columns: usable rows, and vectors as bytes for NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows with an id and a vector of finite numbers."""
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))


def packed(rows: DataFrame) -> DataFrame:
    """The same rows with ``vector`` as the bytes of its doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            ends = column.offsets.to_numpy()
            values = column.values.to_numpy(zero_copy_only=False)
            data = pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            at = batch.schema.get_field_index("vector")
            yield batch.set_column(at, "vector", data)

    schema = ", ".join(f"`{name}` {'binary' if name == 'vector' else kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
