"""Listener vectors recomputed from play counts, with the items of a factor model held fixed.

A listener's vector x minimizes, over all items i of the model,

    sum (1 + f_i) * (p_i - bias_i - x . v_i)^2  +  penalty * x . x

where f_i counts the plays of item i and p_i is 1 for a played item, else 0.
The part that does not depend on plays is the same for everybody and summed up
once; a listener's own part has a term for each played item only.  Both are
plain sums, combined before the shuffle, so a very heavy listener is no
special case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import ship_library


def _equation_sums(size: int, weight: Column, pull: Column) -> Column:
    """Upper triangle of the sum of ``weight * v v'``, then the sum of ``pull * v``, as one array."""
    v = [F.col("features")[i].cast("double") for i in range(size)]
    return F.array(*[F.sum(weight * v[i] * v[j]) for i in range(size) for j in range(i, size)],
                   *[F.sum(pull * x) for x in v])


def refresh_user_factors(counts: DataFrame, items: DataFrame, known_users: DataFrame, penalty: float = 0.1) -> DataFrame:
    """``user_id, features, num_items, is_new`` of every listener with a play of an item of the model.

    ``counts`` holds ``user_id, item_id, frequency`` and ``items`` ``item_id,
    features, bias``.  Plays of other items are ignored.  ``is_new`` marks
    listeners that ``known_users`` lacks.  The number of sums grows with the
    square of the vectors' length, which suits models of up to a few dozen factors.
    """
    ship_library(items.sparkSession)
    first = items.select(F.size("features")).first()
    size = first[0] if first else 1
    bias = F.col("bias").cast("double")
    shared = np.array([x or 0.0 for x in items.agg(_equation_sums(size, F.lit(1.0), -bias)).first()[0]])
    rows, columns = np.triu_indices(size)

    def solve(own: pd.Series) -> pd.Series:
        sums = np.stack(own.to_numpy()) + shared if len(own) else np.empty((0, len(shared)))
        left = np.zeros((len(own), size, size))
        left[:, rows, columns] = left[:, columns, rows] = sums[:, : len(rows)]
        left += penalty * np.eye(size)
        return pd.Series(list(np.linalg.solve(left, sums[:, len(rows):, None])[:, :, 0]), dtype=object)

    own = counts.join(items, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_items"),
        _equation_sums(size, F.col("frequency").cast("double"), 1 + F.col("frequency") * (1 - bias)).alias("own"))
    known = known_users.select("user_id").distinct().withColumn("known", F.lit(True))
    return own.join(known, "user_id", "left").select(
        "user_id", F.pandas_udf(solve, "array<double>")("own").alias("features"), "num_items", F.col("known").isNull().alias("is_new"))
