"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one representative a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.components import components
from feedrank.llm.joins import small_side
from feedrank.llm.vectors import matrix, packed, usable_vectors
from feedrank.session import cut_lineage, ship_library

SAMPLE = 20_000      # vectors that the cells are fitted on, at most
CELL = 1000          # vectors in a cell, about
MOST_CELLS = 2000
BLOCK = 2048         # vectors on either side of one product
SENT = 1 << 25       # bytes of vectors that one batch sends to their cells, about


PLACED = pa.schema([("cell", pa.int64()), ("own", pa.int64()), ("id", pa.int64()), ("copies", pa.int64()), ("vector", pa.binary()), ("visited", pa.binary())])


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component so that no square overflows or vanishes."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``k`` cells that gather the unit vectors ``x`` by their cosines."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        size = np.linalg.norm(total, axis=1)
        centres[size > 1e-9] = total[size > 1e-9] / size[size > 1e-9, None]
    return centres


def visits(x: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each unit vector, and a mask of the cells whose border with it is within ``margin``.

    Distances between centres are rounded by less than 1e-7, which is added so that no cell is left out.
    """
    near = x @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    return home, near[np.arange(len(x)), home][:, None] - near <= margin * apart + 1e-7


def border_margin(cosine: float) -> float:
    """How far beyond its border a cell also takes vectors.

    Two unit vectors with this cosine lie at most a chord apart.  If they are in
    different cells and neither is within half a chord of their border, they are
    further apart than that; so half a chord finds every pair.
    """
    return np.sqrt(max(0.0, 2 - 2 * cosine)) / 2


def _assign(centres: np.ndarray, margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each cell that a vector is in or visits; the row in its own cell lists them all as bits."""
        def sent(rows: pd.DataFrame) -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(rows[["cell", "own", "id", "copies", "vector", "visited"]], PLACED, preserve_index=False)

        for rows in (b.to_pandas() for b in batches):
            lengths = rows["vector"].str.len() // 8
            fits = lengths == centres.shape[1]
            if not fits.all():
                alone = -lengths[~fits] - 1
                yield sent(rows[~fits].assign(cell=alone, own=alone, visited=bytes((len(centres) + 7) // 8)))
            if fits.any():
                mine = rows[fits].reset_index(drop=True)
                own, near = visits(unit(matrix(mine["vector"])), centres, margin)
                bits = np.array([b.tobytes() for b in np.packbits(near, axis=1)], object)
                row, cell = np.nonzero(near)
                step = max(1, SENT // (8 * centres.shape[1]))
                for i in range(0, len(row), step):
                    r, c = row[i:i + step], cell[i:i + step]
                    yield sent(mine.iloc[r].assign(cell=c, own=own[r], visited=np.where(own[r] == c, bits[r], None)))
    return run


def roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each left and right row reaches by links between left and right."""
    most = np.iinfo(np.int64).max
    while True:
        a = np.minimum(left, np.where(linked, right, most).min(1))
        b = np.minimum(right, np.where(linked, a[:, None], most).min(0))
        if (a == left).all() and (b == right).all():
            return a, b
        left, right = a, b


def _compare(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Of one task: the copies linked with each vector, and a smaller id that it is linked with."""
        left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "least": []}).astype("int64")
        x, y = unit(matrix(left["vector"])), unit(matrix(right["vector"]))
        linked = x @ y.T >= cosine
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        linked &= a[:, None] != b[None, :]
        cell, own = rows["cell"].iloc[0], right["own"].to_numpy()
        guest = own != cell
        earlier = np.flatnonzero(guest & (own < cell))
        if len(earlier):  # a pair that meets in both cells counts in the one with the smaller number
            visited = np.unpackbits(np.frombuffer(b"".join(left["visited"]), np.uint8).reshape(len(left), -1), axis=1).astype(bool)
            linked[:, earlier] &= ~visited[:, own[earlier]]
        rows_in, columns_in = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows_in, columns_in)]
        a, b, guest = a[rows_in], b[columns_in], guest[columns_in]
        if not len(a):
            return pd.DataFrame({"id": [], "links": [], "least": []}).astype("int64")
        least_a, least_b = roots(linked, a, b)
        links_a = linked @ right["copies"].to_numpy()[columns_in]
        links_b = np.where(guest, left["copies"].to_numpy()[rows_in] @ linked, 0)
        return pd.DataFrame({"id": np.append(a, b), "links": np.append(links_a, links_b), "least": np.append(least_a, least_b)}).astype("int64")
    return run


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more: ``id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row that stays.

    Equal vectors are one, with a number of copies.  Spherical k-means, fitted on a
    sample of bounded size, gives cells of about a thousand vectors.  Every vector
    belongs to its nearest cell and visits those with a near border
    (:func:`border_margin`), so that all pairs across borders meet.  The less the
    vectors cluster, the more cells each visits, up to all.  A cell is compared in
    blocks of bounded size, by matrix products in double precision; a crowded cell
    only has more blocks.  A block reports counts and one smaller id a vector, never pairs.

    Vectors that are null, zero, empty, or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths.  Rows that repeat an id count
    as copies of its vectors and share its component.  Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_library(spark)
    usable = usable_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    classes = cut_lineage(packed(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))), "vectors")
    number = classes.count()
    length = (classes.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first() or [8])[0] // 8
    sample = classes.where(F.length("vector") == 8 * length).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    cells = int(min(MOST_CELLS, max(1, number // CELL), max(1, len(sample) // 8)))
    centres = spherical_kmeans(unit(matrix(sample)), cells) if len(sample) else np.ones((1, 1))
    margin = border_margin(cosine)
    placed = cut_lineage(classes.select("id", "copies", "vector").mapInArrow(
        _assign(centres, margin), "cell long, own long, id long, copies long, vector binary, visited binary"), "cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.sum((F.col("cell") == F.col("own")).cast("int")) / BLOCK).alias("l"), F.ceil(F.count("*") / BLOCK).alias("r"))
    placed = placed.join(small_side(blocks), "cell")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(1)) - 1))
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.greatest(n, F.lit(1)))
    columns = ["cell", "own", "id", "copies", "vector"]
    tasks = (placed.where("cell = own").select(*columns, "visited", F.lit(0).alias("side"), own(F.col("l"), 1).alias("i"), numbers(F.col("r")).alias("j"))
             .union(placed.select(*columns, F.lit(None).cast("binary").alias("visited"), F.lit(1).alias("side"), numbers(F.col("l")).alias("i"), own(F.col("r"), 2).alias("j"))))
    found = cut_lineage(tasks.groupBy("cell", "i", "j").applyInPandas(_compare(cosine), "id long, links long, least long"), "near-vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "least"))
    members = classes.select(F.col("id").alias("class_id"), "copies", F.col("vector").alias("bytes"))
    known = (packed(usable).join(members, F.col("vector") == F.col("bytes")).select("id", "class_id", "copies")
             .join(links.withColumnRenamed("id", "class_id"), "class_id", "left").join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
             .groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.min(F.coalesce("component", "class_id")).alias("component_id")))
    every = rows.select(F.col(id_col).cast("long").alias("id"))
    return (every.join(known, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
