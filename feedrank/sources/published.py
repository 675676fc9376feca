"""Published tables that readers always see whole.

Every publication is a new folder below one root, numbered in order.  Spark marks
a folder complete when all of its files are in place; readers take the last
complete one, so they see the old table or the new one and never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.session import list_dir, path_exists


def _runs(spark: SparkSession, root: str) -> list[str]:
    return sorted(name for name in list_dir(spark, root) if name.startswith("run-"))


def publish(rows: DataFrame, root: str) -> str:
    """Store ``rows`` as the new version of the table at ``root``; returns its folder."""
    runs = _runs(rows.sparkSession, root)
    path = f"{root}/run-{int(runs[-1][4:]) + 1 if runs else 1:09d}"
    rows.write.parquet(path)
    return path


def _last(spark: SparkSession, root: str) -> str | None:
    """The last complete version's folder, if there is one."""
    return next((f"{root}/{name}" for name in reversed(_runs(spark, root)) if path_exists(spark, f"{root}/{name}/_SUCCESS")), None)


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a complete version of the table at ``root`` was published."""
    return _last(spark, root) is not None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The last complete version of the table at ``root``."""
    path = _last(spark, root)
    if path is None:
        raise ValueError(f"nothing is published at {root}")
    return spark.read.parquet(path)
