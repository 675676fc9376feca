"""Which factor model is live.

The user and item tables of a model lie in a folder of their own and never change.
What is published is one row that names both tables, so readers get the two
tables of one model, before and after a switch.  Replaced models stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.sources import published
from feedrank.sources.factors import read_item_factors, read_user_factors

LIVE = "model string, user_factors string, item_factors string, replaced_user_factors string, replaced_item_factors string, replaced string"


def make_live(spark: SparkSession, root: str, model: str, user_factors: str, item_factors: str) -> None:
    """Switch to the model stored at the two given paths, and remember the one that was live."""
    before = live_row(spark, root)
    old = (before["user_factors"], before["item_factors"], before["model"]) if before else (None, None, None)
    published.publish(spark.createDataFrame([(model, user_factors, item_factors, *old)], LIVE).coalesce(1), root)


def live_row(spark: SparkSession, root: str):
    """The name and tables of the live model, and of the one it replaced; None before the first."""
    return published.read_published(spark, root).first() if published.exists(spark, root) else None


def return_to_replaced(spark: SparkSession, root: str) -> None:
    """Make the model live again that the live one replaced."""
    row = live_row(spark, root)
    if row is None or row["replaced"] is None:
        raise ValueError(f"no model was replaced at {root}")
    make_live(spark, root, row["replaced"], row["replaced_user_factors"], row["replaced_item_factors"])


def live_model(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """User and item factors of the live model."""
    row = live_row(spark, root)
    if row is None:
        raise ValueError(f"no model is live at {root}")
    return read_user_factors(spark, row["user_factors"]), read_item_factors(spark, row["item_factors"])
