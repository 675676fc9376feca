"""Naming tables as SQL views, so any job can also be written as Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_over(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register ``views`` and run ``sql`` over them; Catalyst plans it like the DataFrame form."""
    register_views(views)
    return spark.sql(sql)
