"""Readers for the landed and stored tables, always with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tickline.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prices")
