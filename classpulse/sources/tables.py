"""Readers for the stored snapshot tables and landed inputs.

A table lives at ``<root>/<name>.parquet``: a single Parquet file or a folder
of Parquet files (for example one sub-folder per ``date=`` partition).
Reading is lazy; filters and column selections written later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables under one root: ``Tables(spark, root).leads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
