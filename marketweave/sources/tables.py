"""Scan the landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketweave.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
