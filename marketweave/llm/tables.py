"""Read the corpus tables and spread text work evenly over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.session import materialize

ROW_KEY = "__row"


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``, in any store Spark can read."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``ROW_KEY``, since ids may be null or repeat.

    They are written first, as only a written table keeps such numbers.
    """
    return materialize(docs.sparkSession, docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents")


def first_rows(rows: DataFrame, group: str, keep: str = "min") -> DataFrame:
    """The row that stays of each ``group``: that with the smallest (or largest) ``id``, if any has one."""
    if keep == "max":
        stays = F.max_by(ROW_KEY, F.struct(F.col("id").isNotNull(), "id", ROW_KEY))
    else:
        stays = F.min_by(ROW_KEY, F.struct(F.col("id").isNull(), "id", ROW_KEY))
    return rows.groupBy(group).agg(stays.alias(ROW_KEY)).select(ROW_KEY)


def as_text(value) -> str:
    """A text cell as a string; null counts as empty."""
    return value if isinstance(value, str) else ""


def text_slices(texts: list[str], max_chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``max_chars`` characters each.

    A single longer text gets a range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def filled_batch(schema: pa.Schema, rows: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``rows`` rows with these columns; the schema's other columns are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns
                                       else pa.nulls(rows, f.type) for f in schema], schema=schema)
