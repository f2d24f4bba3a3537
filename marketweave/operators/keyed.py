"""Keyed-table operators over plain Parquet tables.

Parquet has no key constraints, so keys are enforced by the writers:
``insert_missing`` appends only rows whose key is not stored (an anti join,
idempotent for one writer), ``first_per_key`` resolves repeats inside a batch
deterministically, and ``publish_version`` writes a full replacement to a new
folder and then switches a pointer to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave.session import materialize, task_count


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (which must break all ties).

    ``row_number() == 1`` lets Spark apply a partial group limit before the
    shuffle, so repeated keys are reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
             null_safe: bool = False) -> DataFrame:
    """Batch rows whose key is absent from ``existing`` (NOT EXISTS).

    The batch is computed once, and of ``existing`` only the keys are read.
    """
    stored = existing.select(*keys)
    return batch.join(stored, null_safe_condition(batch, stored, keys) if null_safe else list(keys), "left_anti")


def near_keys(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``existing`` between the batch's least and greatest value of each key.

    The bounds are literals, so the scan skips files and row groups outside them.
    """
    bounds = batch.agg(*[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("lo", F.min), ("hi", F.max))]).first()
    for k in keys:
        lo, hi = bounds[f"lo_{k}"], bounds[f"hi_{k}"]
        inside = F.lit(False) if lo is None else F.col(k).between(F.lit(lo), F.lit(hi))
        existing = existing.where(inside | F.col(k).isNull())
    return existing


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat (``duplicate``) or have a null part (``null_key``)."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    problem = F.when(any_null, F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("duplicate"))
    return counts.withColumn("problem", problem).where(F.col("problem").isNotNull())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def insert_missing(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
                   null_safe: bool = False) -> None:
    """Append batch rows whose key the Parquet table at ``target`` lacks.

    The batch must be unique on ``keys``.  Stored rows always win; running
    the same batch again appends nothing.
    """
    if path_exists(spark, target):
        batch = materialize(spark, batch, "batch")
        stored = near_keys(spark.read.parquet(target), batch, keys)
        batch = new_rows(batch, stored, keys, null_safe)
    batch.write.mode("append").parquet(target)


def _fs(spark: SparkSession, path: str):
    """The file system client of ``path`` and the path as it expects it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _pointers(spark: SparkSession, root: str) -> dict[int, str]:
    """Version folders under ``root`` by the number of the empty file that names each."""
    fs, folder = _fs(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    found = (n.removeprefix("current-").split("-", 1) for n in names if n.startswith("current-"))
    return {int(number): version for number, version in found}


def has_version(spark: SparkSession, root: str) -> bool:
    return bool(_pointers(spark, root))


def publish_version(spark: SparkSession, df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and switch readers to it.

    The switch is one new file of the next number; older ones stay, so a stop at
    any point leaves readers with a whole version.
    """
    number = max(_pointers(spark, root), default=0) + 1
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{version}", partitionBy=partition_by)
    fs, pointer = _fs(spark, f"{root}/current-{number}-{version}")
    fs.create(pointer, False).close()
    return f"{root}/{version}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at ``root`` that readers currently see."""
    pointers = _pointers(spark, root)
    if not pointers:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root}/{pointers[max(pointers)]}")


def bucket_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each hash bucket of the table at ``root`` was last written, by bucket name."""
    found = {}
    for _, version in sorted(_pointers(spark, root).items()):
        fs, folder = _fs(spark, f"{root}/{version}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        found |= {n.removeprefix("bucket="): f"{root}/{version}/{n}" for n in names if n.startswith("bucket=")}
    return found


def upsert_buckets(spark: SparkSession, batch: DataFrame, root: str, key: str, buckets: int | None = None) -> DataFrame:
    """Replace or insert the batch's rows by ``key``; only the hash buckets it touches are read and rewritten.

    The batch must be unique on ``key``; it is read more than once.  Each version holds just the rewritten
    buckets, and readers take every bucket from its latest version, so a stop
    before the switch changes nothing.  The number of buckets is set by the first
    write (the session's shuffle partitions if not given) and kept in their names.
    """
    folders = bucket_folders(spark, root)
    count = int(next(iter(folders)).split("-of-")[1]) if folders else buckets or task_count(spark)
    name = F.concat(F.pmod(F.xxhash64(key), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))
    merged = batch = batch.withColumn("bucket", name)
    # One name per touched bucket reaches the driver.
    touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
    if stored := [folders[b] for b in touched if b in folders]:
        kept = spark.read.schema(batch.drop("bucket").schema).parquet(*stored)
        merged = kept.join(batch.select(key), key, "left_anti").withColumn("bucket", name).unionByName(batch)
    if touched:
        publish_version(spark, merged.hint("rebalance", "bucket"), root, partition_by="bucket")
    return read_buckets(spark, root, batch.drop("bucket").schema)


def read_buckets(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """The table at ``root`` that ``upsert_buckets`` keeps; ``schema`` is needed while it is empty."""
    folders = list(bucket_folders(spark, root).values())
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no published version under {root}")
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns are null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def lookup_rows(df: DataFrame, key: str, values) -> DataFrame:
    """Rows whose ``key`` is among ``values`` (a list, or a DataFrame of keys)."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(key)), key, "left_semi")
    return df.where(F.col(key).isin(list(values)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def sort_panel(df: DataFrame, by: list[str], within_partitions: bool = False) -> DataFrame:
    """Order a panel by ``by``; before writes, sorting within partitions suffices."""
    return df.sortWithinPartitions(*by) if within_partitions else df.orderBy(*by)
