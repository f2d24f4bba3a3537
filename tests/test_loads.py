"""Keyed loads and streams: reruns add nothing, results do not depend on
batch sizes, restarts resume."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from marketweave.operators.keyed import insert_missing, key_violations
from marketweave.plans import market, news


def fresh(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_missing_keeps_stored_rows(spark, scratch):
    target = fresh(scratch, "k7")
    spark.createDataFrame([("A", 1, 10.0)], "t string, d int, v double").write.parquet(target)
    batch = spark.createDataFrame([("A", 1, 99.0), ("A", 2, 11.0)], "t string, d int, v double")
    insert_missing(spark, batch, target, ["t", "d"])
    insert_missing(spark, batch, target, ["t", "d"])
    assert rows_of(spark.read.parquet(target)) == [("A", 1, 10.0), ("A", 2, 11.0)]


def test_daily_load_twice_equals_once(spark, sf_small, scratch):
    wh = fresh(scratch, "wh")
    once = rows_of(market.market_daily_load(spark, sf_small, wh))
    twice = rows_of(market.market_daily_load(spark, sf_small, wh))
    assert once == twice
    combined = spark.read.parquet(f"{wh}/combined_stocks")
    assert key_violations(combined, ["ticker", "date"]).count() == 0
    assert spark.read.parquet(f"{wh}/stock_news").count() == \
        news.news_dedup_append(spark, sf_small).count()
    exported = spark.read.parquet(f"{wh}/by_ticker/parquet")
    assert exported.count() == combined.count()


def _land(spark, bars, folder, n_files):
    """Write bars in pulled_at order as n_files landing files."""
    pulls = sorted(r[0] for r in bars.select("pulled_at").distinct().collect())
    step = max(1, len(pulls) // n_files + 1)
    for i in range(0, len(pulls), step):
        chunk = pulls[i:i + step]
        bars.where(F.col("pulled_at").isin(chunk)).coalesce(1).write.parquet(
            os.path.join(folder, f"pull-{i:06d}"))
