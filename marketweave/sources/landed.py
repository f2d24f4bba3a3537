"""Readers for files the extract jobs land: price bars, news API responses,
series observations and feed entries.  Every reader declares its schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.functions.dates import date_prefix, strict_date
from marketweave.functions.numeric import parse_decimal
from marketweave.schemas import FEED_ENTRIES, PRICE_BARS
from marketweave.sources.envelope import ARTICLE

NEWS_RESPONSE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("source", T.StructType([T.StructField("id", T.StringType()),
                                              T.StructField("name", T.StringType())])),
        *[f for f in ARTICLE.fields if f.name != "source"],
    ]))),
])
OBSERVATIONS = T.StructType([
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]))),
])
ENTRY_FIELDS = T.StructType([f for f in FEED_ENTRIES.fields if f.name != "job_id"])


def read_price_bars(spark: SparkSession, path: str, tickers: Sequence[str] | None = None,
                    start: dt.date | None = None) -> DataFrame:
    """Landed bars, optionally for some tickers and from a start date.

    The ticker filter is a literal ``IN`` list, pushed to the Parquet scan.
    """
    df = spark.read.schema(PRICE_BARS).parquet(path)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(date_prefix(F.col("date")) >= F.lit(start))
    return df


def read_news_responses(spark: SparkSession, path: str) -> DataFrame:
    """Articles of every response whose status is ``ok``, projected flat.

    The source object's name is lifted and camel-case fields renamed; other
    responses give no rows.
    """
    resp = spark.read.schema(NEWS_RESPONSE).option("multiLine", "true").json(path)
    arts = resp.where(F.col("status") == "ok").select(F.explode("articles").alias("a"))
    return arts.select(
        F.col("a.source.name").alias("source"), F.col("a.author").alias("author"),
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.content").alias("content"), F.col("a.url").alias("url"),
        F.col("a.urlToImage").alias("url_to_image"), F.col("a.publishedAt").alias("published_at"))


def read_observations(spark: SparkSession, path: str, name: str,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """(date, <name>) typed from a service response, within [start, end]."""
    obs = spark.read.schema(OBSERVATIONS).option("multiLine", "true").json(path)
    rows = obs.select(F.inline("observations"))
    typed = rows.select(strict_date(F.col("date")).alias("date"),
                        parse_decimal(F.col("value")).alias(name)).where(F.col("date").isNotNull())
    if start is not None:
        typed = typed.where(F.col("date") >= F.lit(start))
    if end is not None:
        typed = typed.where(F.col("date") <= F.lit(end))
    return typed


def read_entries(spark: SparkSession, path: str, job_id: str) -> DataFrame:
    """A job's JSON array of feed entries, tagged with the job id."""
    entries = spark.read.schema(ENTRY_FIELDS).option("multiLine", "true").json(path)
    return entries.withColumn("job_id", F.lit(job_id))


def epoch_or_date(col: Column) -> Column:
    """A date from date text or from epoch milliseconds; only dates after 1970-01-01."""
    as_text = date_prefix(col)
    as_millis = F.when(col.rlike(r"^[0-9]{10,13}$"),
                       F.to_date(F.timestamp_millis(col.try_cast("long"))))
    d = F.coalesce(as_text, as_millis)
    return F.when(d > F.lit(dt.date(1970, 1, 1)), d)
