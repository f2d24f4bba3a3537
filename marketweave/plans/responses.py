"""Loads of landed API responses: news searches, macro observations and feed jobs.

Every file is read with a declared schema; how responses are spread over files does
not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.functions.dates import strict_date
from marketweave.functions.numeric import parse_decimal
from marketweave.operators.html import html_text
from marketweave.operators.keyed import has_version, insert_missing, publish_version, read_current
from marketweave.plans.macro import observation_rejects_from
from marketweave.plans.news import NEWS_COLUMNS, NEWS_KEY, best_pages, clean_articles, first_fetched
from marketweave.runtime import run_stamp
from marketweave.schemas import FEED_ENTRIES
from marketweave.sources.landed import NEWS_RESPONSE, OBSERVATIONS

FETCH = [T.StructField("fetched_at", T.TimestampNTZType())]
SERIES_RESPONSE = T.StructType([T.StructField("series_id", T.StringType()), *FETCH, *OBSERVATIONS.fields])
SEARCH_RESPONSE = T.StructType([T.StructField("ticker", T.StringType()), *FETCH, *NEWS_RESPONSE.fields])


def read_responses(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per response, each on a line of the JSON files under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


# ------------------------------------------------------------ observations

def latest_observations(rows: DataFrame) -> DataFrame:
    """One row per series and date: the latest fetch, then the largest value."""
    best = F.max(F.struct("fetched_at", "value"))
    return rows.groupBy("series_id", "date").agg(best.alias("best")).select(
        "series_id", "date", "best.value", "best.fetched_at")


def load_observation_responses(spark: SparkSession, path: str, root: str, start: dt.date | None = None,
                               end: dt.date | None = None) -> DataFrame:
    """Merge landed series responses into the observation table at ``root``; return the table.

    A later fetch replaces a stored value, whatever order the responses arrive in.
    ``start`` and ``end`` limit the dates, both included.  Observations with an
    unusable date or value are written to ``root``_rejects.
    """
    landed = read_responses(spark, path, SERIES_RESPONSE).select(
        "series_id", "fetched_at", F.inline("observations"))
    observation_rejects_from(landed).write.mode("overwrite").parquet(f"{root}_rejects")
    typed = landed.select("series_id", strict_date(F.col("date")).alias("date"),
                          parse_decimal(F.col("value")).alias("value"), "fetched_at").where("date IS NOT NULL")
    if start is not None:
        typed = typed.where(F.col("date") >= F.lit(start))
    if end is not None:
        typed = typed.where(F.col("date") <= F.lit(end))
    if has_version(spark, root):
        typed = read_current(spark, root).unionByName(typed)
    publish_version(spark, latest_observations(typed), root)
    return read_current(spark, root)


# -------------------------------------------------------------------- news

def load_news_responses(spark: SparkSession, path: str, pages: DataFrame, target: str,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Store the articles of good search responses once each, with their full page text.

    ``pages`` holds fetched article pages; where no good page exists the snippet
    stays.  Responses with another status than ``ok`` are written to
    ``target``_failed.  Returns the stored news table.
    """
    responses = read_responses(spark, path, SEARCH_RESPONSE)
    (responses.where(~F.col("status").eqNullSafe("ok")).select("ticker", "fetched_at", "status")
     .write.mode("overwrite").parquet(f"{target}_failed"))
    found = responses.where("status = 'ok'").select("ticker", "fetched_at", F.explode("articles").alias("a"))
    articles = clean_articles(found.select(
        "ticker", "fetched_at", F.col("a.source.name").alias("source"), "a.author", "a.title", "a.description",
        "a.content", "a.url", F.col("a.urlToImage").alias("url_to_image"),
        F.col("a.publishedAt").alias("published_at")), keep_fetched=True)
    texts = html_text(best_pages(pages), "html").select("url", "text")
    batch = (first_fetched(articles).join(texts, "url", "left")
             .withColumn("content", F.coalesce("text", "content")).select(*NEWS_COLUMNS)
             .withColumn("created_at", run_stamp(run_ts)))
    insert_missing(spark, batch, target, NEWS_KEY, null_safe=True)
    return spark.read.parquet(target)


# ------------------------------------------------------------------- feeds

def read_job_entries(spark: SparkSession, root: str) -> DataFrame:
    """Feed entries of every extract job, each a JSON array in the folder ``job_id=<id>`` under ``root``.

    The job id comes from the folder; a field that an entry lacks is null.
    """
    return spark.read.schema(FEED_ENTRIES).option("multiLine", "true").option("basePath", root).json(
        f"{root}/job_id=*").select(*FEED_ENTRIES.fieldNames())
