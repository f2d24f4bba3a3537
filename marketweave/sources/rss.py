"""Landed RSS 2.0 files read into one row per item.

Spark's XML source reads each feed's ``channel`` (a feed file is bounded by
the feed's item count) with a declared schema; items are exploded with the
feed's link attached.  Repeated ``category`` elements stay in file order and
CDATA bodies come back as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("guid", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pubDate", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("content:encoded", T.StringType()),
])
CHANNEL = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("item", T.ArrayType(ITEM)),
])


def read_rss(spark: SparkSession, path: str) -> DataFrame:
    """(id, link, title, summary, published, tags, content, feed) per item."""
    channels = (spark.read.format("xml").option("rowTag", "channel")
                .option("ignoreSurroundingSpaces", "false").schema(CHANNEL).load(path))
    items = channels.select(F.col("link").alias("feed"), F.explode("item").alias("i"))
    return items.select(
        F.col("i.guid").alias("id"), F.col("i.link").alias("link"), F.col("i.title").alias("title"),
        F.col("i.description").alias("summary"), F.col("i.pubDate").alias("published"),
        F.coalesce(F.col("i.category"), F.array().cast("array<string>")).alias("tags"),
        F.col("i.`content:encoded`").alias("content"), "feed")
