"""The nested market landing file: prices and news keyed by ticker, GDP as a
list.  Each object is a pull or a part of one; any section may be missing and a
ticker's list may be empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.session import materialize

BAR = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adj Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
])
ARTICLE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
])
GDP = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("GDP", T.DoubleType()),
    T.StructField("Real_GDP", T.DoubleType()),
    T.StructField("GDP_Growth", T.DoubleType()),
])
ENVELOPE = T.StructType([
    T.StructField("pulled_at", T.TimestampNTZType()),
    T.StructField("stock_data", T.MapType(T.StringType(), T.ArrayType(BAR))),
    T.StructField("news_data", T.MapType(T.StringType(), T.ArrayType(ARTICLE))),
    T.StructField("gdp_data", T.ArrayType(GDP)),
    T.StructField("_corrupt_record", T.StringType()),
])
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "allowNonNumericNumbers": "true"}


def envelope_text(bars: DataFrame, news: DataFrame | None = None) -> DataFrame:
    """JSON envelope objects of landed bars and articles, one per pull and ticker.

    ``bars`` has the landed price columns, ``news`` the landed article columns; an
    article's pull is its fetch.  Prices and news lie in objects of their own, so
    neither needs the other, and an object holds no more than a ticker's own rows.
    """
    bar = F.struct(F.col("date").alias("Date"), F.col("open").alias("Open"),
                   F.col("high").alias("High"), F.col("low").alias("Low"),
                   F.col("close").alias("Close"), F.col("adj_close").alias("Adj Close"),
                   F.col("volume").alias("Volume"))

    def sections(rows: DataFrame, pull: str, item: Column, name: str) -> DataFrame:
        lists = rows.groupBy(F.col(pull).alias("pulled_at"), "ticker").agg(F.collect_list(item).alias("items"))
        return lists.select(F.to_json(F.struct("pulled_at", F.create_map("ticker", "items").alias(name)),
                                      {"timestampNTZFormat": JSON_OPTIONS["timestampNTZFormat"]}).alias("value"))

    objects = sections(bars, "pulled_at", bar, "stock_data")
    if news is None:
        return objects
    article = F.struct("source", "author", "title", "description", "content", "url",
                       F.col("url_to_image").alias("urlToImage"), F.col("published_at").alias("publishedAt"))
    return objects.union(sections(news, "fetched_at", article, "news_data"))


def write_envelopes(bars: DataFrame, path: str, news: DataFrame | None = None) -> None:
    envelope_text(bars, news).write.mode("overwrite").text(path)


def read_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(envelopes, rejects): objects that parse, and lines that do not."""
    raw = (spark.read.schema(ENVELOPE).options(**JSON_OPTIONS)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(path).withColumn("_file", F.input_file_name()))
    # The corrupt-record column may only be filtered in a written table.
    raw = materialize(spark, raw, "envelopes")
    good = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record", "_file")
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select(
        F.col("_file").alias("file"), F.col("_corrupt_record").alias("record"),
        F.lit("unparseable").alias("reason"))
    return good, bad


def flatten_prices(envelopes: DataFrame) -> DataFrame:
    """One row per bar with the ticker added; ``Adj Close`` becomes adj_close."""
    per_ticker = envelopes.select("pulled_at", F.explode("stock_data").alias("ticker", "bars"))
    bars = per_ticker.select("pulled_at", "ticker", F.explode("bars").alias("b"))
    return bars.select("ticker", F.col("b.Date").alias("date"), F.col("b.Open").alias("open"),
                       F.col("b.High").alias("high"), F.col("b.Low").alias("low"),
                       F.col("b.Close").alias("close"), F.col("b.`Adj Close`").alias("adj_close"),
                       F.col("b.Volume").alias("volume"), "pulled_at")


def flatten_news(envelopes: DataFrame) -> DataFrame:
    per_ticker = envelopes.select(F.explode("news_data").alias("ticker", "arts"))
    arts = per_ticker.select("ticker", F.explode("arts").alias("a"))
    return arts.select("ticker", "a.source", "a.author", "a.title", "a.description", "a.content",
                       "a.url", F.col("a.urlToImage").alias("url_to_image"),
                       F.col("a.publishedAt").alias("published_at"))
