"""Declared schemas of the landed tables.  Nothing is inferred on read."""

from pyspark.sql import types as T

COMPANIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("pulled_at", T.TimestampNTZType()),
])

STORED_BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
])

# Column order of the combined (warehouse) price table and of cleaned bars.
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]

SIGNAL_INPUTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("technical_signal", T.DoubleType()),
])

SERIES_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_to_image", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CLEAN_NEWS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_to_image", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

FETCHED_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

FEED_ENTRIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("term", T.StringType())]))),
    T.StructField("content", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
    T.StructField("feed", T.StringType()),
    T.StructField("job_id", T.StringType()),
])

INDEXED_POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("parsed_timestamp", T.TimestampNTZType()),
])

VECTOR_METADATA = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_timestamp", T.LongType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("chunk_text", T.StringType()),
])

VECTOR_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
    T.StructField("metadata", VECTOR_METADATA),
])

TABLES = {
    "companies": COMPANIES,
    "price_bars": PRICE_BARS,
    "stored_bars": STORED_BARS,
    "signal_inputs": SIGNAL_INPUTS,
    "series_observations": SERIES_OBSERVATIONS,
    "economy_observations": SERIES_OBSERVATIONS,
    "news_articles": NEWS_ARTICLES,
    "fetched_pages": FETCHED_PAGES,
    "feed_entries": FEED_ENTRIES,
    "indexed_posts": INDEXED_POSTS,
}
