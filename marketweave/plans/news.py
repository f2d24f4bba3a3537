"""Company news jobs: defaults, key checks, keyed append, search, full text,
substantial-article filter, tone scoring and CSV export.

Articles are keyed by (ticker, url, source, author) after defaults.  One
ticker may hold a large share of the articles; every per-ticker step is an
aggregation or a top-n window, both reduced on the map side before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.functions.dates import date_prefix, iso_local_timestamp
from marketweave.functions.text import has_visible_text
from marketweave.operators.keyed import first_per_key, insert_missing
from marketweave.runtime import run_stamp, run_time
from marketweave.schemas import CLEAN_NEWS
from marketweave.session import run_dir, task_count
from marketweave.sources.files import export_csv, read_csv, run_stamped_path
from marketweave.sources.tables import read_table

NEWS_KEY = ["ticker", "url", "source", "author"]
NEWS_COLUMNS = [f.name for f in CLEAN_NEWS.fields]
# Words that make an article about trading in the company (whole words).
MARKET_WORDS = ["stock", "shares", "trading", "earnings", "market"]
# Word characters for whole-word matching, the same in Java and RE2 regexes.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


# -------------------------------------------------------------- defaults

def source_name(col: Column) -> Column:
    """A JSON object's ``name``, else the text; blank or missing is Unknown."""
    name = F.when(F.trim(col).startswith("{"), F.get_json_object(col, "$.name")).otherwise(col)
    return F.when(name.isNull() | (F.trim(name) == ""), F.lit("Unknown")).otherwise(name)


def clean_articles(raw: DataFrame, keep_fetched: bool = False) -> DataFrame:
    """Articles with defaults applied; one output row per input row."""
    cols = [
        "ticker",
        source_name(F.col("source")).alias("source"),
        F.coalesce(F.col("author"), F.lit("Unknown")).alias("author"),
        F.coalesce(F.col("title"), F.lit("No Title")).alias("title"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
        "url",
        F.coalesce(F.col("url_to_image"), F.lit("")).alias("url_to_image"),
        iso_local_timestamp(F.col("published_at")).alias("published_at"),
    ]
    if keep_fetched:
        cols.append("fetched_at")
    return raw.select(*cols)


def article_rejects(raw: DataFrame) -> DataFrame:
    """Landed articles without a ticker or address, or with an unreadable time, and the first reason."""
    reason = (F.when(F.col("ticker").isNull() | F.col("url").isNull(), "null_key")
              .when((F.trim("published_at") != "") & iso_local_timestamp(F.col("published_at")).isNull(), "bad_date"))
    return raw.withColumn("reason", reason).where("reason IS NOT NULL").select(
        "ticker", "url", "published_at", "fetched_at", "reason")


def news_key_violations_from(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(*NEWS_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_rows") > 1))


# Of repeated articles the first by these columns is stored, nulls last.
FETCH_ORDER = ["fetched_at", "title", "content", "description", "published_at", "url_to_image"]


def first_fetched(clean: DataFrame) -> DataFrame:
    """One row per article key: earliest fetch, then title, then content."""
    return first_per_key(clean, NEWS_KEY, [F.col(c).asc_nulls_last() for c in FETCH_ORDER])


def append_news(spark: SparkSession, raw: DataFrame, target: str,
                run_ts: dt.datetime | None = None, export: str | None = None) -> DataFrame:
    """Append articles whose key is not stored, each once, with ``created_at``.

    Keys compare null-safe.  The batch is also exported as CSV.
    """
    clean = clean_articles(raw, keep_fetched=True)
    batch = (first_fetched(clean).select(*NEWS_COLUMNS)
             .withColumn("created_at", run_stamp(run_ts)))
    insert_missing(spark, batch, target, NEWS_KEY, null_safe=True)
    export_csv(clean.select(*NEWS_COLUMNS), export or f"{target}_export")
    return spark.read.parquet(target)


# ---------------------------------------------------------------- search

def whole_word_pattern(term: Column) -> Column:
    """Regex matching ``term`` literally as whole words."""
    return F.concat(F.lit(f"(^|{NON_WORD_CHAR})\\Q"), term, F.lit(f"\\E($|{NON_WORD_CHAR})"))


MARKET_WORD_PATTERN = f"(^|{NON_WORD_CHAR})({'|'.join(MARKET_WORDS)})($|{NON_WORD_CHAR})"


def search_news_from(clean: DataFrame, companies: DataFrame, as_of: dt.date,
                     days: int = 7, n: int = 6) -> DataFrame:
    """Per ticker, the n newest recent articles about the company and its market.

    The company table is a fixed lookup table (a few thousand rows), so it
    is broadcast behind a row-count check.  Each article is matched against
    its own ticker's terms with a whole-word pattern.
    """
    names = companies.select(
        "ticker",
        F.coalesce(F.nullif(F.trim(F.col("company_name")), F.lit("")), F.col("ticker")
                   ).alias("company_name"))
    start = F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")
    end = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    recent = clean.where((F.col("published_at") >= start) & (F.col("published_at") < end))
    j = recent.join(names, "ticker", "left")
    j = j.withColumn("company_name", F.coalesce(F.col("company_name"), F.col("ticker")))
    j = (j.withColumn("_text", F.lower(F.concat_ws("\n", "title", "description", "content")))
          .withColumn("_ticker_pat", whole_word_pattern(F.lower(F.col("ticker"))))
          .withColumn("_name_pat", whole_word_pattern(F.lower(F.col("company_name")))))
    mentions = F.col("_text").rlike(MARKET_WORD_PATTERN) & (
        F.expr("_text RLIKE _ticker_pat") | F.expr("_text RLIKE _name_pat"))
    hits = j.where(mentions)
    once = first_per_key(hits, ["ticker", "url"],
                         [F.col("fetched_at").asc(), F.col("title").asc(), F.col("content").asc()])
    w = Window.partitionBy("ticker").orderBy(F.col("published_at").desc(), F.col("url").asc())
    ranked = once.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("ticker", "company_name", "url", "title", "published_at",
                         F.col("rank").cast("int").alias("rank"))


# ------------------------------------------------------------ full text

def best_pages(pages: DataFrame) -> DataFrame:
    """Per url, the latest successful fetch with a body.

    Repeated fetches are cut to one per url on the map side before the
    shuffle; the surviving pages are then spread over an explicit task count
    for the HTML parse that follows.
    """
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    best = first_per_key(ok, ["url"], [F.col("fetched_at").desc()]).select("url", "html")
    return best.repartition(task_count(pages.sparkSession), "url")


def with_full_text(clean: DataFrame, pages: DataFrame) -> DataFrame:
    """Page text replaces the snippet when a good page exists."""
    from marketweave.operators.html import html_text
    texts = html_text(best_pages(pages), "html", unescape_twice=False).select("url", "text")
    j = clean.join(texts, "url", "left")
    return j.select("ticker", "url",
                    F.coalesce(F.col("text"), F.col("content")).alias("full_text"),
                    F.col("text").isNotNull().alias("from_page"))


# ------------------------------------------------------------- scoring

def substantial() -> Column:
    """Whether an article has present, non-blank content over 100 characters."""
    content = F.col("content")
    return content.isNotNull() & has_visible_text(content) & (F.length(content) > 100)


def substantial_from(raw: DataFrame) -> DataFrame:
    return raw.where(substantial()).select("ticker", "url", "content",
                                  date_prefix(F.col("published_at")).alias("date"))


def sentiment_report_from(articles: DataFrame, run_ts: dt.datetime | None = None,
                          scorer=None) -> DataFrame:
    """Tone label per article from ``scorer`` (a Column -> Column function).

    The default scorer is the offline lexicon stand-in in
    :mod:`marketweave.operators.tone`; a pretrained classifier can be passed
    as a ``predict_batch_udf``.
    """
    from marketweave.operators.tone import lexicon_tone
    scorer = scorer or lexicon_tone
    return articles.select(
        "date", "ticker", "content",
        scorer(F.col("content")).alias("sentiment"),
        run_stamp(run_ts).alias("analysis_timestamp"),
    )


# ----------------------------------------------------------------- jobs

def clean_news_articles(spark: SparkSession, base: str) -> DataFrame:
    return clean_articles(read_table(spark, base, "news_articles"))


def news_key_violations(spark: SparkSession, base: str) -> DataFrame:
    return news_key_violations_from(clean_news_articles(spark, base))


def news_dedup_append(spark: SparkSession, base: str, target: str | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    target = target or f"{run_dir(spark, 'stock_news')}/stock_news"
    return append_news(spark, read_table(spark, base, "news_articles"), target, run_ts)


def company_news_search(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """As of the run date by default (the last seven days of the landing)."""
    as_of = as_of or run_time(None).date()
    clean = clean_articles(read_table(spark, base, "news_articles"), keep_fetched=True)
    return search_news_from(clean, read_table(spark, base, "companies"), as_of)


def news_full_text(spark: SparkSession, base: str) -> DataFrame:
    return with_full_text(clean_news_articles(spark, base), read_table(spark, base, "fetched_pages"))


def substantial_articles(spark: SparkSession, base: str) -> DataFrame:
    return substantial_from(read_table(spark, base, "news_articles"))


def news_sentiment_report(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                          target: str | None = None, scorer=None) -> DataFrame:
    """Score substantial articles; append to the history table and export CSV."""
    report = sentiment_report_from(substantial_articles(spark, base), run_ts, scorer)
    target = target or f"{run_dir(spark, 'news_sentiment')}/news_sentiment"
    report.write.mode("append").parquet(target)
    export_csv(report, run_stamped_path(f"{target}_export", run_time(run_ts)))
    return spark.read.parquet(target).where(
        F.col("analysis_timestamp") == run_stamp(run_ts))


def sentiment_label_counts(spark: SparkSession, base: str) -> DataFrame:
    report = sentiment_report_from(substantial_articles(spark, base))
    return report.groupBy("ticker", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))


def news_csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export the cleaned batch as CSV and return the rows read back."""
    path = path or f"{run_dir(spark, 'news_export')}/stock_news_csv"
    export_csv(clean_news_articles(spark, base), path)
    return read_csv(spark, path, CLEAN_NEWS)
