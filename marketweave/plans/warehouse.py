"""Warehouse tables: creation if absent, the daily load of all, and lineage stamps on written rows."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators.keyed import near_keys, new_rows
from marketweave.plans.feeds import element_tables, link_rejects, parsed_posts, tag_rows_from
from marketweave.plans.macro import gdp_alignment_from, gdp_table_from, load_typed
from marketweave.plans.market import high_water_from, load_clean_bars, since_high_water, write_rejects
from marketweave.plans.news import clean_articles, first_fetched
from marketweave.runtime import ntz_literal, run_stamp, run_time
from marketweave.session import materialize, run_dir
from marketweave.sources.tables import read_table

# Stored tables, their columns and keys (keys are enforced by the loaders).
TABLE_DDL = {
    "combined_stocks": ("ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
                        "close DOUBLE, adj_close DOUBLE, volume BIGINT", ["ticker", "date"]),
    "gdp_data": ("code STRING, date DATE, gdp DOUBLE, real_gdp DOUBLE, gdp_growth DOUBLE",
                 ["code", "date"]),
    "stock_news": ("ticker STRING, source STRING, author STRING, title STRING, "
                   "description STRING, content STRING, url STRING, url_to_image STRING, "
                   "published_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ",
                   ["ticker", "url", "source", "author"]),
    "predicted_stock": ("date DATE, actual DOUBLE, predicted DOUBLE, roe DOUBLE, "
                        "prediction_timestamp TIMESTAMP_NTZ, model_version STRING, "
                        "overall_mse DOUBLE, rmse DOUBLE, mape DOUBLE, ticker STRING", []),
    "tuned_predictions": ("date DATE, actual DOUBLE, predicted DOUBLE, roe DOUBLE, "
                          "prediction_timestamp TIMESTAMP_NTZ, model_version STRING, "
                          "overall_mse DOUBLE, rmse DOUBLE, r2 DOUBLE, mape DOUBLE, "
                          "best_params STRING, ticker STRING", []),
    "lstm_stock": ("date DATE, ticker STRING, predicted DOUBLE, actual DOUBLE, pred_error DOUBLE, "
                   "prediction_timestamp TIMESTAMP_NTZ, model_version STRING", []),
    "news_sentiment": ("date DATE, ticker STRING, content STRING, sentiment STRING, "
                       "analysis_timestamp TIMESTAMP_NTZ", []),
    "posts": ("id STRING, link STRING, title STRING, summary STRING, content_source STRING, "
              "content_text STRING, job_id STRING, published TIMESTAMP_NTZ, "
              "ingest_timestamp TIMESTAMP_NTZ", ["id"]),
    "tags": ("term STRING, post_id STRING, job_id STRING, ingest_timestamp TIMESTAMP_NTZ",
             ["term", "post_id"]),
    "links": ("post_id STRING, index INT, href STRING, title STRING, "
              "ingest_timestamp TIMESTAMP_NTZ, job_id STRING", ["post_id", "index", "href"]),
    "images": ("post_id STRING, index INT, src STRING, width INT, height INT, "
               "ingest_timestamp TIMESTAMP_NTZ, job_id STRING", ["post_id", "index", "src"]),
    "authors": ("post_id STRING, index INT, name STRING, image STRING, bio STRING, "
                "ingest_timestamp TIMESTAMP_NTZ, job_id STRING", ["post_id", "index", "name"]),
    "processed_posts": ("id STRING, parsed_timestamp TIMESTAMP_NTZ", ["id"]),
}

# What a daily run loads, in this order.
DAILY_TABLES = ("combined_stocks", "gdp_data", "stock_news", "posts", "tags", "links", "images", "authors")


def ensure_tables(spark: SparkSession, database: str, location: str,
                  names: Iterable[str] = tuple(TABLE_DDL)) -> list[str]:
    """Create the database and its tables if absent; list the tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({TABLE_DDL[name][0]}) USING parquet "
                  f"LOCATION '{location}/{name}'")
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def add_rows(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str],
             null_safe: bool = False) -> tuple[int, int]:
    """Insert the batch's unseen keys into a catalog table; return its row counts before and after.

    The rows take the table's declared types.  Stored rows stay as they are.
    """
    stored, batch = spark.table(table), materialize(spark, batch, "batch")
    before = stored.count()
    fresh = new_rows(batch, near_keys(stored, batch, keys), keys, null_safe)
    fresh.select([F.col(f.name).cast(f.dataType) for f in stored.schema]).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return before, spark.table(table).count()


def warehouse_load(spark: SparkSession, base: str, warehouse: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """One daily run over all landed tables: what each warehouse table held, gained and holds.

    Missing tables are created with their declared types; an empty price table starts
    from the stored bars.  Then prices, GDP, news and feed posts with their tags, links,
    images and authors are inserted by key, so a run that stops between two tables is
    finished by the next one, and a further run adds nothing.  Rows that cannot be
    loaded are written apart, under ``rejects``.
    """
    warehouse = warehouse or run_dir(spark, "warehouse")
    # A database for each warehouse folder, the same in every run and session.
    database = f"market_{md5(warehouse.encode()).hexdigest()[:12]}"
    ensure_tables(spark, database, warehouse, DAILY_TABLES)
    write_rejects(spark, base, f"{warehouse}/rejects")
    prices = f"{database}.combined_stocks"
    if spark.table(prices).isEmpty():
        add_rows(spark, prices, read_table(spark, base, "stored_bars"), ["ticker", "date"])
    bars = since_high_water(load_clean_bars(spark, base), high_water_from(spark.table(prices)))
    news = first_fetched(clean_articles(read_table(spark, base, "news_articles"), keep_fetched=True))
    entries = read_table(spark, base, "feed_entries")
    posts = materialize(spark, parsed_posts(entries, run_ts), "parsed-posts")
    batches = {"combined_stocks": bars, "gdp_data": gdp_table_from(gdp_alignment_from(load_typed(spark, base))),
               "stock_news": news.withColumn("created_at", run_stamp(run_ts)), "posts": posts,
               "tags": tag_rows_from(entries, run_ts)} | element_tables(posts, run_ts)
    link_rejects(posts).write.mode("overwrite").parquet(f"{warehouse}/rejects/links")
    report = []
    for name in DAILY_TABLES:
        before, after = add_rows(spark, f"{database}.{name}", batches[name], TABLE_DDL[name][1], name == "stock_news")
        report.append((name, before, after - before, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_added long, rows_after long")


def new_job_id(run_ts: dt.datetime | None = None) -> str:
    """``yyyyMMddHHmm-`` and a random UUID, the id of one extract job."""
    return f"{run_time(run_ts).strftime('%Y%m%d%H%M')}-{uuid.uuid4()}"


def stamp_lineage(df: DataFrame, job_id: str | None = None, run_ts: dt.datetime | None = None,
                  version: str | None = None) -> DataFrame:
    """Add the job id, run time and model version passed by the caller."""
    cols = {}
    if job_id is not None:
        cols["job_id"] = F.lit(job_id)
    if run_ts is not None:
        cols["ingest_timestamp"] = ntz_literal(run_ts)
    if version is not None:
        cols["model_version"] = F.lit(version)
    return df.withColumns(cols)
