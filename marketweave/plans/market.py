"""Price jobs: cleaning, rejects, high-water marks, keyed loads, exports,
dashboard queries and per-ticker features.

Bars are keyed by (ticker, date).  Per-ticker windows partition by ticker;
one ticker's history is bounded by its trading days, so growth in tickers
spreads over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.functions.dates import date_prefix
from marketweave.functions.numeric import clean_price, finite, to_volume
from marketweave.operators import timeseries as ts
from marketweave.operators.keyed import (first_per_key, insert_missing, key_violations,
                                         new_rows, publish_version, read_current)
from marketweave.schemas import BAR_COLUMNS
from marketweave.session import run_dir, task_count
from marketweave.sources.files import export_csv
from marketweave.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
# Start of the pull for a ticker with nothing stored yet.
DEFAULT_START = dt.date(2024, 1, 1)


# -------------------------------------------------------------- cleaning

def clean_bars(raw: DataFrame) -> DataFrame:
    """Typed bars, one per (ticker, date): earliest pull wins.

    Ties within a pull go to the smallest close, then smallest open (nulls
    last).  Prices are rounded half to even at two places; NaN and infinity
    become null; volume is truncated to a long.  The dedupe keeps the first
    row per key on the map side before its shuffle, so repeated pulls of a
    hot ticker are cut down in every task instead of meeting in one; later
    per-ticker windows shuffle only the deduplicated rows.
    """
    typed = raw.select(
        "ticker",
        date_prefix(F.col("date")).alias("date"),
        *[clean_price(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        to_volume(F.col("volume")).alias("volume"),
        "pulled_at",
    ).where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    order = [F.col("pulled_at").asc(), F.col("close").asc_nulls_last(),
             F.col("open").asc_nulls_last(), F.col("high").asc_nulls_last(),
             F.col("low").asc_nulls_last(), F.col("adj_close").asc_nulls_last(),
             F.col("volume").asc_nulls_last()]
    return first_per_key(typed, ["ticker", "date"], order).select(*BAR_COLUMNS)


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of each bar, from the pull that brought it to the pull that changed it.

    Of several rows in one pull the smallest counts (nulls last); a pull that repeats
    the latest values starts no version, a return to earlier ones does.
    """
    values = [*PRICE_COLUMNS, "volume"]
    typed = raw.select("ticker", date_prefix(F.col("date")).alias("date"), "pulled_at",
                       *[clean_price(F.col(c)).alias(c) for c in PRICE_COLUMNS],
                       to_volume(F.col("volume")).alias("volume")).dropna(subset=["ticker", "date"])
    order = [F.col(c).asc_nulls_last() for c in ("close", "open", "high", "low", "adj_close", "volume")]
    pulls = first_per_key(typed, ["ticker", "date", "pulled_at"], order)
    w = Window.partitionBy("ticker", "date").orderBy("pulled_at")
    now = F.struct(*values)
    starts = pulls.withColumn("_before", F.lag(now).over(w)).where(
        F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
    return starts.select("ticker", "date", F.row_number().over(w).alias("version"), *values,
                         F.col("pulled_at").alias("valid_from"), F.lead("pulled_at").over(w).alias("valid_to"))


def bar_rejects(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot be loaded, with the first reason that applies."""
    bad_price = None
    for c in PRICE_COLUMNS:
        cond = finite(F.col(c)).isNull()
        bad_price = cond if bad_price is None else bad_price | cond
    reason = (F.when(F.col("ticker").isNull() | (F.trim(F.col("ticker")) == ""), F.lit("null_ticker"))
               .when(date_prefix(F.col("date")).isNull(), F.lit("bad_date"))
               .when(bad_price, F.lit("bad_price")))
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("ticker", "date", "pulled_at", "reason"))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with no null field (model inputs)."""
    return bars.dropna(how="any", subset=BAR_COLUMNS)


# ------------------------------------------------------ marks and loads

def high_water_from(stored: DataFrame) -> DataFrame:
    return stored.groupBy("ticker").agg(F.max("date").alias("high_water"),
                                        F.count(F.lit(1)).alias("n_rows"))


def since_high_water(bars: DataFrame, marks: DataFrame,
                     default_start: dt.date = DEFAULT_START) -> DataFrame:
    """Bars on or after their ticker's mark (the mark day included)."""
    j = bars.join(marks.select("ticker", "high_water"), "ticker", "left")
    start = F.coalesce(F.col("high_water"), F.lit(default_start))
    return j.where(F.col("date") >= start).select(*BAR_COLUMNS)


def combined_after_load(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows plus batch rows past the marks whose key is not stored."""
    stored = stored.select(*BAR_COLUMNS)
    fresh = new_rows(since_high_water(batch, high_water_from(stored)), stored, ["ticker", "date"])
    return stored.unionByName(fresh)


def load_bars(spark: SparkSession, stored: DataFrame, batch: DataFrame, target: str) -> DataFrame:
    """Insert the batch's new keys (past the marks) into the table at ``target``.

    The table is seeded from ``stored`` on first use.  Marks come from the
    table itself, so a rerun of the same batch appends nothing.
    """
    from marketweave.operators.keyed import path_exists
    if not path_exists(spark, target):
        stored.select(*BAR_COLUMNS).write.parquet(target)
    current = spark.read.parquet(target)
    fresh = since_high_water(batch, high_water_from(current))
    insert_missing(spark, fresh, target, ["ticker", "date"])
    return spark.read.parquet(target).select(*BAR_COLUMNS)


def export_by_ticker(df: DataFrame, root: str) -> DataFrame:
    """One Parquet partition and one CSV folder per lower-cased ticker.

    Rows are repartitioned by key and year, so a key's folder holds one file
    per year rather than one per input partition, and a ticker holding a
    large share of the rows is written by several tasks.
    """
    keyed = df.withColumn("ticker_key", F.lower(F.col("ticker")))
    keyed = (keyed.repartition(task_count(df.sparkSession), "ticker_key", F.year("date"))
                  .sortWithinPartitions("ticker_key", "date", "ticker"))
    keyed.write.mode("overwrite").partitionBy("ticker_key").parquet(f"{root}/parquet")
    export_csv(keyed, f"{root}/csv", partition_by="ticker_key")
    return keyed


# ----------------------------------------------------------- dashboards

def latest_prices(stored: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent rows by date descending, then ticker (top-n sort)."""
    return (stored.orderBy(F.col("date").desc(), F.col("ticker").asc())
                  .limit(n).select("date", "ticker", "open", "close", "volume"))


def price_summary_from(rows: DataFrame) -> DataFrame:
    return rows.agg(F.avg("volume").cast("double").alias("avg_volume"),
                    F.max("open").alias("max_open"),
                    F.median("close").alias("median_close"))


# ------------------------------------------------------------- features

def price_features_from(bars: DataFrame) -> DataFrame:
    """Daily return, momentum, means and volatility of close per ticker."""
    k = ["ticker"]
    f = bars.select("ticker", "date", "close").withColumn("_filled", ts.forward_fill("close", k))
    return f.select(
        "ticker", "date", "close",
        ts.pct_change_rows("_filled", 1, k).alias("ret_1d"),
        ts.pct_change_rows("close", 5, k).alias("mom_5"),
        ts.pct_change_rows("close", 20, k).alias("mom_20"),
        ts.rolling_mean("close", 5, k).alias("ma5"),
        ts.rolling_mean("close", 20, k).alias("ma20"),
        ts.rolling_std("close", 20, k).alias("vol_20"),
    )


def with_holdout(bars: DataFrame, n: int) -> DataFrame:
    """``is_test`` marks each ticker's n latest dates."""
    return bars.withColumn("is_test", ts.tail_flag(n, ["ticker"]))


def standard_scaled(bars: DataFrame, features=("open", "high", "low", "close", "volume")) -> DataFrame:
    """Centre and scale by the training rows' mean and population deviation.

    Conditional whole-ticker aggregates reuse the holdout's partitioning, so
    no statistics table is joined back.
    """
    w = Window.partitionBy("ticker")
    cols = []
    for c in features:
        train = F.when(~F.col("is_test"), F.col(c).cast("double"))
        mean = F.avg(train).over(w)
        sd = F.stddev_pop(train).over(w)
        centred = F.col(c).cast("double") - mean
        cols.append(F.when(sd == 0, centred).otherwise(centred / sd).alias(f"z_{c}"))
    return bars.select("ticker", "date", "is_test", *cols)


def minmax_scaled(bars: DataFrame) -> DataFrame:
    """Close scaled by the training range per ticker, with the inverse map."""
    w = Window.partitionBy("ticker")
    train = F.when(~F.col("is_test"), F.col("close"))
    lo, hi = F.min(train).over(w), F.max(train).over(w)
    s = bars.select("ticker", "date", "close", lo.alias("_lo"), hi.alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    s = s.withColumn("scaled", scaled)
    restored = F.col("scaled") * (F.col("_hi") - F.col("_lo")) + F.col("_lo")
    return s.select("ticker", "date", "close", "scaled", restored.alias("restored"))


def sequences_from(bars: DataFrame, length: int = 7, col: str = "close") -> DataFrame:
    """Windows of ``length`` previous values with this row's value as label."""
    k = ["ticker"]
    rn = F.row_number().over(ts.series_window(k))
    s = bars.select("ticker", "date", ts.sequence_inputs(col, length, k).alias("inputs"),
                    F.col(col).alias("label"), rn.alias("_rn"))
    return s.where(F.col("_rn") > length).drop("_rn")


# ----------------------------------------------------------------- jobs

def load_clean_bars(spark: SparkSession, base: str) -> DataFrame:
    return clean_bars(read_table(spark, base, "price_bars"))


def clean_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated daily bars of the landed batch."""
    return load_clean_bars(spark, base)


def price_bar_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each landed bar with its time of validity, to read prices as known at any moment."""
    return bar_versions(read_table(spark, base, "price_bars"))


def price_bar_rejects(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Quarantine of landed rows that cannot be loaded, written apart."""
    rejects = bar_rejects(read_table(spark, base, "price_bars"))
    target = target or f"{run_dir(spark, 'price_rejects')}/price_bar_rejects"
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def price_high_water(spark: SparkSession, base: str) -> DataFrame:
    return high_water_from(read_table(spark, base, "stored_bars"))


def bars_since_high_water(spark: SparkSession, base: str) -> DataFrame:
    marks = high_water_from(read_table(spark, base, "stored_bars"))
    return since_high_water(load_clean_bars(spark, base), marks)


def stored_bar_key_violations(spark: SparkSession, base: str) -> DataFrame:
    v = key_violations(read_table(spark, base, "stored_bars"), ["ticker", "date"])
    return v.select("ticker", "date", "n_rows", "problem")


def new_price_keys(spark: SparkSession, base: str) -> DataFrame:
    stored = read_table(spark, base, "stored_bars")
    return new_rows(load_clean_bars(spark, base), stored, ["ticker", "date"])


def bars_merge_distinct(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stored plus cleaned rows without exact repeats, published as a new version."""
    stored = read_table(spark, base, "stored_bars").select(*BAR_COLUMNS)
    merged = stored.unionByName(load_clean_bars(spark, base)).distinct()
    root = root or f"{run_dir(spark, 'bars_archive')}/bars_archive"
    publish_version(spark, merged, root)
    return read_current(spark, root)


def write_rejects(spark: SparkSession, base: str, root: str) -> None:
    """Landed bars, observations and articles that lack a usable date or key, written apart."""
    from marketweave.plans.macro import observation_rejects_from
    from marketweave.plans.news import article_rejects
    for name, rejects in (("price_bars", bar_rejects), ("series_observations", observation_rejects_from),
                          ("news_articles", article_rejects)):
        rejects(read_table(spark, base, name)).write.mode("overwrite").parquet(f"{root}/{name}")


def market_daily_load(spark: SparkSession, base: str, warehouse: str | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """The daily market load: prices, GDP and news into keyed tables.

    Landed bars are cleaned (rejects written apart) and their unseen keys on
    or after each ticker's mark inserted into the combined table; GDP rows
    with unseen (code, date) go to the GDP table; news is appended once per
    (ticker, url, source, author); the combined table is fanned out per
    lower-cased ticker.  Returns the combined table.  Every write is keyed,
    so a rerun after a stop adds nothing.
    """
    from marketweave.plans.macro import gdp_alignment_from, gdp_table_from, load_typed
    from marketweave.plans.news import append_news, clean_articles
    warehouse = warehouse or run_dir(spark, "warehouse")
    raw = read_table(spark, base, "price_bars")
    write_rejects(spark, base, f"{warehouse}/rejects")
    stored = read_table(spark, base, "stored_bars")
    combined = load_bars(spark, stored, clean_bars(raw), f"{warehouse}/combined_stocks")
    gdp = gdp_table_from(gdp_alignment_from(load_typed(spark, base)))
    insert_missing(spark, gdp, f"{warehouse}/gdp_data", ["code", "date"])
    news = read_table(spark, base, "news_articles")
    append_news(spark, news, f"{warehouse}/stock_news", run_ts)
    export_by_ticker(combined, f"{warehouse}/by_ticker")
    return spark.read.parquet(f"{warehouse}/combined_stocks").select(*BAR_COLUMNS)


def ticker_partition_export(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Row counts and date range per lower-cased ticker, read back from the export."""
    stored = read_table(spark, base, "stored_bars")
    combined = combined_after_load(stored, load_clean_bars(spark, base))
    root = root or run_dir(spark, "by_ticker")
    export_by_ticker(combined, root)
    written = spark.read.parquet(f"{root}/parquet")
    return written.groupBy("ticker_key").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.min("date").alias("first_date"),
                                             F.max("date").alias("last_date"))


def ticker_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: landed, rejected, cleaned, stored and new rows and the date spans.

    A data-quality report of the daily load: every per-ticker count is a
    partial aggregation, and the four summaries are joined on ticker.
    """
    raw = read_table(spark, base, "price_bars")
    stored = read_table(spark, base, "stored_bars")
    clean = clean_bars(raw)
    landed = raw.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_rows"))
    rejected = bar_rejects(raw).where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
    cleaned = clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("clean_rows"),
                                          F.min("date").alias("first_landed"),
                                          F.max("date").alias("last_landed"))
    kept = stored.groupBy("ticker").agg(F.count(F.lit(1)).alias("stored_rows"),
                                        F.min("date").alias("first_stored"),
                                        F.max("date").alias("last_stored"))
    fresh = new_rows(clean, stored, ["ticker", "date"]).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("new_rows"))
    out = (landed.join(rejected, "ticker", "full").join(cleaned, "ticker", "full")
                 .join(kept, "ticker", "full").join(fresh, "ticker", "full"))
    zero = F.lit(0).cast("long")
    return out.select(
        "ticker",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("landed_rows", "rejected_rows", "clean_rows", "stored_rows", "new_rows")],
        "first_landed", "last_landed", "first_stored", "last_stored")


def dashboard_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return latest_prices(read_table(spark, base, "stored_bars"))


def price_summary(spark: SparkSession, base: str) -> DataFrame:
    return price_summary_from(latest_prices(read_table(spark, base, "stored_bars")))


def ticker_price_features(spark: SparkSession, base: str) -> DataFrame:
    return price_features_from(load_clean_bars(spark, base))


def price_tail_holdout(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    bars = complete_bars(load_clean_bars(spark, base))
    return with_holdout(bars, n).select("ticker", "date", "is_test")


def price_feature_scaling(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return standard_scaled(with_holdout(complete_bars(load_clean_bars(spark, base)), n))


def price_minmax_scaling(spark: SparkSession, base: str, n: int = 150) -> DataFrame:
    bars = load_clean_bars(spark, base).where(F.col("close").isNotNull())
    return minmax_scaled(with_holdout(bars, n))


def price_sequences(spark: SparkSession, base: str, length: int = 7) -> DataFrame:
    bars = load_clean_bars(spark, base).where(F.col("close").isNotNull())
    return sequences_from(bars, length)
