"""From macro features, news tone and prices to trading actions.

Macro features describe one economy on every trading date; with the daily tone of a
ticker's news and a technical signal they give BUY, SELL or HOLD.  The backtest and
the forecast use the same features as they were known on each date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.functions import signals as S
from marketweave.functions.numeric import finite
from marketweave.operators import timeseries as ts
from marketweave.plans.macro import (NOMINAL_PREFIX, RATE_PREFIX, daily_signals, gdp_steps, load_economies,
                                     one_code, series_code)
from marketweave.plans.market import (PRICE_COLUMNS, combined_after_load, complete_bars, load_clean_bars,
                                      price_features_from)
from marketweave.plans.news import clean_articles, first_fetched, search_news_from, substantial
from marketweave.runtime import run_stamp
from marketweave.session import materialize, run_dir
from marketweave.sources.tables import read_table

# Features of a date that a forecast may use: none that compares it with later dates.
MACRO_INPUTS = ["ffr_rate", "ffr_1d_change", "ffr_5d_change", "ffr_20d_change", "ffr_momentum", "ffr_volatility",
                "gdp_level", "gdp_growth", "gdp_momentum", "gdp_ffr_ratio"]
TEST_ROWS = 10
# A regime begins clearly beyond one deviation, so rounding never decides it.
BEYOND_ONE = 1 + 1e-9


# --------------------------------------------------------- macro features

def trading_dates(bars: DataFrame) -> DataFrame:
    return bars.select("date").distinct()


def running_zscore(col: str, keys: list[str]) -> Column:
    """(value - mean) / population deviation of the values up to each date; 0 while they are all equal."""
    w = ts.upto_current(keys)
    deviation = F.stddev_pop(col).over(w)
    return F.when(deviation == 0, 0.0).otherwise((F.col(col) - F.avg(col).over(w)) / deviation)


def macro_features_from(typed: DataFrame, dates: DataFrame, as_known: bool = False) -> DataFrame:
    """Fourteen features of every economy that has a rate and nominal GDP, on every trading date.

    Rates count on their own date and are carried forward; quarterly GDP holds until the
    next observation.  Gaps are filled forward, then backward.  With ``as_known`` a
    date's features depend on nothing later: there is no backward fill, and z-scores
    compare a value with those before it.
    """
    k, valid = ["code"], typed.where(F.col("value").isNotNull())
    rate = valid.where(F.col("series_id").startswith(RATE_PREFIX)).select(
        series_code(F.col("series_id")).alias("code"), "date", F.col("value").alias("ffr_rate"))
    steps = gdp_steps(valid).where(F.col("series_id").startswith(NOMINAL_PREFIX)).select(
        series_code(F.col("series_id")).alias("code"), "date", F.col("value").alias("gdp_level"))
    codes = rate.select("code").distinct().join(steps.select("code").distinct(), "code")
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = codes.select("code", days.alias("date")).join(dates, "date", "left_semi")
    f = grid.join(rate, ["code", "date"], "left").join(steps, ["code", "date"], "left").select(
        "code", "date", ts.forward_fill("ffr_rate", k).alias("ffr_rate"), ts.forward_fill("gdp_level", k).alias("gdp_level"))
    zscore = running_zscore if as_known else ts.zscore
    f = f.select(
        "code", "date", "ffr_rate",
        *[ts.lag_diff("ffr_rate", n, k).alias(f"ffr_{n}d_change") for n in (1, 5, 20)],
        ts.pct_change_rows("ffr_rate", 5, k).alias("ffr_momentum"),
        ts.rolling_std("ffr_rate", 20, k).alias("ffr_volatility"), "gdp_level",
        ts.pct_change_rows("gdp_level", 1, k).alias("gdp_growth"),
        ts.pct_change_rows("gdp_level", 20, k).alias("gdp_momentum"),
        F.try_divide("gdp_level", "ffr_rate").alias("gdp_ffr_ratio"),
        zscore("ffr_rate", k).alias("ffr_zscore"), zscore("gdp_level", k).alias("gdp_zscore"))
    f = f.withColumns({"high_rate_regime": S.flag(F.col("ffr_zscore") > BEYOND_ONE),
                       "low_growth_regime": S.flag(F.col("gdp_zscore") < -BEYOND_ONE)})
    fill = ts.forward_fill if as_known else ts.fill_both_ways
    return f.select("code", "date", *[fill(c, k).alias(c) for c in f.columns if c not in ("code", "date")])


def macro_features(spark: SparkSession, base: str) -> DataFrame:
    """Macro features of every economy on the trading dates of the landed bars."""
    return macro_features_from(load_economies(spark, base), trading_dates(load_clean_bars(spark, base)))


# -------------------------------------------------------- recommendations

def clean_signals(signals: DataFrame) -> DataFrame:
    """One row per ticker and date; scores that are not finite count as missing."""
    return daily_signals(signals.select("ticker", "date", *[finite(F.col(c)).alias(c) for c in (
        "sentiment_score", "technical_signal")]))


def recommend(signals: DataFrame, features: DataFrame, code: str | None = None,
              weights: dict[str, float] = S.SIGNAL_WEIGHTS) -> DataFrame:
    """The rows of ``signals`` with ``action``, ``confidence`` and ``rationale``.

    The features are those of one economy, by default the smallest code.
    """
    own = features.join(one_code(features, code), "code", "left_semi").drop("code")
    macro = S.macro_score(F.col("ffr_momentum"), F.col("gdp_momentum"), F.col("high_rate_regime"))
    score = S.blended_score(macro, F.col("sentiment_score"), F.col("technical_signal"), weights)
    rate_z, gdp_z, rate_momentum, gdp_momentum = map(F.col, ("ffr_zscore", "gdp_zscore", "ffr_momentum", "gdp_momentum"))
    return signals.join(own, "date", "left").select(
        *[signals[c] for c in signals.columns if c != "date"], "date", S.action(score).alias("action"),
        S.confidence(rate_z, gdp_z, rate_momentum, gdp_momentum).alias("confidence"),
        S.rationale(rate_z, gdp_z, rate_momentum).alias("rationale"))


def trading_recommendations(spark: SparkSession, base: str, code: str | None = None,
                            weights: dict[str, float] = S.SIGNAL_WEIGHTS) -> DataFrame:
    """BUY, SELL or HOLD per ticker and date from macro features, sentiment and technical signals."""
    signals = clean_signals(read_table(spark, base, "signal_inputs"))
    return recommend(signals, macro_features(spark, base), code, weights).select(
        "ticker", "date", "action", "confidence", "rationale")


# -------------------------------------------------------- daily sentiment

def next_trading_date(days: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``days`` with their ``day`` replaced by the first trading ``date`` on or after it.

    Every trading date stands for the days since the one before, so an equality join
    finds it.  Rows behind the last trading date are left out.
    """
    first = dates.agg(F.min("date")).first()[0]
    # A window over all dates: their number is that of the trading days.
    begins = F.coalesce(F.date_add(F.lag("date").over(Window.orderBy("date")), 1), "date")
    stands_for = dates.withColumn("begins", begins).select("date", F.explode(F.sequence("begins", "date")).alias("day"))
    return days.withColumn("day", F.greatest("day", F.lit(first).cast("date"))).join(stands_for, "day").drop("day")


def daily_sentiment_from(articles: DataFrame, dates: DataFrame, scorer=None) -> DataFrame:
    """Labelled articles counted per ticker and the trading date on which they can first matter."""
    from marketweave.operators.tone import lexicon_tone
    tone = (scorer or lexicon_tone)(F.col("content"))
    labelled = articles.select("ticker", F.to_date("published_at").alias("day"), tone.alias("tone")).dropna(subset=["day"])
    counts = next_trading_date(labelled, dates).groupBy("ticker", "date").agg(
        F.count("*").alias("n_articles"), F.count_if(F.col("tone") == "positive").alias("n_positive"),
        F.count_if(F.col("tone") == "negative").alias("n_negative"))
    return counts.withColumn("sentiment_score", (F.col("n_positive") - F.col("n_negative")) / F.col("n_articles"))


def daily_news_sentiment(spark: SparkSession, base: str, scorer=None) -> DataFrame:
    """Daily sentiment of each ticker's news, every stored article counted once.

    ``scorer`` labels a text column positive, negative or neutral.
    """
    stored = first_fetched(clean_articles(read_table(spark, base, "news_articles"), keep_fetched=True))
    return daily_sentiment_from(stored.where(substantial()), trading_dates(load_clean_bars(spark, base)), scorer)


def daily_signal_run(spark: SparkSession, base: str, scorer=None) -> DataFrame:
    """Recommendations for every landed bar from bars, news and macro observations alone.

    The technical signal follows the 5-day mean above or below the 20-day one; a day
    without news has neutral sentiment.
    """
    bars = materialize(spark, load_clean_bars(spark, base), "clean-bars")
    short, long = F.col("ma5"), F.col("ma20")
    trend = F.when(F.abs(short - long) > 1e-9 * F.abs(long), F.signum(short - long)).otherwise(0.0)
    stored = first_fetched(clean_articles(read_table(spark, base, "news_articles"), keep_fetched=True))
    tone = daily_sentiment_from(stored.where(substantial()), trading_dates(bars), scorer)
    signals = price_features_from(bars).select("ticker", "date", trend.alias("technical_signal")).join(
        tone, ["ticker", "date"], "left").select(
        "ticker", "date", F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
        F.coalesce("sentiment_score", F.lit(0.0)).alias("sentiment_score"), "technical_signal")
    features = macro_features_from(load_economies(spark, base), trading_dates(bars))
    return recommend(signals, features).select("ticker", "date", "n_articles", "sentiment_score", "technical_signal",
                                               "action", "confidence", "rationale")


# --------------------------------------------------- backtest and forecast

def backtest_from(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and action: days, mean return to the ticker's next price, and share of right calls.

    Only actions on a date with a price, and with a later one, count.
    """
    priced = bars.where((F.col("close").isNotNull()) & (F.col("close") != 0)).select(
        "ticker", "date", "close", F.lead("close").over(ts.series_window(["ticker"])).alias("next_close"))
    gain = (F.col("next_close") / F.col("close") - 1) * 100
    right = F.when(F.col("action") == "BUY", gain > 0).when(F.col("action") == "SELL", gain < 0)
    return (actions.join(priced.where("next_close IS NOT NULL"), ["ticker", "date"])
            .groupBy("ticker", "action").agg(F.count("*").alias("n_days"), F.avg(gain).alias("mean_return"),
                                             F.avg(right.cast("double")).alias("hit_rate")))


def signal_backtest(spark: SparkSession, base: str, code: str | None = None) -> DataFrame:
    """How the recommendations would have done, each made from what was known on its date."""
    bars = materialize(spark, load_clean_bars(spark, base), "clean-bars")
    features = macro_features_from(load_economies(spark, base), trading_dates(bars), as_known=True)
    signals = clean_signals(read_table(spark, base, "signal_inputs"))
    return backtest_from(recommend(signals, features, code), bars)


def forecast_frame(bars: DataFrame, features: DataFrame, signals: DataFrame, code: str | None = None) -> DataFrame:
    """Complete bars with their features, the next close as ``actual`` and the latest ones as test rows.

    Prices enter as changes and ratios, so one model serves tickers of any price.
    """
    w = ts.series_window(["ticker"])
    own = features.join(one_code(features, code), "code", "left_semi").select("date", *MACRO_INPUTS)
    rows = complete_bars(bars).select(
        "ticker", "date", "close", F.lead("close").over(w).alias("actual"),
        *[F.try_divide(c, "close").alias(f"{c}_ratio") for c in ("open", "high", "low", "adj_close")],
        F.log1p("volume").alias("volume"), ts.pct_change_rows("close", 1, ["ticker"]).alias("change_1"),
        ts.pct_change_rows("close", 5, ["ticker"]).alias("change_5"))
    rows = rows.where(F.col("actual").isNotNull()).join(own, "date", "left").join(signals, ["ticker", "date"], "left")
    rows = rows.withColumns({"is_test": ts.tail_flag(TEST_ROWS, ["ticker"]),
                             "_rows": F.count("*").over(Window.partitionBy("ticker")),
                             "label": finite(F.try_divide("actual", "close") - 1)})
    return rows.where(F.col("_rows") > TEST_ROWS).drop("_rows")


def macro_price_forecast(spark: SparkSession, base: str, workspace: str | None = None, code: str | None = None,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Predict each ticker's next close on its latest ten dates, and compare with repeating the last one.

    The fitted model is saved in the workspace and reloaded to predict; the rows are
    appended to the prediction history there.
    """
    workspace = workspace or run_dir(spark, "macro_forecast")
    bars = materialize(spark, load_clean_bars(spark, base), "clean-bars")
    features = macro_features_from(load_economies(spark, base), trading_dates(bars), as_known=True)
    signals = clean_signals(read_table(spark, base, "signal_inputs"))
    frame = materialize(spark, forecast_frame(bars, features, signals, code), "forecast-frame")
    train = frame.where("NOT is_test AND label IS NOT NULL")
    inputs = [c for c in frame.columns if c not in ("ticker", "date", "close", "actual", "is_test", "label")]
    # A column without any value has no median to stand in for its gaps.
    known = train.agg(*[F.count(c).alias(c) for c in inputs]).first()
    inputs = [c for c in inputs if known[c]]
    model = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=[f"{c}_known" for c in inputs], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_known" for c in inputs], outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="features", withMean=True),
        LinearRegression(regParam=0.1, solver="l-bfgs")]).fit(train)
    model.write().overwrite().save(f"{workspace}/model")
    predicted = F.col("close") * (1 + F.col("prediction"))
    test = PipelineModel.load(f"{workspace}/model").transform(frame.where("is_test")).select(
        "ticker", "date", "close", "actual", predicted.alias("predicted"))
    own = Window.partitionBy("ticker")

    def error(name):
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)).over(own))

    report = test.withColumns({"rmse": error("predicted"), "naive_rmse": error("close")})
    stamped = report.withColumn("prediction_timestamp", run_stamp(run_ts))
    stamped.write.mode("append").parquet(f"{workspace}/macro_predictions")
    history = spark.read.parquet(f"{workspace}/macro_predictions")
    return history.where(F.col("prediction_timestamp") == run_stamp(run_ts)).drop("prediction_timestamp")


# --------------------------------------------------------------- briefing

def ticker_briefing(spark: SparkSession, base: str) -> DataFrame:
    """What there is to say about each ticker now: price, returns, volume, headlines and recommendation."""
    stored = read_table(spark, base, "stored_bars")
    prices = PRICE_COLUMNS + ["volume"]
    bars = combined_after_load(stored, load_clean_bars(spark, base)).select(
        "ticker", "date", *[F.nanvl(c, F.lit(None)).alias(c) if c != "volume" else c for c in prices])
    bars = materialize(spark, bars, "combined-bars")
    recent = ts.series_window(["ticker"]).rowsBetween(-19, Window.currentRow)
    volumes = bars.select("ticker", "date", F.avg("volume").over(recent).alias("avg_volume"))
    last = bars.where("close IS NOT NULL").groupBy("ticker").agg(F.max("date").alias("date"))
    latest = (last.join(price_features_from(bars), ["ticker", "date"]).join(volumes, ["ticker", "date"])
              .select("ticker", "date", "close", "ret_1d", "mom_5", "mom_20", "avg_volume"))
    companies = read_table(spark, base, "companies")
    names = companies.select("ticker", F.nullif(F.trim("company_name"), F.lit("")).alias("company_name"))
    as_of = bars.agg(F.max("date")).first()[0]
    found = search_news_from(clean_articles(read_table(spark, base, "news_articles"), keep_fetched=True), companies, as_of)
    # The search keeps six articles of a ticker at most.
    headlines = found.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("rank", "title"))).alias("found")).select(
        "ticker", F.col("found.title").alias("headlines"))
    actions = trading_recommendations(spark, base).select("ticker", "date", "action")
    return (latest.join(names, "ticker", "left").join(headlines, "ticker", "left").join(actions, ["ticker", "date"], "left")
            .select("ticker", F.coalesce("company_name", "ticker").alias("company_name"), "date", "close", "ret_1d", "mom_5",
                    "mom_20", "avg_volume", F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"),
                    "action"))
