"""Macro series jobs: typed observations, daily calendars, rate analysis,
GDP tables, z-scores, panels and signals.

Series are keyed by ``series_id`` (``IR.<code>`` daily policy rate,
``GDPN.<code>`` nominal and ``GDPR.<code>`` real quarterly GDP).  Every
operator is per series, so the work spreads over series; a single series is
bounded by its calendar span, which keeps each window partition small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.functions.dates import strict_date
from marketweave.functions.numeric import DECIMAL_TEXT, parse_decimal, round_half_even
from marketweave.functions import signals as S
from marketweave.operators import timeseries as ts
from marketweave.operators.keyed import first_per_key, insert_missing
from marketweave.session import run_dir
from marketweave.sources.tables import read_table

RATE_PREFIX = "IR."
NOMINAL_PREFIX = "GDPN."
REAL_PREFIX = "GDPR."


# ---------------------------------------------------------------- typing

def series_code(series_id):
    """The code behind the known prefix of a series id; it may hold dots itself."""
    return F.regexp_replace(series_id, f"^({RATE_PREFIX}|{NOMINAL_PREFIX}|{REAL_PREFIX})".replace(".", r"\."), "")


def typed_observations(obs: DataFrame) -> DataFrame:
    """(series_id, date, value) with one row per series and valid date.

    The value is the decimal number in the trimmed text, else null.  A repeated
    (series_id, date) keeps the latest fetch, then the largest value.  The
    aggregation combines repeated fetches on the map side before its
    shuffle, so a series fetched many times never meets in one task; later
    per-series windows shuffle only one row per series and date.
    """
    parsed = obs.select(
        "series_id",
        strict_date(F.col("date")).alias("date"),
        parse_decimal(F.col("value")).alias("value"),
        "fetched_at",
    ).where(F.col("date").isNotNull() & F.col("series_id").isNotNull())
    latest = F.max(F.struct("fetched_at", "value"))
    return parsed.groupBy("series_id", "date").agg(latest["value"].alias("value"))


def observation_rejects_from(obs: DataFrame) -> DataFrame:
    """Input rows whose date or value text cannot be used, with the reason."""
    bad_date = strict_date(F.col("date")).isNull()
    bad_value = F.col("value").isNull() | ~F.trim(F.col("value")).rlike(DECIMAL_TEXT)
    reason = F.when(bad_date, F.lit("bad_date")).when(bad_value, F.lit("bad_value"))
    return (obs.withColumn("reason", reason)
               .where(F.col("reason").isNotNull())
               .select("series_id", "date", "value", "fetched_at", "reason"))


def load_typed(spark: SparkSession, base: str, table: str = "series_observations") -> DataFrame:
    return typed_observations(read_table(spark, base, table))


def load_economies(spark: SparkSession, base: str) -> DataFrame:
    """Observations of whole economies, whose rate and GDP series share a code."""
    return load_typed(spark, base, "economy_observations")


# ------------------------------------------------------------ calendars

def daily_series(typed: DataFrame) -> DataFrame:
    """Every calendar day from each series' first to last valid date.

    ``observed`` is the value on that exact day; ``value`` is filled forward
    from the latest earlier non-null observation.  The fill is computed on
    the observation rows and each row is then stepped over the days until the
    next observation, so no calendar join is needed.
    """
    keys = ["series_id"]
    filled = typed.withColumn("filled", ts.forward_fill("value", keys))
    days = ts.expand_to_days(filled, keys)
    return days.select(
        "series_id", "date",
        F.when(F.col("_day_offset") == 0, F.col("value")).alias("observed"),
        F.col("filled").alias("value"),
    )


def gdp_steps(typed: DataFrame) -> DataFrame:
    """Quarterly GDP held constant over each day until the next observation."""
    gdp = typed.where((F.col("series_id").startswith(NOMINAL_PREFIX)
                       | F.col("series_id").startswith(REAL_PREFIX))
                      & F.col("value").isNotNull())
    days = ts.expand_to_days(gdp, ["series_id"])
    return days.select("series_id", "date", "value")


# -------------------------------------------------------- rate analysis

def rate_analysis_from(daily: DataFrame) -> DataFrame:
    """Daily rate with 1/5/20-day changes, 5/20-day means and the regime."""
    keys = ["series_id"]
    rate = daily.where(F.col("series_id").startswith(RATE_PREFIX)).select(
        "series_id", "date", F.col("value").alias("ffr_rate"))
    out = rate.select(
        "series_id", "date", "ffr_rate",
        ts.lag_diff("ffr_rate", 1, keys).alias("change_1d"),
        ts.lag_diff("ffr_rate", 5, keys).alias("change_5d"),
        ts.lag_diff("ffr_rate", 20, keys).alias("change_20d"),
        ts.rolling_mean("ffr_rate", 5, keys).alias("ma5"),
        ts.rolling_mean("ffr_rate", 20, keys).alias("ma20"),
    )
    return out.withColumn("rate_regime", S.rate_regime(F.col("change_5d")))


def rate_summary_from(analysis: DataFrame) -> DataFrame:
    """Latest, mean, min and max rate and the latest changes per series."""
    last = F.max(F.struct("date", "ffr_rate", "change_1d", "change_5d", "change_20d"))
    agg = analysis.groupBy("series_id").agg(
        last.alias("last"),
        F.avg("ffr_rate").alias("mean_rate"),
        F.min("ffr_rate").alias("min_rate"),
        F.max("ffr_rate").alias("max_rate"),
    )
    return agg.select(
        "series_id",
        F.col("last.ffr_rate").alias("latest_rate"),
        "mean_rate", "min_rate", "max_rate",
        F.col("last.change_1d").alias("change_1d"),
        F.col("last.change_5d").alias("change_5d"),
        F.col("last.change_20d").alias("change_20d"),
    )


def regime_counts_from(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("series_id", "rate_regime").agg(F.count(F.lit(1)).alias("n_days"))


def regime_spells_from(analysis: DataFrame) -> DataFrame:
    """Consecutive days in one regime per series: start, end and length.

    Gaps and islands: the difference between a day's position in its series
    and its position among the series' days of the same regime is constant
    within a run.
    """
    by_day = ts.series_window(["series_id"])
    by_regime = Window.partitionBy("series_id", "rate_regime").orderBy("date")
    runs = analysis.select(
        "series_id", "date", "rate_regime",
        (F.row_number().over(by_day) - F.row_number().over(by_regime)).alias("_run"))
    return (runs.groupBy("series_id", "rate_regime", "_run")
                .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                     F.count(F.lit(1)).alias("n_days"))
                .drop("_run"))


def tail_rows(df: DataFrame, n: int, keys=("series_id",), order: str = "date") -> DataFrame:
    """The n rows with the latest dates of each series (a per-key top-n)."""
    return (df.withColumn("_tail", ts.tail_flag(n, list(keys), order))
              .where(F.col("_tail")).drop("_tail"))


# ------------------------------------------------------------------ GDP

def gdp_alignment_from(typed: DataFrame) -> DataFrame:
    """Nominal and real GDP of each code side by side on the union of dates.

    A conditional aggregation per (code, date) replaces a full outer join.
    """
    gdp = typed.where(F.col("series_id").startswith(NOMINAL_PREFIX)
                      | F.col("series_id").startswith(REAL_PREFIX))
    nominal = F.col("series_id").startswith(NOMINAL_PREFIX)
    return (gdp.groupBy(series_code(F.col("series_id")).alias("code"), "date")
               .agg(F.max(F.when(nominal, F.col("value"))).alias("nominal"),
                    F.max(F.when(~nominal, F.col("value"))).alias("real")))


def gdp_table_from(aligned: DataFrame) -> DataFrame:
    """Rounded levels plus nominal growth in percent, computed before rounding."""
    keys = ["code"]
    filled = aligned.withColumn("_filled", ts.forward_fill("nominal", keys))
    growth = ts.pct_change_rows("_filled", 1, keys)
    return filled.select(
        "code", "date",
        round_half_even(F.col("nominal"), 3).alias("gdp"),
        round_half_even(F.col("real"), 3).alias("real_gdp"),
        round_half_even(growth, 4).alias("gdp_growth"),
    )


# ------------------------------------------------------ z-scores, panel

def series_zscores_from(daily: DataFrame, steps: DataFrame) -> DataFrame:
    """Whole-series z-scores of the daily rate and GDP level, with flags."""
    rate = (daily.where(F.col("series_id").startswith(RATE_PREFIX))
                 .select(series_code(F.col("series_id")).alias("code"), "date",
                         F.col("value").alias("rate")))
    gdp = (steps.where(F.col("series_id").startswith(NOMINAL_PREFIX))
                .select(series_code(F.col("series_id")).alias("code"), "date",
                        F.col("value").alias("gdp")))
    joined = rate.join(gdp, ["code", "date"], "inner")
    z = joined.select("code", "date",
                      ts.zscore("rate", ["code"]).alias("rate_z"),
                      ts.zscore("gdp", ["code"]).alias("gdp_z"))
    return z.select("code", "date", "rate_z", "gdp_z",
                    S.flag(F.col("rate_z") > 1).alias("high_rate_regime"),
                    S.flag(F.col("gdp_z") < -1).alias("low_growth_regime"))


def macro_panel_from(typed: DataFrame) -> DataFrame:
    """Daily panel per code: rate, rate momentum, GDP level and growth.

    Each series is reduced on its own observation rows first, the two are
    combined by a conditional aggregation on (code, date), filled forward
    then backward on those rows, and finally stepped over the calendar days.
    """
    valid = typed.where(F.col("value").isNotNull())
    rate = (valid.where(F.col("series_id").startswith(RATE_PREFIX))
                 .select(series_code(F.col("series_id")).alias("code"), "date",
                         F.col("value").alias("ffr_rate")))
    rate = rate.withColumn("ffr_momentum", ts.pct_change_rows("ffr_rate", 5, ["code"]))
    gdp = (valid.where(F.col("series_id").startswith(NOMINAL_PREFIX))
                .select(series_code(F.col("series_id")).alias("code"), "date",
                        F.col("value").alias("gdp_level")))
    gdp = gdp.withColumn("gdp_growth", ts.pct_change_rows("gdp_level", 1, ["code"]))
    codes = rate.select("code").distinct().join(gdp.select("code").distinct(), "code", "left_semi")
    cols = ["ffr_rate", "ffr_momentum", "gdp_level", "gdp_growth"]
    both = (rate.unionByName(gdp, allowMissingColumns=True)
                .join(codes, "code", "left_semi")
                .groupBy("code", "date")
                .agg(*[F.max(c).alias(c) for c in cols]))
    filled = both.select("code", "date", *[ts.fill_both_ways(c, ["code"]).alias(c) for c in cols])
    days = ts.expand_to_days(filled, ["code"])
    return days.select("code", "date", *cols)


def with_gdp_momentum(panel: DataFrame, n: int = 20) -> DataFrame:
    return panel.withColumn("gdp_mom", ts.pct_change_rows("gdp_level", n, ["code"]))


def one_code(rows: DataFrame, code: str | None = None) -> DataFrame:
    """The given code, or else the smallest (a one-row frame)."""
    return rows.agg(F.coalesce(F.lit(code), F.min("code")).alias("code"))


def daily_signals(signals: DataFrame) -> DataFrame:
    """One row per ticker and date: the largest sentiment, then the largest technical signal."""
    return first_per_key(signals, ["ticker", "date"], [F.col("sentiment_score").desc_nulls_last(),
                                                       F.col("technical_signal").desc_nulls_last()])


def market_signal_scores_from(signals: DataFrame, panel: DataFrame, zscores: DataFrame,
                              code: DataFrame) -> DataFrame:
    """BUY/SELL/HOLD per ticker and date from macro momentum, flag and scores.

    The macro side holds one code's daily rows (bounded by its calendar
    span); it is joined to the signal rows on date.
    """
    macro = (with_gdp_momentum(panel).join(code, "code", "left_semi")
             .join(zscores.select("code", "date", "high_rate_regime"), ["code", "date"], "left")
             .select("date", "ffr_momentum", "gdp_mom", "high_rate_regime"))
    rows = daily_signals(signals).join(macro, "date", "left")
    m = S.macro_score(F.col("ffr_momentum"), F.col("gdp_mom"), F.col("high_rate_regime"))
    out = rows.select("ticker", "date", m.alias("macro"), "sentiment_score", "technical_signal")
    score = S.blended_score(F.col("macro"), F.col("sentiment_score"), F.col("technical_signal"))
    return out.select("ticker", "date", "macro", score.alias("score"),
                      S.action(score).alias("signal"))


def signal_rationale_from(zscores: DataFrame, panel: DataFrame) -> DataFrame:
    """Confidence and rationale per code and date of its macro series."""
    p = with_gdp_momentum(panel)
    j = zscores.join(p.select("code", "date", "ffr_momentum", "gdp_mom"), ["code", "date"], "inner")
    return j.select(
        "code", "date",
        S.confidence(F.col("rate_z"), F.col("gdp_z"), F.col("ffr_momentum"), F.col("gdp_mom")
                     ).alias("confidence"),
        S.rationale(F.col("rate_z"), F.col("gdp_z"), F.col("ffr_momentum")).alias("rationale"),
    )


# --------------------------------------------- trading-calendar features

def align_to_calendar(calendar: DataFrame, obs: DataFrame, value: str, keys=("code",),
                      asof: bool = False) -> DataFrame:
    """Observations looked up on calendar rows, then filled forward.

    By default only an observation dated exactly on a calendar row counts
    (one dated off the calendar is lost); with ``asof=True`` each calendar
    row takes the latest observation on or before it: observations and
    calendar rows are unioned, filled forward, and calendar rows kept.
    """
    k = list(keys)
    if not asof:
        j = calendar.join(obs, k + ["date"], "left")
        return j.withColumn(value, ts.forward_fill(value, k))
    both = (calendar.withColumn("_cal", F.lit(1))
                    .unionByName(obs.withColumn("_cal", F.lit(0)), allowMissingColumns=True))
    # Observation rows sort before a calendar row of the same date.
    w = Window.partitionBy(*k).orderBy("date", "_cal").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn(value, F.last(F.col(value), ignorenulls=True).over(w))
    return filled.where(F.col("_cal") == 1).drop("_cal")


# ----------------------------------------------------------------- jobs

def observation_rejects(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Macro observations whose date or value text is unusable, written apart."""
    rejects = observation_rejects_from(read_table(spark, base, "series_observations"))
    target = target or f"{run_dir(spark, 'observation_rejects')}/observation_rejects"
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rate_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Every series on a complete daily calendar, filled forward."""
    return daily_series(load_typed(spark, base))


def gdp_daily_steps(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly GDP stepped to daily values up to the last observation."""
    return gdp_steps(load_typed(spark, base))


def rate_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Daily filled policy rate with changes, means and the rate regime."""
    typed = load_typed(spark, base).where(F.col("series_id").startswith(RATE_PREFIX))
    return rate_analysis_from(daily_series(typed))


def rate_summary(spark: SparkSession, base: str) -> DataFrame:
    return rate_summary_from(rate_analysis(spark, base))


def rate_regime_counts(spark: SparkSession, base: str) -> DataFrame:
    return regime_counts_from(rate_analysis(spark, base))


def rate_regime_spells(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days in one rate regime, per rate series."""
    return regime_spells_from(rate_analysis(spark, base))


def rate_tail(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return tail_rows(rate_analysis(spark, base), n)


def gdp_nominal_real_alignment(spark: SparkSession, base: str) -> DataFrame:
    return gdp_alignment_from(load_typed(spark, base))


def gdp_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """GDP levels and growth, inserted (only unseen keys) into the GDP table.

    ``target`` is the stored GDP table's folder; by default a new table in
    this run's folder.  The stored table is returned as read back.
    """
    rows = gdp_table_from(gdp_alignment_from(load_typed(spark, base)))
    target = target or f"{run_dir(spark, 'gdp_data')}/gdp_data"
    insert_missing(spark, rows, target, ["code", "date"])
    return spark.read.parquet(target).select(*rows.columns)


def series_zscores(spark: SparkSession, base: str) -> DataFrame:
    typed = load_economies(spark, base)
    return series_zscores_from(daily_series(typed), gdp_steps(typed))


def macro_panel(spark: SparkSession, base: str) -> DataFrame:
    return macro_panel_from(load_economies(spark, base))


def market_signal_scores(spark: SparkSession, base: str, code: str | None = None) -> DataFrame:
    """Signals from the macro series of ``code``, by default the smallest."""
    typed = load_economies(spark, base)
    signals = read_table(spark, base, "signal_inputs")
    z = series_zscores_from(daily_series(typed), gdp_steps(typed))
    panel = macro_panel_from(typed)
    return market_signal_scores_from(signals, panel, z, one_code(panel, code))


def signal_rationale(spark: SparkSession, base: str) -> DataFrame:
    typed = load_economies(spark, base)
    z = series_zscores_from(daily_series(typed), gdp_steps(typed))
    return signal_rationale_from(z, macro_panel_from(typed))


def trading_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trading dates of the cleaned landed bars."""
    from marketweave.plans.market import clean_bars
    return clean_bars(read_table(spark, base, "price_bars")).select("date").distinct()
