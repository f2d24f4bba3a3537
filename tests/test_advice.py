"""Macro features, recommendations, news sentiment, backtest and forecast against
plain recomputations.  All series, bars and articles are made up for the test."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketweave.plans import advice
from marketweave.schemas import NEWS_ARTICLES, PRICE_BARS, SERIES_OBSERVATIONS, SIGNAL_INPUTS

RUN = dt.datetime(2024, 1, 1)
DAYS = [d for d in pd.date_range("2023-01-03", "2023-09-29") if d.weekday() < 5]


def observations(last=None):
    rng = np.random.default_rng(11)
    rates = [(d, 3 + 0.05 * s) for d, s in zip(pd.date_range("2022-12-20", "2023-09-29"),
                                               np.cumsum(rng.choice([-1, 0, 1], 284)))]
    rows = [("IR.Z.Z", d, v) for d, v in rates if rng.random() > 0.2]
    quarters = pd.to_datetime(["2022-10-01", "2023-01-01", "2023-04-03", "2023-07-01", "2023-09-28"])
    rows += [("GDPN.Z.Z", d, v) for d, v in zip(quarters, [100.0, 101.5, 99.0, 103.0, 104.0])]
    rows += [("IR.AA", pd.Timestamp("2023-01-05"), 1.0)]  # no GDP: not an economy of the features
    return [r for r in rows if last is None or r[1] <= last]


def features(spark, last=None, as_known=False):
    typed = spark.createDataFrame([(s, d.date(), float(v)) for s, d, v in observations(last)],
                                  "series_id string, date date, value double")
    dates = spark.createDataFrame([(d.date(),) for d in DAYS if last is None or d <= last], "date date")
    got = advice.macro_features_from(typed, dates, as_known).toPandas().sort_values("date")
    assert set(got["code"]) == {"Z.Z"}
    return got.drop(columns="code").set_index("date").astype(float)


def plain_features(backward=True):
    obs = observations()
    index = pd.DatetimeIndex(DAYS)
    rate = pd.Series({d: v for s, d, v in obs if s == "IR.Z.Z"}).reindex(index).ffill()
    steps = pd.Series({d: v for s, d, v in obs if s.startswith("GDPN")})
    gdp = steps.reindex(pd.date_range(steps.index[0], steps.index[-1])).ffill().reindex(index).ffill()
    out = pd.DataFrame({"ffr_rate": rate})
    for n in (1, 5, 20):
        out[f"ffr_{n}d_change"] = rate - rate.shift(n)
    out["ffr_momentum"] = (rate / rate.shift(5) - 1) * 100
    out["ffr_volatility"] = rate.rolling(20).std()
    out["gdp_level"] = gdp
    out["gdp_growth"] = (gdp / gdp.shift(1) - 1) * 100
    out["gdp_momentum"] = (gdp / gdp.shift(20) - 1) * 100
    out["gdp_ffr_ratio"] = gdp / rate
    out["ffr_zscore"] = (rate - rate.mean()) / rate.std(ddof=0)
    out["gdp_zscore"] = (gdp - gdp.mean()) / gdp.std(ddof=0)
    out["high_rate_regime"] = (out["ffr_zscore"] > 1 + 1e-9).astype(float)
    out["low_growth_regime"] = (out["gdp_zscore"] < -1 - 1e-9).astype(float)
    return out.ffill().bfill() if backward else out.ffill()


def test_every_macro_feature_matches_pandas(spark):
    got, want = features(spark), plain_features()
    assert list(got.columns) == list(want.columns)
    np.testing.assert_allclose(got.to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_features_as_known_never_change_with_later_data(spark):
    whole, early = features(spark, as_known=True), features(spark, pd.Timestamp("2023-05-31"), as_known=True)
    pd.testing.assert_frame_equal(whole.loc[early.index], early)
    rate = plain_features(backward=False)["ffr_rate"]
    spread = rate.expanding().std(ddof=0)
    want = ((rate - rate.expanding().mean()) / spread).where(spread > 0, 0.0)
    np.testing.assert_allclose(whole["ffr_zscore"], want, rtol=1e-9, atol=1e-9)


def test_recommendations_follow_the_weights(spark):
    day = DAYS[0].date()
    feats = spark.createDataFrame([("A", day, 2.0, -3.0, 1, 1.5, 0.5), ("B", day, -1.0, -1.0, 0, 0.0, 0.0)],
                                  "code string, date date, ffr_momentum double, gdp_momentum double, "
                                  "high_rate_regime int, ffr_zscore double, gdp_zscore double")
    signals = advice.clean_signals(spark.createDataFrame(
        [("T", day, 0.2, 0.1), ("T", day, math.nan, 0.9), ("U", day, math.inf, 0.9),
         ("V", dt.date(2020, 1, 1), 0.5, 0.5), ("W", day, 0.2, 0.0)], SIGNAL_INPUTS))

    def actions(**options):
        return {r["ticker"]: (r["action"], r["confidence"], r["rationale"])
                for r in advice.recommend(signals, feats, **options).collect()}

    text = "Interest rates are high; Interest rates are rising"
    sure = abs(0.3 * 1.5 + 0.3 * 0.5 + 0.2 * 2 - 0.2 * 3)
    # T: 0.3 * -0.2 + 0.3 * 0.2 + 0.4 * 0.1; W: the first two cancel out.
    assert {t: a[0] for t, a in actions().items()} == {"T": "BUY", "U": "HOLD", "V": "HOLD", "W": "HOLD"}
    assert actions()["T"][1:] == (pytest.approx(sure), text)
    assert actions()["V"][1:] == (None, "Normal market conditions")
    assert actions(code="B")["T"][0] == "SELL"
    assert actions(weights={"macro": 1.0, "sentiment": 0.1, "technical": 0.1})["T"][0] == "SELL"


def write_tables(spark, base, **tables):
    schemas = {"news_articles": NEWS_ARTICLES, "price_bars": PRICE_BARS, "signal_inputs": SIGNAL_INPUTS,
               "economy_observations": SERIES_OBSERVATIONS}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))
    return str(base)


def bar(ticker, day, close):
    return (ticker, day.strftime("%Y-%m-%d"), close, close, close, close, close, 100.0, RUN)


def test_articles_count_on_the_next_trading_date(spark, tmp_path):
    def article(ticker, url, published, text="word " * 30):
        return (ticker, "S", "A", "T", "", text, url, None, published, RUN)

    base = write_tables(
        spark, tmp_path, price_bars=[bar("X", pd.Timestamp(d), 1.0) for d in ("2023-03-03", "2023-03-06", "2023-03-08")],
        news_articles=[article("A", "u1", "2023-03-04T10:00:00Z"), article("A", "u1", "2023-03-04T10:00:00Z"),
                       article("A", "u2", "2023-03-06T23:00:00Z", "good " * 30), article("A", "u3", "2022-01-01T00:00:00Z"),
                       article("A", "u4", "2023-03-09T00:00:00Z"), article("A", "u5", None),
                       article("a", "u1", "2023-03-07T00:00:00Z", "bad " * 30), article("A", "u6", "2023-03-06T00:00:00Z", "short")])
    tone = lambda text: F.when(text.contains("good"), "positive").when(text.contains("bad"), "negative").otherwise("neutral")
    got = {tuple(r) for r in advice.daily_news_sentiment(spark, base, tone).collect()}
    assert got == {("A", dt.date(2023, 3, 3), 1, 0, 0, 0.0), ("A", dt.date(2023, 3, 6), 2, 1, 0, 0.5),
                   ("a", dt.date(2023, 3, 8), 1, 0, 1, -1.0)}


def test_backtest_uses_the_next_price_of_the_ticker(spark):
    days = [d.date() for d in DAYS[:6]]
    bars = spark.createDataFrame([("T", days[0], 10.0), ("T", days[1], None), ("T", days[2], 11.0), ("T", days[3], 11.0),
                                  ("T", days[4], 5.5), ("U", days[0], 1.0)], "ticker string, date date, close double")
    actions = spark.createDataFrame([("T", days[0], "BUY"), ("T", days[1], "BUY"), ("T", days[2], "BUY"), ("T", days[3], "SELL"),
                                     ("T", days[4], "SELL"), ("T", days[5], "HOLD"), ("U", days[0], "HOLD")],
                                    "ticker string, date date, action string")
    got = {(r["ticker"], r["action"]): tuple(r)[2:] for r in advice.backtest_from(actions, bars).collect()}
    assert got == {("T", "BUY"): (2, pytest.approx(5.0), 0.5), ("T", "SELL"): (1, pytest.approx(-50.0), 1.0)}


def market(spark, folder, closes):
    stamp = [(s, d.strftime("%Y-%m-%d"), str(v), RUN) for s, d, v in observations()]
    return write_tables(spark, folder, economy_observations=stamp,
                        price_bars=[bar(t, d, c) for t, own in closes.items() for d, c in zip(DAYS, own)],
                        signal_inputs=[("T", d.date(), 0.1 * (i % 5 - 2), 0.3 * (i % 3 - 1)) for i, d in enumerate(DAYS)])


def test_forecast_covers_the_last_ten_known_closes(spark, tmp_path):
    rng = np.random.default_rng(2)
    closes = {t: (start * np.exp(np.cumsum(rng.normal(0, 0.01, 80)))).round(2).tolist() for t, start in (("T", 20), ("U", 300))}
    closes["N"] = [5.0] * 11  # ten rows with a next close: too few
    base = market(spark, tmp_path, closes)
    workspace = str(tmp_path / "work")
    got = advice.macro_price_forecast(spark, base, workspace).toPandas()
    assert advice.macro_price_forecast(spark, base, workspace, run_ts=RUN).count() == 20
    for ticker, own in got.groupby("ticker"):
        own = own.sort_values("date")
        assert own["date"].tolist() == [d.date() for d in DAYS[69:79]]
        assert own["actual"].tolist() == closes[ticker][70:80] and own["close"].tolist() == closes[ticker][69:79]
        for column, name in (("predicted", "rmse"), ("close", "naive_rmse")):
            np.testing.assert_allclose(own[name], np.sqrt(((own[column] - own["actual"]) ** 2).mean()))
    assert sorted(got["ticker"].unique()) == ["T", "U"]
    assert (got["predicted"] / got["actual"] - 1).abs().median() < 0.03


def test_daily_run_needs_no_prepared_signals(spark, tmp_path):
    base = market(spark, tmp_path, {"T": [10.0 + i for i in range(30)], "U": [50.0 - i for i in range(30)], "V": [7.0] * 30})
    write_tables(spark, tmp_path, news_articles=[("T", "S", "A", "T", "", "plain " * 30, "u", None, "2023-02-01T00:00:00Z", RUN)])
    rows = advice.daily_signal_run(spark, base).collect()
    assert len(rows) == 90
    last = {r["ticker"]: r for r in rows if r["date"] == DAYS[29].date()}
    assert [last[t]["technical_signal"] for t in "TUV"] == [1.0, -1.0, 0.0]
    assert {r["technical_signal"] for r in rows if r["date"] < DAYS[19].date()} == {0.0}
    assert sum(r["n_articles"] for r in rows) == 1


def test_bar_versions_tell_what_was_known_when(spark):
    from marketweave.plans.market import bar_versions
    pulls = [dt.datetime(2024, 1, d) for d in range(1, 6)]

    def row(pull, close, volume=5.0):
        return ("T", "2023-12-29", 1.0, 1.0, 1.0, close, 1.0, volume, pull)

    rows = [row(pulls[0], 2.0), row(pulls[0], 2.0), row(pulls[0], 3.0), row(pulls[1], 2.001), row(pulls[2], math.nan),
            row(pulls[3], None), row(pulls[4], 2.0), ("T", "bad", *row(pulls[0], 2.0)[2:]), (None, *row(pulls[0], 2.0)[1:])]
    got = bar_versions(spark.createDataFrame(rows, PRICE_BARS).repartition(4)).orderBy("version").collect()
    assert [(r["version"], r["close"], r["valid_from"], r["valid_to"]) for r in got] == [
        (1, 2.0, pulls[0], pulls[2]), (2, None, pulls[2], pulls[4]), (3, 2.0, pulls[4], None)]


def test_briefing_sums_a_ticker_up(spark, sf_small):
    from marketweave.plans import market as prices
    rows = {r["ticker"]: r for r in advice.ticker_briefing(spark, sf_small).collect()}
    table = prices.market_daily_load(spark, sf_small).toPandas().sort_values("date")
    assert set(rows) == set(table.dropna(subset=["close"])["ticker"])
    for ticker, own in table.groupby("ticker"):
        known = own[own["close"].notna()].iloc[-1]
        upto = own[own["date"] <= known["date"]]
        r = rows[ticker]
        assert (r["date"], r["close"]) == (known["date"], known["close"])
        volume = upto["volume"].tail(20).mean()
        assert r["avg_volume"] == pytest.approx(volume) or (r["avg_volume"] is None and math.isnan(volume))
        assert isinstance(r["headlines"], list) and len(r["headlines"]) <= 6 and r["company_name"]
