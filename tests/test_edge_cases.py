"""Hand-worked edge cases of the column functions and operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketweave.functions import numeric as N
from marketweave.functions import signals as S
from marketweave.functions.dates import iso_local_timestamp, rfc822_local_timestamp
from marketweave.functions.text import word_count
from marketweave.operators import timeseries as ts
from marketweave.operators.html import extract


def one_col(spark, values, ddl="x double"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_half_even_rounding_of_the_double(spark):
    got = [r[0] for r in one_col(spark, [0.125, 1.015, 2.675, -0.125])
           .select(N.round_half_even(F.col("x"), 2)).collect()]
    # 2.675 * 100 is exactly 267.5 in binary, which rounds to the even 268.
    assert got == [0.12, 1.01, 2.68, -0.12]


def test_nan_and_infinity_become_null(spark):
    got = [r[0] for r in one_col(spark, [float("nan"), float("inf"), -float("inf"), 1.23456])
           .select(N.clean_price(F.col("x"), 4)).collect()]
    assert got == [None, None, None, 1.2346]


def test_volume_truncates_toward_zero(spark):
    got = [r[0] for r in one_col(spark, [12.9, -3.7, float("nan"), None])
           .select(N.to_volume(F.col("x"))).collect()]
    assert got == [12, -3, None, None]


def test_whole_number_text(spark):
    got = [r[0] for r in one_col(spark, ["640", "100%", "auto", "", None], "x string")
           .select(N.parse_whole_number(F.col("x"))).collect()]
    assert got == [640, None, None, None, None]


def test_decimal_text(spark):
    got = [r[0] for r in one_col(spark, [" 4.25 ", ".", "1e3", "-.5", "abc", None], "x string")
           .select(N.parse_decimal(F.col("x"))).collect()]
    assert got == [4.25, None, 1000.0, -0.5, None, None]


def test_rfc822_offset_is_dropped(spark):
    got = one_col(spark, ["Tue, 01 Oct 2024 10:00:00 -0700", "Sat, 18 May 2019 20:15:42 GMT",
                          "garbage", None], "x string") \
        .select(rfc822_local_timestamp(F.col("x"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 10, 1, 10), dt.datetime(2019, 5, 18, 20, 15, 42),
                                   None, None]


def test_iso_offset_is_ignored(spark):
    got = one_col(spark, ["2024-01-07T05:06:07Z", "2019-05-22T09:54:23+00:00", "", None], "x string") \
        .select(iso_local_timestamp(F.col("x"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 1, 7, 5, 6, 7), dt.datetime(2019, 5, 22, 9, 54, 23),
                                   None, None]


def test_word_count(spark):
    got = [r[0] for r in one_col(spark, ["", " a b ", None, "a b", "a\tb\n\nc"], "x string")
           .select(word_count(F.col("x"))).collect()]
    assert got == [1, 4, None, 1, 3]


def test_rate_regime_band(spark):
    got = [r[0] for r in one_col(spark, [0.02, 0.01, -0.02, None])
           .select(S.rate_regime(F.col("x"))).collect()]
    assert got == ["Tightening", "Neutral", "Easing", "Neutral"]


def test_signal_score(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1, -1.0, 0.0)], "rm double, gm double, hr int, s double, t double")
    m = S.macro_score(F.col("rm"), F.col("gm"), F.col("hr"))
    score = S.blended_score(m, F.col("s"), F.col("t"))
    r = df.select(score.alias("score"), S.action(score).alias("a")).first()
    assert r["score"] == pytest.approx(-0.12) and r["a"] == "SELL"


def test_confidence_and_rationale(spark):
    df = spark.createDataFrame([(2.0, -2.0, 0.5, 0.0), (0.1, 0.2, 0.05, None)],
                               "rz double, gz double, rm double, gm double")
    rows = df.select(S.confidence(*[F.col(c) for c in ("rz", "gz", "rm", "gm")]).alias("c"),
                     S.rationale(F.col("rz"), F.col("gz"), F.col("rm")).alias("r")).collect()
    assert rows[0]["c"] == pytest.approx(0.1)
    assert rows[0]["r"] == "Interest rates are high; GDP growth is weak; Interest rates are rising"
    assert rows[1]["c"] is None and rows[1]["r"] == "Normal market conditions"


def series(spark, values):
    return spark.createDataFrame([("s", dt.date(2024, 1, 1) + dt.timedelta(days=i), v)
                                  for i, v in enumerate(values)], "k string, date date, v double")


def test_fill_forward_then_backward(spark):
    got = (series(spark, [None, 2.0, None, 5.0]).withColumn("f", ts.fill_both_ways("v", ["k"]))
               .orderBy("date").collect())
    assert [r["f"] for r in got] == [2.0, 2.0, 2.0, 5.0]
    back = series(spark, [None, 2.0, None, 5.0]).withColumn("b", ts.backward_fill("v", ["k"])) \
        .orderBy("date").collect()
    assert [r["b"] for r in back] == [2.0, 2.0, 5.0, 5.0]


def test_rolling_mean_and_std_need_full_frames(spark):
    stats = {"m": ts.rolling_mean("v", 3, ["k"]), "s": ts.rolling_std("v", 3, ["k"])}
    got = series(spark, [1.0, 2.0, 3.0, 4.0]).withColumns(stats).orderBy("date").collect()
    assert [r["m"] for r in got] == [None, None, 2.0, 3.0]
    assert [r["s"] for r in got] == [None, None, 1.0, 1.0]
    # A null inside the frame makes that frame's mean and deviation null.
    gap = series(spark, [1.0, None, 3.0, 4.0, 5.0]).withColumns(stats).orderBy("date").collect()
    assert [r["m"] for r in gap] == [None, None, None, None, 4.0]
    assert [r["s"] for r in gap] == [None, None, None, None, 1.0]


def test_pct_change_with_fill(spark):
    df = series(spark, [100.0, None, 110.0]).withColumn("f", ts.forward_fill("v", ["k"]))
    got = df.withColumn("p", ts.pct_change_rows("f", 1, ["k"])).orderBy("date").collect()
    assert got[0]["p"] is None and got[1]["p"] == 0.0 and got[2]["p"] == pytest.approx(10.0)


def test_zscore_population(spark):
    got = series(spark, [1.0, 3.0]).withColumn("z", ts.zscore("v", ["k"])).orderBy("date").collect()
    assert [r["z"] for r in got] == [-1.0, 1.0]
    flat = series(spark, [2.0, 2.0]).withColumn("z", ts.zscore("v", ["k"])).collect()
    assert all(r["z"] is None for r in flat)


def test_quarter_steps_to_days(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, 1), 100.0), ("s", dt.date(2024, 4, 1), 110.0)],
                               "series_id string, date date, value double")
    days = ts.expand_to_days(df, ["series_id"]).orderBy("date").collect()
    assert len(days) == 92 and days[-1]["value"] == 110.0
    assert all(r["value"] == 100.0 for r in days[:-1])


def test_sequences(spark):
    from marketweave.plans.market import sequences_from
    bars = spark.createDataFrame([("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1))
                                  for i in range(9)], "ticker string, date date, close double")
    got = sequences_from(bars).orderBy("date").collect()
    assert [list(r["inputs"]) for r in got] == [[1.0, 2, 3, 4, 5, 6, 7], [2.0, 3, 4, 5, 6, 7, 8]]
    assert [r["label"] for r in got] == [8.0, 9.0]


def test_html_feed_text_unescapes_twice():
    assert extract("<p>a</p><p>&amp;lt;</p>", True)["text"] == "a<"
    assert extract("<p>a</p><p>&amp;lt;</p>", False)["text"] == "a&lt;"


def test_html_script_comment_and_style_are_not_text():
    page = '<p>x<script>var s="</p>";</script><!-- c --><style>p{}</style>y</p>'
    assert extract(page, False)["text"] == "xy"


def test_html_images():
    images = extract('<img><img src="x" width="auto">', False)["images"]
    assert [(i["index"], i["src"], i["width"]) for i in images] == [(0, None, None), (1, "x", "auto")]


def test_html_authors_need_the_plural_heading():
    one = '<h3>About the Author</h3><p><img src="a.jpg"><strong>A B</strong> writes.</p>'
    assert extract(one, False)["authors"] == []
    many = ('<p>intro<h3>About the Authors</h3><p><img src="a.jpg"><strong> A B </strong> A B writes'
            ' <em>well</em>.</p><p>no name</p>')
    rows = extract(many, False)["authors"]
    assert rows[0] == {"index": 0, "name": "A B", "image": "a.jpg", "bio": "A B writes well ."}
    assert rows[1]["index"] == 1 and rows[1]["name"] is None


def test_html_unclosed_paragraph_closed_by_next_block():
    page = '<p>one<img src="i.png"><p>two</p><h3>About the Authors</h3><p><strong>N</strong><img src="n.jpg">bio</p>'
    out = extract(page, False)
    assert out["text"] == "onetwoAbout the AuthorsNbio"
    assert out["authors"][0]["name"] == "N" and out["authors"][0]["bio"] == "bio"


def test_lexicon_tone_counts_whole_words(spark):
    from marketweave.operators.tone import lexicon_tone
    # Texts made up for the test.
    df = spark.createDataFrame([("Shares surge; earnings beat. Beat!",), ("Profit fell, loss and slump",),
                                ("flat day",), ("beatific",), (("surge " * 600) + "loss " * 700,)], "t string")
    got = [r[0] for r in df.select(lexicon_tone(F.col("t"))).collect()]
    assert got == ["positive", "negative", "neutral", "neutral", "positive"]


def test_html_first_attribute_wins_and_heading_chain():
    out = extract('<img src="a.png" src="b.png"><h3><strong>About the Authors</strong></h3>'
                  '<p><img src="p.jpg"><strong>Kim</strong> Kim codes.</p>', False)
    assert out["images"][0]["src"] == "a.png"
    # The name is removed once: its copy in the strong element, not the one in the text.
    assert out["authors"][0]["name"] == "Kim" and out["authors"][0]["bio"] == "Kim codes."
