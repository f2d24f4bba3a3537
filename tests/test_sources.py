"""Landed-file readers, warehouse DDL, lineage stamps and calendar alignment.
Every file written here is made up for the test."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from marketweave.plans import warehouse
from marketweave.plans.macro import align_to_calendar
from marketweave.sources import landed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_news_responses_keep_ok_only(spark, scratch):
    base = os.path.join(scratch, f"news-{uuid.uuid4().hex[:6]}")
    ok = {"status": "ok", "articles": [{"source": {"id": None, "name": "Wire"}, "author": None,
                                        "title": "T", "url": "u1", "urlToImage": "i",
                                        "publishedAt": "2024-01-02T03:04:05Z"}]}
    write(f"{base}/a.json", json.dumps(ok))
    write(f"{base}/b.json", json.dumps({"status": "error", "articles": [{"title": "x"}]}))
    rows = landed.read_news_responses(spark, base).collect()
    assert [(r["source"], r["title"], r["url_to_image"]) for r in rows] == [("Wire", "T", "i")]


def test_observations_typed_within_range(spark, scratch):
    base = os.path.join(scratch, f"obs-{uuid.uuid4().hex[:6]}")
    write(f"{base}/r.json", json.dumps({"observations": [
        {"date": "2023-01-01", "value": "4.5"}, {"date": "2023-01-02", "value": "."},
        {"date": "2023-02-01", "value": "4.6"}]}))
    rows = landed.read_observations(spark, base, "ffr", dt.date(2023, 1, 1), dt.date(2023, 1, 31)).collect()
    assert [(r["date"], r["ffr"]) for r in rows] == [(dt.date(2023, 1, 1), 4.5), (dt.date(2023, 1, 2), None)]


def test_entries_tagged_with_job(spark, scratch):
    base = os.path.join(scratch, f"entries-{uuid.uuid4().hex[:6]}")
    write(f"{base}/e.json", json.dumps([{"id": "p", "link": "l", "title": "t", "tags": [{"term": "a"}],
                                         "content": [{"value": "<p>x</p>"}]}]))
    r = landed.read_entries(spark, base, "202401010000-j").first()
    assert r["job_id"] == "202401010000-j" and r["tags"][0]["term"] == "a"


def test_price_bars_filter(spark, sf_tiny):
    df = landed.read_price_bars(spark, os.path.join(sf_tiny, "price_bars.parquet"), ["QMNF"],
                                dt.date(2024, 1, 1))
    assert df.where("ticker <> 'QMNF' or substr(date, 1, 10) < '2024-01-01'").count() == 0
    assert df.count() > 0


def test_epoch_or_date(spark):
    df = spark.createDataFrame([("2024-05-01",), ("1704067200000",), ("1969-12-31",), ("x",)], "v string")
    got = [r[0] for r in df.select(landed.epoch_or_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 5, 1), dt.date(2024, 1, 1), None, None]


def test_ensure_tables_is_idempotent(spark, scratch):
    loc = os.path.join(scratch, f"wh-{uuid.uuid4().hex[:6]}")
    db = f"mw_{uuid.uuid4().hex[:6]}"
    first = warehouse.ensure_tables(spark, db, loc)
    assert first == warehouse.ensure_tables(spark, db, loc) == sorted(warehouse.TABLE_DDL)


def test_lineage_stamps(spark):
    job = warehouse.new_job_id(dt.datetime(2024, 10, 1, 9, 5))
    assert job.startswith("202410010905-") and len(job) == 13 + 36
    r = warehouse.stamp_lineage(spark.range(1), job, dt.datetime(2024, 1, 1), "1.0.0").first()
    assert r["job_id"] == job and r["model_version"] == "1.0.0"


def test_calendar_alignment_exact_and_asof(spark):
    cal = spark.createDataFrame([("c", dt.date(2024, 1, 2)), ("c", dt.date(2024, 1, 3))], "code string, date date")
    obs = spark.createDataFrame([("c", dt.date(2024, 1, 1), 5.0)], "code string, date date, v double")
    exact = [r["v"] for r in align_to_calendar(cal, obs, "v").orderBy("date").collect()]
    asof = [r["v"] for r in align_to_calendar(cal, obs, "v", asof=True).orderBy("date").collect()]
    assert exact == [None, None] and asof == [5.0, 5.0]


def test_large_pull_spreads_over_objects_and_reads_back(spark, scratch):
    from marketweave.sources.envelope import flatten_prices, read_envelopes, write_envelopes
    pull_a, pull_b = dt.datetime(2024, 1, 2, 23, 0), dt.datetime(2024, 1, 3, 23, 0)
    # Seven bars in one pull, three of them exact copies; one bar in another.
    rows = [("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.5, 10.0, pull_a)] * 3 + [
        ("AAA", "2024-01-01", 1.0, 2.0, 0.5, 1.4, 1.4, 11.0, pull_a),
        ("BBB", "2024-01-02", 5.0, 6.0, 4.5, 5.5, None, 12.0, pull_a),
        ("BBB", "2024-01-01", 5.0, 6.0, 4.5, 5.4, 5.4, None, pull_a),
        ("CCC", "2024-01-02", 9.0, 9.5, 8.5, 9.1, 9.1, 13.0, pull_a),
        ("AAA", "2024-01-03", 1.1, 2.1, 0.6, 1.6, 1.6, 14.0, pull_b)]
    bars = spark.createDataFrame(rows, "ticker string, date string, open double, high double, "
                                       "low double, close double, adj_close double, "
                                       "volume double, pulled_at timestamp_ntz").repartition(3)
    path = os.path.join(scratch, f"env-{uuid.uuid4().hex[:6]}")
    write_envelopes(bars, path)
    objects = spark.read.text(path).collect()
    # One object for each ticker of a pull.
    assert len(objects) == 4
    good, bad = read_envelopes(spark, path)
    assert bad.count() == 0
    got = sorted(tuple(r) for r in flatten_prices(good).collect())
    assert got == sorted(tuple(r) for r in bars.collect())
