"""Feed ETL on hand-built entries: first job wins, HTML tables, labels and
reruns.  The entries below are made up for the test."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from marketweave.operators import html
from marketweave.plans import feeds
from marketweave.schemas import FEED_ENTRIES, INDEXED_POSTS

BODY = ('<p>Intro &amp;amp; more<script>var s="</p>";</script><!-- c -->'
        '<p>See <a href="https://x.example/a"> the docs </a> and <a name="n">anchor</a>.'
        '<img src="https://x.example/1.png" width="640" height="auto"><img alt="none">'
        '<img src="https://x.example/2.png" width="100%">'
        '<h3>About the Authors</h3>'
        '<p><img src="https://x.example/ann.jpg"><strong>Ann Lee</strong> Ann Lee writes.</p>'
        '<p>No name here.</p>'
        '<p><strong>Bo</strong> no photo.</p>')


def entry(pid, job, title, body, tags, published="Tue, 01 Oct 2024 10:00:00 -0700"):
    return (pid, f"https://x.example/{pid}", title, "sum", published,
            [{"term": t} for t in tags] if tags is not None else None,
            [{"value": body}] if body is not None else [], "https://x.example/feed", job)


@pytest.fixture(scope="module")
def feed_dir(spark, scratch):
    rows = [
        entry("p1", "202410011000-b", "Later title", BODY, ["SQL", "sql", "Python"]),
        entry("p1", "202410010900-a", "First title", BODY, ["SQL", " padded "]),
        entry("p2", "202410011000-b", "Second", "<p>x</p>", [], published=None),
        entry("p3", "202410011000-b", "Third", None, None, published="bad"),
    ]
    base = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:6]}")
    spark.createDataFrame(rows, FEED_ENTRIES).write.parquet(os.path.join(base, "feed_entries.parquet"))
    spark.createDataFrame([("p2", dt.datetime(2024, 1, 1))], INDEXED_POSTS).write.parquet(
        os.path.join(base, "indexed_posts.parquet"))
    return base


def test_posts_first_job_wins(spark, feed_dir):
    posts = {r["id"]: r for r in feeds.load_posts(spark, feed_dir).collect()}
    assert posts["p1"]["title"] == "First title" and posts["p1"]["job_id"] == "202410010900-a"
    assert posts["p1"]["content_text"].startswith("Intro & more")
    assert "var s" not in posts["p1"]["content_text"]
    assert posts["p1"]["published"] == dt.datetime(2024, 10, 1, 10, 0)
    assert posts["p2"]["published"] is None and posts["p3"]["content_source"] is None
    assert posts["p3"]["content_text"] is None


def test_element_tables(spark, feed_dir):
    images = sorted((r["index"], r["src"], r["width"], r["height"])
                    for r in feeds.post_images(spark, feed_dir).where("post_id = 'p1'").collect())
    assert images == [(0, "https://x.example/1.png", 640, None), (2, "https://x.example/2.png", None, None),
                      (3, "https://x.example/ann.jpg", None, None)]
    links = [(r["index"], r["href"], r["title"]) for r in feeds.post_links(spark, feed_dir).collect()]
    assert links == [(0, "https://x.example/a", " the docs ")]
    authors = [(r["index"], r["name"], r["image"], r["bio"]) for r in feeds.post_authors(spark, feed_dir).collect()]
    assert authors == [(0, "Ann Lee", "https://x.example/ann.jpg", "Ann Lee writes.")]


def test_tag_rows_and_labels(spark, feed_dir):
    tags = {(r["term"], r["post_id"]): r["job_id"] for r in feeds.post_tag_rows(spark, feed_dir).collect()}
    assert tags[("SQL", "p1")] == "202410010900-a" and tags[("sql", "p1")] == "202410011000-b"
    assert (" padded ", "p1") in tags
    ds = {r["id"]: r["labels"] for r in feeds.post_tags_dataset(
        spark, feed_dir, path=os.path.join(feed_dir, "out", uuid.uuid4().hex)).collect()}
    assert ds == {"p1": " padded ,python,sql"}


def test_pending_and_lengths(spark, feed_dir):
    assert sorted(r["id"] for r in feeds.pending_posts(spark, feed_dir).collect()) == ["p1", "p3"]
    lengths = {r["id"]: r["word_count"] for r in feeds.post_length_dataset(
        spark, feed_dir, path=os.path.join(feed_dir, "out", uuid.uuid4().hex)).collect()}
    assert lengths["p2"] == 1 and lengths["p3"] is None


def test_feed_etl_rerun_adds_nothing(spark, feed_dir):
    wh = os.path.join(feed_dir, "wh", uuid.uuid4().hex)
    first = sorted(tuple(r) for r in feeds.feed_etl(spark, feed_dir, wh).collect())
    second = sorted(tuple(r) for r in feeds.feed_etl(spark, feed_dir, wh).collect())
    assert first == second and len(first) == 3
    jobs = sorted(os.listdir(os.path.join(wh, "jobs", "posts")))
    assert [j for j in jobs if j.startswith("job_id=")] == ["job_id=202410010900-a", "job_id=202410011000-b"]
    links = spark.read.parquet(os.path.join(wh, "stage", "links"))
    assert links.where(F.col("href").isNull()).count() == 0
    assert spark.read.parquet(os.path.join(wh, "rejects", "links")).first()["rejected_links"] == 1


def test_unclosed_tags_end_at_the_next_block():
    from marketweave.operators.html import extract
    page = ('<a href="u1">one<p>two <a href="u2">three</a></p><a href="u3"><div>four</div> five</a>'
            '<h3>About the Authors<p><strong>Ann<img src="i.png">writes</p><p><strong>Bo</strong><img src="j.png">')
    got = extract(page, False)
    assert [(a["href"], a["title"]) for a in got["links"]] == [("u1", "one"), ("u2", "three"), ("u3", "four five")]
    assert [(a["name"], a["image"]) for a in got["authors"]] == [("Annwrites", "i.png"), ("Bo", "j.png")]


def test_deeply_nested_tags_are_read():
    from marketweave.operators.html import extract
    page = "<div><span>" * 5000 + "<a href='u'>end</a>" + "</span></div>" * 5000
    got = extract(page, False)
    assert got["text"] == "end" and len(got["links"]) == 1


def test_only_new_posts_are_parsed(spark, sf_tiny):
    from marketweave.plans.feeds import pending_posts
    plan = pending_posts(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1
    assert plan.index("MapInPandas") < plan.index("LeftAnti")


def test_pages_are_parsed_a_few_at_a_time(spark, monkeypatch):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"<p>text {i}<a href='u{i}'>x</a></p>") for i in range(60)],
                                 "id int, page string").coalesce(1)
    monkeypatch.setattr(html, "CHARS_AT_ONCE", 100)
    got = html.parse_pages(rows, "page").orderBy("id").collect()
    assert [r["text"] for r in got] == [None if i % 7 == 0 else f"text {i}x" for i in range(60)]
    assert all(r["links"] is None if r["page"] is None else r["links"][0]["href"] == f"u{r['id']}" for r in got)
