"""Jobs without SQL, checked against plain-Python recomputations.
Pages and articles below are made up for the test."""

import datetime as dt
import math
import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketweave.plans import news
from marketweave.schemas import FETCHED_PAGES, NEWS_ARTICLES


def test_full_text_prefers_latest_good_page(spark, scratch):
    base = os.path.join(scratch, f"pages-{uuid.uuid4().hex[:6]}")
    t = dt.datetime(2024, 1, 1)
    arts = [("A", "S", None, "T", None, "snippet a", "u1", None, "2024-01-01T00:00:00Z", t),
            ("A", "S", None, "T", None, None, "u2", None, "2024-01-01T00:00:00Z", t),
            ("B", "S", None, "T", None, "snippet c", "u3", None, "2024-01-01T00:00:00Z", t)]
    pages = [("u1", t, 200, "<html><head><title>Hi</title><script>x()</script></head>"
                            "<body><p>old &amp; page</p></body></html>"),
             ("u1", t + dt.timedelta(days=1), 200, "<p>new &amp;amp; page<!-- c --></p>"),
             ("u1", t + dt.timedelta(days=2), 500, "<p>error</p>"),
             ("u2", t, 404, None),
             ("u3", t, 200, None)]
    spark.createDataFrame(arts, NEWS_ARTICLES).write.parquet(os.path.join(base, "news_articles.parquet"))
    spark.createDataFrame(pages, FETCHED_PAGES).write.parquet(os.path.join(base, "fetched_pages.parquet"))
    got = {r["url"]: (r["full_text"], r["from_page"]) for r in news.news_full_text(spark, base).collect()}
    assert got == {"u1": ("new &amp; page", True), "u2": ("", False), "u3": ("snippet c", False)}
