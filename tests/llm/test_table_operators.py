"""Web archives, vector search and URL lists against plain recomputations."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from marketweave.llm.url_lists import listed_captures
from marketweave.llm.vector_search import exact_top_k
from marketweave.llm.warc import archive_pages, page_record, read_members, read_records


def test_archived_pages_come_back_and_copies_revisit(spark):
    big = "<p>é</p>" * 200
    pages = {1: big, 2: big, 3: None, 4: "", 5: "short", 6: "short", 7: "x" * 999, 8: "x" * 999, 9: big, 10: "y" * 2_000_000}
    table = spark.createDataFrame([(i, None if i == 5 else f"http://a.example/{i} x", h) for i, h in pages.items()],
                                  "page_id long, url string, html string")
    index = archive_pages(table)
    rows = {r["record_id"]: r for r in read_members(index).collect()}
    assert len(rows) == len(pages)
    for page, html in pages.items():
        row, data = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == hashlib.sha1(data).hexdigest()
        if page in (1, 2):
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", "<urn:page:9>", None)
        else:
            assert row["record_type"] == "response" and bytes(row["payload"]) == data
    one = index.first()
    with open(one["archive"], "rb") as archive, open(one["archive"] + ".idx") as entries:
        assert len(list(read_records(io.BytesIO(gzip.decompress(archive.read()))))) == len(entries.readlines())
    assert archive_pages(table.where("page_id < 0")).count() == 0


def test_record_names_its_payload_digest():
    (headers, block), = read_records(io.BytesIO(page_record("1", None, b"abc")))
    assert headers["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    assert "WARC-Target-URI" not in headers and block.endswith(b"\r\n\r\nabc")


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    vectors = {i: [float(x) for x in random.integers(-3, 4, 20) / 10] for i in range(300)}
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in exact_top_k(table.where("vec_id % 20 = 0"), table, k=5, block_rows=70, query_rows=6).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    for query in range(0, 300, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert got[query] == {n: (i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert set(got) == set(range(0, 300, 20))
    assert exact_top_k(table.where("vec_id < 0"), table, k=5).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    def day(n):
        return datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("bad.example", True, day(5)), ("bad.example", False, day(10)), ("bad.example", True, day(20)),
         ("sub.bad.example", True, day(8)), (None, True, day(1)), ("bad.example", True, None)],
        "domain string, listed boolean, since timestamp_ntz")
    captures = spark.createDataFrame(
        [(1, "http://bad.example/x", day(4)), (2, "http://BAD.example:80/x", day(5)), (3, "http://bad.example", day(10)),
         (4, "http://u@a.sub.bad.example?q", day(9)), (5, "http://notbad.example/", day(6)), (6, None, day(6)),
         (7, "http://bad.example/", None), (8, "http://a.bad.example/", day(25))],
        "page_id long, url string, fetched_at timestamp_ntz").withColumn("domain", F.lit("clash"))
    got = {r["page_id"]: r["domain"] for r in listed_captures(captures, entries).collect()}
    assert got == {1: None, 2: "bad.example", 3: None, 4: "sub.bad.example", 5: None, 6: None, 7: None, 8: "bad.example"}
    repeated = captures.where("page_id = 2").withColumn("page_id", F.lit(None).cast("long"))
    repeated = repeated.union(repeated.withColumn("url", F.lit("http://bad.example/other")))
    assert [r["listed"] for r in listed_captures(repeated, entries).collect()] == [True, True]
    assert listed_captures(captures, entries.where("false")).where("listed").count() == 0
