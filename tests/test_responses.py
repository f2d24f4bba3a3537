"""Loads of landed responses, the daily warehouse run and the tag classifier.
All responses, posts and pages are made up for the test."""

import datetime as dt
import json
import os
import random

from marketweave.plans import post_tags, responses, warehouse
from marketweave.schemas import FEED_ENTRIES, FETCHED_PAGES

DAY = dt.datetime(2024, 5, 1, 7)


def land(folder, *files):
    """Write files of one JSON response per line."""
    os.makedirs(folder, exist_ok=True)
    for rows in files:
        name = f"{len(os.listdir(folder))}.json"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(map(json.dumps, rows)))
    return str(folder)


def series(series_id, hour, **values):
    return {"series_id": series_id, "fetched_at": f"2024-05-01T{hour:02d}:00:00",
            "observations": [{"date": d.replace("_", "-")[1:], "value": v} for d, v in values.items()]}


def test_later_fetches_replace_observations_in_any_order(spark, tmp_path):
    landed = [series("a", 7, d2024_01_01="1.0", d2024_01_02=".", d2024_13_01="5"),
              series("a", 9, d2024_01_01=" 2.5 ", d2024_01_03="x"), series("a", 9, d2024_01_01="2.0"),
              series("A", 7, d2024_01_01="7"), series("a", 8, d2024_01_01="9.0", d2024_01_02="3")]
    want = {("a", "2024-01-01", 2.5, 9), ("a", "2024-01-02", 3.0, 8), ("a", "2024-01-03", None, 9), ("A", "2024-01-01", 7.0, 7)}
    for seed in (1, 2):
        random.Random(seed).shuffle(landed)
        root = str(tmp_path / f"table-{seed}")
        for number, part in enumerate((landed[:2], landed[2:], landed)):
            table = responses.load_observation_responses(spark, land(tmp_path / f"in-{seed}-{number}", part), root)
        assert {(r["series_id"], str(r["date"]), r["value"], r["fetched_at"].hour) for r in table.collect()} == want
        assert table.count() == 4
    rejects = spark.read.parquet(f"{root}_rejects")
    assert {(r["date"], r["reason"]) for r in rejects.collect()} >= {("2024-13-01", "bad_date"), ("2024-01-02", "bad_value")}
    few = responses.load_observation_responses(spark, land(tmp_path / "in", landed), str(tmp_path / "few"),
                                               dt.date(2024, 1, 2), dt.date(2024, 1, 2))
    assert [str(r["date"]) for r in few.collect()] == ["2024-01-02"]


def test_good_responses_are_stored_once_with_full_text(spark, tmp_path):
    def article(url, author=None, content="short"):
        return {"source": {"id": None, "name": "Paper"}, "author": author, "title": "T", "content": content, "url": url,
                "urlToImage": None, "publishedAt": "2024-05-01T06:00:00Z"}

    search = {"ticker": "X", "fetched_at": "2024-05-01T07:00:00", "status": "ok"}
    folder = land(tmp_path / "in", [search | {"articles": [article("u1"), article("u2", "B")]}, search | {"articles": []}],
                  [search | {"status": "error"}, search | {"fetched_at": "2024-05-02T07:00:00", "articles": [article("u2", "B", "later")]}])
    pages = spark.createDataFrame([("u1", DAY, 200, "<p>whole &amp; text</p>"), ("u2", DAY, 404, None)], FETCHED_PAGES)
    target = str(tmp_path / "news")
    for _ in range(2):
        table = responses.load_news_responses(spark, folder, pages, target)
        assert {(r["url"], r["author"], r["source"], r["content"]) for r in table.collect()} == {
            ("u1", "Unknown", "Paper", "whole & text"), ("u2", "B", "Paper", "short")}
        assert table.count() == 2
    assert [r["status"] for r in spark.read.parquet(f"{target}_failed").collect()] == ["error"]


def test_entries_take_their_job_from_the_folder(spark, tmp_path):
    entries = [{"id": "p1", "link": "l", "title": " T\n", "tags": [{"term": "b"}, {"term": "A"}, {}], "content": []},
               {"id": "p1", "summary": "", "tags": None}]
    for job, rows in (("202401010000-x", entries), ("202401020000-y", [])):
        os.makedirs(tmp_path / f"job_id={job}")
        (tmp_path / f"job_id={job}" / "entries.json").write_text(json.dumps(rows, indent=1))
    got = responses.read_job_entries(spark, str(tmp_path))
    assert got.columns == FEED_ENTRIES.fieldNames()
    rows = {r["summary"]: r for r in got.collect()}
    assert len(rows) == 2 and {r["job_id"] for r in rows.values()} == {"202401010000-x"}
    assert [t["term"] for t in rows[None]["tags"]] == ["b", "A", None] and rows[None]["content"] == []
    assert rows[""]["tags"] is None and rows[""]["content"] is None and rows[None]["title"] == " T\n"


def test_warehouse_run_counts_gains_and_finishes_stopped_runs(spark, sf_tiny, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    whole, add = warehouse.add_rows, []

    def stops(spark, table, *args):
        add.append(table)
        if table.endswith("stock_news"):
            raise RuntimeError("stopped")
        return whole(spark, table, *args)

    monkeypatch.setattr(warehouse, "add_rows", stops)
    try:
        warehouse.warehouse_load(spark, sf_tiny, root)
    except RuntimeError:
        pass
    monkeypatch.setattr(warehouse, "add_rows", whole)
    assert len(add) == 4
    second = {r["table_name"]: tuple(r)[1:] for r in warehouse.warehouse_load(spark, sf_tiny, root).collect()}
    once = {r["table_name"]: tuple(r)[1:] for r in warehouse.warehouse_load(spark, sf_tiny, str(tmp_path / "other")).collect()}
    third = {r["table_name"]: tuple(r)[1:] for r in warehouse.warehouse_load(spark, sf_tiny, root).collect()}
    stored = spark.read.parquet(f"{sf_tiny}/stored_bars.parquet").count()
    assert once["combined_stocks"][0] == stored and second["stock_news"][0] == 0 < second["stock_news"][1]
    assert {n: r[2] for n, r in second.items()} == {n: r[2] for n, r in once.items()}
    assert len(third) == 8 and all(r == (once[n][2], 0, once[n][2]) for n, r in third.items())


def test_tagger_learns_labels_that_hold_commas(spark, tmp_path):
    words = {"a, b": "alpha beta gamma", "sql": "select join table", "ml": "model train loss"}
    numbers, rows = random.Random(4), []
    for i in range(160):
        tags = numbers.sample(sorted(words), numbers.choice([1, 2]))
        text = " ".join(numbers.choice(words[t].split()) for t in tags for _ in range(12))
        rows.append((f"p{i}", "l", "t", None, None, [(t.upper(),) for t in tags], [(f"<p>{text}</p>",)], "f", "j"))
    spark.createDataFrame(rows, FEED_ENTRIES).write.parquet(f"{tmp_path}/feed_entries.parquet")
    got = post_tags.post_tag_classifier(spark, str(tmp_path), str(tmp_path / "work")).collect()
    truth = {r[0]: sorted(t[0].lower() for t in r[5]) for r in rows}
    assert len(got) > 15 and all(r["labels"] == truth[r["id"]] and r["predicted"] == sorted(r["predicted"]) for r in got)
    hits = sum(len(set(r["labels"]) & set(r["predicted"])) for r in got)
    told, held = sum(len(r["predicted"]) for r in got), sum(len(r["labels"]) for r in got)
    assert {(r["precision"], r["recall"], r["f1"]) for r in got} == {(hits / told, hits / held, 2 * hits / (told + held))}
    assert hits / held > 0.9 and hits / told > 0.9
