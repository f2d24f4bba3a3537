"""Blog feed jobs: entries to the five post tables through raw and stage
layers, tag statistics, training datasets and the embedding work list.

Entries repeat across extract jobs; the first job (smallest ``job_id``, whose
prefix is the job's minute) wins for every keyed table, which is what
inserting job after job while ignoring existing keys produces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.dates import rfc822_local_timestamp
from marketweave.functions.text import not_blank, word_count
from marketweave.operators import html as H
from marketweave.operators.keyed import first_per_key, insert_missing, new_rows
from marketweave.runtime import run_stamp, run_time
from marketweave.session import materialize, run_dir, task_count
from marketweave.sources.files import export_csv
from marketweave.sources.tables import read_table

POST_COLUMNS = ["id", "link", "title", "summary", "content_source", "content_text", "job_id",
                "published", "ingest_timestamp"]
STAGE_KEYS = {
    "posts": ["id"],
    "tags": ["term", "post_id"],
    "links": ["post_id", "index", "href"],
    "images": ["post_id", "index", "src"],
    "authors": ["post_id", "index", "name"],
}


def _stamp(run_ts):
    return run_stamp(run_ts)


def first_entries(entries: DataFrame) -> DataFrame:
    """One entry per post id: the smallest job id, then the smallest title."""
    order = [F.col("job_id").asc(), F.col("title").asc_nulls_last(),
             F.col("link").asc_nulls_last(), F.col("summary").asc_nulls_last(),
             F.col("published").asc_nulls_last()]
    return first_per_key(entries, ["id"], order)


def parsed_posts(entries: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Posts with their HTML parsed once: post columns plus the element arrays.

    Repeated entries are cut to one per id on the map side before the
    dedupe's shuffle, so a post repeated across many jobs never meets in one
    task; the unique posts are then spread over an explicit task count for
    the Python parse.
    """
    first = first_entries(entries).repartition(task_count(entries.sparkSession), "id").select(
        "id", "link", "title", "summary",
        F.get(F.col("content"), 0)["value"].alias("content_source"),
        "job_id", rfc822_local_timestamp(F.col("published")).alias("published"))
    parsed = H.parse_pages(first, "content_source", unescape_twice=True)
    return parsed.withColumnRenamed("text", "content_text").withColumn(
        "ingest_timestamp", _stamp(run_ts))


def posts_from(parsed: DataFrame) -> DataFrame:
    return parsed.select(*POST_COLUMNS)


def tag_rows_from(entries: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per exact (term, post) with the first job that carried it."""
    tags = entries.select(F.explode("tags").alias("t"), F.col("id").alias("post_id"), "job_id")
    tags = tags.select(F.col("t.term").alias("term"), "post_id", "job_id").where(
        F.col("term").isNotNull())
    first = tags.groupBy("term", "post_id").agg(F.min("job_id").alias("job_id"))
    return first.withColumn("ingest_timestamp", _stamp(run_ts))


def element_tables(parsed: DataFrame, run_ts=None) -> dict[str, DataFrame]:
    """Images, links (href required) and authors of the parsed posts."""
    p, keys = parsed.withColumnRenamed("id", "post_id"), ("post_id", "job_id")
    images, links, authors = (rows(p, keys).withColumn("ingest_timestamp", _stamp(run_ts))
                              for rows in (H.image_rows, H.link_rows, H.author_rows))
    return {
        "images": images.select("post_id", "index", "src", "width", "height",
                                "ingest_timestamp", "job_id"),
        "links": links.select("post_id", "index", "href", "title", "ingest_timestamp", "job_id"),
        "authors": authors.select("post_id", "index", "name", "image", "bio",
                                  "ingest_timestamp", "job_id"),
    }


def link_rejects(parsed: DataFrame) -> DataFrame:
    """Number of anchors without ``href``, which are not loaded."""
    anchors = H.link_rows(parsed.withColumnRenamed("id", "post_id"), keep_missing_href=True)
    return anchors.where("href IS NULL").agg(F.count("*").alias("rejected_links"))


def top_terms(tag_rows: DataFrame, n: int = 20) -> DataFrame:
    """The n lower-cased terms with most rows, ties by term (a global top-n)."""
    counts = tag_rows.groupBy(F.lower("term").alias("term")).agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy(F.col("total").desc(), F.col("term").asc()).limit(n)


def top_labels(entries: DataFrame, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """The top n case-folded terms, and per post ``id`` the list of those it has."""
    pairs = (entries.select(F.explode("tags").alias("t"), F.col("id").alias("post_id"))
                    .select(F.lower("t.term").alias("term"), "post_id")
                    .where(F.col("term").isNotNull()).distinct())
    top = top_terms(pairs, n).select("term")
    # The list has n rows at most.
    labels = pairs.join(F.broadcast(top), "term", "left_semi").groupBy(F.col("post_id").alias("id")).agg(
        F.array_sort(F.collect_set("term")).alias("labels"))
    return top, labels


def post_tags_from(entries: DataFrame, posts: DataFrame, run_ts=None, n: int = 20) -> DataFrame:
    """Post text with its case-folded labels among the top n terms."""
    labels = top_labels(entries, n)[1].select("id", F.array_join("labels", ",").alias("labels"))
    return posts.select("id", "content_text").join(labels, "id").withColumn("created_at", _stamp(run_ts))


def post_length_from(posts: DataFrame, run_ts=None) -> DataFrame:
    return posts.select("id", "title", word_count(F.col("content_text")).alias("word_count"),
                        _stamp(run_ts).alias("created_at"))


def job_counts_from(entries: DataFrame) -> DataFrame:
    per_job = entries.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_entries"),
                                            F.countDistinct("id").alias("n_posts"))
    firsts = entries.groupBy("id").agg(F.min("job_id").alias("job_id")) \
                    .groupBy("job_id").agg(F.count(F.lit(1)).alias("n_new"))
    return per_job.join(firsts, "job_id", "left").select(
        "job_id", "n_entries", "n_posts", F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new"))


def pending_from(entries: DataFrame, ledger: DataFrame, run_ts=None) -> DataFrame:
    """Posts of the entries whose id is not in the processed ledger; only these are parsed."""
    fresh = new_rows(entries, ledger, ["id"])
    return parsed_posts(fresh, run_ts).select("id", "link", "title", "published", "content_text")


# ----------------------------------------------------------------- jobs

def load_posts(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    return posts_from(parsed_posts(read_table(spark, base, "feed_entries"), run_ts))


def feed_etl(spark: SparkSession, base: str, warehouse: str | None = None,
             run_ts: dt.datetime | None = None) -> DataFrame:
    """Entries to posts, tags, links, images and authors through raw and stage.

    The posts' HTML is parsed once and the parse is written to the run folder
    (cutting lineage), then the five tables are derived from it.  Each table
    is written as one Parquet output per job (a very large job spans several
    files), the raw tables are replaced by the run's rows, and the stage
    tables receive only unseen keys, so a rerun adds nothing.  Anchors
    without ``href`` are rejected at load and counted.
    Returns the stage posts table.
    """
    warehouse = warehouse or run_dir(spark, "feeds")
    entries = read_table(spark, base, "feed_entries")
    parse_path = f"{warehouse}/work/parsed-{run_time(run_ts).strftime('%Y%m%d%H%M%S')}"
    parsed_posts(entries, run_ts).write.mode("overwrite").parquet(parse_path)
    parsed = spark.read.parquet(parse_path)
    tables = {"posts": posts_from(parsed), "tags": tag_rows_from(entries, run_ts)}
    tables.update(element_tables(parsed, run_ts))
    n = task_count(spark)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{warehouse}/raw/{name}")
        raw = spark.read.parquet(f"{warehouse}/raw/{name}")
        # Range partitions on (job, post) keep a small job's rows in one task
        # (one file per job and table) and split a hot job over several.
        post_key = "id" if name == "posts" else "post_id"
        (raw.repartitionByRange(n, "job_id", post_key).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("job_id").parquet(f"{warehouse}/jobs/{name}"))
        insert_missing(spark, raw, f"{warehouse}/stage/{name}", STAGE_KEYS[name])
    link_rejects(parsed).write.mode("overwrite").parquet(f"{warehouse}/rejects/links")
    return spark.read.parquet(f"{warehouse}/stage/posts").select(*POST_COLUMNS)


def stage_insert(spark: SparkSession, rows: DataFrame, name: str,
                 stage: str | None = None) -> DataFrame:
    """Insert rows into a stage table ignoring existing keys; return the table."""
    target = stage or f"{run_dir(spark, 'stage')}/{name}"
    insert_missing(spark, rows, target, STAGE_KEYS[name])
    return spark.read.parquet(target).select(*rows.columns)


def post_tag_rows(spark: SparkSession, base: str, stage: str | None = None) -> DataFrame:
    """Stage tag rows: one per exact (term, post), first job wins."""
    return stage_insert(spark, tag_rows_from(read_table(spark, base, "feed_entries")), "tags", stage)


def top_tags(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return top_terms(tag_rows_from(read_table(spark, base, "feed_entries")), n)


def post_tags_dataset(spark: SparkSession, base: str, path: str | None = None,
                      run_ts=None) -> DataFrame:
    """Publish the dataset as a view and export it as CSV."""
    entries = read_table(spark, base, "feed_entries")
    ds = post_tags_from(entries, load_posts(spark, base, run_ts), run_ts)
    ds.createOrReplaceTempView("post_tags")
    export_csv(ds, path or f"{run_dir(spark, 'post_tags')}/post_tags_csv")
    return spark.table("post_tags")


def post_length_dataset(spark: SparkSession, base: str, path: str | None = None,
                        run_ts=None) -> DataFrame:
    ds = post_length_from(load_posts(spark, base, run_ts), run_ts)
    ds.createOrReplaceTempView("post_length")
    export_csv(ds, path or f"{run_dir(spark, 'post_length')}/post_length_csv")
    return spark.table("post_length")


def feed_job_counts(spark: SparkSession, base: str) -> DataFrame:
    return job_counts_from(read_table(spark, base, "feed_entries"))


def _elements(spark, base, name, run_ts=None):
    parsed = parsed_posts(read_table(spark, base, "feed_entries"), run_ts)
    return element_tables(parsed, run_ts)[name]


def post_images(spark: SparkSession, base: str, stage: str | None = None) -> DataFrame:
    return stage_insert(spark, _elements(spark, base, "images"), "images", stage)


def post_links(spark: SparkSession, base: str, stage: str | None = None) -> DataFrame:
    """Stage link rows; anchors without ``href`` are counted apart as rejects."""
    target = stage or f"{run_dir(spark, 'stage')}/links"
    parsed = materialize(spark, parsed_posts(read_table(spark, base, "feed_entries")), "parsed_posts")
    link_rejects(parsed).write.mode("overwrite").parquet(f"{target}_rejects")
    return stage_insert(spark, element_tables(parsed)["links"], "links", target)


def post_authors(spark: SparkSession, base: str, stage: str | None = None) -> DataFrame:
    return stage_insert(spark, _elements(spark, base, "authors"), "authors", stage)


def pending_posts(spark: SparkSession, base: str) -> DataFrame:
    return pending_from(read_table(spark, base, "feed_entries"), read_table(spark, base, "indexed_posts"))


def indexable(pending: DataFrame) -> DataFrame:
    """Pending posts that have text to chunk."""
    return pending.where(not_blank(F.col("content_text")))
