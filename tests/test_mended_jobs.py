"""Version switching, chunk borders and reruns on small made-up inputs."""

import os
from marketweave.operators.keyed import bucket_folders, insert_missing, publish_version, read_current, upsert_buckets
from marketweave.plans import market


def test_a_stop_before_the_switch_keeps_the_old_version(spark, scratch):
    root = os.path.join(scratch, "versions")
    publish_version(spark, spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/v-unfinished")
    assert read_current(spark, root).count() == 3
    publish_version(spark, spark.range(5), root)
    assert read_current(spark, root).count() == 5


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    root = os.path.join(scratch, "buckets")
    rows = spark.range(100).selectExpr("id", "'old' AS v")
    upsert_buckets(spark, rows, root, "id", buckets=7)
    before = bucket_folders(spark, root)
    got = upsert_buckets(spark, spark.createDataFrame([(5, "new"), (500, "new")], rows.schema), root, "id")
    assert {r["id"]: r["v"] for r in got.collect()} == {i: "old" for i in range(100)} | {5: "new", 500: "new"}
    after = bucket_folders(spark, root)
    assert len(after) == 7 and 1 <= sum(after[b] != before[b] for b in after) <= 2


def test_rerun_leaves_rejects_unchanged(spark, sf_tiny, scratch):
    target = os.path.join(scratch, "rejects")
    assert market.price_bar_rejects(spark, sf_tiny, target).count() == \
        market.price_bar_rejects(spark, sf_tiny, target).count()


def test_null_keys_are_inserted_once(spark, scratch):
    target, batch = os.path.join(scratch, "keyed"), spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    for _ in range(2):
        insert_missing(spark, batch, target, ["a", "b"], null_safe=True)
    assert spark.read.parquet(target).count() == 2
