"""Predict the tags of feed posts from their text.

Each of the most frequent tags has a classifier of its own, since a post may carry
several; all of them read the same word features and are saved as one model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.plans.feeds import load_posts, top_labels
from marketweave.plans.models import split_flag
from marketweave.session import materialize, run_dir
from marketweave.sources.tables import read_table


def fit_tagger(train: DataFrame, terms: list[str], parallelism: int = 8) -> PipelineModel:
    """A model that adds a column ``tag_<number>`` for each term, 1 where a text should carry it.

    ``train`` has ``content_text`` and the list ``labels``.
    """
    words = [RegexTokenizer(inputCol="content_text", outputCol="words", pattern=r"(?U)\W+"),
             HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 15, binary=True),
             Normalizer(inputCol="counts", outputCol="features")]
    rows = materialize(train.sparkSession, PipelineModel(words).transform(train).select("features", "labels"), "tag-features")

    def fit(number: int):
        labelled = rows.withColumn("label", F.array_contains("labels", terms[number]).cast("double"))
        return LogisticRegression(maxIter=25, regParam=0.001, predictionCol=f"tag_{number}", rawPredictionCol="",
                                  probabilityCol="").fit(labelled)

    # The fits are independent jobs over the same written features.
    with ThreadPoolExecutor(parallelism) as pool:
        return PipelineModel(words + list(pool.map(fit, range(len(terms)))))


def tag_metrics(rows: DataFrame) -> list:
    """Precision, recall and F1 over all pairs of a post and a tag; null without a denominator."""
    hits, told, held = (F.sum(F.size(c)) for c in (F.array_intersect("labels", "predicted"), "predicted", "labels"))
    values = rows.agg(F.try_divide(hits, told), F.try_divide(hits, held), F.try_divide(2 * hits, told + held)).first()
    return [F.lit(v).cast("double").alias(name) for name, v in zip(("precision", "recall", "f1"), values)]


def post_tag_classifier(spark: SparkSession, base: str, workspace: str | None = None, n: int = 20) -> DataFrame:
    """Predicted tags of held-out posts among the ``n`` most frequent, with the errors over all of them.

    The dataset, its labels as lists, and the fitted model are saved in the workspace;
    the reloaded model predicts.  Without a post to learn from nothing is predicted.
    """
    workspace = workspace or run_dir(spark, "post_tags")
    top, labels = top_labels(read_table(spark, base, "feed_entries"), n)
    terms = sorted(r["term"] for r in top.collect())  # n at most
    (load_posts(spark, base).select("id", F.coalesce("content_text", F.lit("")).alias("content_text")).join(labels, "id")
     .withColumn("is_test", split_flag("id")).write.mode("overwrite").parquet(f"{workspace}/dataset"))
    posts = spark.read.parquet(f"{workspace}/dataset")
    train, test = posts.where("NOT is_test"), posts.where("is_test")
    if train.isEmpty():
        told = test.withColumn("predicted", F.array().cast("array<string>"))
    else:
        fit_tagger(train, terms).write().overwrite().save(f"{workspace}/model")
        told = PipelineModel.load(f"{workspace}/model").transform(test).withColumn("predicted", F.array_compact(
            F.array(*[F.when(F.col(f"tag_{i}") == 1, F.lit(term)) for i, term in enumerate(terms)])))
    rows = materialize(spark, told.select("id", "labels", "predicted"), "predicted-tags")
    return rows.select("*", *tag_metrics(rows))
