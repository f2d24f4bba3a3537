"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.session import materialize


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link the far ends of every ``a`` to the smallest node among it and them."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(low, "a")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    Links are turned in rounds into stars around the smallest node: first every
    node hands its larger neighbours to the smallest one, then its smaller ones.
    Each round is written to the shared folder, and the rounds end when one
    changes nothing.  Returns ``node`` and ``component`` for nodes that have a
    link to another one; null ends and links to oneself are ignored.
    """
    spark = links.sparkSession

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(spark, pairs, "components")
        mark = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(mark)

    stars, mark = written(ordered(links.select(links[a].alias("a"), links[b].alias("b")).dropna()))
    while mark[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _towards_smallest(ordered(larger))
        turned = ordered(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(smaller.select("a", F.col("low").alias("b"))))
        before = mark
        stars, mark = written(turned)
        if mark == before:
            break
    roots = stars.select(F.col("b").alias("node")).distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
