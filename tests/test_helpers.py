"""Small table helpers: JSON batches, job outputs, unions, lookups, sorting."""

import os
import uuid

from pyspark.sql import functions as F

from marketweave.functions.text import split_labels
from marketweave.operators.keyed import distinct_keys, lookup_rows, sort_panel, union_batches


def test_union_lookup_distinct_sort(spark):
    a = spark.createDataFrame([("T", 2), ("T", 1)], "ticker string, d int")
    b = spark.createDataFrame([("U", 1, "x")], "ticker string, d int, extra string")
    u = union_batches([a, b, a])
    assert u.count() == 5 and "extra" in u.columns
    assert lookup_rows(u, "ticker", ["U"]).count() == 1
    assert lookup_rows(u, "ticker", spark.createDataFrame([("T",)], "t string")).count() == 4
    assert sorted(r[0] for r in distinct_keys(u, "ticker").collect()) == ["T", "U"]
    assert [tuple(r) for r in sort_panel(u.select("ticker", "d").distinct(), ["ticker", "d"]).collect()] == \
        [("T", 1), ("T", 2), ("U", 1)]
    assert spark.range(1).select(split_labels(F.lit("a,b"))).first()[0] == ["a", "b"]
