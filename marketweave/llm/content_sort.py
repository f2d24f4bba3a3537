"""Exact duplicates by sorting documents on their content.

Normalised bytes are range-partitioned at sampled splitters and sorted, which
puts equal texts side by side; each row is then compared in full with its
neighbour.  The splitters see a short prefix, a hash and the id instead of whole
texts, so they stay small, and a group of copies of any size is spread over as
many partitions as its rows fill.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.tables import ROW_KEY, as_text, first_rows, with_row_key
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize, task_count


def _normalise(batches):
    for batch in batches:
        # bytes.lower() changes A-Z only.
        content = [as_text(t).encode().lower() for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "prefix": [c[:16] for c in content],
                            "hash": [xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in content], "content": content})


def _mark_runs(batches):
    """Number the runs of equal neighbours of a sorted partition."""
    run, last, digest = TaskContext.get().partitionId() << 40, None, ""
    for batch in batches:
        runs, digests = [], []
        for content in batch["content"]:
            if content != last:
                run, last, digest = run + 1, content, hashlib.sha256(content).hexdigest()
            runs.append(run)
            digests.append(digest)
        yield pd.DataFrame({"id": batch["id"], "run": np.array(runs, dtype=np.int64), "text_sha256": digests})


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per document: its id, ``keep_id`` (the smallest id of the
    group, or the largest with ``keep="max"``), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Null counts as empty text, so null
    and empty texts form one group.  Of rows that repeat an id within a group,
    all are marked alike.  Other columns are left out.
    """
    ship_by_value(__name__)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    content = rows.mapInPandas(_normalise, f"id {kind}, prefix binary, hash long, content binary")
    ordered = (content.repartitionByRange(task_count(docs.sparkSession), "prefix", "hash", "id")
               .sortWithinPartitions("prefix", "hash", "content", "id").select("id", "content"))
    runs = materialize(docs.sparkSession, ordered.mapInPandas(
        _mark_runs, f"id {kind}, run long, text_sha256 string"), "content-runs")
    # A group that crosses partition edges has a run in each; the digest of the
    # whole text joins the runs.  Rows then find their group by run, so a large
    # group is never gathered in one task.
    pick = F.max if keep == "max" else F.min
    counted = runs.groupBy("run", "text_sha256").agg(pick("id").alias("keep_id"), F.count("*").alias("n"))
    copies = (counted.groupBy("text_sha256").agg(pick("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .where("group_size > 1"))
    joined = runs.join(counted.select("run", "text_sha256").join(copies, "text_sha256").drop("text_sha256"), "run", "left")
    keep_id = F.coalesce("keep_id", "id")
    return joined.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         keep_id.eqNullSafe(F.col("id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """The documents without exact copies: one row of each group stays, all columns kept.

    Rows with an id stay before those without; ids may repeat.
    """
    keyed = with_row_key(docs)
    copies = (content_groups(keyed, ROW_KEY, text_col).where("group_size > 1").select(ROW_KEY, "text_sha256")
              .join(keyed.select(ROW_KEY, keyed[id_col].alias("id")), ROW_KEY))
    dropped = copies.select(ROW_KEY).join(first_rows(copies, "text_sha256", keep), ROW_KEY, "left_anti")
    return keyed.join(dropped, ROW_KEY, "left_anti").select(*docs.columns)
