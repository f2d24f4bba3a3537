"""Text quality as perplexity under a Kneser-Ney model of trusted text.

Characters are taken as they are, in groups of four.  The groups of trusted texts
are counted, and every group that any document holds gets an interpolated
probability with modified Kneser-Ney discounts, by joins with the counts of its
context and ending.  The documents' own groups, summed per document, then meet
those probabilities shard by shard, so neither the counts nor the probabilities
have to fit in one place.  A document's perplexity is compared with the usual range
of trusted documents in its language.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketweave.llm.tables import as_text
from marketweave.llm.text_codes import windows
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize, task_count

ORDER, UNIT_BITS = 4, 16
START = "\0" * (ORDER - 1)
WINDOW_CHARS = 1_000_000
SHARD_GROUPS = 1_000_000
# As many windows' groups as a task that rates them may hold.
TASK_WINDOWS = 32


def two_byte_units(text: str) -> str:
    """The text with each character beyond 16 bits as its two surrogates, so that four units fill 64 bits."""
    data = text.encode("utf-16-le")
    if len(data) == 2 * len(text):
        return text
    return np.frombuffer(data, "<u2").astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def symbol_groups(texts: list[str]):
    """Per window: the texts it has parts of, and the part and the four units that end at each place."""
    for window in windows([two_byte_units(t) for t in texts], before=START, max_chars=WINDOW_CHARS):
        unit = window.codes.astype(np.int64)
        group = unit
        for ahead in range(1, ORDER):
            group = group << UNIT_BITS | np.r_[unit[ahead:], unit[:ahead]]
        own = window.counted()
        part = np.repeat(np.arange(len(window.start)), np.diff(np.r_[window.start, len(unit)]))
        yield window.owner, part[own], group[own]


def _count_groups(batches):
    for batch in batches:
        for _, _, group in symbol_groups([as_text(t) for t in batch["text"]]):
            gram, n = np.unique(group, return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": n})


def _deflate(batches):
    for batch in batches:
        data = [zlib.compress(as_text(t).encode()) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(data, pa.binary())], ["id", "data"])


def _count_deflated(batches):
    yield from _count_groups({"text": [zlib.decompress(d).decode() for d in batch["data"]]} for batch in batches)


def discounts(grams: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    seen = {r["n"]: r["k"] for r in grams.where("n BETWEEN 1 AND 4").groupBy("n").agg(F.count("*").alias("k")).collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in range(1, 5))
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def group_chances(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame | None:
    """``chance`` of the last unit of every group ``gram`` in ``docs``, given the units before it.

    Learned from the documents that ``trusted_ids`` names.  Lower orders count the
    distinct units before a group instead of its occurrences.  None if there is no
    trusted text.
    """
    spark, counts = docs.sparkSession, "gram long, n long"
    kind = docs.schema["id"].dataType.simpleString()
    # One kind of join at every size; the ids grow with the corpus, so none is broadcast.
    trusted = docs.select("id", "text").mapInArrow(_deflate, f"id {kind}, data binary").hint("merge").join(
        trusted_ids, "id", "left_semi").select("data").mapInPandas(_count_deflated, counts)
    # Groups that no trusted text holds are in the table too, with a count of zero.
    others = docs.select("text").mapInPandas(_count_groups, counts).select("gram", F.lit(0).cast("long").alias("n"))
    orders = {ORDER: materialize(spark, trusted.unionByName(others).groupBy("gram").agg(F.sum("n").alias("n")),
                                 "symbol-groups")}
    if orders[ORDER].where("n > 0").isEmpty():
        return None

    def ending(order: int):
        return F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * order) - 1))

    for order in range(ORDER - 1, 0, -1):
        orders[order] = orders[order + 1].groupBy(ending(order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
    shorter = spark.createDataFrame([(0, 1 / orders[1].count())], "ending long, shorter double")
    for order in range(1, ORDER + 1):
        one, two, more = discounts(orders[order])
        off = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        grams = orders[order].select("gram", "n", off.alias("off"), ending(order - 1).alias("ending"),
                                     F.shiftrightunsigned("gram", UNIT_BITS).alias("context"))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("held_back"))
        # What a context holds back goes to the shorter one; an unseen context holds back all.
        chance = F.when(F.col("total") == 0, F.col("shorter")).otherwise(
            (F.col("n") - F.col("off") + F.col("held_back") * F.col("shorter")) / F.greatest("total", F.lit(1)))
        found = materialize(spark, grams.join(contexts, "context").join(shorter, "ending").select(
            "gram", chance.alias("chance")), "group-chances")
        shorter = found.select(F.col("gram").alias("ending"), F.col("chance").alias("shorter"))
    return found


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones, and so on."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind=np.int64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _pack_chances(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("gram")
    bits = -np.log2(rows["chance"].to_numpy()).astype(np.float32)
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "grams": [pack(np.diff(rows["gram"].to_numpy(), prepend=0))],
                         "bits": [pack(bits)]})


def surprise(docs: DataFrame, chances: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``bits`` and ``chars`` of every whole text, given the chances of its groups.

    Each window of documents is summed to the number of times each document holds
    each group, and dealt by group to the shards of the chances.  A shard has as
    many copies as it takes to occupy all tasks, and more for a larger corpus, so
    that a task holds a bounded part of it.
    """
    shards = chances.count() // SHARD_GROUPS * 2 + 1  # odd, so that every unit of a group counts
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    copies = max(1, task_count(docs.sparkSession) // shards, chars // (WINDOW_CHARS * TASK_WINDOWS * shards))
    model = (chances.withColumn("shard", F.pmod("gram", F.lit(shards)).cast("int")).groupBy("shard")
             .applyInPandas(_pack_chances, "shard int, grams binary, bits binary")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def deal(batches):
        task, row, number = TaskContext.get().partitionId(), TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for owner, part, group in symbol_groups([as_text(t) for t in batch["text"].to_pylist()]):
                gram, place = np.unique(group, return_inverse=True)
                pair, n = np.unique(place * len(owner) + part, return_counts=True)
                shard = gram % shards
                for own in np.unique(shard):
                    held = shard == own
                    place, part = np.divmod(pair, len(owner))
                    at = held[place]
                    pairs = (np.cumsum(held) - 1)[place[at]] * len(owner) + part[at]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([own], pa.int32()), "copy": pa.array([(task * 7 + number) % copies], pa.int32()),
                        "rows": [pack(row + owner)], "ids": one_list(batch["id"].take(pa.array(owner))),
                        "langs": one_list(batch["lang"].take(pa.array(owner))),
                        "grams": [pack(np.diff(gram[held], prepend=0))], "pairs": [pack(np.diff(pairs, prepend=0))],
                        "n": [pack(n[at])]})
                number += 1
            row += batch.num_rows

    def one_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def rate(blocks: pa.Table, model: pa.Table) -> pa.Table:
        found = []
        if blocks.num_rows:
            known, bits = np.cumsum(unpack(model["grams"][0].as_py())), unpack(model["bits"][0].as_py(), np.float32)
        for block in blocks.to_batches(max_chunksize=1):
            rows, grams, pairs, n = (unpack(block[c][0].as_py()) for c in ("rows", "grams", "pairs", "n"))
            place, part = np.divmod(np.cumsum(pairs), len(rows))
            cost = bits[np.searchsorted(known, np.cumsum(grams))]
            found.append(pa.Table.from_arrays([
                pa.array(rows), block["ids"].flatten(), block["langs"].flatten(),
                pa.array(np.bincount(part, n * cost[place], len(rows))),
                pa.array(np.bincount(part, n, len(rows)).astype(np.int64))], ["row", "id", "lang", "bits", "chars"]))
        return pa.concat_tables(found) if found else empty

    kind = docs.schema["id"].dataType.simpleString()
    result = f"row long, id {kind}, lang string, bits double, chars long"
    empty = to_arrow_schema(docs.sparkSession.createDataFrame([], result).schema).empty_table()
    blocks = docs.mapInArrow(deal, f"shard int, copy int, rows binary, ids array<{kind}>, langs array<string>, "
                                   "grams binary, pairs binary, n binary")
    parts = blocks.groupBy("shard", "copy").cogroup(model.groupBy("shard", "copy")).applyInArrow(rate, result)
    whole = parts.groupBy("row").agg(F.first("id").alias("id"), F.first("lang").alias("lang"),
                                     F.sum("bits").alias("bits"), F.sum("chars").alias("chars")).drop("row")
    blank = docs.where("coalesce(text, '') = ''").select(
        "id", "lang", F.lit(0.0).alias("bits"), F.lit(0).cast("long").alias("chars"))
    return whole.unionByName(blank)


def score_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", spread: float = 3.5, typical_chars: int = 200) -> DataFrame:
    """Perplexity of every whole text, and whether it is low enough to keep.

    ``trusted_ids`` names documents known to be good in its column ``id_col``.
    Four fifths of them train the model; the rest set each language's threshold:
    the median of their log perplexity and ``spread`` times its interquartile range,
    which a single odd text does not move.  With fewer than eight such texts the
    range is that of all languages.  Short texts vary more, so each
    counts with ``typical_chars`` further characters of its language's mean.
    Returns the id, ``lang``, ``perplexity`` per character, ``threshold`` and
    ``kept``.  A language without trusted texts, or null, takes the threshold of
    all; null and empty texts have the mean perplexity and stay; with no trusted
    text at all everything stays, with null perplexity.  Repeated rows are scored
    each; other columns are left out.
    """
    ship_by_value(__name__)
    spark = docs.sparkSession
    good = trusted_ids.select(trusted_ids[id_col].alias("id")).dropna().distinct()
    checks = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"),
                       docs[text_col].alias("text"))
    chances = group_chances(rows, good.where(~checks))
    if chances is None:
        nothing = F.lit(None).cast("double")
        return docs.select(docs[id_col], docs[lang_col].cast("string").alias("lang"), nothing.alias("perplexity"),
                           nothing.alias("threshold"), F.lit(True).alias("kept"))
    scores = materialize(spark, surprise(rows, chances), "quality-scores")
    sample = materialize(spark, scores.join(good.where(checks), "id", "left_semi"), "quality-sample")
    mean = F.sum("bits") / F.sum("chars")
    overall = sample.agg(mean).first()[0] or 0.0
    # The tables by language have a row for each language, so they are small.
    means = F.broadcast(sample.groupBy("lang").agg(mean.alias("mean")).dropna())

    def rated(rows: DataFrame) -> DataFrame:
        bits = F.col("bits") + typical_chars * F.coalesce("mean", F.lit(overall))
        return rows.join(means, "lang", "left").withColumn(
            "perplexity", F.pow(F.lit(2.0), bits / (F.col("chars") + typical_chars)))

    quartiles = F.percentile_approx(F.log("perplexity"), [0.25, 0.5, 0.75], 10_000)
    low, middle, high = rated(sample).agg(quartiles).first()[0] or (None,) * 3
    common = F.lit(None if low is None else high - low).cast("double")

    def limit_of(center, width):
        return F.exp(center + spread * F.greatest(width, F.lit(0.01)))

    width = F.when(F.col("texts") >= 8, F.col("q")[2] - F.col("q")[0]).otherwise(common)
    limits = F.broadcast(rated(sample).groupBy("lang").agg(quartiles.alias("q"), F.count("*").alias("texts"))
                         .select("lang", limit_of(F.col("q")[1], width).alias("own")).dropna())
    limit = F.coalesce("own", F.when(common.isNotNull(), limit_of(F.lit(middle).cast("double"), common)))
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (rated(scores).join(limits, "lang", "left").withColumn("threshold", limit)
            .select(F.col("id").alias(id_col), "lang", "perplexity", "threshold", kept.alias("kept")))
