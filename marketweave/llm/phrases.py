"""Phrases whose words belong together, found by counting them in compressed indexes.

Texts become word ids, and each shard of them a full-text index: the
Burrows-Wheeler transform of its pieces.  All occurrences of a phrase are neighbours
there, so an interval of rows stands for it, and following the rows on both sides
splits the interval by the next word.  Phrases grow word by word in all shards at
once.  After each step the counts are summed over the shards, and only phrases that
are frequent altogether, and whose beginning and ending are too, grow further.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketweave.llm.quality import pack, unpack
from marketweave.llm.tables import as_text, filled_batch
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize

UPPER = bytes(range(ord("A"), ord("Z") + 1))
STOPS = b",;:!?\n\v\f\r"
FOLD = bytes.maketrans(UPPER + STOPS, UPPER.lower() + b"." * len(STOPS))
SHARD_WORDS = 2_000_000
# Intervals of a shard for one part: its words, or pairs of phrases; numbers are packed.
BLOCK_COLUMNS = ("shard long, part long, words array<string>, first binary, last binary, start binary, n binary")
BLOCKS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("words", pa.list_(pa.string())),
                    *[(c, pa.binary()) for c in ("first", "last", "start", "n")]])
NAMED_COLUMNS = ("phrase_id long, total long, word string, first long, last long, "
                 "shard long, start binary, n binary, ids binary")


def split_words(text: str) -> list[bytes]:
    """Words of a text, with a dot between the pieces that punctuation and line ends make."""
    return text.encode().translate(FOLD).replace(b".", b" . ").split()


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places of a text in the order of what follows there; each zero ends a piece.

    Every round compares twice as many words, and only among places not told apart
    so far.  Zeros count as different, in the order of the text.
    """
    ends = words == 0
    rank = np.where(ends, np.cumsum(ends) - 1, words + ends.sum() - 1)
    key = rank * (rank.max() + 1) + np.where(ends, 0, np.r_[rank[1:], 0])
    order = np.argsort(key)
    new = np.diff(key[order], prepend=-1) != 0
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    reach = 2
    while len(rows := np.flatnonzero(~(new & np.r_[new[1:], True]))):
        places = order[rows]
        key = rank[places] * len(words) + rank[places + reach]
        by_key = np.argsort(key)
        order[rows] = places[by_key]
        new[rows] = np.diff(key[by_key], prepend=-1) != 0
        rank[order[rows]] = rows[new[rows]][np.cumsum(new[rows]) - 1]
        reach *= 2
    return order


def index_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """A written table with the index of each shard of about ``shard_words`` words.

    ``bwt`` is the word before each place in suffix order, ``words`` names the word
    ids behind their language, and ``counts`` counts them; ``totals`` are those of the
    languages.
    """
    columns = "shard long, bwt binary, words array<string>, counts binary, langs array<string>, totals array<long>"

    def shard_row(number: int, texts: list[list[int]], numbers: dict) -> pa.RecordBatch:
        words = np.concatenate([np.array(t, dtype=np.int64) for t in texts])
        counts = np.bincount(words)
        names = [""] * len(counts)
        for lang, ids in numbers.items():
            for word, at in ids.items():
                names[at] = f"{lang} {word.decode()}"
        bwt = words[suffix_order(words) - 1].astype(np.int32)
        return pa.RecordBatch.from_pydict({"shard": [number], "bwt": [pack(bwt)], "words": [names],
                                           "counts": [pack(counts)], "langs": [list(numbers)],
                                           "totals": [[int(counts[list(ids.values())[1:]].sum())
                                                       for ids in numbers.values()]]})

    def index(batches):
        number = TaskContext.get().partitionId() << 32
        texts, size, numbers = [], 0, None
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if not size:
                    following = count(1).__next__
                    numbers = defaultdict(lambda: defaultdict(following, {b".": 0}))
                texts.append([*map(numbers[lang].__getitem__, split_words(as_text(text))), 0])
                size += len(texts[-1])
                if size >= shard_words:
                    yield shard_row(number, texts, numbers)
                    texts, size, number = [], 0, number + 1
        if size:
            yield shard_row(number, texts, numbers)

    return materialize(docs.sparkSession, docs.select("lang", "text").mapInArrow(index, columns), "phrase-index")


def _pack_column(name: str, values: np.ndarray) -> bytes:
    """Numbers of a block's column; starts rise and first phrases repeat, so their steps take less room."""
    return pack(np.diff(values, prepend=0) if name in ("start", "first") else values)


def _unpack_column(name: str, blocks: pa.Table) -> list[np.ndarray]:
    """The numbers of a column, block by block."""
    values = map(unpack, blocks[name].to_pylist())
    return [np.cumsum(v) for v in values] if name in ("start", "first") else list(values)


def _deal(shard: int, part: np.ndarray, columns: dict) -> pa.RecordBatch:
    """Intervals of a shard in one row for each part that adds them up."""
    order = np.argsort(part, kind="stable")
    own, begin = np.unique(part[order], return_index=True)
    bounds = list(zip(begin.tolist(), [*begin[1:].tolist(), len(part)]))
    cut = {}
    for name, values in columns.items():
        values = values.take(pa.array(order)) if name == "words" else values[order]
        cut[name] = [values[i:j] if name == "words" else _pack_column(name, values[i:j]) for i, j in bounds]
    return filled_batch(BLOCKS, len(own), {"shard": np.full(len(own), shard), "part": own} | cut)


def deal_words(index: DataFrame, parts: int) -> DataFrame:
    """Each shard's words with their intervals, dealt to parts."""
    def deal(batches):
        for batch in batches:
            for shard, words, counts in zip(batch["shard"].to_pylist(), batch["words"], batch["counts"].to_pylist()):
                n = unpack(counts)
                part = np.fromiter((crc32(w.encode()) for w in words.values.to_pylist()), np.int64, len(n)) % parts
                columns = {"words": words.values[1:], "start": (np.cumsum(n) - n)[1:], "n": n[1:]}
                yield _deal(shard, part[1:], columns)

    return index.select("shard", "words", "counts").mapInArrow(deal, BLOCK_COLUMNS)


def grow_phrases(index: DataFrame, places: DataFrame, parts: int) -> DataFrame:
    """Split the intervals of frequent phrases by the next word, and deal them to parts.

    Only phrases whose beginning and ending are both frequent are followed.
    """
    def grow(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        if not shard.num_rows or not phrases.num_rows:
            return BLOCKS.empty_table()
        before = unpack(shard["bwt"][0].as_py(), np.int32)
        start, n, phrase = (np.concatenate(_unpack_column(c, phrases)) for c in ("start", "n", "ids"))
        own = np.full(len(before), -1)
        own[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(phrase, n)
        # The rows that a word precedes are, in order, what follows the rows that begin with it.
        following = own[np.argsort(before, kind="stable")]
        rows = np.flatnonzero((own >= 0) & (following >= 0))
        first, last = own[rows], following[rows]
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(last, prepend=-1) != 0))
        first, last = first[new], last[new]
        part = (first * 1_000_003 + last) % 2_147_483_647 % parts
        return pa.Table.from_batches([_deal(shard["number"][0].as_py(), part, {
            "first": first, "last": last, "start": rows[new], "n": np.diff(new, append=len(rows))})])

    shards = index.select(F.col("shard").alias("number"), "bwt")
    return shards.groupBy("number").cogroup(places.groupBy("shard")).applyInArrow(grow, BLOCK_COLUMNS)


def name_phrases(blocks: DataFrame, least: int) -> DataFrame:
    """Add the intervals of all shards up and number the phrases with at least ``least`` occurrences.

    The written table has a row for each phrase, and rows that tell each shard which of
    its intervals hold which phrase.
    """
    schema = to_arrow_schema(blocks.sparkSession.createDataFrame([], NAMED_COLUMNS).schema)

    def name(blocks: pa.Table) -> pa.Table:
        counts, part = _unpack_column("n", blocks), blocks["part"][0].as_py()
        n, start = np.concatenate(counts), np.concatenate(_unpack_column("start", blocks))
        if blocks["words"].null_count:
            first, last = (np.concatenate(_unpack_column(c, blocks)) for c in ("first", "last"))
            order = np.lexsort((last, first))
            new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(last[order], prepend=-1) != 0)
            at = np.empty(len(n), dtype=np.int64)
            at[order] = np.cumsum(new) - 1
            keys = {"first": first[order][new], "last": last[order][new]}
        else:
            words = pa.chunked_array([w.values for w in blocks["words"]]).combine_chunks().dictionary_encode()
            at, keys = words.indices.to_numpy().astype(np.int64), {"word": words.dictionary}
        total = np.zeros(int(at.max(initial=-1)) + 1, dtype=np.int64)
        np.add.at(total, at, n)
        frequent = np.flatnonzero(total >= least)
        ids = np.full(len(total), -1)
        ids[frequent] = (part << 40) + np.arange(len(frequent))
        phrases = {"phrase_id": ids[frequent], "total": total[frequent]} | {
            k: v.take(pa.array(frequent)) if k == "word" else v[frequent] for k, v in keys.items()}
        rows, end = {"shard": blocks["shard"].combine_chunks(), "start": [], "n": [], "ids": []}, 0
        for own in counts:
            begin, end = end, end + len(own)
            held = np.flatnonzero(ids[at[begin:end]] >= 0) + begin
            for column, values in (("start", start), ("n", n)):
                rows[column].append(_pack_column(column, values[held]))
            rows["ids"].append(_pack_column("ids", ids[at[held]]))
        return pa.Table.from_batches([filled_batch(schema, len(frequent), phrases),
                                      filled_batch(schema, blocks.num_rows, rows)])

    return materialize(blocks.sparkSession, blocks.groupBy("part").applyInArrow(name, NAMED_COLUMNS), "phrases")


def frequent_phrases(index: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """For each length up to ``longest``, the phrases that occur ``least`` times in a language.

    ``first`` and ``last`` are the phrases without the last and the first word.
    ``heads`` and ``tails`` count the phrase's beginnings and endings of each length.
    """
    # A part then adds up what two shards hold, however many there are.
    parts, grown, places = index.count() // 2 + 1, [], None
    for length in range(1, longest + 1):
        blocks = deal_words(index, parts) if length == 1 else grow_phrases(index, places, parts)
        named = name_phrases(blocks, least)
        places = named.where("shard IS NOT NULL").select("shard", "start", "n", "ids")
        phrases = named.where("shard IS NULL").select("phrase_id", "word", "first", "last", F.col("total").alias("n"))
        if length == 1:
            lang, word = (F.regexp_extract("word", "(?s)^(.*) ([^ ]*)$", group) for group in (1, 2))
            phrases = phrases.select("phrase_id", "n", lang.alias("lang"), word.alias("word"), word.alias("phrase"),
                                     F.array("n").alias("heads"), F.array("n").alias("tails"))
        else:
            first = grown[-1].select(F.col("phrase_id").alias("first"), "lang", "phrase", "heads")
            last = grown[-1].select(F.col("phrase_id").alias("last"), F.col("word").alias("next"), "tails")
            phrases = phrases.drop("word").join(first, "first").join(last, "last").select(
                "phrase_id", "first", "last", "n", "lang", F.col("next").alias("word"),
                F.concat_ws(" ", "phrase", "next").alias("phrase"),
                F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"))
        grown.append(materialize(index.sparkSession, phrases, "frequent-phrases"))
    return grown


def rate_phrases(phrases: DataFrame, longer: DataFrame | None, length: int, covered: int) -> DataFrame:
    """Score phrases of one length by their weakest cut, without those that a longer one covers."""
    def exact(name):
        return F.col(name).cast("decimal(20,0)")

    if longer is not None:
        within = (longer.select(F.col("first").alias("phrase_id"), "n")
                  .union(longer.select("last", "n")).groupBy("phrase_id").agg(F.max("n").alias("within")))
        phrases = phrases.join(within, "phrase_id", "left").where(
            F.col("within").isNull() | (100 * exact("within") < covered * exact("n")))
    cuts = []
    for k in range(1, length):
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.floor(2_000_000 * exact("n") / (left + right))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return phrases.select("lang", "phrase", F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30,
                 covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together more than apart.

    Phrases have two to ``longest`` words, occur at least ``least`` times, and do not
    span punctuation or line ends; A-Z counts as lower case.  Cutting a phrase in two
    gives the score 2,000,000 * a / (l + r), rounded down, where ``a``, ``l`` and
    ``r`` count the phrase and its parts; the lowest cut counts, and of equal ones the
    first.  A phrase is left out if a longer one around it has ``covered`` percent of
    its count.  Returns each language's ``top`` phrases by ``rank``, with ``n`` words
    in all; ties go to the more frequent phrase, then by bytes.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count each; an empty table gives no phrases; other columns are left out.
    """
    ship_by_value(__name__)
    lang = F.coalesce(docs[lang_col].cast("string"), F.lit("und"))
    index = index_shards(docs.select(lang.alias("lang"), docs[text_col].alias("text")))
    words = index.select(F.inline(F.arrays_zip("langs", "totals"))).groupBy(F.col("langs").alias("lang")).agg(
        F.sum("totals").alias("n"))
    grown = frequent_phrases(index, longest, least)
    rated = None
    for length in range(2, longest + 1):
        own = rate_phrases(grown[length - 1], grown[length] if length < longest else None, length, covered)
        rated = own if rated is None else rated.union(own)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = rated.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
