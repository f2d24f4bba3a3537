"""How the tokens of two tokenizers correspond, counted over a corpus.

A token of one tokenizer is linked to every token of the other whose bytes overlap
its own.  The links are kept as an inverted index: for each pair of ids, a bitmap of
the documents that hold it.  A first plane marks the documents, and further planes
hold, bit by bit, how often beyond once each has the pair.  Popcounts of the planes
give every pair's number of documents and of links; the same postings then carry the
pairs' scores back to their documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from marketweave.llm.byte_bpe import ByteBpe
from marketweave.llm.quality import pack, unpack
from marketweave.llm.tables import as_text, filled_batch, text_slices
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize

ID_BITS, DOC_BITS = 20, 22
# A space behind anything else begins a new token on both sides, and so does a sign behind a Latin letter.
SAFE_CUT = re.compile(r"(?<=\S)(?= )|(?<=[A-Za-zÀ-ÖØ-öø-ɏ])(?=[!-/:-@\[-`{-~])")
WINDOW_CHARS = 3_000_000
SHARD_PAIRS, GROUP_WINDOWS = 1_000_000, 16
DOC_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
PLANE_COLUMNS = "plane int, pairs binary, words binary, bits binary"


class TokenLinker:
    """Encodes texts with both tokenizers and lays their tokens side by side.

    No token spans two words, so the links of each word are worked out once and kept.
    """

    def __init__(self, byte_level: str, pieces: str, cache_size: int = 600_000):
        self.a, self.b = ByteBpe(byte_level, special_as_text=True), SentencePieceProcessor(model_file=pieces)
        self.bytes_a = self.a.token_bytes()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.length_a, self.length_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        if any(SAFE_CUT.search(self.b.id_to_piece(i).replace("▁", " ")) for i in range(len(self.bytes_b))
               if not (self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_byte(i))):
            raise ValueError("a piece spans two words, so texts cannot be linked word by word")
        self.lone_space = [self.b.piece_to_id("▁")]
        self.known, self.cache_size = {}, cache_size
        # Every id as text with what may follow it: another id of its side, the other side, the next group.
        self.names = [b"%d%c" % (i, mark) for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in b",|;"]

    def _encode(self, segments: list[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Segments with the ids of both sides, which are empty if either does not give the segment back."""
        side_a = self.a.tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        # The library puts a space before each text, so a segment without one stands behind a letter here.
        side_b = self.b.encode([s[1:] if s[0] == " " else "a" + s for s in segments], num_threads=1)
        for segment, a, b in zip(segments, side_a, side_b):
            a, data = a.ids, segment.encode()
            b = (b or self.lone_space) if segment[0] == " " else b[1:]
            if (b"".join(map(self.bytes_a.__getitem__, a)) == data
                    and b"".join(map(self.bytes_b.__getitem__, b)) == data):
                yield segment, a, b
            else:
                yield segment, [], []

    def _learn(self, segments: set[str]) -> None:
        """Link the tokens of segments: per segment its links, the text of its groups, and its first side's tokens."""
        encoded = {}
        for segment, a, b in self._encode(list(segments)):
            if a:
                encoded[segment] = a, b
            else:
                self.known[segment] = None
        if not encoded:
            return
        n_a, n_b = (np.array([len(e[side]) for e in encoded.values()]) for side in (0, 1))
        a, b = (np.array([i for e in encoded.values() for i in e[side]]) for side in (0, 1))
        # Both sides cover the same bytes, so each place where a token ends closes one link.
        ends = np.zeros(int(self.length_a[a].sum()) + 1, dtype=np.uint8)
        ends[np.cumsum(self.length_a[a])] |= 1
        ends[np.cumsum(self.length_b[b])] |= 2
        ends = ends[ends > 0]
        ends_a, ends_b, both = ends & 1 > 0, ends & 2 > 0, ends == 3
        at_a, at_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        links = (a[at_a] << ID_BITS | b[at_b]).tobytes()
        # In the text, a group's ids of the first side stand before those of the second.
        group = np.cumsum(both) - both
        group_a, group_b = group[ends_a], group[ends_b]
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a + both[ends_a]
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 3 * b + 2 * both[ends_b]
        names = list(map(self.names.__getitem__, order.tolist()))
        # The last link of a segment is that of its last token.
        link_stops = (8 * (np.flatnonzero(ends_a)[np.cumsum(n_a) - 1] + 1)).tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        for segment, i, j, k, m, n in zip(encoded, [0, *link_stops], link_stops, [0, *stops], stops, n_a.tolist()):
            self.known[segment] = links[i:j], b"".join(names[k:m]), n

    def link(self, texts: list[str]) -> tuple[dict, list[tuple]]:
        """Counts and digest of each text, and the planes of postings of all."""
        cut = [SAFE_CUT.split(" " + t) if t else [] for t in texts]
        missing = set().union(*cut).difference(self.known)
        if len(self.known) + len(missing) > self.cache_size:
            self.known = {}
            missing = set().union(*cut)
        self._learn(missing)
        links, counts, digests = [], [], []
        for segments in cut:
            found = list(map(self.known.__getitem__, segments))
            if None in found:
                found = []
            links.append(b"".join([f[0] for f in found]))
            groups = b"".join([f[1] for f in found])
            counts.append((sum([f[2] for f in found]), groups.count(b";"), len(links[-1]) // 8))
            digests.append(sha256(groups[:-1]).hexdigest() if groups else "")
        n_a, n_groups, n_links = np.array(counts).T
        rows = {"n_a": n_a, "n_b": n_links + n_groups - n_a, "n_groups": n_groups, "n_links": n_links,
                "groups_sha256": digests}
        pairs = np.frombuffer(b"".join(links), np.int64)
        return rows, postings(np.sort(pairs << DOC_BITS | np.repeat(np.arange(len(texts)), n_links)))


def postings(links: np.ndarray) -> list[tuple]:
    """Bitmap planes of sorted links: pairs, places of 64 documents each, and their bits."""
    first = np.flatnonzero(np.diff(links, prepend=-1))
    often = np.diff(first, append=len(links)) - 1
    entry, planes = links[first], []
    for plane in range(1 + int(often.max(initial=0)).bit_length()):
        held = entry if plane == 0 else entry[often >> plane - 1 & 1 > 0]
        word = held >> 6
        start = np.flatnonzero(np.diff(word, prepend=-1))
        bits = np.left_shift(np.uint64(1), (held & 63).astype(np.uint64))
        word = word[start]
        planes.append((word >> DOC_BITS - 6, word & (1 << DOC_BITS - 6) - 1,
                       np.bitwise_or.reduceat(bits, start) if len(start) else bits))
    return planes


def link_index(docs: DataFrame, linker: TokenLinker) -> DataFrame:
    """A written table with a row per document and the planes of each window of documents.

    ``row`` numbers the documents; that of a plane is the first of its window.
    """
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    # Vocabularies have a fixed size.
    shared = spark.sparkContext.broadcast(linker)
    columns = f"row long, id {kind}, {DOC_COLUMNS}, {PLANE_COLUMNS}"
    schema = to_arrow_schema(spark.createDataFrame([], columns).schema)

    def index(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [as_text(t) for t in batch["text"].to_pylist()]
            for start, end in text_slices(texts, WINDOW_CHARS):
                rows, planes = shared.value.link(texts[start:end])
                yield filled_batch(schema, end - start, rows | {
                    "row": np.arange(row, row + end - start), "id": batch["id"][start:end]})
                packed = [(pack(np.diff(p, prepend=0)), pack(w.astype(np.int32)), pack(b)) for p, w, b in planes]
                yield filled_batch(schema, len(planes), {"row": [row] * len(planes), "plane": range(len(planes))}
                              | dict(zip(("pairs", "words", "bits"), zip(*packed))))
                row += end - start

    return materialize(spark, docs.select("id", "text").mapInArrow(index, columns), "token-links")


def times(plane: int) -> int:
    """How many links a bit of this plane stands for."""
    return 1 << max(plane - 1, 0)


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair`` of ids, ``n_docs`` that hold it linked, and its ``n_links`` in all.

    Windows hold different documents, so their merged bitmaps have as many bits as
    those of the windows together.
    """
    def popcount(batches):
        for batch in batches:
            for plane, pairs, bits in zip(*(batch[c].to_pylist() for c in ("plane", "pairs", "bits"))):
                pair, n = np.cumsum(unpack(pairs)), np.bitwise_count(unpack(bits, np.uint64)).astype(np.int64)
                start = np.flatnonzero(np.diff(pair, prepend=-1))
                n = np.add.reduceat(n, start) if len(start) else n
                yield pa.RecordBatch.from_pydict({"pair": pair[start], "n_docs": n * (plane == 0),
                                                  "n_links": n * times(plane)})

    planes = index.where("plane IS NOT NULL").select("plane", "pairs", "bits")
    return (planes.mapInArrow(popcount, "pair long, n_docs long, n_links long")
            .groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")))


def _pack_scores(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("pair")
    pair, docs, best = (rows[c].to_numpy() for c in ("pair", "n_docs", "best"))
    return pa.table({"shard": rows["shard"][:1], "pairs": [pack(np.diff(pair, prepend=0))],
                     "scores": [pack(docs << 1 | best)]})


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: ``count_sum`` of its links' document counts, and ``n_best`` links to a best partner.

    Pairs are dealt to shards.  The more windows there are, the more copies each shard
    has, so that a task holds one shard and a bounded part of the postings.
    """
    best = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n_docs").alias("most"))
    scores = counts.withColumn("a", F.shiftright("pair", ID_BITS)).join(best, "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).cast("long").alias("best"))
    shards = counts.count() // SHARD_PAIRS + 1
    copies = index.where("plane = 0").count() // (GROUP_WINDOWS * shards) + 1
    model = (scores.withColumn("shard", F.pmod("pair", F.lit(shards)).cast("int")).groupBy("shard")
             .applyInArrow(_pack_scores, "shard int, pairs binary, scores binary")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def deal(batches):
        for batch in batches:
            for row, plane, *data in zip(*(c.to_pylist() for c in batch.columns)):
                pair, word, bits = np.cumsum(unpack(data[0])), unpack(data[1], np.int32), unpack(data[2], np.uint64)
                for shard in range(shards):
                    own = pair % shards == shard
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([shard], pa.int32()), "row": [row], "plane": pa.array([plane], pa.int32()),
                        "pairs": [pack(np.diff(pair[own], prepend=0))], "words": [pack(word[own])],
                        "bits": [pack(bits[own])]})

    def give_back(blocks: pa.Table, model: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("row", "count_sum", "n_best")})]
        if blocks.num_rows:
            known, score = np.cumsum(unpack(model["pairs"][0].as_py())), unpack(model["scores"][0].as_py())
        for block in blocks.to_batches(max_chunksize=1):
            pair, word, bits = (unpack(block[c][0].as_py(), t) for c, t in (
                ("pairs", np.int64), ("words", np.int32), ("bits", np.uint64)))
            entry, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            doc = (word[entry].astype(np.int64) << 6) + bit
            own = score[np.searchsorted(known, np.cumsum(pair))][entry]
            held, total = np.zeros((2, int(doc.max(initial=-1)) + 1), dtype=np.int64)
            np.add.at(total, doc, own >> 1)
            np.add.at(held, doc, own & 1)
            often = times(block["plane"][0].as_py())
            found.append(pa.table({"row": block["row"][0].as_py() + np.arange(len(total)),
                                   "count_sum": often * total, "n_best": often * held}))
        return pa.concat_tables(found)

    blocks = (index.where("plane IS NOT NULL").select("row", "plane", "pairs", "words", "bits")
              .mapInArrow(deal, f"shard int, row long, {PLANE_COLUMNS}")
              .withColumn("copy", F.pmod(F.xxhash64("row"), F.lit(copies)).cast("int")))
    parts = blocks.groupBy("shard", "copy").cogroup(model.groupBy("shard", "copy")).applyInArrow(
        give_back, "row long, count_sum long, n_best long")
    return parts.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def link_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) in every text.

    Both encode the text behind a space.  Returns the id; ``n_a`` and ``n_b`` tokens;
    ``n_groups`` that begin and end on both sides; ``n_links``; ``n_best`` links whose
    pair is in as many documents as any pair of its A id; ``count_sum`` of the links'
    document counts; and ``groups_sha256`` of the groups' ids.  Null and empty texts,
    and those that a tokenizer does not give back unchanged, have no tokens: zeros
    and an empty digest.  Repeated rows count each; other columns are left out.
    """
    ship_by_value(__name__)
    folder = os.environ.get("TOKENIZER_DIR", "")
    linker = TokenLinker(byte_level or os.path.join(folder, "byte_bpe_50k.json"),
                         pieces or os.path.join(folder, "piece_bpe_32k.model"))
    index = link_index(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), linker)
    counts = materialize(docs.sparkSession, pair_counts(index), "pair-counts")
    rows = index.where("plane IS NULL").join(document_scores(index, counts), "row", "left")
    zero = F.lit(0).cast("long")
    return rows.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                       F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
                       "groups_sha256")
