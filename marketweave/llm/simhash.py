"""Near duplicates by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  The binary
Golay code puts a codeword within three bits of any 23-bit word, so two words
that differ in at most two bits always have a codeword within four bits of both.
Four differing bits over three segments leave either every segment with at most
two, or one segment equal and another with at most two.  Keys made of the nearby
codeword indices (three of them, or one beside an equal segment) therefore bring
all fingerprints together that may link; each pair is then compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.components import connected_components
from marketweave.llm.tables import ROW_KEY, as_text, first_rows, with_row_key
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize, task_count

# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MOST_BITS = 4


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles: a bit is set if it is in over half of their hashes."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, span = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - span + 1], ends[span - 1:]
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(
            starts[at:at + 65536].tolist(), ends[at:at + 65536].tolist())], dtype="<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(starts), bitorder="little").view("<u8")[0])


def nearby_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes, the error patterns of at most four bits that have it (-1: none)."""
    found = [[] for _ in range(2048)]
    single = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        single.append(rest)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            found[syndrome].append(sum(1 << b for b in bits))
    widest = max(map(len, found))
    return np.array([f + [-1] * (widest - len(f)) for f in found]), np.array(single)


def fuzzy_keys(prints: np.ndarray, patterns: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (position, key)."""
    parts, near = [], []
    for start, width in SEGMENTS:
        part = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = np.zeros(len(part), dtype=np.int64)
        for bit in range(width):
            syndrome ^= (part >> bit & 1) * single[bit]
        error = patterns[syndrome]
        # Twelve neighbouring bits name a codeword.
        near.append(np.where(error < 0, -1, (part[:, None] ^ error) >> 11))
        parts.append(part)
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    keys = [np.where((a < 0) | (b < 0) | (c < 0), -1, a << 24 | b << 12 | c).reshape(len(prints), -1)]
    for equal in range(3):
        for fuzzy in range(3):
            if equal != fuzzy:
                kind = 1 + 3 * equal + fuzzy
                keys.append(np.where(near[fuzzy] < 0, -1, kind << 36 | parts[equal][:, None] << 12 | near[fuzzy]))
    keys = np.concatenate(keys, axis=1)
    at, column = np.nonzero(keys >= 0)
    return at, keys[at, column]


def link_bucket(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members of a bucket within ``most_bits``, without listing all pairs."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            close = np.bitwise_count(rest ^ one) <= most_bits
            new = rest[close]
            links += [(int(one), int(x)) for x in new]
            reached.extend(new)
            rest = rest[~close]
    return links


def _links(batches, most_bits: int):
    """Links within the buckets of a partition sorted by key."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key = held["key"].to_numpy()
        open_from = int(np.searchsorted(key, key[-1]))
        yield _bucket_links(held.iloc[:open_from], most_bits)
        held = held.iloc[open_from:].reset_index(drop=True)
    if held is not None:
        yield _bucket_links(held, most_bits)


def _bucket_links(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    key, prints = rows["key"].to_numpy(), rows["print"].to_numpy().astype(np.int64).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.array([], dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(key)])
    two = starts[sizes == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits]
    pairs = [np.stack([prints[two], prints[two + 1]], 1)]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        if found := link_bucket(prints[start:start + size], most_bits):
            pairs.append(np.array(found, dtype=np.uint64))
    pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``print`` values within ``most_bits`` bits."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the segments find links of at most {MOST_BITS} bits")
    patterns, single = nearby_patterns()

    def spread(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch["print"].to_numpy()[at:at + 2000]
                row, key = fuzzy_keys(part.view(np.uint64), patterns, single)
                yield pd.DataFrame({"key": key, "print": part[row]})

    # Few bytes become many keys, so the fingerprints are spread over all tasks first.
    keyed = prints.repartition(task_count(prints.sparkSession)).mapInPandas(spread, "key long, print long")
    buckets = keyed.repartition(task_count(prints.sparkSession), "key").sortWithinPartitions("key")
    return buckets.mapInPandas(lambda b: _links(b, most_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per document: its id, ``fingerprint`` (16 hexadecimal
    digits), ``component_id``, the smallest id reachable, and ``group_size``,
    the number of documents that share it.  Texts of fewer
    words than a shingle are hashed whole; null, empty and blank texts have
    fingerprint zero and link like any other.  Other columns are left out.
    """
    ship_by_value(__name__)
    spark = docs.sparkSession

    def prints(batches):
        for batch in batches:
            values = [fingerprint(as_text(t), shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "print": np.array(values, dtype=np.uint64).view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    marked = materialize(spark, rows.mapInPandas(prints, f"id {kind}, print long")
                         .withColumn("part", F.spark_partition_id()), "fingerprints")
    parts = marked.groupBy("print", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = parts.groupBy("print").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    links = materialize(spark, fingerprint_links(first.select("print"), most_bits), "fingerprint-links")
    groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "print", "component": "group"})
    # Components are labelled by fingerprint; their smallest document id follows.
    grouped = first.join(groups, "print")
    lowest = grouped.groupBy("group").agg(F.min("first").alias("lowest"), F.sum("n").alias("size"))
    labels = materialize(spark, grouped.join(lowest, "group").select("print", "lowest", "size"), "fingerprint-groups")
    own = first.join(labels, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"),
                                                     F.coalesce("size", "n").alias("group_size"))
    # Labels go to each part that holds the fingerprint, so a large group of copies is joined in as many tasks.
    spread = parts.select("print", "part").join(own, "print")
    return marked.join(spread, ["print", "part"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id", "group_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, all columns kept.

    It is the row with the smallest id; rows with an id stay before those without,
    and ids may repeat.
    """
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(keyed, ROW_KEY, text_col, shingle_words, most_bits)
    # Most documents are alone in their group; only the others need their ids.
    copies = (groups.where("group_size > 1").select(ROW_KEY, "component_id")
              .join(keyed.select(ROW_KEY, keyed[id_col].alias("id")), ROW_KEY))
    dropped = copies.select(ROW_KEY).join(first_rows(copies, "component_id"), ROW_KEY, "left_anti")
    return keyed.join(dropped, ROW_KEY, "left_anti").select(*docs.columns)
