"""Pack tokenised documents into training sequences of balanced cost and no padding.

Attention makes a long piece dearer than several short ones of the same total
length.  Pieces are therefore dealt in descending length, each to the sequence
of lowest estimated cost that still has room for it, and only a piece that fits
nowhere is cut.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketweave.llm.tables import as_text, text_slices
from marketweave.llm.word_bpe import shared_encoder
from marketweave.operators.shipping import ship_by_value

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sequence lengths that hold ``tokens`` exactly: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], capacity: int, model_width: int) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of these token counts to sequences.

    Returns (document, start, length, sequence, offset) per piece.  The cost of
    a piece of n tokens is n * (6 * model_width + n): the linear layers' share
    and the attention within the piece.
    """
    free = np.array(sequence_sizes(sum(lengths), capacity), dtype=np.int64)
    size, cost, out = free.copy(), np.zeros(len(free)), []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        out.append((doc, start, length, sequence, int(size[sequence] - free[sequence])))
        free[sequence] -= length
        cost[sequence] += length * (6.0 * model_width + length)

    waiting, full = [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            put(doc, start, capacity, full)
            full += 1
        if length % capacity:
            waiting.append((-(length % capacity), doc, length - length % capacity))
    heapq.heapify(waiting)
    while waiting:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        room = free >= length
        if room.any():
            put(doc, start, length, int(np.argmin(np.where(room, cost, np.inf))))
        else:
            widest = int(np.argmax(free))
            taken = int(free[widest])
            put(doc, start, taken, widest)
            heapq.heappush(waiting, (taken - length, doc, start + taken))
    return out


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   end_id: int = 1, model_width: int = 4096, window_chars: int = 4_000_000,
                   tokenizer: str | None = None) -> DataFrame:
    """Cut every document's token ids, with ``end_id`` behind them, into packed pieces.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  Each window of about ``window_chars``
    characters fills its own sequences to the last place: all hold ``capacity``
    tokens but the last few, whose lengths are powers of two.  Null and empty
    texts are documents of the end id alone, repeated rows are packed each, and
    an empty table gives no pieces.  Other columns are left out.
    """
    ship_by_value(__name__)
    encoder = shared_encoder(docs, tokenizer)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [as_text(t) for t in batch["text"]]
            for first, last in text_slices(texts, window_chars):
                ids = [i + end for i in encoder.value.encode(texts[first:last])]
                pieces = balance([len(i) // 4 for i in ids], capacity, model_width)
                doc, start, length, seq, offset = map(np.array, zip(*pieces))
                cut = [ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
                yield pd.DataFrame({"id": batch["id"].to_numpy()[first + doc], "start": start, "length": length,
                                    "ids": cut, "doc_tokens": np.array([len(i) // 4 for i in ids])[doc],
                                    "sequence_id": sequence + seq, "offset": offset})
                sequence += int(seq.max()) + 1

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(pack, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)
