"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

A tokenizer file of the ``tokenizers`` library gives vocabulary, merge ranks and
added tokens.  Texts are normalised (NFC, lower case), cut at white space and
into words, and each word is merged with a segment tree over its adjacent pair
ranks: the root names the leftmost pair of lowest rank, and a merge changes at
most three leaves.  Words of similar length are merged side by side, one tree per
row of an array, and encoded pieces are kept in a bounded cache per worker, since
most words of a corpus repeat.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from marketweave.llm.tables import as_text, text_slices
from marketweave.operators.shipping import ship_by_value

NO_PAIR = 1 << 62
# Separators that Python's str.split takes as white space though Unicode does not.
INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from code
    point 256 on, in byte order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, cache_size: int = 1_500_000):
        with open(path, encoding="utf-8") as fh:
            self.spec = json.load(fh)
        self.cache_size = cache_size
        self._prepare()

    def __getstate__(self):
        return {"spec": self.spec, "cache_size": self.cache_size}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        model = self.spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet])
        self.final = np.array([vocab[c + suffix] for c in alphabet])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        # Merges sorted by their pair of ids, and the id that each rank makes.
        self.pair_rank = np.argsort(keys)
        self.pair_keys = keys[self.pair_rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.added = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.find_added = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        self.words = regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.added.items()}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.cache = {}

    def _ranks(self, left, right, at, size: int):
        """Value of each pair in the tree: rank first, then position; NO_PAIR if it can't merge."""
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == key, self.pair_rank[found] * size + at, NO_PAIR)

    def _merge(self, ids: np.ndarray) -> None:
        """Merge the words in the rows of ``ids`` in place; -1 marks free places.

        Each row has a segment tree of minima over its adjacent pairs.  The root
        is the leftmost pair of lowest rank; a merge changes three leaves.
        """
        words, size = ids.shape
        places = np.arange(size)
        after = np.tile(places + 1, (words, 1))
        before = np.tile(places - 1, (words, 1))
        tree = np.full((words, 2 * size), NO_PAIR)
        tree[:, size:-1] = self._ranks(ids[:, :-1], ids[:, 1:], places[:-1], size)
        width = size
        while width > 1:
            tree[:, width // 2:width] = tree[:, width:2 * width].reshape(words, -1, 2).min(2)
            width //= 2
        row = np.arange(words)
        while True:
            best = tree[row, 1]
            row, best = row[best < NO_PAIR], best[best < NO_PAIR]
            if not len(row):
                return
            i, new = best % size, self.merged[best // size]
            j = after[row, i]
            k, h = after[row, j], before[row, i]
            ids[row, i], ids[row, j], after[row, i] = new, -1, k
            inside = k < size
            before[row[inside], k[inside]] = i[inside]
            right = np.where(inside, ids[row, np.minimum(k, size - 1)], -1)
            left = np.where(h >= 0, ids[row, h], -1)
            leaf = np.stack([j, i, np.where(h >= 0, h, j)], 1) + size
            rows = row[:, None]
            tree[rows, leaf] = np.stack([np.full(len(row), NO_PAIR), self._ranks(new, right, i, size),
                                         np.where(h >= 0, self._ranks(left, new, h, size), NO_PAIR)], 1)
            while leaf[0, 0] > 1:
                leaf >>= 1
                tree[rows, leaf] = np.minimum(tree[rows, 2 * leaf], tree[rows, 2 * leaf + 1])

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, merged together in groups of similar length."""
        out, groups = [b""] * len(words), {}
        data = [w.encode() for w in words]
        for at, word in enumerate(data):
            groups.setdefault(max(1, (len(word) - 1).bit_length()), []).append(at)
        for bits, members in groups.items():
            size = 1 << bits
            step = max(1, (1 << 18) >> bits)
            for start in range(0, len(members), step):
                part = members[start:start + step]
                lengths = np.array([len(data[m]) for m in part])
                filled = np.arange(size) < lengths[:, None]
                ids = np.full((len(part), size), -1)
                codes = np.frombuffer(b"".join([data[m] for m in part]), np.uint8)
                ids[filled] = self.inner[codes]
                ids[np.arange(len(part)), lengths - 1] = self.final[codes[np.cumsum(lengths) - 1]]
                self._merge(ids)
                flat = ids[ids >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((ids >= 0).sum(1))).tolist()
                for at, start_byte, end_byte in zip(part, [0, *ends], ends):
                    out[at] = flat[start_byte:end_byte]
        return out

    def _add_pieces(self, pieces: set[str]) -> None:
        """Encode pieces that the cache lacks, and the words they consist of."""
        known = self.cache
        cut = [(p, self.words.findall(p)) for p in pieces if not p.isalpha()]
        words = {p for p in pieces if p.isalpha()}
        words = list(words.union(*[ws for _, ws in cut]).difference(known))
        known.update(zip(words, self.merge_words(words)))
        known.update([(p, b"".join([known[w] for w in ws])) for p, ws in cut])

    def _pieces(self, text: str) -> list[str]:
        """Normalised text cut at white space."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Python's lower() knows a final sigma; the vocabulary maps each letter alone.
        text = text.replace("Σ", "σ").lower()
        if any(c in text for c in INFORMATION_SEPARATORS):
            return [p for p in WHITE_SPACE.split(text) if p]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; added tokens in a text are taken as such."""
        if len(self.cache) > self.cache_size:
            self.cache.clear()
        parts, missing = [], set()
        for text in texts:
            cuts = [text]
            if any(token in text for token in self.added):
                cuts = self.find_added.split(text)
            for number, cut in enumerate(cuts):
                # Every other cut is an added token, which the pattern captures.
                pieces = [] if number % 2 else self._pieces(cut)
                ids = [self.added[cut].to_bytes(4, "little")] if number % 2 else list(map(self.cache.get, pieces))
                gaps = [i for i, known in enumerate(ids) if known is None]
                missing.update([pieces[i] for i in gaps])
                parts.append((ids, gaps, pieces, number == len(cuts) - 1))
        self._add_pieces(missing)
        out, text_ids = [], []
        for ids, gaps, pieces, ends_text in parts:
            for i in gaps:
                ids[i] = self.cache[pieces[i]]
            text_ids += ids
            if ends_text:
                out.append(b"".join(text_ids))
                text_ids = []
        return out

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of the ids: the tokens, joined by spaces."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def default_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_encoder(docs: DataFrame, path: str | None):
    """An encoder broadcast to the workers; a vocabulary file has a fixed size."""
    ship_by_value(__name__)
    return docs.sparkSession.sparkContext.broadcast(WordBpe(path or default_tokenizer()))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns per row the id, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded`` (UTF-8).  Null and empty texts give empty ids and an empty text;
    repeated rows are encoded each; other columns are left out.
    """
    encoder = shared_encoder(docs, tokenizer)

    def encode(batches):
        bpe = encoder.value
        for batch in batches:
            texts = [as_text(t) for t in batch["text"]]
            for start, end in text_slices(texts, 1_000_000):
                ids = bpe.encode(texts[start:end])
                yield pd.DataFrame({"id": batch["id"].iloc[start:end], "ids": ids,
                                    "decoded": [bpe.decode(i) for i in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return (rows.mapInPandas(encode, f"id {kind}, ids binary, decoded binary")
            .withColumnRenamed("id", id_col))
