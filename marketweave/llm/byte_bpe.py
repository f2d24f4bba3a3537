"""Token counts and ids under a byte-level vocabulary, merging as little as possible.

Texts are cut into pieces (a word with the space before it, a number, a run of
signs), and each piece is merged by itself.  Most pieces of a corpus are whole
entries of the vocabulary.  Which entries come out as a single token is proven once,
before any text is read; pieces that match one of them are counted directly, and
only the rest is merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketweave.llm.tables import as_text
from marketweave.llm.word_bpe import byte_alphabet
from marketweave.operators.shipping import ship_by_value

# The split pattern of byte-level vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space behind anything else always begins a new piece, so long texts are cut there.
SAFE_CUT = re.compile(r"\S(?= )")
PART_CHARS = 1_000_000


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """A long text in parts of about ``size`` characters whose pieces are those of the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class ByteBpe:
    """Ids of pieces and texts, as little-endian unsigned 32-bit integers.

    With ``special_as_text`` the strings of special tokens are ordinary text;
    otherwise they stand for their tokens, as the ``tokenizers`` library has it.
    """

    def __init__(self, path: str, special_as_text: bool = False, cache_size: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special_as_text, self.cache_size = special_as_text, cache_size
        self.whole = self._whole_tokens()
        self._prepare()

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("tokenizer", "special_as_text", "cache_size", "whole")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self.tokenizer.encode_special_tokens = self.special_as_text
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = dict(self.whole)
        self.agreed, self.disputed = set(), set()

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        names = {i: t for t, i in self.tokenizer.get_vocab().items()}
        return [bytes(map(byte_of.__getitem__, names[i])) for i in range(max(names) + 1)]

    def _whole_tokens(self) -> dict[str, bytes]:
        """The entries of the vocabulary that, as a text of their own, come out as one token."""
        found = {}
        for token in self.token_bytes():
            try:
                text = token.decode()
            except UnicodeDecodeError:
                continue  # part of a character: never a piece
            if len(ids := self._ids(text)) == 4:
                found[text] = ids
        return found

    def _cut_alike(self, text: str) -> bool:
        """Whether the pattern and the library agree on every character of the text.

        Their Unicode tables differ in a few characters, which are tried out the
        first time that they occur.
        """
        if text.isascii():
            return True
        chars = set(text)
        for c in chars - self.agreed - self.disputed:
            trial = f"a{c}a1{c}1!{c}! {c} "
            cuts = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(trial)]
            same = cuts == [m.span() for m in PIECE.finditer(trial)]
            (self.agreed if same else self.disputed).add(c)
        return chars.isdisjoint(self.disputed)

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of a text; None if only the library cuts it right."""
        if not self.special_as_text and any(t in text for t in self.added) or not self._cut_alike(text):
            return None
        return PIECE.findall(text)

    def learn(self, pieces: list[str]) -> None:
        """Merge those pieces that are neither whole tokens nor known from before."""
        missing = set(pieces).difference(self.known)
        if len(self.known) + len(missing) > self.cache_size + len(self.whole):
            self.known = dict(self.whole)
            missing = set(pieces).difference(self.known)
        self.known.update(zip(missing, map(self._ids, missing)))

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        total = 0
        for part in [text] if len(text) <= PART_CHARS else text_parts(text):
            if (pieces := self.pieces(part)) is None:
                return len(self._ids(text)) // 4
            self.learn(pieces)
            total += sum(map(len, map(self.known.__getitem__, pieces))) // 4
        return total

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if (pieces := self.pieces(text)) is None:
            return self._ids(text)
        self.learn(pieces)
        return b"".join(map(self.known.__getitem__, pieces))


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """Number of UTF-8 bytes and of tokens of every whole text.

    Returns the id, ``n_bytes`` and ``n_tokens``.  Strings of special tokens inside
    a text count as those tokens.  Null and empty texts have none of either;
    repeated rows are counted each; other columns are left out.
    """
    ship_by_value(__name__)
    # A vocabulary file has a fixed size, and so has what is proven from it.
    encoder = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer or default_vocabulary()))

    def count(batches):
        for batch in batches:
            texts = [as_text(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(t.encode()) for t in texts],
                                "n_tokens": [encoder.value.count(t) for t in texts]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
