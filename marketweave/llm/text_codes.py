"""Texts as arrays of code points, for character work on many texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np


@dataclass
class Window:
    """Consecutive parts of texts: their code points behind each other, each with ``ahead`` more.

    ``owner`` names the text of each part, ``start`` where the part begins.
    """

    codes: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    ahead: int

    def counted(self) -> np.ndarray:
        """False at the places behind each part, which belong to the next one."""
        own = np.ones(len(self.codes), dtype=bool)
        ends = np.r_[self.start[1:], len(self.codes)]
        own[(ends[:, None] - np.arange(1, self.ahead + 1)).ravel()] = False
        return own

    def add_up(self, values: np.ndarray, total: np.ndarray) -> None:
        """Add the values of each place to the texts' totals."""
        np.add.at(total, self.owner, np.add.reduceat(values, self.start, axis=0, dtype=total.dtype))


def windows(texts: list[str], before: str = "", behind: str = "", max_chars: int = 1_000_000) -> Iterator[Window]:
    """Cover whole texts by windows of bounded size; a long text spans several.

    ``before`` and ``behind`` frame each text, so that every place of a text
    begins a group of one character more than they have together.
    """
    ahead = len(before) + len(behind)
    parts, owner, size = [], [], 0
    for at, text in enumerate(texts):
        framed = before + text + behind
        for first in range(0, len(text), max_chars):
            part = framed[first:min(first + max_chars, len(text)) + ahead]
            if parts and size + len(part) > max_chars:
                yield _window(parts, owner, ahead)
                parts, owner, size = [], [], 0
            parts.append(part)
            owner.append(at)
            size += len(part)
    if parts:
        yield _window(parts, owner, ahead)


def _window(parts: list[str], owner: list[int], ahead: int) -> Window:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return Window(codes, np.array(owner), np.r_[0, np.cumsum([len(p) for p in parts])[:-1]], ahead)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])
