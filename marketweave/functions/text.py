"""Text measures used by the datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace only: a no-break space or vertical tab does not split.
ASCII_SPACE_RUN = r"[ \t\n\f\r]+"
TOKEN = r"[^ \t\n\r\f]+"


def word_count(col: Column) -> Column:
    """Pieces after splitting on whitespace runs, empty edge pieces counted."""
    return F.size(F.split(col, ASCII_SPACE_RUN, -1)).cast("long")


def whitespace_tokens(col: Column) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(col, F.lit(TOKEN), 0)



# Unicode white space, spelled out so the same class works in Java and RE2.
UNICODE_SPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
VISIBLE_CHAR = f"[^{UNICODE_SPACE}]"


def has_visible_text(col: Column) -> Column:
    """True when the text has a character that is not Unicode white space."""
    return col.rlike(VISIBLE_CHAR)


def not_blank(col: Column) -> Column:
    """Non-null text with at least one character that is not white space."""
    return col.isNotNull() & col.rlike(VISIBLE_CHAR)


def split_labels(col: Column) -> Column:
    """Comma-joined labels back to a list."""
    return F.split(col, ",")
