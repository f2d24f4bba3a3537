"""Offline tone scorer: a finance word lexicon over the first 512 tokens.

It stands in for a pretrained classifier (which a caller passes as a
``predict_batch_udf``); it keeps the data flow and output labels, not a
model's quality.  The word lists become two whole-word regexes, so scoring
is a row-local JVM expression with no join, shuffle or per-token lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKENS = 512
# Finance words that push the tone up.
POSITIVE_WORDS = ["beat", "beats", "boost", "bullish", "climb", "climbs", "gain", "gains",
                  "growth", "improve", "improved", "jump", "jumps", "outperform", "profit",
                  "profits", "rally", "record", "rise", "rises", "rose", "soar", "soars",
                  "strong", "surge", "surges", "upgrade", "upgraded", "win", "wins"]
# Finance words that push the tone down.
NEGATIVE_WORDS = ["bearish", "cut", "cuts", "decline", "declines", "downgrade", "downgraded",
                  "drop", "drops", "fall", "falls", "fell", "lawsuit", "loss", "losses",
                  "miss", "misses", "plunge", "plunges", "slump", "slumps", "tumble",
                  "warn", "warned", "warning", "weak", "weaker", "worst", "slowdown", "risk"]


def _whole_words(words: list[str]) -> str:
    """Regex matching any of ``words`` as a whole token."""
    return r"(?<![\p{L}\p{N}])(" + "|".join(words) + r")(?![\p{L}\p{N}])"


def lexicon_tone(text: Column, max_tokens: int = MAX_TOKENS) -> Column:
    """positive, negative or neutral from the lexicon sum over the first tokens.

    The first ``max_tokens`` letter/digit tokens are joined by spaces and the
    positive and negative words among them counted with native regex counts.
    """
    tokens = F.slice(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), 1, max_tokens)
    joined = F.array_join(tokens, " ")
    total = (F.regexp_count(joined, F.lit(_whole_words(POSITIVE_WORDS)))
             - F.regexp_count(joined, F.lit(_whole_words(NEGATIVE_WORDS))))
    return (F.when(total > 0, F.lit("positive"))
             .when(total < 0, F.lit("negative"))
             .otherwise(F.lit("neutral")))
