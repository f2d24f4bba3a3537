"""From landed documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last one returns the pieces of packed sequences.  Between stages the
documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.llm.content_sort import drop_copies
from marketweave.llm.language import fit_language_model, identify_languages
from marketweave.llm.packing import pack_documents
from marketweave.llm.quality import score_quality
from marketweave.llm.simhash import drop_near_duplicates
from marketweave.llm.tables import read_corpus_table
from marketweave.session import materialize

CONTENT_KEY = "__content"


def with_content_key(docs: DataFrame) -> DataFrame:
    """The documents with a key of their id, language and text, as ids may be null or repeat.

    Rows that share it are the same document, so they are judged alike.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "lang", "text")]
    return docs.withColumn(CONTENT_KEY, F.unhex(F.md5(F.concat_ws("\0", *parts))))


def good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of text labelled good."""
    keyed, labels = with_content_key(docs), read_corpus_table(spark, base, "labels")
    trusted = keyed.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi").select(CONTENT_KEY)
    rejected = score_quality(keyed, trusted, CONTENT_KEY).where("NOT kept").select(CONTENT_KEY)
    return keyed.join(rejected, CONTENT_KEY, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a letter or without a clear language.

    Where no document has a language label, all stay.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    keyed = with_content_key(docs)
    rejected = identify_languages(keyed, model, CONTENT_KEY).where("NOT accepted").select(CONTENT_KEY)
    return keyed.join(rejected, CONTENT_KEY, "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, most_bits=4)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of at most 2,048."""
    return pack_documents(docs, capacity=2048)


STAGES = [("quality", good_text), ("language", known_language), ("exact copies", exact_copies),
          ("near copies", near_copies), ("packing", packed)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return docs
