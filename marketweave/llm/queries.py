"""The corpus operators applied to the corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.llm.byte_bpe import count_tokens
from marketweave.llm.content_sort import content_groups
from marketweave.llm.language import fit_language_model, identify_languages
from marketweave.llm.packing import pack_documents
from marketweave.llm.phrases import mine_phrases
from marketweave.llm.quality import score_quality
from marketweave.llm.simhash import near_duplicate_groups
from marketweave.llm.tables import read_corpus_table
from marketweave.llm.token_links import link_tokens
from marketweave.llm.toxicity import fit_toxicity_model, score_toxicity
from marketweave.llm.vector_search import exact_top_k
from marketweave.llm.warc import archive_pages, read_members, record_page
from marketweave.llm.word_bpe import encode_texts


def _fold(folds: int):
    """A fold of the documents that depends on their id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    ids = encode_texts(read_corpus_table(spark, base, "documents"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2,048 tokens, with a checksum of each piece."""
    pieces = pack_documents(read_corpus_table(spark, base, "documents"), capacity=2048)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal documents; the row with the largest id of each group stays."""
    return content_groups(read_corpus_table(spark, base, "documents"), keep="max")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus_table(spark, base, "documents"), shingle_words=4, most_bits=4)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_corpus_table(spark, base, "embeddings")
    return exact_top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to web archives and read back: payload size, digest and record type."""
    records = read_members(archive_pages(read_corpus_table(spark, base, "pages"), least_bytes=1000))
    return records.select(record_page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", record_page("refers_to").cast("long").alias("refers_to"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    docs = read_corpus_table(spark, base, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    return identify_languages(docs, model).withColumn("held_out", _fold(4) == 2)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it stays."""
    labels = read_corpus_table(spark, base, "labels")
    return score_quality(read_corpus_table(spark, base, "documents"), labels.where("quality = 1"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    docs = read_corpus_table(spark, base, "documents")
    model = fit_toxicity_model(docs, read_corpus_table(spark, base, "labels").where(_fold(3) != 1))
    return score_toxicity(docs, model).withColumn("held_out", _fold(3) == 1)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_corpus_table(spark, base, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def linked_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return link_tokens(read_corpus_table(spark, base, "documents"))


def frequent_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_corpus_table(spark, base, "documents"))
