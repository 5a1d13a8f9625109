"""Corpus jobs over a folder of tables, with the settings used in production.

Each takes (spark, data_dir), works on the whole table and returns one row
per document, page or query hit. Texts, ids and files stay with the operators
behind them; these reports carry their sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.llm.byte_tokens import byte_tokenizer
from limitwise.llm.encoding import encode_documents
from limitwise.llm.host_reputation import judge_urls
from limitwise.llm.near_duplicates import near_duplicates
from limitwise.llm.packing import pack_documents
from limitwise.llm.quality_ranking import THRESHOLD, learn_ranking, rank_documents
from limitwise.llm.quality_rules import judge_documents
from limitwise.llm.sharding import shard_documents
from limitwise.llm.tables import read_table
from limitwise.llm.token_files import read_token_files, write_token_files
from limitwise.llm.tokens import ID_BYTES, default_tokenizer
from limitwise.llm.top_k import top_k
from limitwise.llm.warc import read_archives, write_archives
from limitwise.llm.whitening import whiten
from limitwise.llm.windows import pack_windows

SHARDS = 40
END_ID = 2
WINDOW_END_ID = 1
# Embeddings are whitened in steps of 1/64, counted from an offset that keeps them positive.
WHITENING_STEPS = 64
WHITENING_OFFSET = 1_000_000


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, whose labels are kept from the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    ranking = learn_ranking(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return rank_documents(docs, ranking).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    found = top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.floor(F.octet_length("ids") / ID_BYTES).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near equal size in bytes, equal texts together."""
    return shard_documents(read_table(spark, data_dir, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the curated rules or its host's reputation."""
    return judge_urls(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    return judge_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and list where each document lies."""
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), default_tokenizer(), END_ID))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 512 to 8192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer()).withColumnRenamed("id", "doc_id")


def token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training windows of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_windows(docs, byte_tokenizer(), WINDOW_END_ID).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the records."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more; the smallest id of each is kept."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 uncorrelated components of every embedding whose entries are all finite numbers."""
    vectors = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    # Entries that a long can't hold count as its largest quarter.
    steps = F.transform("embedding", lambda c: F.least(F.greatest(F.floor(c.cast("double") * WHITENING_STEPS), F.lit(-(1 << 61))), F.lit(1 << 61)))
    integers = vectors.filter(finite).select("vec_id", F.transform(steps, lambda x: x + WHITENING_OFFSET).alias("x"))
    return whiten(integers, "vec_id", "x").select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error",
    )
