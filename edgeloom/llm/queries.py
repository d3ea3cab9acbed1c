"""Predefined queries over a directory of ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each query applies one operator to a full table and returns per-row results. Long outputs are
replaced with digests so that runs can be compared and audited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.llm import pieces
from edgeloom.llm.boilerplate import remove_boilerplate
from edgeloom.llm.decontamination import find_contamination
from edgeloom.llm.minhash import Similarity
from edgeloom.llm.near_duplicates import find_near_duplicates
from edgeloom.llm.perplexity import classify_quality
from edgeloom.llm.repetition import evaluate_repetition
from edgeloom.llm.scratch import settle
from edgeloom.llm.substrings import remove_repeated_substrings
from edgeloom.llm.token_files import read_token_files, write_token_files
from edgeloom.llm.token_ids import get_tokenizer_path
from edgeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from edgeloom.llm.warc import read_archives, resolve_revisits, write_archives
from edgeloom.operators.joins import broadcast_if_small
from edgeloom.sources.tables import table_path
from edgeloom.workspace import new_shared_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id STRING, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table's declared columns, casting them since stored integer types may vary."""
    raw_df = spark.read.parquet(table_path(data_dir, name))
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir`` that are not held out."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, language threshold and ``kept`` flag, using a model
    trained on the high-quality documents outside the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    positive_labels = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out()
    )
    trusted_docs = docs.join(
        broadcast_if_small(positive_labels.select("doc_id")), "doc_id", "left_semi"
    )
    return classify_quality(docs, trusted_docs).withColumn("held_out", is_held_out())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_shared_path(spark, "tokens")
    write_token_files(
        docs, path, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8, keeping the first per group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(width=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode(
        docs, get_tokenizer_path(PIECE_MODEL), packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_repetition(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when 50-byte substrings are kept only in their first document."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def boilerplate_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more sources; return the text and removed line count."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    path = new_shared_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    declared_digest = F.substring_index("payload_digest", ":", -1)
    headers = read_archives(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), declared_digest).alias("payload_digest"),
        "record_type",
    )
    return resolve_revisits(settle(headers), content="payload_bytes")
