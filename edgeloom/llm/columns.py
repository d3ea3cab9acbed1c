"""Document keys and helpers for joining results back to documents with any schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.joins import lookup


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, which identify exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32))


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``dfs``."""
    existing = {column.lower() for df in dfs for column in df.columns}
    name = "_added"
    while name in existing:
        name += "_"
    return name


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must be unique on its ``key`` column, onto ``docs``.

    Result columns overwrite columns of the same name. Keys in ``docs`` may be arbitrarily skewed.
    """
    result_cols = [name for name in results.columns if name != "key"]
    keyed = docs.select(key.alias(unused_column_name(docs, results)), "*").drop(
        *result_cols
    )
    doc_cols = keyed.columns[1:]
    renamed = keyed.toDF("key", *(f"_{position}" for position in range(len(doc_cols))))
    return (
        lookup(renamed, results, "key", how).drop("key").toDF(*doc_cols, *result_cols)
    )
