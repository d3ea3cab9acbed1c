"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including
extra columns of any name. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom import build_session
from edgeloom.llm import pieces, queries
from edgeloom.llm.boilerplate import WHITE_SPACE, remove_boilerplate
from edgeloom.llm.decontamination import find_contamination
from edgeloom.llm.near_duplicates import drop_near_duplicates
from edgeloom.llm.scratch import Scratch, settle
from edgeloom.llm.token_ids import get_tokenizer_path
from edgeloom.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model, which is fitted to the labels in ``sf_dir``.

    Null and empty texts get the minimum score. Duplicates are all kept or all dropped.
    """
    scored = score_toxicity(
        _wrap_row_with_inputs(docs, "text"), queries.toxicity_model(spark, docs, sf_dir)
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result.

    Duplicate documents count as one source, so their body is preserved for the deduplication stage.
    Null texts, empty texts and duplicate rows are kept, and null sources are not counted.
    ``n_chars`` is recomputed when the text changes.
    """
    cleaned = remove_boilerplate(
        _wrap_row_with_inputs(docs, "doc_id", "source", "text", blank="text")
    )
    is_changed = F.size("removed_lines") > 0
    is_all_boilerplate = is_changed & (F.btrim("text", F.lit(WHITE_SPACE)) == "")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("document.n_chars"))
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        cleaned.filter(~is_all_boilerplate)
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping each group's first.

    Duplicate rows collapse to one. A text with no words forms its own group, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicates are all kept or all dropped.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    checked = find_contamination(_wrap_row_with_inputs(docs, "text"), benchmark)
    return checked.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into one ``(doc_id, n_tokens, token_ids, lossless)`` row.

    ``lossless`` is true if the ids decode back to the text. A null or empty text produces only the
    BOS and EOS ids.
    """
    model_path = get_tokenizer_path(queries.PIECE_MODEL)
    encoded = pieces.encode(
        docs.select("doc_id", "text"), model_path, with_decoded=True
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "n_tokens", "token_ids", lossless.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))


def _wrap_row_with_inputs(
    docs: DataFrame, *input_cols: str, blank: str | None = None
) -> DataFrame:
    """Select an operator's ``input_cols`` plus the full row as a ``document`` struct.

    Nesting the row prevents the operator's output from overwriting its columns. The field named by
    ``blank`` is set to null, for stages that populate it later.
    """
    document = F.struct("*")
    if blank:
        document = document.withField(blank, F.lit(None).cast("string"))
    return docs.select(*input_cols, document.alias("document"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="where to write the ids as Parquet; must not exist yet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
