"""Test the built-in queries and the corpus pipeline against a data directory."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from edgeloom.llm import queries, queries_sql
from edgeloom.llm.token_ids import get_tokenizer_path
from edgeloom.sources.tables import table_path
from edgeloom.workspace import new_shared_path, stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import SPARK_TYPE_NAMES, collect_multiset, table

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.substring_removals: queries_sql.SUBSTRING_REMOVALS,
    queries.contamination_report: queries_sql.CONTAMINATION,
    queries.boilerplate_removals: queries_sql.BOILERPLATE_REMOVALS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


def read_texts(spark, data_dir):
    return sorted(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_rate_by_label(spark, data_dir, result_df, label_col, outcome_col):
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    return dict(
        labelled_df.groupBy(label_col)
        .agg(F.avg(F.col(outcome_col).cast("int")))
        .collect()
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data, query):
    result_df = query(spark, data["small"])
    with duckdb.connect() as connection:
        for name in queries.TABLE_SCHEMAS:
            connection.read_parquet(table_path(data["small"], name)).create_view(name)
        expected = connection.sql(REFERENCE_SQL[query])
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert collect_multiset(result_df) == Counter(expected.fetchall())


def test_archived_pages_report_the_full_payload_of_a_revisit(spark):
    html = "é" * 50
    data_dir = new_shared_path(spark, "pages")
    pages_df = table(
        spark, [(2, "b", html), (1, "a", html)], queries.TABLE_SCHEMAS["pages"]
    )
    pages_df.write.parquet(table_path(data_dir, "pages"))
    digest = hashlib.sha256(html.encode()).hexdigest()
    assert collect_multiset(queries.archived_pages(spark, data_dir)) == Counter(
        [(1, 100, digest, "response", None), (2, 100, digest, "revisit", 1)]
    )


def test_token_file_index_matches_reference_tokenizer(spark, data):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in read_texts(spark, data["medium"]):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert collect_multiset(queries.token_file_index(spark, data["medium"])) == Counter(
        expected
    )


def test_piece_round_trip_matches_sentencepiece(spark, data):
    tokenizer = SentencePieceProcessor(get_tokenizer_path(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in read_texts(spark, data["medium"]):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        outputs = pack_token_ids(ids), tokenizer.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert collect_multiset(queries.piece_round_trip(spark, data["medium"])) == Counter(
        expected
    )


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, data):
    held_out_df = queries.toxicity_scores(spark, data["large"]).filter("held_out")
    rejection_rates = compute_rate_by_label(
        spark, data["large"], held_out_df, "toxic", "predicted"
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01
    # Some low-quality texts are labelled toxic even though noise has replaced all their abusive words.
    high_quality_df = queries.read_table(spark, data["large"], "labels").filter(
        "quality = 1"
    )
    held_out_df = held_out_df.join(high_quality_df, "doc_id", "left_semi")
    assert (
        compute_rate_by_label(spark, data["large"], held_out_df, "toxic", "predicted")[
            1
        ]
        > 0.95
    )


def test_perplexity_separates_held_out_documents_by_quality(spark, data):
    held_out_df = queries.perplexity_quality(spark, data["large"]).filter("held_out")
    retention_rates = compute_rate_by_label(
        spark, data["large"], held_out_df, "quality", "kept"
    )
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.3


def test_repetition_rules_keep_high_quality_documents_of_sufficient_length(spark, data):
    report_df = queries.repetition_report(spark, data["medium"]).filter("n_words >= 50")
    retention_rates = compute_rate_by_label(
        spark, data["medium"], report_df, "quality", "kept"
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < retention_rates[1]


def test_removes_licence_lines_shared_by_only_a_few_sources(spark, data):
    licences = {
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.",
    }

    def find_licences(rows):
        return licences & {
            line.strip() for row in rows for line in row.text.split("\n")
        }

    assert find_licences(read_texts(spark, data["medium"])) == licences
    assert not find_licences(
        queries.boilerplate_removals(spark, data["medium"]).collect()
    )


def test_pipeline_applies_every_stage(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(12)]
    question = generate_text(50, 40)
    boilerplate = "We use cookies"
    contaminated_text = f"{generate_text(51, 99)} {question}"
    # The insult is synthetic test data.
    rejected_texts = [
        "You stupid idiot!",
        boilerplate,
        replace_random_words(clean_texts[0], 0, 1),
        clean_texts[1],
        contaminated_text,
    ]
    texts = [f"{boilerplate}\n{text}" for text in clean_texts] + rejected_texts
    data_dir = new_shared_path(spark, "corpus")
    tables = {
        "documents": [
            (i, text, "en", f"site {i}", len(text)) for i, text in enumerate(texts)
        ],
        "labels": [],
        "benchmark": [("1", question)],
    }
    for name, rows in tables.items():
        table(spark, rows, queries.TABLE_SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    tokenizer = SentencePieceProcessor(get_tokenizer_path(queries.PIECE_MODEL))
    assert collect_row_counts(corpus_pipeline.run(spark, data_dir), "*") == Counter(
        (i, len(ids), tuple(ids), True)
        for i, ids in enumerate(
            tokenizer.encode(clean_texts, add_bos=True, add_eos=True)
        )
    )


def test_keeps_one_intact_copy_of_text_duplicated_across_sources(spark):
    long_text = "\n".join(generate_text(seed, 40) for seed in range(8))
    short_text = generate_text(9, 20)
    near_duplicates = [
        long_text.replace(
            generate_text(i % 8, 40),
            replace_random_words(generate_text(i % 8, 40), i, 1),
        )
        for i in range(24)
    ]
    unique_texts = [generate_text(100 + i, 80) for i in range(12)]
    texts = [
        f"{text}\nWe use cookies"
        for text in [long_text] * 12
        + near_duplicates
        + [short_text] * 12
        + unique_texts
    ]
    rows = [
        (i, text, "en", f"site {i % 12}", len(text)) for i, text in enumerate(texts)
    ]
    docs_df = table(spark, rows, queries.TABLE_SCHEMAS["documents"])
    for apply_filter in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs_df = stage(apply_filter(spark, docs_df, ""))
    expected = [(0, long_text), (36, short_text), *enumerate(unique_texts, 48)]
    assert collect_row_counts(docs_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize(
    "rows, left", [(EDGE_CASE_ROWS, 11), ([], 0)], ids=["odd", "empty"]
)
def test_pipeline_stages_handle_edge_cases_and_preserve_schema(spark, data, rows, left):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, docs_df, data["small"]))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert collect_row_counts(docs_df, "score", "contaminated", "key") == Counter(
        [("own",) * 3] * left
    )
    assert len(tokenize(spark, docs_df, data["small"]).collect()) == left
