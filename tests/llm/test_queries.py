"""Tests for the named corpus queries, run against the sample tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from reelrank.llm import queries, queries_sql
from reelrank.llm.labelled import held_out
from reelrank.sources.tables import table_path
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_secret_scan import PATTERNS
from tests.llm.test_tokens import BYTE_FILE, encode_text, check_sequence_lengths

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS_SQL,
    queries.archived_pages: queries_sql.PAGE_RECORDS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(data_dir) -> dict:
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    ("query", "column", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.6),
    ],
)
def test_classifier_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, texts, query, column, least_recall
):
    scored_rows = collect_sorted_rows(query(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", column)
    assert {row[0] for row in scored_rows} == texts.keys()
    for label in (0, 1):
        predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= least_recall

    flipped_label = when(held_out(), 1 - col(column)).otherwise(col(column))
    flipped_df = queries.read_corpus_table(spark, data_dir, "labels").withColumn(
        column, flipped_label
    )
    flipped_df.write.parquet(table_path(tmp_path, "labels"))
    Path(table_path(tmp_path, "documents")).symlink_to(
        table_path(data_dir, "documents")
    )
    assert_same_rows(query(spark, str(tmp_path)), scored_rows)


def test_toxicity_recall_reaches_90_percent_with_more_labels(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels = read_column_by_id(larger_data_dir, "labels", "toxic")
    scored_rows = collect_sorted_rows(
        queries.toxicity_scores(spark, larger_data_dir).filter("held_out")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [row[3] for row in scored_rows if labels.get(row[0]) == label]
        assert np.mean(np.equal(predictions, label)) >= min_recall


def test_secret_findings_match_reference_regexes(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans_by_kind = [
            [
                (kind, *m.span())
                for m in pattern.finditer(text)
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in PATTERNS
        ]
        spans = sorted(
            (span for spans in spans_by_kind for span in spans),
            key=lambda span: span[1],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind), digest, serialized_spans))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, data_dir), expected)


def test_deduplicates_repeated_50_word_spans_without_false_positives(
    spark, data_dir, texts
):
    def find_docs_sharing_ngrams(n: int) -> list[set]:
        doc_ids_by_ngram = {}
        for doc_id, text in texts.items():
            words = text.lower().split()
            for start in range(len(words) - n + 1):
                doc_ids_by_ngram.setdefault(
                    hash(tuple(words[start : start + n])), set()
                ).add(doc_id)
        return [ids for ids in doc_ids_by_ngram.values() if len(ids) > 1]

    result = queries.texts_without_repeats(spark, data_dir).collect()
    duplicate_ids = set().union(
        *(ids - {min(ids)} for ids in find_docs_sharing_ngrams(50))
    )
    assert duplicate_ids and duplicate_ids <= {
        row.doc_id for row in result if row.n_removed_chars
    }
    assert {row.doc_id for row in result if row.has_repeats} <= set().union(
        *find_docs_sharing_ngrams(20)
    )


def test_paragraph_token_counts_sum_to_document_totals(spark, data_dir, texts):
    counts_df = (
        queries.paragraph_token_counts(spark, data_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    expected = [
        (doc_id, len(encode_text(text, BYTE_FILE))) for doc_id, text in texts.items()
    ]
    assert_same_rows(counts_df, expected)


def test_packed_pieces_match_tokenizer_output_and_fill_sequences(
    spark, data_dir, texts
):
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*encode_text(text).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            expected.append((doc_id, start, zlib.crc32(ids[start : start + 2048])))
    assert_same_rows(packed_df.select("doc_id", "start", "ids_crc32"), expected)
    sequence_lengths = check_sequence_lengths(packed_df, 2048)
    assert sum(sequence_lengths) > 0.995 * 2048 * len(sequence_lengths)


def test_nearest_vectors_meets_recall_target(spark, data_dir):
    vectors = read_column_by_id(data_dir, "embeddings", "embedding")
    exact = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_rows(queries.nearest_vectors(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
