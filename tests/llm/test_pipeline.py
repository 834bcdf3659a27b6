"""Tests for the corpus pipeline stages. All texts and the password are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from reelrank.scratch import materialize
from reelrank.sources.tables import create_small_df, table_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_classifiers import LABELS_SCHEMA, junk
from tests.llm.test_tokens import encode_text

CLEAN_DOCS = [
    (doc_id, generate_text(100 + doc_id, 60 + doc_id)) for doc_id in range(150)
]
LOW_QUALITY_DOCS = [(doc_id, junk(doc_id)) for doc_id in range(200, 260)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[140][1]} One more sentence."),
]
CONTAMINATED_DOC = (302, f"{generate_text(302)} {generate_text(999, 12)}")
DOC_WITH_SECRET = (303, f"{generate_text(303, 200)} password=madeupvalue")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
            (304, None),
            CLEAN_DOCS[1],
        ],
    )
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": create_small_df(spark, labels, LABELS_SCHEMA),
        "benchmark": create_small_df(
            spark, [(1, generate_text(999, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return str(corpus_dir)


def test_pipeline_packs_only_clean_documents_with_secrets_redacted(spark, corpus):
    expected_docs = [
        *CLEAN_DOCS,
        (303, DOC_WITH_SECRET[1].replace("madeupvalue", "[REDACTED]")),
    ]
    expected = [
        (row[0], np.array([*encode_text(row[1]).ids, 0], "<u4").tobytes())
        for row in expected_docs
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus).select("doc_id", "ids"), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, DOC_WITH_SECRET]).withColumn(
        "n_chars", length("text")
    )
    result_df = materialize(stage(spark, docs_df, corpus))
    assert stage(spark, docs_df.limit(0), corpus).isEmpty()
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS) + 1
        return
    expected = {
        "quality": [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
        + [DOC_WITH_SECRET],
        "near_dedup": [*dict.fromkeys(EDGE_CASE_ROWS), DOC_WITH_SECRET],
        "decontamination": [*EDGE_CASE_ROWS, DOC_WITH_SECRET],
        "secrets": [
            *EDGE_CASE_ROWS,
            (303, DOC_WITH_SECRET[1].replace("madeupvalue", "[REDACTED]")),
        ],
    }
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.drop("n_chars"), documents(spark, expected[name]))
    assert result_df.filter("n_chars != length(text)").isEmpty()
