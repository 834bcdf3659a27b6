"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Its output is materialized in the shared directory for the next stage.
Every stage except packing preserves its input columns, and all stages accept an empty table.
Extra columns, regardless of name, are passed through until packing, which ignores them. Very long
texts are processed in full by every stage; only packing splits them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from reelrank.llm.quality import fit_quality_model
from reelrank.llm.queries import (
    PACKING_TOKENIZER,
    read_corpus_table,
    read_training_labels,
)
from reelrank.llm.secret_scan import fit_scanner, extract_training_examples
from reelrank.llm.tokenizing import tokenizer_file
from reelrank.scratch import materialize, temporary_tables
from reelrank.session import build_session


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return fit_quality_model(docs, read_training_labels(spark, sf_dir)).keep(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id among near duplicates.

    Repeated rows are reduced to one copy. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text.

    The whole document is dropped because the remaining text may leak the answer. Null and empty
    texts never match, and each row is checked independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every row and recompute ``n_chars``. Null texts stay null."""
    redacted = fit_scanner(extract_training_examples(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token pieces and assign them positions in sequences.

    A null text produces a single end token.
    """
    pieces = split_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", keep_good_text),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences"
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new Parquet folder, which gets one row per sequence"
    )
    args = parser.parse_args()
    spark = build_session()
    with temporary_tables(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
