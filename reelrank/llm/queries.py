"""Named corpus queries: functions of ``(spark, data_dir)`` over ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from reelrank.llm import warc
from reelrank.llm.alignment import (
    COUNTS,
    align_tokens,
    count_links,
    compute_link_support,
)
from reelrank.llm.batches import text_or_empty
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.labelled import held_out
from reelrank.llm.near_duplicates import find_near_duplicates
from reelrank.llm.neighbours import PermutationIndex
from reelrank.llm.packing import split_into_pieces, pack_pieces
from reelrank.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.secret_scan import RULES, fit_scanner, extract_training_examples
from reelrank.llm.sharding import assign_shards, text_size
from reelrank.llm.token_counts import count_tokens, paragraph_sections
from reelrank.llm.tokenizing import tokenizer_file
from reelrank.llm.toxicity import fit_toxicity_model
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TRAINING_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding those held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return _predict_with_threshold(docs, model.score(), QUALITY_THRESHOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanner = fit_scanner(extract_training_examples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return docs.select("doc_id", scanner.findings().alias("findings")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages from each document that also occur in an earlier document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, broken down by heading and paragraph."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, paragraph_sections(), tokenizer_file(COUNTING_TOKENIZER))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its prediction at a 0.5 threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _predict_with_threshold(docs, model.score(), 0.5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(vectors)
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return index.search(queries, k=20, effort=index.effort_for_recall(queries, k=20))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and describe the indexed records."""
    scratch_dir = new_scratch_path(spark)
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    warc.normalise_archives(archives, f"{scratch_dir}/seekable")
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, f"{scratch_dir}/seekable"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is the one kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in eight contiguous shards balanced by bytes.

    Only sizes and checksums are sorted; ``sharding.write_shards`` shuffles the texts as well.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    doc_sizes = materialize(docs.select("doc_id", text_size().alias("size"), checksum))
    sort_keys = [col("doc_id"), col("text_crc32")]
    return assign_shards(
        doc_sizes, TRAINING_SHARDS, order=sort_keys, size=col("size")
    ).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document and report how frequent its links are in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS), spell=True)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    link_support = compute_link_support(aligned, count_links(aligned))
    return link_support.select(
        "doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"
    )


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
