"""Labelled training data for document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from reelrank.llm.batches import select_id_and_text
from reelrank.llm.tables import bounded_sample

MAX_EXAMPLES = 200_000


def held_out(num_folds: int = 5) -> Column:
    """Flag one in ``num_folds`` documents as held out for evaluation, by a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    most_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``label, text`` for a sample of at most ``most_examples`` labelled documents.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. The sample is
    drawn from the labels and broadcast, so the corpus is scanned without a shuffle.
    """
    raw_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
    )
    doc_labels = raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = doc_labels.filter("label = highest").drop("highest")
    sample = bounded_sample(consistent_labels, "doc_id", most_examples)
    return (
        select_id_and_text(docs)
        .join(broadcast(sample), "doc_id")
        .select("label", "text")
    )
