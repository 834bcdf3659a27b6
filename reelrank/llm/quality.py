"""Text quality classifier: kernel ridge regression on document statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only
sums of outer products, which are aggregated across tasks. Isotonic regression on out-of-fold scores
calibrates the ridge score to a probability.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, stddev_pop, xxhash64

from reelrank.llm.batches import map_batches, map_groups, map_text_column, segment_sums
from reelrank.llm.labelled import MAX_EXAMPLES, sample_labelled_texts
from reelrank.llm.words import (
    RollingHasher,
    TokenizedTexts,
    count_distinct_per_segment,
    get_shingle_spans,
)
from reelrank.models.arrays import pack_lists, to_matrix
from reelrank.scratch import materialize_measured

QUALITY_THRESHOLD = 0.3
# The fraction of a text's bytes in each of these classes is used as a statistic.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "shouts": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
STATISTIC_NAMES = (
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "stuttered_words",
    "repeated_trigrams",
    *CHARACTER_CLASSES,
)
MIN_STDDEV = 0.02
NUM_FOLDS = 4
ROWS_PER_TASK = 10_000
SCORE_STEPS = 500
EQUATIONS_SCHEMA = pa.schema({"fold": pa.int64(), "sums": pa.list_(pa.float64())})
SCORES_SCHEMA = pa.schema({"step": pa.int64(), "label": pa.int32()})


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> "FourierFeatures":
        """Sample ``count`` features for a kernel with the given bandwidth for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve mapping ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that a whole text is high quality. Null, empty or blank scores 0."""
        return map_text_column(self._score, pa.float64(), column)

    def keep(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, keeping all columns. Ids are not used."""
        return docs.filter(self.score() >= threshold)

    def _score(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        scores = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )
        return pa.array(np.where(statistics[:, 0] > 0, scores.round(9), 0.0))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    feature_count: int = 384,
    kernel_width: float = 4.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit a model of the ``quality`` label on at most ``most_examples`` labelled documents.

    ``kernel_width`` is in standard deviations of each statistic. Examples are deduplicated, and
    texts without words are dropped. With no training examples, texts score 0.5.
    """
    examples, count, stddevs = _prepare_examples(
        sample_labelled_texts(docs, labels, "quality", most_examples)
    )
    features = FourierFeatures.draw(kernel_width * stddevs, feature_count, seed)
    if not count:
        return QualityModel(
            features, np.zeros(feature_count + 1), np.zeros(1), np.full(1, 0.5)
        )
    sums = _compute_normal_equations(examples, count, features)
    total = sums.sum(axis=0)
    fold_weights = np.array([_solve(total - fold_sums, ridge) for fold_sums in sums])
    score_batches = partial(_score_out_of_fold, features=features, weights=fold_weights)
    score_bins = map_batches(examples, score_batches, SCORES_SCHEMA).groupBy("step")
    score_bins = score_bins.agg(F.sum("label"), F.count("*")).collect()
    knots, probabilities = fit_isotonic_curve(sorted(score_bins))
    return QualityModel(
        features, _solve(total, ridge), knots / SCORE_STEPS, probabilities
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with columns in ``STATISTIC_NAMES`` order.

    Ratios are square-root transformed to spread out small values.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashed()
    lengths = words.ends - words.starts
    bounds = words.bounds
    *trigrams, trigram_bounds = get_shingle_spans(bounds[:-1], words.counts, 3)
    trigrams = count_distinct_per_segment(
        RollingHasher(hashes)(*trigrams), trigram_bounds
    )
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[bounds] = False
    class_lookup = bytearray(256)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        for byte in characters.encode():
            class_lookup[byte] = class_id
    byte_classes = np.frombuffer(words.raw.translate(class_lookup), np.uint8)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(np.diff(words.byte_bounds), 1)
    ratios = [
        segment_sums(lengths <= 3, bounds) / word_counts,
        count_distinct_per_segment(hashes, bounds) / word_counts,
        segment_sums(repeats_previous[:-1], bounds) / word_counts,
        1 - trigrams / np.maximum(np.diff(trigram_bounds), 1),
    ]
    for class_id in range(1, len(CHARACTER_CLASSES) + 1):
        positions = np.flatnonzero(byte_classes == class_id)
        ratios.append(
            np.diff(np.searchsorted(positions, words.byte_bounds)) / byte_counts
        )
    log_sizes = np.log1p([words.counts, segment_sums(lengths, bounds) / word_counts])
    return np.column_stack([*log_sizes, *np.sqrt(ratios)])


def fit_isotonic_curve(score_bins: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on sorted ``(score, positives, count)`` bins.

    Returns each pool's mean score and positive rate; both are non-decreasing.
    """
    pools = []
    for score, positives, counts in score_bins:
        pool = np.array([score * counts, positives, counts], float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _prepare_examples(texts: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """Return the ``label, statistics, draw`` examples, their count and each statistic's stddev."""

    def compute_statistic_lists(batch: pa.Array) -> pa.Array:
        return pack_lists(
            np.full(len(batch), len(STATISTIC_NAMES)),
            compute_text_statistics(batch).ravel(),
        )

    statistics = col("statistics")
    non_blank = texts.filter(col("text").rlike(r"\S"))
    examples = non_blank.select(
        "label",
        map_text_column(compute_statistic_lists, pa.list_(pa.float64())).alias(
            "statistics"
        ),
    )
    examples = examples.distinct().withColumn("draw", xxhash64(statistics))
    stddevs = {
        name: stddev_pop(statistics[i]) for i, name in enumerate(STATISTIC_NAMES)
    }
    examples, metrics = materialize_measured(examples, count=F.count("*"), **stddevs)
    stddevs = np.array([metrics[name] or 0.0 for name in STATISTIC_NAMES])
    return examples, metrics["count"], np.maximum(stddevs, MIN_STDDEV)


def _compute_normal_equations(
    examples: DataFrame, count: int, features: FourierFeatures
) -> np.ndarray:
    """Return ``Z.T @ Z`` for each fold's design matrix ``Z``, with ``Z.T @ y`` as a last column."""

    def compute_partial_sums(batch: pa.RecordBatch) -> tuple:
        design = features(to_matrix(batch["statistics"], len(STATISTIC_NAMES)))
        sums = design.T @ np.column_stack([design, batch["label"]])
        return [batch["part"][0].as_py() % NUM_FOLDS], [sums.ravel()]

    def merge_partial_sums(batch: pa.RecordBatch) -> tuple:
        return batch["fold"][:1], [
            to_matrix(batch["sums"], dim * (dim + 1)).sum(axis=0)
        ]

    dim = len(features.phases) + 1
    num_partitions = NUM_FOLDS * math.ceil(count / NUM_FOLDS / ROWS_PER_TASK)
    partitioned = examples.withColumn(
        "part", pmod("draw", lit(num_partitions))
    ).repartition(num_partitions, "part")
    partial_sums = map_groups(
        partitioned, ["part"], compute_partial_sums, EQUATIONS_SCHEMA
    )
    folds = map_groups(
        partial_sums, ["fold"], merge_partial_sums, EQUATIONS_SCHEMA
    ).toArrow()
    sums = np.zeros((NUM_FOLDS, dim * (dim + 1)))
    sums[folds["fold"].to_numpy()] = to_matrix(folds["sums"], dim * (dim + 1))
    return sums.reshape(NUM_FOLDS, dim, dim + 1)


def _solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    penalties = np.append(np.full(len(sums) - 1, ridge), 1e-9)
    return np.linalg.solve(sums[:, :-1] + np.diag(penalties), sums[:, -1])


def _score_out_of_fold(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, weights: np.ndarray
) -> Iterator[tuple]:
    """Yield each example's binned score and label, using the weights fitted without its fold."""
    for batch in batches:
        scores = (
            features(to_matrix(batch["statistics"], len(STATISTIC_NAMES))) @ weights.T
        )
        oof_scores = scores[np.arange(len(batch)), batch["draw"].to_numpy() % NUM_FOLDS]
        yield np.rint(oof_scores.clip(-1, 2) * SCORE_STEPS).astype(np.int64), batch[
            "label"
        ]
