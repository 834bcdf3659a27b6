"""Tests for the quality and toxicity classifiers. All junk and abusive texts are synthetic."""

import random
import zlib
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import quality
from reelrank.llm.labelled import held_out, sample_labelled_texts
from reelrank.llm.quality import (
    STATISTIC_NAMES,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from reelrank.llm.toxicity import ToxicityModel, fit_toxicity_model
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BLANK_TEXTS = [text for _, text in EDGE_CASE_ROWS if not (text or "").strip()]


def junk(seed: int) -> str:
    tokens = words(seed, 60 + seed % 90)
    repetitive_text = " ".join(word for word in tokens[:8] for _ in range(15))
    return [" | ".join(tokens), "!! ".join(tokens).upper(), repetitive_text][seed % 3]


def abusive(seed: int) -> str:
    tokens = generate_text(seed, 100 + seed % 200).split(" ")
    tokens[5::40] = [("snarfle", "grobnik")[i % 2] for i in range(len(tokens[5::40]))]
    return " ".join(tokens)


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in sorted(collect_sorted_rows(scored_df))]


def test_holdout_selects_one_fifth_of_ids_by_crc32(spark):
    ids_df = spark.range(-20, 20).toDF("doc_id")
    expected = [(n, zlib.crc32(str(n).encode()) % 5 == 0) for n in range(-20, 20)]
    assert_same_rows(ids_df.select("doc_id", held_out()), expected)


def test_sampling_drops_invalid_or_conflicting_labels_and_limits_size(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(50)])
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
        (2, None, 0),
        (3, 7, 0),
        (None, 1, 0),
    ]
    assert collect_sorted_rows(
        sample_labelled_texts(
            docs, create_small_df(spark, label_rows, LABELS_SCHEMA), "quality"
        )
    ) == [(1, "0")]
    all_labels_df = create_small_df(
        spark, [(doc_id, 1, 0) for doc_id in range(50)], LABELS_SCHEMA
    )
    assert (
        sample_labelled_texts(docs, all_labels_df, "quality", most_examples=7).count()
        == 7
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0, 0, 2), (1, 1, 1), (2, 1, 3), (3, 0, 1), (9, 4, 4)]
    )
    assert (knots.tolist(), probabilities.tolist()) == (
        [0.0, 2.0, 9.0],
        [0.0, 0.4, 1.0],
    )


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["go", "go GO go go | now5!\n"]))[1],
        )
    )
    log_sizes = [stats.pop("log_words"), stats.pop("word_length")]
    assert np.expm1(log_sizes) == pytest.approx([6, 14 / 6])
    expected_ratios = [
        5 / 6,
        3 / 6,
        3 / 6,
        1 / 4,
        2 / 20,
        1 / 20,
        0,
        1 / 20,
        1 / 20,
        1 / 20,
    ]
    assert np.square(list(stats.values())) == pytest.approx(expected_ratios)


def test_quality_model_generalizes_and_scores_edge_cases(spark):
    rows = [(n, generate_text(n, 40 + n) if n % 4 else junk(n)) for n in range(400)]
    labels = [(n, int(n % 4 > 0), None) for n in range(400)] + [(-1, 1, 0), (-2, 1, 0)]
    model = fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    unseen_texts = [generate_text(n, n - 950) for n in range(1000, 1040)] + [
        junk(n) for n in range(1000, 1040)
    ]
    scores = score_texts(spark, model, unseen_texts)
    assert min(scores[:40]) > 0.7 and max(scores[40:]) < 0.3
    edge_case_scores = collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS).select("text", model.score())
    )
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert {score for text, score in edge_case_scores if text in BLANK_TEXTS} == {0.0}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(-8, 1, 0)], 1.0), ([(-8, 0, 0)], 0.0)]
)
def test_quality_model_handles_zero_or_one_label(spark, labels, score):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS[-4:]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    assert score_texts(spark, model, [generate_text(9), None]) == [score, 0.0]
    assert model.keep(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("partitions", "rows_per_task"), [(1, 10_000), (7, 9)])
def test_distributed_normal_equations_match_dense_ridge_fit(
    spark, monkeypatch, partitions, rows_per_task
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", rows_per_task)
    is_high_quality = np.arange(150) % 4 > 0
    texts = [
        generate_text(n, 40 + n) if label else junk(3 * n)
        for n, label in enumerate(is_high_quality)
    ]
    labels_df = create_small_df(
        spark,
        [(n, int(label), 0) for n, label in enumerate(is_high_quality)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, list(enumerate(texts))).repartition(partitions)
    model = fit_quality_model(docs, labels_df, feature_count=40, ridge=0.1)
    design = model.features(compute_text_statistics(pa.array(texts)))
    expected_weights = np.linalg.solve(
        design.T @ design + np.diag([0.1] * 40 + [0.0]), design.T @ is_high_quality
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-7)


def test_normalizes_obfuscation_and_limits_exceptions_to_their_span(spark):
    lexicon = {"idiot": 1.0, "trash": 0.5, "shut up": 2.0, "loser": 4.0, "los*": 3.0}
    model = ToxicityModel(lexicon | {"asshole": 10.0, "dumbass": 10.0})
    cases = {
        "You IDIOT!!": (1.0, 2),
        "1d10t, іdіоt and ｉｄｉｏｔ, id\u200biot": (4.0, 5),
        "tra$h trash$$$ 1oser !diot": (6.0, 4),
        "ídiot a$$hole dumba$$ @$$hole idiot$$ idiot!!you": (33.0, 7),
        "shut\n  up": (2.0, 2),
        "idiotic trashy closer": (0.0, 3),
        "a trash can, idiot-proof; take out the trash, trash": (0.5, 10),
        "losers losing": (6.0, 2),
        "": (0.0, 0),
    }
    docs = documents(spark, [(None, text) for text in cases])
    assert dict(collect_sorted_rows(docs.select("text", model.matches()))) == cases


def test_lexicon_weights_match_brute_force(spark):
    lexicon = {
        "an": 1.0,
        "an be": 3.0,
        "be co an": 5.0,
        "co*": 0.5,
        "codi": 2.0,
        "be": 0.25,
    }
    exceptions = ("be an", "co an be co")
    rng = random.Random(0)

    def match_span(entry: str, tokens: list[str], start: int) -> range:
        patterns = entry.split()
        is_match = len(tokens) - start >= len(patterns) and all(
            map(fnmatchcase, tokens[start:], patterns)
        )
        return range(start, start + len(patterns) * is_match)

    def compute_weight(tokens: list[str]) -> float:
        exception_spans = [
            set(match_span(phrase, tokens, start))
            for phrase in exceptions
            for start in range(len(tokens))
        ]
        total = 0.0
        for start in range(len(tokens)):
            spans = {entry: set(match_span(entry, tokens, start)) for entry in lexicon}
            matched = [
                e
                for e, span in spans.items()
                if not any(span <= exempt for exempt in exception_spans)
            ]
            total += max((lexicon[entry] for entry in matched), default=0.0)
        return total

    texts = [
        rng.choices(["an", "be", "co", "codi", "anbe"], k=n % 40) for n in range(300)
    ]
    docs = documents(spark, [(n, " ".join(tokens)) for n, tokens in enumerate(texts)])
    assert_same_rows(
        docs.select("doc_id", ToxicityModel(lexicon, exceptions).matches()),
        [(n, (compute_weight(tokens), len(tokens))) for n, tokens in enumerate(texts)],
    )
    assert docs.limit(0).select(ToxicityModel().score()).count() == 0


def test_toxicity_score_decreases_with_text_length(spark):
    texts = [
        f"{generate_text(0, length)} stupid idiot moron" for length in (10, 300, 5000)
    ]
    short_score, medium_score, long_score = score_texts(spark, ToxicityModel(), texts)
    assert short_score > 0.9 > medium_score > 0.1 > long_score


def test_toxicity_model_learns_toxic_words_and_scores_edge_cases(spark):
    rows = [(n, generate_text(n, 50 + n) if n % 6 else abusive(n)) for n in range(300)]
    labels = [(n, None, int(n % 6 == 0)) for n in range(300)] + [(-1, 0, 1), (-6, 0, 0)]
    training_data = documents(spark, rows + EDGE_CASE_ROWS), create_small_df(
        spark, labels, LABELS_SCHEMA
    )
    with pytest.raises(ValueError, match="The lexicon has"):
        fit_toxicity_model(*training_data, most_bytes=10)
    model = fit_toxicity_model(*training_data)
    assert model.lexicon["grobnik"] > 0.99 and model.lexicon["idiot"] > 0.5
    unseen_texts = [
        *(generate_text(n, n - 900) for n in range(1000, 1040)),
        *map(abusive, range(1000, 1040)),
    ]
    scores = score_texts(spark, model, unseen_texts)
    assert max(scores[:40]) < 0.5 < min(scores[40:])
    edge_case_scores = collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS).select("text", model.score())
    )
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in edge_case_scores
    )
    assert {score for text, score in edge_case_scores if text in BLANK_TEXTS} == {0.0}


def test_toxicity_model_keeps_default_lexicon_without_training_data(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    texts = ["you stupid loser", "hello"]
    assert score_texts(spark, model, texts) == score_texts(
        spark, ToxicityModel(), texts
    )
    assert score_texts(spark, ToxicityModel({}, ()), texts)[0] < 0.01
