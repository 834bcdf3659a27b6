"""Tests for KPIs, monitoring, routing and A/B test statistics."""

import json
from datetime import timedelta

import numpy as np
import pytest

from reelrank import schemas
from reelrank.operators import experiments, kpis, routing
from reelrank.operators.bootstrap import BootstrapSettings, compute_user_level_interval
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, at, collect_sorted_rows
from tests.samples import START

CONTROL_USER, TREATMENT_USER = "u1", "u2"
RESPONSES = [
    ("r1", 1710000000.0, "u1", "item_item", 5, True, 120, 200, None),
    ("r2", 1710000060.0, "u2", "popularity", 0, False, 140, 200, None),
    ("r3", 1710000120.0, "u3", "item_item", 4, True, 3500, 200, None),
    ("r4", 1.0, "u4", "als", 4, True, -1, 200, None),
]


def build_log_row(
    user_id=CONTROL_USER, num_results=1, latency=0.1, model="als", git_sha="abc"
):
    return (
        "r",
        START,
        user_id,
        model,
        num_results is None,
        num_results,
        latency,
        "v1",
        git_sha,
        None,
    )


def create_service_log_df(spark, *rows):
    return create_small_df(spark, list(rows), schemas.SERVICE_LOG_SCHEMA)


def create_experiment_log_df(
    spark, control_hits, control_requests, treatment_hits, treatment_requests
):
    control = [
        build_log_row(CONTROL_USER, int(n < control_hits))
        for n in range(control_requests)
    ]
    treatment = [
        build_log_row(TREATMENT_USER, 1 if n < treatment_hits else None)
        for n in range(treatment_requests)
    ]
    return create_service_log_df(spark, *control, *treatment)


def test_kpis_overall_and_by_model(spark):
    histogram = kpis.build_latency_histogram(
        create_small_df(spark, RESPONSES, schemas.RESPONSES_SCHEMA)
    )
    window = at("2024-03-09 16:00"), at("2024-03-09 16:02")
    assert_same_rows(
        kpis.compute_overall_kpis(histogram),
        [(*window, 3, 1, 1 / 3, 2 / 3, 2 / 3, 3164.0, 0.0)],
    )
    expected_by_model = [("item_item", 2, 0.5, 1.0), ("popularity", 1, 0.0, 0.0)]
    assert_same_rows(kpis.compute_kpis_by_model(histogram), expected_by_model)


def test_success_criteria_are_configurable(spark):
    lenient_criteria = kpis.SuccessCriteria(success_latency_ms=3500, min_results=0)
    histogram = kpis.build_latency_histogram(
        create_small_df(spark, RESPONSES, schemas.RESPONSES_SCHEMA), lenient_criteria
    )
    assert kpis.compute_overall_kpis(histogram).first()["proxy_success_rate"] == 1


def test_empty_responses_produce_one_row_of_zero_kpis(spark):
    histogram = kpis.build_latency_histogram(
        create_small_df(spark, [], schemas.RESPONSES_SCHEMA)
    )
    assert_same_rows(
        kpis.compute_overall_kpis(histogram),
        [(None, None, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_model_switch_takes_effect_at_its_exact_timestamp(spark):
    switch_time = START + timedelta(microseconds=949271)
    switches = [
        (1, switch_time, "item_item"),
        (2, switch_time, "popularity"),
        (3, switch_time, "ALS"),
        (4, switch_time, None),
    ]
    switches = create_small_df(spark, switches, schemas.TABLE_SCHEMAS["model_switches"])
    requests = [
        ("before", switch_time.timestamp() - 1e-6, CONTROL_USER, 10),
        ("at", switch_time.timestamp(), CONTROL_USER, 10),
        ("treated", 1e30, TREATMENT_USER, 10),
    ]
    routed_df = routing.route_requests(
        create_small_df(spark, requests, schemas.REQUESTS_SCHEMA), switches
    )
    assert_same_rows(
        routed_df.drop("user_id", "ab_bucket"),
        [
            ("before", "als", "item_item"),
            ("at", "popularity", "popularity"),
            ("treated", "popularity", "als"),
        ],
    )
    assert_same_rows(
        routing.select_invalid_switches(switches).select("switch_id"), [(3,), (4,)]
    )


def test_provenance_adds_build_info_and_rejects_unknown_models(spark):
    users = create_small_df(spark, [(CONTROL_USER,)], "user_id string")
    provenance_df = routing.with_provenance(
        users, "popularity", routing.BuildInfo("v2", "abc", "sha256:0")
    )
    assert collect_sorted_rows(provenance_df) == [
        (CONTROL_USER, "control", "popularity", "v2", "abc", "sha256:0")
    ]
    with pytest.raises(ValueError, match="ALS"):
        routing.with_provenance(users, "ALS")


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ((420, 600, 470, 600), (3.2975, 0.001, "treatment_better")),
        ((470, 600, 420, 600), (-3.2975, 0.001, "no_significant_difference")),
        ((5, 5, 7, 7), (None, None, "no_significant_difference")),
        ((0, 0, 3, 7), (None, None, "no_significant_difference")),
        ((0, 0, 0, 0), (None, None, "no_significant_difference")),
    ],
)
def test_z_test(spark, totals, expected):
    assert (
        experiments.run_z_test(create_experiment_log_df(spark, *totals)).first()[-3:]
        == expected
    )


@pytest.mark.parametrize("profiles_per_shard", [1000, 4])
def test_profile_bootstrap_matches_user_level_bootstrap(spark, profiles_per_shard):
    rng = np.random.default_rng(0)
    rates = {}
    user_rows = []
    for arm, rate in (("control", 0.6), ("treatment", 0.7)):
        requests = np.append(rng.integers(1, 6, 150), 200 if arm == "control" else 1)
        hits = np.append(rng.binomial(requests[:-1], rate), requests[-1])
        sample_indices = rng.integers(len(hits), size=(40_000, len(hits)))
        rates[arm] = hits[sample_indices].sum(axis=1) / requests[sample_indices].sum(
            axis=1
        )
        user_rows += [
            (arm, *profile) for profile in zip(requests.tolist(), hits.tolist())
        ]
    low, high = np.quantile(rates["treatment"] - rates["control"], [0.025, 0.975])

    users_df = create_small_df(
        spark, user_rows, "ab_bucket string, requests bigint, hits bigint"
    )
    profiles = (
        users_df.groupBy(*users_df.columns).count().withColumnRenamed("count", "users")
    )
    interval, repartitioned_interval = (
        tuple(
            compute_user_level_interval(
                df, BootstrapSettings(), profiles_per_shard
            ).first()
        )
        for df in (profiles, profiles.repartition(5))
    )
    assert interval == repartitioned_interval
    assert interval == pytest.approx((low, high), abs=(high - low) / 20)
