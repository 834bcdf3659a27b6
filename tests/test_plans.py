"""Properties of physical plans that only matter at scale."""

import re

import pytest
from reelrank.models.als.scoring import best_items
from reelrank.operators.routing import route_requests
from reelrank.plans import ingest
from reelrank.scratch import materialize
from reelrank.sources.tables import read_table
from tests.helpers import get_physical_plan
from tests.samples import watches


def test_ingest_pushes_down_topic_filter_and_parses_payloads_once(spark, data_dir):
    plan = get_physical_plan(ingest.ingest_quality_report(spark, data_dir))
    assert "PushedFilters: [In(topic, [vod.rate,vod.watch])]" in plan
    assert plan.count("from_json(StructField(all,") == 1


def test_routing_with_few_model_switches_avoids_shuffle(spark, data_dir):
    tables = (
        read_table(spark, data_dir, name)
        for name in ("reco_requests", "model_switches")
    )
    assert "Exchange" not in get_physical_plan(route_requests(*tables))


@pytest.fixture
def splitting_hot_keys(configure):
    """Lower the AQE skew join thresholds so that a small table can trigger partition splitting."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
