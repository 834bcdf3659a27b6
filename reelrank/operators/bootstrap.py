"""Bootstrap confidence intervals for the difference between the arms' hit rates.

Random generators are seeded from logical keys, never from physical partitioning, so the same seed
gives the same interval on any cluster and after any retry.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    try_divide,
)

from reelrank.functions.labels import ARMS

# Pickle the sampling functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILES_PER_SHARD = 2_000
REPLICATES_PER_TASK = 2_500


@dataclass(frozen=True)
class BootstrapSettings:
    replicates: int = 10_000
    alpha: float = 0.05
    seed: int = 42

    def bound_positions(self) -> list[int]:
        """Return the zero-based indices of the interval's bounds in the sorted replicates."""
        return [
            int(quantile * self.replicates)
            for quantile in (self.alpha / 2, 1 - self.alpha / 2)
        ]


def make_call_level_interval(settings: BootstrapSettings):
    """Build a pandas UDF mapping the arms' requests and hits to a ``ci_low, ci_high`` struct.

    Each replicate resamples every call at its arm's hit rate. That is one binomial draw per arm, so
    the cost does not depend on the number of calls.
    """
    seed = settings.seed
    replicates = settings.replicates
    positions = settings.bound_positions()

    def compute_bounds(control_calls, control_hits, treatment_calls, treatment_hits):
        if not control_calls or not treatment_calls:
            return None, None
        calls = np.array([control_calls, treatment_calls])
        rates = np.array([control_hits, treatment_hits]) / calls
        resampled_rates = (
            np.random.default_rng(seed).binomial(calls, rates, (replicates, 2)) / calls
        )
        return tuple(np.sort(resampled_rates[:, 1] - resampled_rates[:, 0])[positions])

    @pandas_udf("ci_low double, ci_high double")
    def interval(*totals: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(compute_bounds, *totals), columns=["ci_low", "ci_high"])

    return interval


def compute_user_level_interval(
    profiles: DataFrame,
    settings: BootstrapSettings,
    profiles_per_shard: int = PROFILES_PER_SHARD,
) -> DataFrame:
    """Return one row of ``ci_low, ci_high`` by resampling each arm's users with replacement.

    ``profiles`` holds the number of ``users`` per ``ab_bucket, requests, hits``. Users with the
    same profile are interchangeable, so a replicate is a multinomial draw over profiles. Sampling
    has two stages: all shards of an arm use a shared seed to allocate the draws across shards, then
    each shard distributes its allocation across its own profiles.
    """
    seed = settings.seed
    replicates = settings.replicates
    num_shards = max(1, math.ceil(profiles.count() / profiles_per_shard))
    profiles = profiles.withColumn(
        "shard", pmod(F.hash("requests", "hits"), lit(num_shards))
    )
    users_per_shard = np.zeros((len(ARMS), num_shards), np.int64)
    for arm, shard, num_users in (
        profiles.groupBy("ab_bucket", "shard").sum("users").collect()
    ):
        users_per_shard[ARMS.index(arm), shard] = num_users

    def resample(key, pdf):
        arm = ARMS.index(key[0])
        shard = key[1]
        batch_start = key[2]
        replicate_ids = np.arange(
            batch_start, min(batch_start + REPLICATES_PER_TASK, replicates)
        )
        total_users = users_per_shard[arm].sum()
        shard_draws = np.random.default_rng([seed, arm, batch_start]).multinomial(
            total_users, users_per_shard[arm] / total_users, len(replicate_ids)
        )
        pdf = pdf.sort_values(["requests", "hits"])
        profile_draws = np.random.default_rng(
            [seed, arm, batch_start, shard + 1]
        ).multinomial(shard_draws[:, shard], pdf["users"] / pdf["users"].sum())
        totals = {
            metric: profile_draws @ pdf[metric].to_numpy()
            for metric in ("requests", "hits")
        }
        return pd.DataFrame({"replicate": replicate_ids, "ab_bucket": key[0], **totals})

    batch_starts = explode(lit(list(range(0, replicates, REPLICATES_PER_TASK))))
    resampled = (
        profiles.withColumn("first", batch_starts)
        .groupBy("ab_bucket", "shard", "first")
        .applyInPandas(
            resample, "replicate bigint, ab_bucket string, requests bigint, hits bigint"
        )
    )

    def hit_rate(arm: str):
        in_arm = (col("ab_bucket") == arm).cast("int")
        return try_divide(F.sum(col("hits") * in_arm), F.sum(col("requests") * in_arm))

    deltas = resampled.groupBy("replicate").agg(
        (hit_rate("treatment") - hit_rate("control")).alias("delta")
    )
    sorted_deltas = deltas.agg(sort_array(collect_list("delta")).alias("deltas"))
    low, high = settings.bound_positions()
    return sorted_deltas.select(
        get("deltas", low).alias("ci_low"), get("deltas", high).alias("ci_high")
    )
