"""A distributed ALS solver that runs one iteration at a time.

MLlib's ALS is not used: its result depends on its number of blocks, it cannot warm-start from saved
factors or report its objective, it requires 32-bit ids, and it collects the factors of all of an
item's users in one task. An iteration here minimises the same objective in two shuffles:

1. Users are hash-partitioned into shards of bounded size. Each shard receives the factors of its
   items and solves for its users. For each popular item it emits one pre-aggregated partial normal
   equation of bounded size. For all other items it emits each user's vector once per *solver*
   partition. There are fewer solvers than shards.
2. The solvers sum and solve the item equations, and the factors are sent back to the shards.

Even the most popular item therefore costs only one row per shard. A heavy user, with too many items
for one shard, is spread across all shards and solved from partial equations, like an item. If there
are heavy users, or so many shards that a user's items would rarely share a solver, all items use
partial equations.

Nearly every shard needs nearly every item, so shards get the item factors through a broadcast join
when they are small enough. Otherwise, the factors are shuffled to the shards that need them.
Similarly, only two solvers are used as long as a solver's vectors fit in one task. Each is split by
item into *parts*, tasks that all read the same shuffle output, so a vector is written at most twice.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from reelrank.models.als.least_squares import (
    LAYOUT_SCHEMA,
    MESSAGES_SCHEMA,
    NO_SOLVER,
    SOLUTION_SCHEMA,
    TERMS_SCHEMA,
    gram_root,
    item_terms,
    lay_out,
    pair_terms,
    solve_items,
    solve_terms,
    solve_users,
)
from reelrank.models.als.relays import RelayTree
from reelrank.models.als.settings import AlsSettings
from reelrank.models.arrays import make_empty_table
from reelrank.operators.interactions import (
    apply_with_encoded_item_ids,
    may_have_heavy_users,
)
from reelrank.scratch import (
    TempTableGroup,
    materialize,
    materialize_with_count,
    materialize_measured,
    temporary_tables,
)
from reelrank.session import (
    ID_BYTES,
    broadcast_if_small,
    run_concurrently,
    fits_broadcast,
    shard_count,
)

USER_FACTORS_SCHEMA = "user_id string, factors array<float>"
ITEM_FACTORS_SCHEMA = "item_id string, factors array<float>"

PAIRS_PER_SHARD = 2_000_000
MIN_PAIRS_PER_SHARD = 4_000
CHECKPOINT_INTERVAL = 5

# There are far fewer items than users, so they need fewer tasks. Fewer tasks copy fewer vectors.
SHARDS_PER_SOLVER = 6
# While the user vectors fit in this size, scale out by adding parts instead of solvers.
MAX_BROADCAST_VECTOR_BYTES = 1 << 30
# At this many viewers per shard and factor, an item's partial equations become smaller to shuffle
# than its viewers' vectors.
SUMMED_VIEWERS = 4
# With two solvers, each receives most vectors anyway. Only items watched by at least this share of
# users are then pre-aggregated, and the number of such items does not grow with the user count.
PREAGGREGATION_SHARE = 0.01

# Up to this many shards, each sends its partial Gram matrix directly to all the others.
DIRECT_GRAM_SHARDS = 64
# Up to this many shards, partial equations and factors are shuffled without a ``RelayTree``.
DIRECT_TERM_SHARDS = 1024


@dataclass(frozen=True)
class Iteration:
    """The objective and the factors after one update of all users and all items.

    ``users`` is a callable because user factors are not stored: the next iteration does not need
    them, so they are computed on demand.
    """

    fit_loss: float
    penalty: float
    users: Callable[[], DataFrame]
    items: DataFrame

    @property
    def objective(self) -> float:
        return self.fit_loss + self.penalty


class Factorization:
    """An interaction history partitioned into shards for ALS.

    The only *state* between iterations is the item factors, as ``SOLUTION_SCHEMA`` rows. Inside a
    ``with`` block the shards are cached on their executors, so only factors and equations are
    shuffled. A lost shard is reloaded from the materialized layout.
    """

    def __init__(
        self,
        history: DataFrame,
        settings: AlsSettings,
        pairs_per_shard: int = PAIRS_PER_SHARD,
    ):
        self._rank = settings.num_factors
        self._ridge = settings.regularization
        self._seed = settings.seed
        spark = history.sparkSession
        pairs = history.select("user_id", "item_id", "weight")
        distinct_counts = map(approx_count_distinct, ("user_id", "item_id"))
        pair_count, user_count, item_count = pairs.agg(
            F.count("*"), *distinct_counts
        ).first()
        self.shards = shard_count(
            spark, pair_count, MIN_PAIRS_PER_SHARD, pairs_per_shard
        )

        is_large = pair_count > pairs_per_shard
        heavy_users = (
            _find_heavy_users(pairs, pair_count, pairs_per_shard) if is_large else None
        )
        self._has_busy_users = heavy_users is not None
        if self._has_busy_users:
            # Number heavy users' shards after the regular ones so they receive only their own items.
            shard = (self._shard("item_id") + self.shards).alias("shard")
            self._busy_pairs = materialize(
                pairs.join(heavy_users, "user_id", "semi").select("*", shard)
            )
            pairs = pairs.join(heavy_users, "user_id", "anti")
        self._solvers, num_parts, preagg_threshold = (
            0,
            1,
            SUMMED_VIEWERS * self._rank * self.shards,
        )
        if not self._has_busy_users and self.shards <= DIRECT_TERM_SHARDS:
            self._solvers = max(
                min(self.shards, 2), math.ceil(self.shards / SHARDS_PER_SOLVER)
            )
            if 4 * self._rank * user_count <= MAX_BROADCAST_VECTOR_BYTES:
                # A part holds more vectors than a separate solver would, so use fewer tasks.
                parallelism = min(
                    spark.sparkContext.defaultParallelism, pair_count / pairs_per_shard
                )
                num_tasks = max(parallelism, self._solvers) / 2
                self._solvers = min(self.shards, 2)
                num_parts = math.ceil(num_tasks / self._solvers)
                preagg_threshold = max(
                    preagg_threshold, PREAGGREGATION_SHARE * user_count
                )
        pairs = self._with_solver(pairs, preagg_threshold).withColumn(
            "shard", self._shard("user_id")
        )
        pairs = (
            apply_with_encoded_item_ids(pairs, self._placed)
            if is_large
            else self._placed(pairs)
        )
        layout = materialize(
            pairs.groupBy("shard").applyInArrow(lay_out, LAYOUT_SCHEMA)
        )
        users = layout.filter("user_id IS NOT NULL").drop("item_id", "solver")
        self._users = self._placed(users).sortWithinPartitions("shard")
        self._viewers = [
            layout.filter(
                f"solver != {NO_SOLVER} AND pmod(xxhash64(item_id), {num_parts}) = {part}"
            )
            .select("solver", "item_id", "shard", "columns", "weights")
            .toDF("shard", "id", "source", "columns", "weights")
            .repartitionById(max(self._solvers, 1), "shard")
            .sortWithinPartitions("shard")
            for part in range(num_parts)
        ]
        self._links = layout.filter("item_id IS NOT NULL").select("shard", "item_id")
        if self._has_busy_users:
            self._links = self._links.union(self._busy_pairs.select("shard", "item_id"))
        self._relays = None
        if self.shards > DIRECT_TERM_SHARDS:
            heavy_user_links = (
                {"user_id": self._busy_pairs} if self._has_busy_users else {}
            )
            self._relays = RelayTree(
                self.shards, self._rank, {"item_id": self._links, **heavy_user_links}
            )
        self._resident = [self._users, *self._viewers]
        self._wanted = None
        if self._solvers and fits_broadcast(
            spark, _estimate_factor_bytes(item_count, self._rank)
        ):
            # Each shard's null item_id matches the Gram matrix rows in the null-safe join.
            gram_keys = spark.range(self.shards, numPartitions=1).selectExpr(
                "int(id)", "string(NULL)"
            )
            lookup_keys = self._links.union(gram_keys).toDF("shard", "item_id")
            self._wanted = self._placed(lookup_keys).sortWithinPartitions("shard")
            self._resident.append(self._wanted)

    def __enter__(self) -> "Factorization":
        for df in self._resident:
            df.persist(StorageLevel.MEMORY_AND_DISK).write.format("noop").mode(
                "append"
            ).save()
        return self

    def __exit__(self, *exc_info) -> None:
        for df in self._resident:
            df.unpersist()

    def iterations(
        self, initial_items: DataFrame | None = None, unreported: int = 0
    ) -> Iterator[Iteration]:
        """Yield iterations indefinitely, from scratch or warm-started from saved item factors.

        Each iteration solves for the users first, so saved user factors would have no effect. Its
        temporary tables are dropped as the fit advances, so read them before requesting the next.

        The first ``unreported`` iterations are not yielded, so they need not all be materialized.
        """
        spark = self._users.sparkSession
        checkpoints = deque([TempTableGroup(spark)])
        with checkpoints[-1].collecting():
            state = self._start(initial_items)
        # Each part duplicates the query plan of all iterations since the last checkpoint.
        checkpoint_interval = CHECKPOINT_INTERVAL if len(self._viewers) == 1 else 1
        while True:
            compute_users = partial(self._user_factors, state)
            unreported_steps = min(unreported, checkpoint_interval)
            checkpoints.append(TempTableGroup(spark))
            with temporary_tables(spark):
                for _ in range(max(unreported_steps, 1)):
                    state = self._iterate(state)
                with checkpoints[-1].collecting():
                    state, objective = materialize_measured(
                        state,
                        fit_loss=greatest(F.sum("fit_loss"), lit(0.0)),
                        penalty=zeroifnull(F.sum("penalty")),
                    )
            if len(checkpoints) > 2:
                checkpoints.popleft().remove()
            unreported -= unreported_steps
            if not unreported_steps:
                yield Iteration(
                    **objective,
                    users=compute_users,
                    items=_select_factors(state, "item_id"),
                )

    def best_users(self, items: DataFrame) -> DataFrame:
        """Return the user factors that minimise the objective for the given item factors."""
        return self._user_factors(self._start(items))

    def _with_solver(self, pairs: DataFrame, preagg_threshold: float) -> DataFrame:
        """Add each item's ``solver``, or ``NO_SOLVER`` for items that are pre-aggregated.

        The shard size bounds the number of pre-aggregated items, so they are safe to broadcast.
        """
        if not self._solvers:
            return pairs.withColumn("solver", lit(NO_SOLVER))
        popular_items = (
            pairs.groupBy("item_id").count().filter(col("count") >= preagg_threshold)
        )
        solver = when(isnull("count"), self._solver("item_id")).otherwise(NO_SOLVER)
        flagged = pairs.join(broadcast(popular_items), "item_id", "left")
        return flagged.withColumn("solver", solver).drop("count")

    def _start(self, initial_items: DataFrame | None) -> DataFrame:
        """Build the initial state from ``initial_items``, with seeded random factors for the rest.

        Random vectors have roughly unit norm. In a warm start they are scaled far down so that
        they do not disturb the learned factors.
        """
        scale = (3 / self._rank) ** 0.5 / 2**63 * (1 if initial_items is None else 0.01)
        random_expr = f"float(xxhash64(item_id, factor, {self._seed}) * {scale}D)"
        factors = expr(f"transform(sequence(1, {self._rank}), factor -> {random_expr})")
        sources = collect_set(self._relays.of("shard") if self._relays else "shard")
        items = self._addressed(
            self._links.groupBy("item_id").agg(sources.alias("shards"))
        )
        if initial_items is not None:
            items = items.join(
                initial_items.select("item_id", "factors"), "item_id", "full"
            )
            factors = coalesce("factors", factors)
        items = materialize(
            items.withColumn("factors", factors).withColumnRenamed("item_id", "id")
        )
        return items.unionByName(
            _compute_gram_root(items, self._rank), allowMissingColumns=True
        )

    def _iterate(self, state: DataFrame) -> DataFrame:
        """Update all user factors and then all item factors, and return the next state."""
        kernel = partial(item_terms, rank=self._rank, ridge=self._ridge)
        terms = self._meet(self._users.drop("user_id"), state, kernel, MESSAGES_SCHEMA)
        if self._solvers:
            return self._addressed(self._solve_items(terms))
        terms = terms.drop("solver", "place", "vectors")
        if self._has_busy_users:
            terms = terms.unionByName(
                self._busy_terms("item_id", self._busy_users(state))
            )
        return self._solve(terms)

    def _addressed(self, items: DataFrame) -> DataFrame:
        """Clear ``shards`` if items are broadcast, so the state does not grow with shard count."""
        if self._wanted is None:
            return items
        return items.withColumn("shards", array().cast("array<int>"))

    def _user_factors(self, state: DataFrame) -> DataFrame:
        kernel = partial(solve_users, rank=self._rank, ridge=self._ridge)
        factors = self._meet(self._users, state, kernel, USER_FACTORS_SCHEMA)
        if self._has_busy_users:
            factors = factors.union(_select_factors(self._busy_users(state), "user_id"))
        return materialize(factors)

    def _busy_users(self, state: DataFrame) -> DataFrame:
        return self._solve(self._busy_terms("user_id", state))

    def _busy_terms(self, side: str, partners: DataFrame) -> DataFrame:
        """Return the terms for one side of the heavy users' pairs, and the other's Gram matrix."""
        other_side = "item_id" if side == "user_id" else "user_id"
        pairs = self._busy_pairs.selectExpr(
            "shard", f"{side} id", f"{other_side} partner", "weight"
        )
        kernel = partial(pair_terms, rank=self._rank)
        terms = self._meet(
            self._placed(pairs), partners, kernel, TERMS_SCHEMA, other_side
        )
        gram = partners.filter("id IS NULL").select("factors")
        return terms.unionByName(gram, allowMissingColumns=True)

    def _meet(
        self,
        rows: DataFrame,
        solution: DataFrame,
        kernel: Callable,
        schema: str,
        solution_side: str = "item_id",
    ) -> DataFrame:
        """Cogroup each shard's pre-partitioned rows with the factors it needs and run ``kernel``."""
        empty = make_empty_table(schema)
        if self._relays:
            solution = self._relays.with_gram(
                self._relays.routed(solution, solution_side), solution
            )
        distribute = self._send if self._wanted is None else self._look_up
        cogrouped = rows.groupBy("shard").cogroup(
            distribute(solution.select("shards", "id", "factors"))
        )
        return cogrouped.applyInArrow(
            lambda left, right: kernel(left, right) if left else empty, schema
        )

    def _solve(self, terms: DataFrame) -> DataFrame:
        kernel = partial(solve_terms, rank=self._rank, ridge=self._ridge)
        terms = self._settle(terms)
        target_shards = when(isnotnull("id"), array(self._shard("id")))
        if self._relays:
            combined = self._relays.combined(terms).withColumn("shards", target_shards)
            terms = self._relays.with_gram(combined, terms)
        else:
            terms = terms.withColumn("shards", target_shards)
        return self._settle(
            self._send(terms).applyInArrow(lambda rows: kernel(rows), SOLUTION_SCHEMA)
        )

    def _solve_items(self, messages: DataFrame) -> DataFrame:
        """Shuffle user vectors and partial equations to their solvers and solve for the items.

        Partial Gram matrices are replicated to every solver.
        """
        kernel = partial(solve_items, rank=self._rank, ridge=self._ridge)
        target_solvers = (
            when(isnotnull("solver"), array("solver"))
            .when(isnotnull("id"), array(self._solver("id")))
            .otherwise(sequence(lit(0), lit(self._solvers - 1)))
        )
        if len(self._viewers) > 1:
            # Spark does not reuse a shuffle whose plan reads a cached table, so hide the plan
            # behind an RDD.
            spark = messages.sparkSession
            schema = messages.schema
            messages = spark.createDataFrame(messages.rdd, schema, verifySchema=False)
        routed = messages.withColumn("shard", explode(target_solvers)).drop("solver")
        routed = routed.repartitionById(self._solvers, "shard").groupBy("shard")

        def solve_part(part: int) -> DataFrame:
            cogrouped = self._viewers[part].groupBy("shard").cogroup(routed)
            part_kernel = partial(kernel, with_terms=part == 0)
            return cogrouped.applyInArrow(
                lambda left, right: part_kernel(left, right), SOLUTION_SCHEMA
            )

        return self._settle(
            reduce(DataFrame.union, map(solve_part, range(len(self._viewers))))
        )

    def _send(self, rows: DataFrame) -> GroupedData:
        """Shuffle each row to its ``shards``. Gram matrix rows with null ``shards`` go to all."""
        shards = (
            f"coalesce(shards, if(id IS NULL, sequence(0, {self.shards - 1}), NULL))"
        )
        return self._by_shard(
            rows.selectExpr(f"explode({shards}) AS shard", "* EXCEPT (shards)")
        )

    def _look_up(self, state: DataFrame) -> GroupedData:
        """Group item factors as ``_send`` does, using a broadcast join instead of a shuffle."""
        active_factors = state.filter("shards IS NOT NULL OR id IS NULL").drop("shards")
        joined = self._wanted.join(broadcast(active_factors), expr("item_id <=> id"))
        return joined.drop("item_id").groupBy("shard")

    def _settle(self, rows: DataFrame) -> DataFrame:
        """For large layouts, materialize a step's output and sum its partial Gram matrices once."""
        if (
            self.shards <= DIRECT_GRAM_SHARDS
            and not self._has_busy_users
            and not self._relays
        ):
            return rows
        rows = materialize(rows)
        gram = _compute_gram_root(rows.filter("id IS NULL"), self._rank)
        return rows.filter("id IS NOT NULL").unionByName(gram, allowMissingColumns=True)

    def _shard(self, column: str) -> Column:
        return pmod(F.hash(column), lit(self.shards))

    def _solver(self, column: str) -> Column:
        return pmod(F.hash(column), lit(self._solvers))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.shards, "shard")

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return self._placed(rows).groupBy("shard")


def compute_objective(
    users: DataFrame, items: DataFrame, history: DataFrame, settings: AlsSettings
) -> float:
    """Compute the ALS objective of the given factors on a history. Missing factors count as 0.

    The two Gram matrices give the sum of squared scores over all pairs without a cross join. Only
    the pairs with positive weight then need a correction.
    """
    rank = settings.num_factors

    def dot(left: str, right: str) -> Column:
        products = (
            f"double({left}[{factor}]) * {right}[{factor}]" for factor in range(rank)
        )
        return zeroifnull(expr(" + ".join(products)))

    penalty = settings.regularization * (dot("x", "x") + dot("y", "y"))
    # Broadcast the items if possible: a shuffle join would move a user vector with every pair.
    item_factors = broadcast_if_small(
        items, _estimate_factor_bytes(items.count(), rank)
    )
    correction_df = (
        history.filter("weight > 0")
        .join(users.selectExpr("user_id", "factors AS x"), "user_id", "left")
        .join(item_factors.selectExpr("item_id", "factors AS y"), "item_id", "left")
        .select("weight", dot("x", "y").alias("score"), penalty.alias("penalty"))
        .selectExpr("sum((1 + weight) * pow(1 - score, 2) - pow(score, 2) + penalty)")
    )
    aggregates = [
        correction_df,
        _compute_gram_root(users, rank),
        _compute_gram_root(items, rank),
    ]
    (correction,), *roots = run_concurrently(
        history.sparkSession, [df.first for df in aggregates]
    )
    user_root, item_root = np.reshape(roots, (2, rank, rank))
    return float(np.square(user_root @ item_root.T).sum()) + (correction or 0.0)


def _compute_gram_root(rows: DataFrame, rank: int) -> DataFrame:
    """Return one row whose ``factors`` hold a square root of the input factors' Gram matrix."""
    kernel = partial(gram_root, rank=rank)
    schema = "factors array<float>"
    partial_roots = rows.select("factors").mapInArrow(kernel, schema)
    return partial_roots.repartition(1).mapInArrow(kernel, schema)


def _estimate_factor_bytes(ids: int, rank: int) -> int:
    return ids * (ID_BYTES + 4 * rank)


def _select_factors(solution: DataFrame, id_column: str) -> DataFrame:
    return solution.filter("id IS NOT NULL").selectExpr(f"id AS {id_column}", "factors")


def _find_heavy_users(pairs: DataFrame, size: int, limit: int) -> DataFrame | None:
    """Return the users with more than ``limit`` of the ``size`` total pairs, or None if none do."""
    if not may_have_heavy_users(pairs, size, limit):
        return None
    heavy_users, count = materialize_with_count(
        pairs.groupBy("user_id").count().filter(f"count > {limit}")
    )
    return heavy_users if count else None
