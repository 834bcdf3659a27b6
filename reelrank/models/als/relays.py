"""Tree aggregation between a very large number of ALS shards and the task that solves an id.

Each relay covers a contiguous range of shards. It pre-aggregates their partial normal equations
and fans the solved factors back out to them. This limits skew: even for an item present in every
shard, a task handles only about as many rows as the square root of the number of shards.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, pmod

from reelrank.models.als.least_squares import TERMS_SCHEMA, combine_terms
from reelrank.scratch import materialize


class RelayTree:
    def __init__(self, shards: int, rank: int, links: dict[str, DataFrame]):
        """``links`` maps each id column to a table of which ``shard`` needs which id."""
        self._shards = shards
        self._rank = rank
        self._width = math.isqrt(shards) + 1
        self._routes = {
            id_column: materialize(
                links_df.groupBy(
                    col(id_column).alias("id"), self.of("shard").alias("relay")
                ).agg(collect_set("shard").alias("shards"))
            )
            for id_column, links_df in links.items()
        }

    def of(self, shard_column: str) -> Column:
        return expr(f"int({shard_column} div {self._width})")

    def combined(self, terms: DataFrame) -> DataFrame:
        """Aggregate terms with a non-null id by id and relay. The relay becomes their ``source``."""
        relay_terms = terms.filter("id IS NOT NULL").withColumn(
            "source", self.of("source")
        )
        partition_id = pmod(F.hash("id", "source"), lit(self._shards))
        grouped = (
            relay_terms.withColumn("task", partition_id)
            .repartitionById(self._shards, "task")
            .groupBy("task")
        )
        kernel = partial(combine_terms, rank=self._rank)
        return grouped.applyInArrow(lambda rows: kernel(rows), TERMS_SCHEMA)

    def routed(self, solutions: DataFrame, id_column: str) -> DataFrame:
        """Explode solutions into one row per relay and join on that relay's destination ``shards``."""
        per_relay = solutions.select("id", "factors", explode("shards").alias("relay"))
        return per_relay.join(
            self._routes[id_column].hint("merge"), ["id", "relay"]
        ).drop("relay")

    def with_gram(self, df: DataFrame, gram_source: DataFrame) -> DataFrame:
        """Append the Gram rows of ``gram_source``, replicated per relay to reach every shard."""
        last_shard = self._shards - 1
        first_shard_expr = f"explode(sequence(0, {last_shard}, {self._width})) AS first"
        gram_rows = gram_source.filter("id IS NULL").selectExpr(
            "factors", first_shard_expr
        )
        shards_expr = (
            f"sequence(first, least(first + {self._width - 1}, {last_shard})) AS shards"
        )
        gram_rows = gram_rows.repartition(self._width, "first").selectExpr(
            "factors", shards_expr
        )
        return df.unionByName(gram_rows, allowMissingColumns=True)
