"""Exclude items a user has already seen from their recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    size,
)

from reelrank.scratch import materialize
from reelrank.session import ID_BYTES, broadcast_if_small

PAGE_SIZE = 4096


def get_top_k_unseen(
    users: DataFrame, seen: DataFrame, ranking: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's top ``k`` unseen items from a global ranking.

    ``users`` has ``user_id, k`` and ``seen`` has ``user_id, item_id``; both may contain duplicates.
    ``ranking`` has ``item_id`` and a consecutive, 1-based ``position``. The result has ``user_id``,
    a 1-based ``rank`` and the ranking's other columns.

    To avoid cross joining users with the catalog, each user's seen positions are grouped by page of
    the ranking, and unseen items are taken from the gaps between them. The cost is proportional to
    the size of the histories and the output. No array exceeds ``page_size + k`` elements.
    """
    positions = broadcast_if_small(ranking, ranking.count() * ID_BYTES)
    seen_positions = seen.join(positions, "item_id").select(
        "user_id", expr(f"(position - 1) div {page_size}").alias("page"), "position"
    )
    first_pages = users.select("user_id", lit(0).cast("bigint").alias("page"), "k")
    pages = (
        seen_positions.unionByName(first_pages, allowMissingColumns=True)
        .groupBy("user_id", "page")
        .agg(collect_set("position").alias("taken"), F.max("k").alias("k"))
    )
    # Each row covers its own page and any pages with no seen items before the user's next row.
    user_window = Window.partitionBy("user_id").orderBy("page")
    page_offset = col("page") * page_size
    position_ranges = pages.select(
        "user_id",
        "taken",
        F.max("k").over(user_window).alias("k"),
        (page_offset + 1).alias("start"),
        (lead("page").over(user_window) * page_size).alias("end"),
        (page_offset - F.sum(size("taken")).over(user_window) + size("taken")).alias(
            "found"
        ),
    ).filter("found < k")
    unseen_positions = expr("""slice(
            array_except(sequence(start, least(end, start + k - found + size(taken) - 1)), taken),
            1, cast(k - found as int))""")
    selected = position_ranges.select(
        "user_id", "found", posexplode(unseen_positions).alias("place", "position")
    )
    # The join key is heavily skewed towards the first few positions. Broadcast the first page,
    # which has a fixed size, and use a shuffle join only for the remaining positions.
    is_first_page = col("position") <= page_size
    head_items = selected.filter(is_first_page).join(
        broadcast(ranking.filter(is_first_page)), "position"
    )
    tail_items = selected.filter(~is_first_page).join(ranking, "position")
    rank = (col("found") + col("place") + 1).cast("int").alias("rank")
    return head_items.union(tail_items).select(
        "user_id", rank, *ranking.drop("position").columns
    )


def remove_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop seen items from candidate lists and renumber the ranks consecutively.

    ``candidates`` has ``request_id, old_rank, user_id, item_id``. ``seen`` is deduplicated before
    the shuffle and materialized, so that Spark can split skewed join partitions when one user
    accounts for most requests.
    """
    join_keys = ["user_id", "item_id"]
    distinct_seen = materialize(seen.select(*join_keys).distinct()).hint("merge")
    request_window = Window.partitionBy("request_id").orderBy("old_rank")
    return candidates.join(distinct_seen, join_keys, "anti").select(
        "request_id",
        row_number().over(request_window).alias("rank"),
        "old_rank",
        *join_keys,
    )
