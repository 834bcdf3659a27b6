"""Statistical column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    try_divide,
    when,
)

# Beyond this many standard deviations the normal tail is below double precision.
_NEGLIGIBLE_Z = 8.5
_SERIES_TERMS = 150


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def relative_change(before: Column, after: Column) -> Column:
    """Return the absolute change between two counts as a fraction of the earlier count."""
    return F.abs(after - before) / greatest(before, lit(1))


def ndcg_at(rank: Column) -> Column:
    """Return the NDCG for a single relevant item at a 1-based rank, or 0 if the rank is null."""
    return coalesce(1 / log2(rank + 1), lit(0.0))


def two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Spark has no error function, so this sums the series
    ``Phi(z) - 1/2 = phi(z) * (z + z^3/3 + z^5/15 + ...)`` from Marsaglia, "Evaluating the Normal
    Distribution" (2004), which is accurate to about 1e-15.
    """

    def tail_probability(z: Column) -> Column:
        series = aggregate(
            sequence(lit(_SERIES_TERMS), lit(1)),
            lit(1.0),
            lambda acc, n: 1 + acc * z * z / (2 * n + 1),
        )
        central_probability = 2 * z * series * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return when(z >= _NEGLIGIBLE_Z, 0.0).otherwise(F.abs(1 - central_probability))

    return get(transform(array(F.abs(z_score)), tail_probability), 0)
