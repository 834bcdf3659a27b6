"""Fit ALS from scratch and assign integer indices to user and item ids."""

from pyspark.sql import DataFrame

from reelrank.models.als.iterations import Factorization
from reelrank.models.als.settings import AlsSettings
from reelrank.operators.ordering import with_global_row_number


def fit_factors(
    history: DataFrame, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit and return the user and item factor tables. Ids with no positive weight get zero factors.

    Up to rounding, the result depends only on the data and the settings, not on the cluster or
    partitioning.
    """
    with Factorization(history, settings) as factorization:
        final_iteration = next(
            factorization.iterations(unreported=settings.iterations - 1)
        )
        return final_iteration.users(), final_iteration.items


def with_entity_index(
    df: DataFrame, id_column: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Index ids in ascending order. Unlike ``StringIndexer``, never collects them to the driver."""
    return with_global_row_number(df, [id_column], "entity_index", start)


def extend_entity_index(
    factors: DataFrame, previous_factors: DataFrame, id_column: str
) -> DataFrame:
    """Reuse the indices from ``previous_factors`` and assign subsequent indices to new ids."""
    existing_index = previous_factors.select(id_column, "entity_index")
    new_factors, _ = with_entity_index(
        factors.join(existing_index, id_column, "anti"),
        id_column,
        existing_index.count(),
    )
    return factors.join(existing_index, id_column).unionByName(new_factors)
