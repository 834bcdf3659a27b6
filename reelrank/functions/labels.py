"""Rules for assigning users to activity segments, experiment arms and models."""

from pyspark.sql import Column
from pyspark.sql.functions import md5, substring, when

MODEL_NAMES = ("popularity", "item_item", "als")
DEFAULT_ACTIVE_MODEL = "als"
ARMS = ("control", "treatment")


def activity_segment(events: Column) -> Column:
    """Return ``cold`` for at most one event, ``warm`` for two or three, otherwise ``hot``."""
    return when(events > 3, "hot").when(events > 1, "warm").otherwise("cold")


def experiment_arm(user_id: Column) -> Column:
    """Return ``control`` if the last hex digit of the id's MD5 is even, otherwise ``treatment``."""
    is_even = substring(md5(user_id), 32, 1).isin(*"02468ace")
    return when(is_even, "control").otherwise("treatment")


def get_assigned_model(arm: Column, active_model: Column) -> Column:
    """Return ALS for the treatment arm and the active model for the control arm.

    ALS is the model under test, so control falls back to item-item when ALS is active.
    """
    control_model = when(active_model == "als", "item_item").otherwise(active_model)
    return when(arm == "treatment", "als").otherwise(control_model)


def validate_model_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(
            f"The model must be one of {', '.join(MODEL_NAMES)}, not {name!r}"
        )
    return name
