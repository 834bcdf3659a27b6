"""Tests that ALS fold-in shuffles existing users and new user-item pairs only once."""

from reelrank.models.als import AlsModel, AlsSettings
from reelrank.operators.interactions import to_history
from reelrank.scratch import materialize
from tests.shuffles import generate_events_with_long_ids, measure_shuffle_bytes

FACTORS_EXPR = (
    "transform(sequence(1, 4), factor -> float(hash(id, factor) / 1e9)) AS factors"
)
# Size of a shuffled row containing only an ID of up to 8 characters.
SHORT_ROW_BYTES = 24


def build_als_model(spark, num_users: int) -> AlsModel:
    users_df = spark.range(num_users).selectExpr("'k' || id AS user_id", FACTORS_EXPR)
    items_df = spark.range(50).selectExpr(
        "sha2(string(id), 512) AS item_id", FACTORS_EXPR
    )
    seen_df = users_df.selectExpr("user_id", "sha2('0', 512) AS item_id")
    return AlsModel(users_df, items_df, seen_df, AlsSettings(num_factors=4))


def test_known_item_lookup_does_not_shuffle_new_pairs(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    history_df = materialize(to_history(generate_events_with_long_ids(spark)).dropna())
    record_counts = []

    def spy(df):
        record_counts.append(measure_shuffle_bytes(df, "shuffleRecordsWritten"))
        return materialize(df)

    monkeypatch.setattr("reelrank.models.als.model.materialize", spy)
    assert build_als_model(spark, 10).fold_in(history_df).users.count() == 100
    assert record_counts == [history_df.count() + 10]
