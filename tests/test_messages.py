"""Tests for message decoding, validation and publishing. All payloads, valid or not, are synthetic."""

import json

import pytest

from reelrank import schemas
from reelrank.jobs import messages
from reelrank.operators import events, responses
from reelrank.sources.tables import create_small_df
from reelrank.sources.topics import FolderTopics, KafkaTopics, parse_kafka_records
from tests.helpers import assert_same_rows, at, collect_sorted_rows
from tests.samples import EDGE_CASE_IDS, START, build_message_rows

EVENT = {"user_id": "u1", "item_id": "i1", "timestamp": "2026-03-20T10:00:00Z"}
RESPONSE = {
    "request_id": "r1",
    "timestamp": 1710000000.25,
    "user_id": "u1",
    "model": "als",
    "num_results": 5,
    "personalized": True,
    "latency_ms": 120,
    "status_code": 200,
    "error": None,
}


def create_messages_df(spark, topic, payloads):
    return create_small_df(
        spark, build_message_rows(topic, payloads), schemas.MESSAGES_SCHEMA
    )


def collect_in_offset_order(df, *columns):
    return [
        row[1:]
        for row in sorted(collect_sorted_rows(df.select("msg_offset", *columns)))
    ]


def create_folder_topics(spark, folder, topic, payloads):
    create_messages_df(spark, topic, payloads).write.parquet(str(folder / "log"))
    return FolderTopics(spark, str(folder / "log"))


def test_reports_all_rejection_reasons_for_ratings(spark):
    cases = [
        ({**EVENT, "rating": 0}, []),
        ({**EVENT, "rating": "5.0", "user_id": "", "timestamp": "junk"}, []),
        ({**EVENT, "rating": 7.0}, ["bad_rating"]),
        ({**EVENT, "rating": float("nan")}, ["bad_rating"]),
        ({**EVENT, "rating": True}, ["bad_rating"]),
        (
            {**EVENT, "item_id": None, "rating": "4,5"},
            ["missing_item_id", "bad_rating"],
        ),
        (
            {"User_ID": "u1", "ts": "2026-03-20", "device": {"item_id": "i1"}},
            [
                "missing_user_id",
                "missing_item_id",
                "missing_timestamp",
                "missing_rating",
            ],
        ),
        ("{bad", ["bad_payload"]),
    ]
    decoded_df = events.decode_events(
        create_messages_df(spark, "vod.rate", [body for body, _ in cases])
    )
    assert collect_in_offset_order(decoded_df, "reasons") == [
        (reasons,) for _, reasons in cases
    ]


def test_non_string_values_decode_to_json_text(spark):
    payloads = [
        {"user_id": 7, "item_id": 7.0, "timestamp": 1744605047.5, "rating": 9},
        {"user_id": "1.5E3", "item_id": True, "timestamp": 1744605047.0},
    ]
    decoded_df = events.select_valid_events(
        events.decode_events(create_messages_df(spark, "vod.watch", payloads))
    )
    assert collect_in_offset_order(
        decoded_df, "user_id", "item_id", "ts", "rating"
    ) == [
        ("7", "7.0", "1744605047.5", None),
        ("1.5E3", "true", "1744605047.0", None),
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "1.50",
        "1e3",
        "-2E+07",
        "12345678901234567890.5",
        "1e999",
        "-0",
        '[1.10,"2.0"]',
    ]
    template = '{"note": "\\" 3.10", "user_id": %s, "item_id": "1.50", "n": 2.0, "timestamp": %s}'
    payloads = [template % (literal, literal) for literal in literals]
    decoded_df = events.select_valid_events(
        events.decode_events(create_messages_df(spark, "vod.watch", payloads))
    )
    assert collect_in_offset_order(decoded_df, "user_id", "item_id", "ts") == [
        (s, "1.50", s) for s in literals
    ]


def test_payload_cannot_escape_json_wrapper(spark):
    messages_df = create_messages_df(
        spark, "vod.watch", [json.dumps(EVENT) + '],"x":[1']
    )
    assert collect_in_offset_order(events.decode_events(messages_df), "reasons") == [
        (["bad_payload"],)
    ]


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    topics = create_folder_topics(
        spark, tmp_path, "vod.watch", [EVENT, b'{"city": "\xfc"}']
    )
    quarantine_df = messages.quarantine_rejects(topics, str(tmp_path / "quarantine"))
    assert collect_in_offset_order(quarantine_df, "payload", "reasons") == [
        (b'{"city": "\xfc"}', ["bad_payload"])
    ]


def test_response_fields_of_the_wrong_type_are_null(spark):
    mistyped_fields = {
        "model": 3,
        "num_results": 2.5,
        "personalized": "true",
        "latency_ms": "-12.0",
    }
    messages_df = create_messages_df(
        spark, "vod.reco_responses", [RESPONSE, {**RESPONSE, **mistyped_fields}]
    )
    assert collect_in_offset_order(
        responses.decode_responses(messages_df), *responses.RESPONSE_COLUMNS
    ) == [
        tuple(RESPONSE.values()),
        ("r1", 1710000000.25, "u1", "3", None, None, -12, 200, None),
    ]


def test_request_with_invalid_k_does_not_use_default(spark):
    payloads = [
        {"request_id": str(k), "user_id": "u", "k": k} for k in (None, 3, "many", 2**40)
    ]
    decoded_df = responses.decode_requests(
        create_messages_df(spark, "vod.reco_requests", [*payloads, "{"])
    )
    expected = [("None", None), ("3", 3), ("many", 0), (str(2**40), 0)]
    assert_same_rows(decoded_df.select("request_id", "k"), expected)


def test_archiving_overwrites_table_and_supports_strict_mode(spark, tmp_path):
    topics = create_folder_topics(
        spark, tmp_path, "vod.reco_responses", [RESPONSE, "{bad"]
    )
    for _ in range(2):
        assert (
            messages.archive_responses(topics, str(tmp_path / "archive")).count() == 1
        )
    with pytest.raises(responses.InvalidResponsesError):
        messages.archive_responses(topics, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


def test_response_validation_raises_on_missing_column(spark):
    responses_df = create_small_df(
        spark, [tuple(RESPONSE.values())], schemas.RESPONSES_SCHEMA
    )
    assert responses.validate_responses(responses_df, strict=True).isEmpty()
    with pytest.raises(ValueError, match="error_text"):
        responses.validate_responses(responses_df.drop("error_text"))


def test_flattens_replies_with_valid_and_malformed_bodies(spark):
    valid_body = '{"model": "als", "personalized": true, "recommendations": [{"item_id": 7}, 3, null]}'
    mistyped_body = '{"model": 1, "personalized": "true", "recommendations": "[1]"}'
    outcomes = [
        (500, valid_body, "ignored"),
        (200, mistyped_body, None),
        (200, "<html>", None),
        (None, valid_body, "timeout"),
    ]
    finished_at = at("2025-03-03 10:00:01.999900")
    rows = [
        (f"r{n}", "u", START, finished_at, *outcome)
        for n, outcome in enumerate(outcomes)
    ]
    replies_df = create_small_df(spark, rows, schemas.REPLIES_SCHEMA)
    assert_same_rows(
        responses.flatten_replies(replies_df).drop("user_id", "ts"),
        [
            ("r0", "als", 3, True, 1999, 500, None),
            ("r1", "unknown", 0, False, 1999, 200, None),
            ("r2", "error", 0, False, 1999, 200, "reply is not a JSON object"),
            ("r3", "error", 0, False, 1999, 599, "timeout"),
        ],
    )
    assert_same_rows(
        responses.explode_served_candidates(replies_df),
        [("r0", "u", 1, "7"), ("r3", "u", 1, "7")],
    )


def test_reply_parsing_tolerates_duplicate_json_keys(spark):
    bodies = [
        '{"model": "7", "recommendations": [{"item_id": "a", "score": 1, "score": 2}]}',
        '{"model": {"x": 1, "x": 2}, "personalized": true, "note": "true", '
        '"recommendations": ["[", {"item_id": "a", "item_id": "b"}]}',
    ]
    rows = [
        (f"r{n}", "u", START, START, 200, body, None) for n, body in enumerate(bodies)
    ]
    replies_df = create_small_df(spark, rows, schemas.REPLIES_SCHEMA)
    flattened_df = responses.flatten_replies(replies_df).select(
        "model", "num_results", "personalized"
    )
    assert_same_rows(flattened_df, [("7", 1, False), ("unknown", 2, True)])
    expected_candidates = [("r0", "u", 1, "a"), ("r1", "u", 2, "b")]
    assert_same_rows(
        responses.explode_served_candidates(replies_df), expected_candidates
    )


def test_published_messages_round_trip(spark, tmp_path):
    request_rows = [
        (f"r{n}", 1744590792.949271 + n, user, n or None)
        for n, user in enumerate(EDGE_CASE_IDS)
    ]
    response_rows = [tuple(RESPONSE.values()), (None, 1e30, *[None] * 7)] * 2
    topics = FolderTopics(spark, str(tmp_path), prefix="shop")
    dfs = [
        create_small_df(spark, request_rows, schemas.REQUESTS_SCHEMA),
        create_small_df(spark, response_rows, schemas.RESPONSES_SCHEMA),
    ]
    for _ in range(2):
        messages.publish_requests_and_responses(topics, *dfs)

    for message_type, fields, rows in (
        ("reco_requests", ["request_id", "timestamp", "user_id", "k"], request_rows),
        ("reco_responses", list(RESPONSE), response_rows),
    ):
        published = topics.replay(message_type).collect()
        bodies = [json.loads(message.payload) for message in published]
        assert {message.topic for message in published} == {f"shop.{message_type}"}
        assert len(
            {(message.partition_id, message.msg_offset) for message in published}
        ) == len(published)
        assert all(list(body) == fields for body in bodies)
        assert sorted(repr(tuple(body.values())) for body in bodies) == sorted(
            map(repr, rows * 2)
        )


def test_kafka_options(spark):
    # These are dummy test credentials.
    topics = KafkaTopics(spark, "broker:9092", "reader", 'made"up', prefix="shop")
    assert topics.read_options("watch", "rate") == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
        'required username="reader" password="made\\"up";',
        "subscribe": "shop.watch,shop.rate",
        "startingOffsets": "earliest",
    }
    assert "made" not in repr(topics)
    ssl_topics = KafkaTopics(
        spark, "broker:9092", client_settings={"security.protocol": "SSL"}
    )
    assert ssl_topics.client_options()["kafka.security.protocol"] == "SSL"


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = parse_kafka_records(
        create_small_df(spark, [(b"{}", "vod.watch", 2, 9, START)], schema)
    )
    assert messages_df.dtypes == create_messages_df(spark, "vod.watch", []).dtypes
    assert collect_sorted_rows(messages_df) == [(2, 9, START, b"{}", "vod.watch")]
