"""Build response events from raw replies; encode, decode and validate service events."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelrank.functions.payloads import (
    array_field,
    as_number,
    as_whole_number,
    boolean_field,
    string_field,
    text_field,
    to_payload,
    with_json_body,
)
from reelrank.functions.times import to_epoch_seconds

NO_REPLY_STATUS = 599

REQUIRED_COLUMNS = (
    "request_id",
    "ts",
    "user_id",
    "model",
    "num_results",
    "personalized",
    "latency_ms",
    "status_code",
)
RESPONSE_COLUMNS = (*REQUIRED_COLUMNS, "error_text")
NON_NEGATIVE_COLUMNS = ("num_results", "latency_ms")

# Columns that have a different field name in message payloads.
COLUMN_TO_FIELD_NAME = {"ts": "timestamp", "error_text": "error"}

_RESPONSE_FIELDS = [COLUMN_TO_FIELD_NAME.get(name, name) for name in RESPONSE_COLUMNS]


class InvalidResponsesError(ValueError):
    """Raised in strict mode. ``failures`` maps ``(column, check)`` to its failing row count."""

    def __init__(self, failures: dict[tuple[str, str], int]):
        details = (
            f"{column} {check}: {count}"
            for (column, check), count in sorted(failures.items())
        )
        super().__init__(f"Invalid responses ({'; '.join(details)})")
        self.failures = failures


def with_reply_body(replies: DataFrame) -> DataFrame:
    """Parse ``reply_body`` into ``body``, or null if it is not a single complete JSON object."""
    return with_json_body(
        replies, col("reply_body"), "model", "personalized", "recommendations"
    )


def served_item_ids() -> Column:
    """Extract the recommended item ids in rank order, with null for entries that have no id."""
    items_json = array_field("recommendations", col("reply_body"))
    item_schema = "struct<item_id: string>"
    # A single non-object entry fails the whole array parse, so fall back to parsing each entry.
    fallback = transform(
        from_json(items_json, "array<string>"), lambda x: from_json(x, item_schema)
    )
    return coalesce(from_json(items_json, f"array<{item_schema}>"), fallback)["item_id"]


def explode_served_candidates(replies: DataFrame) -> DataFrame:
    """Return one row per non-null recommended item: ``request_id, user_id, old_rank, item_id``."""
    entries = with_reply_body(replies).select(
        "request_id", "user_id", posexplode(served_item_ids())
    )
    valid_entries = entries.filter("col IS NOT NULL")
    return valid_entries.selectExpr(
        "request_id", "user_id", "pos + 1 AS old_rank", "col AS item_id"
    )


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Build one response event per call. A missing status or unparseable body is a failure."""
    failed = col("status_code").isNull() | col("body").isNull()
    failure_reason = when(col("status_code").isNull(), "no reply").otherwise(
        "reply is not a JSON object"
    )
    reply_body = col("reply_body")
    model = coalesce(string_field("model", reply_body), lit("unknown"))
    num_results = json_array_length(array_field("recommendations", reply_body))
    personalized = boolean_field("personalized", reply_body)
    return with_reply_body(replies).select(
        "request_id",
        to_epoch_seconds(col("finished_at")).alias("ts"),
        "user_id",
        when(failed, "error").otherwise(model).alias("model"),
        zeroifnull(when(~failed, num_results)).cast("bigint").alias("num_results"),
        (~failed & personalized.eqNullSafe(True)).alias("personalized"),
        expr("(unix_micros(finished_at) - unix_micros(started_at)) div 1000").alias(
            "latency_ms"
        ),
        coalesce("status_code", lit(NO_REPLY_STATUS)).alias("status_code"),
        when(failed, coalesce("error_text", failure_reason)).alias("error_text"),
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each request or response row into a message ``payload``."""
    fields = (
        col(name).alias(COLUMN_TO_FIELD_NAME.get(name, name)) for name in events.columns
    )
    return events.select(to_payload(*fields).alias("payload"))


def decode_requests(messages: DataFrame) -> DataFrame:
    """Parse messages into requests, dropping those without a ``request_id``.

    A non-integer ``k`` becomes 0, which serving rejects.
    """
    payload, body = col("payload"), col("body")
    parsed = with_json_body(
        messages, payload, "request_id", "timestamp", "user_id", "k"
    )
    k = when(
        body["k"].isNotNull(), zeroifnull(as_whole_number(body["k"]).try_cast("int"))
    )
    return parsed.filter(body["request_id"].isNotNull()).select(
        text_field("request_id", payload).alias("request_id"),
        as_number(body["timestamp"]).alias("ts"),
        text_field("user_id", payload).alias("user_id"),
        k.alias("k"),
    )


def decode_responses(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed response with a ``decodable`` flag.

    Fields that are missing or cannot be cast to the column type are null. No validation is applied.
    """
    payload, body = col("payload"), col("body")
    parsed = with_json_body(messages, payload, *_RESPONSE_FIELDS)
    return parsed.select(
        "partition_id",
        "msg_offset",
        text_field("request_id", payload).alias("request_id"),
        as_number(body["timestamp"]).alias("ts"),
        text_field("user_id", payload).alias("user_id"),
        text_field("model", payload).alias("model"),
        as_whole_number(body["num_results"]).alias("num_results"),
        boolean_field("personalized", payload).alias("personalized"),
        as_whole_number(body["latency_ms"]).alias("latency_ms"),
        as_whole_number(body["status_code"]).alias("status_code"),
        text_field("error", payload).alias("error_text"),
        body.isNotNull().alias("decodable"),
    )


def build_failure_conditions() -> dict[tuple[str, str], Column]:
    """Map each ``(column, check)`` of the response schema to a predicate matching failing rows."""
    return {
        **{(name, "not_null"): col(name).isNull() for name in REQUIRED_COLUMNS},
        **{(name, "not_negative"): col(name) < 0 for name in NON_NEGATIVE_COLUMNS},
    }


def is_valid_response() -> Column:
    return ~reduce(
        lambda acc, condition: acc | condition, build_failure_conditions().values()
    )


def validate_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Count failures per check in a single pass: ``column_name, check_name, failures``.

    Raises ``ValueError`` if a column is missing. In ``strict`` mode, also raises
    ``InvalidResponsesError`` if any check fails.
    """
    if missing := [name for name in RESPONSE_COLUMNS if name not in responses.columns]:
        raise ValueError(f"The response table lacks the columns {', '.join(missing)}")
    failure_counts = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            count_if(condition).alias("failures"),
        )
        for (column, check), condition in build_failure_conditions().items()
    ]
    report = responses.agg(array(*failure_counts).alias("counts")).select(
        inline("counts")
    )
    report = report.filter("failures > 0")
    if strict and (failures := report.collect()):
        raise InvalidResponsesError(
            {(column, check): count for column, check, count in failures}
        )
    return report


def require_decodable(decoded: DataFrame) -> None:
    """Raise ``InvalidResponsesError`` if ``decode_responses`` failed to decode any payload."""
    if malformed_count := decoded.filter(~col("decodable")).count():
        raise InvalidResponsesError({("payload", "decodable"): malformed_count})
