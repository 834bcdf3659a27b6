"""Batch jobs that move data between tables and topics."""

from pyspark.sql import DataFrame

from reelrank.operators.events import (
    EVENT_TYPES,
    decode_events,
    select_rejected_messages,
)
from reelrank.operators.responses import (
    decode_responses,
    encode_messages,
    flatten_replies,
    require_decodable,
)
from reelrank.scratch import materialize
from reelrank.sources.tables import overwrite_table
from reelrank.sources.topics import Topics


def quarantine_rejects(topics: Topics, path: str) -> DataFrame:
    """Write all rejected watch and rate messages, with their payloads and reasons, to a table."""
    return overwrite_table(
        select_rejected_messages(decode_events(topics.replay(*EVENT_TYPES))), path
    )


def archive_responses(topics: Topics, path: str, strict: bool = False) -> DataFrame:
    """Write the entire response topic to a typed table without validating it.

    Payloads that cannot be decoded are skipped; in ``strict`` mode they fail the job instead.
    """
    decoded = decode_responses(topics.replay("reco_responses"))
    if strict:
        decoded = materialize(decoded)
        require_decodable(decoded)
    return overwrite_table(decoded.filter("decodable").drop("decodable"), path)


def publish_requests_and_responses(
    topics: Topics, requests: DataFrame, responses: DataFrame
) -> None:
    """Publish every request and response row, valid or not, as a JSON message on its topic."""
    topics.publish("reco_requests", encode_messages(requests))
    topics.publish("reco_responses", encode_messages(responses))


def publish_call_results(topics: Topics, replies: DataFrame) -> DataFrame:
    """Flatten raw call results into response events, publish them and return them."""
    responses = materialize(flatten_replies(replies))
    topics.publish("reco_responses", encode_messages(responses))
    return responses
