"""Schema definitions for the input tables."""

INTERACTIONS_SCHEMA = "user_id string, item_id string, ts timestamp, interaction double, event_type string"
# Accepted names for the timestamp column. The first takes precedence if a file has both.
TIMESTAMP_COLUMN_NAMES = ("timestamp", "ts")

MESSAGES_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload binary, topic string"

REQUESTS_SCHEMA = "request_id string, ts double, user_id string, k int"

RESPONSES_SCHEMA = (
    "request_id string, ts double, user_id string, model string, num_results bigint, "
    "personalized boolean, latency_ms bigint, status_code bigint, error_text string"
)

REPLIES_SCHEMA = (
    "request_id string, user_id string, started_at timestamp, finished_at timestamp, "
    "status_code bigint, reply_body string, error_text string"
)

SERVICE_LOG_SCHEMA = (
    "request_id string, logged_at timestamp, user_id string, model_version string, "
    "failed boolean, num_results bigint, latency_s double, "
    "data_snapshot_id string, git_sha string, image_digest string"
)

VERSIONS_SCHEMA = "version_id string, trained_at timestamp, git_sha string, run_id string, models array<string>"

MODEL_FILES_SCHEMA = "file_path string, size_bytes bigint, file_text string"

TABLE_SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "watch_snapshots": "user_id string, item_id string, ts string, snapshot_date date",
    "rate_snapshots": (
        "user_id string, item_id string, rating double, ts string, snapshot_date date"
    ),
    "topic_messages": MESSAGES_SCHEMA,
    "reco_requests": REQUESTS_SCHEMA,
    "reco_responses": RESPONSES_SCHEMA,
    "api_replies": REPLIES_SCHEMA,
    "service_log": SERVICE_LOG_SCHEMA,
    "model_switches": "switch_id bigint, switched_at timestamp, requested_model string",
    "model_registry": VERSIONS_SCHEMA,
    "model_files": MODEL_FILES_SCHEMA,
}
