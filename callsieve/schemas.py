"""Explicit schemas and column lists. No reader in this package uses schema inference."""

# Fields of a call record, in the order the producer sends them.
CALL_FIELDS = {
    "call_id": "string",
    "source_no": "string",
    "destination_number": "string",
    "call_duration": "bigint",
    "start_time": "double",
    "source_location": "string",
}

CALL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CALL_FIELDS.items()
)
DELIVERY_SCHEMA = f"{CALL_SCHEMA}, ingested_at timestamp_ntz"
LABEL_SCHEMA = "call_id string, scam_flag int, labelled_at timestamp_ntz"
MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload binary"
LANDING_FILE_SCHEMA = "file_name string, body string"

# Message validation outcomes.
ACCEPTED = "accepted"
BLANK = "blank"
REJECTED = "rejected"

# Columns of the calls table: the call fields, with start_time as a UTC string, plus five derived columns.
ENRICHED_COLUMNS = (
    *CALL_FIELDS,
    "call_duration_category",
    "source_area_code",
    "is_repeated",
    "hour_of_day",
    "is_odd_hour",
)

# Columns of the predictions table.
PREDICTION_COLUMNS = {
    "call_id": "string",
    "call_duration": "bigint",
    "source_location": "string",
    "source_no": "string",
    "call_duration_category": "string",
    "is_repeated": "string",
    "hour_of_day": "int",
    "is_odd_hour": "string",
    "scam_flag": "int",
}
PREDICTION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PREDICTION_COLUMNS.items()
)

# Input features of the classifier.
FEATURES = (
    "call_duration",
    "hour_of_day",
    "is_repeated_numeric",
    "is_odd_hour_numeric",
)
