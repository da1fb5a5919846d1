"""Pin record schema, producer conventions and table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

# Required pin fields, in schema order.
PIN_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Producer metadata fields, sent as integers. All other fields are strings.
INTEGER_FIELDS = ("index", "downloaded")

# Placeholders that producers send for missing values.
PLACEHOLDERS = {
    "follower_count": "User Info Error",
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

# Prefix that producers add to the path in save_location.
SAVE_LOCATION_PREFIX = "Local save in "

# Follower count suffixes, mapped to their power-of-ten exponents.
COUNT_SUFFIX_ZEROS = {"k": 3, "M": 6, "B": 9}

# Interaction types that count as engagement, as opposed to a plain view.
ENGAGEMENT_KINDS = ("click", "save", "share")

# Columns that uniquely identify a message within its topic.
MESSAGE_POSITION_COLUMNS = ("partition_id", "msg_offset")

# Message metadata columns: everything except the payload.
MESSAGE_ENVELOPE_COLUMNS = (*MESSAGE_POSITION_COLUMNS, "timestamp", "profile_id")

ENVELOPE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, timestamp timestamp, profile_id bigint"
)
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, value binary"

TABLE_SCHEMAS = {
    "pin_requests": "request_id bigint, received_at timestamp, profile_id bigint, body string",
    "pin_messages": MESSAGE_SCHEMA,
    "pin_deliveries": f"{MESSAGE_SCHEMA}, arrived_at timestamp",
    "pin_files": "file_name string, uploaded_at timestamp, content binary",
    "pin_events": """
        event_id bigint, category string, index bigint, unique_id string, title string,
        description string, follower_count string, tag_list string, is_image_or_video string,
        image_src string, downloaded bigint, save_location string, timestamp timestamp,
        profile_id bigint, archived_at timestamp""",
    "pin_interactions": """
        interaction_id bigint, occurred_at timestamp, received_at timestamp, viewer_id bigint,
        unique_id string, profile_id bigint, kind string""",
    "user_profiles": "profile_id bigint, handle string, account_type string, country string",
}


def build_pin_schema(
    fields: Sequence[str] = PIN_FIELDS, integer: DataType = LongType()
) -> StructType:
    """Build a schema for the given pin fields, using ``integer`` as the type of integer fields."""
    return StructType(
        [
            StructField(name, integer if name in INTEGER_FIELDS else StringType())
            for name in fields
        ]
    )
