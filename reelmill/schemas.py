"""Schemas for the user, video and event datasets.

Every field is nullable, because a record has to be read before it can be rejected with a reason.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()


def schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `fields`."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or []), *new_fields])


USER_SCHEMA = schema(
    id=LONG,
    fname=TEXT,
    lname=TEXT,
    email=TEXT,
    country=TEXT,
    subscription=TEXT,
    categories=TEXT,
    updated=TEXT,
)
VIDEO_SCHEMA = schema(
    id=LONG, name=TEXT, url=TEXT, creation_timestamp=TEXT, creator_id=LONG, private=INT
)
EVENT_SCHEMA = schema(
    user_id=LONG, video_id=LONG, event=TEXT, timestamp=LONG, tags=TEXT, comment=TEXT
)

# Delivered rows also include their arrival time, in UTC.
DELIVERED_USER_SCHEMA = schema(USER_SCHEMA, received_at=TimestampNTZType())
DELIVERED_VIDEO_SCHEMA = schema(VIDEO_SCHEMA, received_at=TimestampNTZType())
DELIVERED_EVENT_SCHEMA = schema(EVENT_SCHEMA, received_at=TimestampNTZType())

# Rejected rows include their failed rules and, where available, the source file and raw line.
REJECTED_USER_SCHEMA = schema(USER_SCHEMA, file_name=TEXT, line=TEXT, failed_rules=TEXT)
REJECTED_VIDEO_SCHEMA = schema(
    VIDEO_SCHEMA, file_name=TEXT, line=TEXT, failed_rules=TEXT
)
REJECTED_EVENT_SCHEMA = schema(EVENT_SCHEMA, file_name=TEXT, failed_rules=TEXT)

TEXT_FILE_SCHEMA = schema(file_name=TEXT, content=TEXT)
