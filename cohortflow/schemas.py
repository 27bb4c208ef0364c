"""Explicit input schemas. Schema inference is never used."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
RAW_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("event_name", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("device_type", StringType()),
        StructField("country", StringType()),
        StructField("plan_type", StringType()),
    ]
)
RAW_COLUMNS = tuple(RAW_EVENTS.fieldNames())

# Files cannot enforce primary key or NOT NULL constraints, so loads validate them before writing.
RAW_KEY = "event_id"
REQUIRED_COLUMNS = tuple(name for name in RAW_COLUMNS if name != "plan_type")

EVENT_FEED = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *RAW_EVENTS.fields,
    ]
)
DELIVERY_ORDER = ("received_at", "delivery_id")

CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

FUNNEL_STEPS = StructType(
    [
        StructField("funnel_name", StringType()),
        StructField("step_index", IntegerType()),
        StructField("event_name", StringType()),
    ]
)

SHOP_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
    ]
)
