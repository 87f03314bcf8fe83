"""Schemas for the three representations of a bid record.

raw
    As delivered: ``datetime``, ``revenue`` and ``avg_time`` are strings.
clean
    Those three fields are parsed; the names are unchanged.
typed
    Exactly ``BID_SCHEMA``, which names the last field ``avgtime``. Used by streams and CSV files.

Records are pre-aggregated, so "number of bids" means ``sum(bids)``, not a row count.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BID_SCHEMA = StructType(
    [
        StructField("datetime", TimestampType()),
        StructField("exchange", StringType()),
        StructField("trader", StringType()),
        StructField("traderid", LongType()),
        StructField("domain", StringType()),
        StructField("country", StringType()),
        StructField("device", StringType()),
        StructField("requests", LongType()),
        StructField("bids", LongType()),
        StructField("timeouts", LongType()),
        StructField("revenue", DoubleType()),
        StructField("avgtime", DoubleType()),
    ]
)

TYPED_FIELDS = tuple(BID_SCHEMA.names)
RAW_FIELDS = (*TYPED_FIELDS[:-1], "avg_time")

# Default values, by data type, for fields that are absent from a source.
TYPE_DEFAULTS = {"timestamp": None, "string": "", "bigint": 0, "double": 0.0}

# JSON and XML sources use camel case for two of the field names.
_SOURCE_FIELD_NAME_MAP = {"datetime": "dateTime", "traderid": "traderId"}
SOURCE_FIELDS = tuple(_SOURCE_FIELD_NAME_MAP.get(name, name) for name in RAW_FIELDS)

# Read every source field as a string first, so one malformed value cannot invalidate its record.
SOURCE_SCHEMA = StructType([StructField(name, StringType()) for name in SOURCE_FIELDS])

# Hourly load records: load ID, load arrival time and the raw fields.
RAW_SCHEMA = (
    "load_id bigint, arrived_at timestamp, datetime string, exchange string, trader string, "
    "traderid bigint, domain string, country string, device string, requests bigint, bids bigint, "
    "timeouts bigint, revenue string, avg_time string"
)

# Live feed records: source file ID, file arrival time and the typed fields.
FEED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("arrived_at", TimestampType()),
        *BID_SCHEMA,
    ]
)
