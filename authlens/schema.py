"""Names and schemas of the login record, the feature row and the topic envelope."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 source field names of a login record, in file order (CSV header and JSON keys).
RECORD_FIELDS = [
    "index",
    "Login Timestamp",
    "User ID",
    "Round-Trip Time [ms]",
    "IP Address",
    "Country",
    "Region",
    "City",
    "ASN",
    "User Agent String",
    "Browser Name and Version",
    "OS Name and Version",
    "Device Type",
    "Login Successful",
    "Is Attack IP",
    "Is Account Takeover",
]

# Column names of the landed dataset, one per source field above, same order.
RECORD_COLUMNS = [
    "record_index",
    "login_timestamp",
    "user_id",
    "round_trip_ms",
    "ip_address",
    "country",
    "region",
    "city",
    "asn",
    "user_agent",
    "browser_name_version",
    "os_name_version",
    "device_type",
    "login_successful",
    "is_attack_ip",
    "is_account_takeover",
]

FIELD_TO_COLUMN = dict(zip(RECORD_FIELDS, RECORD_COLUMNS))
COLUMN_TO_FIELD = dict(zip(RECORD_COLUMNS, RECORD_FIELDS))

# Landed dataset schema (explicit; no inference).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_index", T.LongType()),
        T.StructField("login_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("round_trip_ms", T.DoubleType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("asn", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("browser_name_version", T.StringType()),
        T.StructField("os_name_version", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("login_successful", T.BooleanType()),
        T.StructField("is_attack_ip", T.BooleanType()),
        T.StructField("is_account_takeover", T.BooleanType()),
    ]
)

# JSON record schema used to read a message or page element. Text-like fields are read as
# strings so that any JSON token keeps its text; index, ASN and the flags must carry their
# JSON type (a quoted "7" or "true" reads as null).
CORRUPT_COLUMN = "_corrupt_record"
JSON_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("Login Timestamp", T.StringType()),
        T.StructField("User ID", T.StringType()),
        T.StructField("Round-Trip Time [ms]", T.StringType()),
        T.StructField("IP Address", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("ASN", T.IntegerType()),
        T.StructField("User Agent String", T.StringType()),
        T.StructField("Browser Name and Version", T.StringType()),
        T.StructField("OS Name and Version", T.StringType()),
        T.StructField("Device Type", T.StringType()),
        T.StructField("Login Successful", T.BooleanType()),
        T.StructField("Is Attack IP", T.BooleanType()),
        T.StructField("Is Account Takeover", T.BooleanType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Topic envelope, with the column names of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The 12-column feature row and the keyed table, in table order.
FEATURE_COLUMNS = [
    "user_id",
    "login_hour",
    "ip_address",
    "country",
    "asn",
    "user_agent_string",
    "device_type",
    "login_successful",
    "is_attack_ip",
    "is_account_takeover",
    "browser_name",
    "os_name",
]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("login_hour", T.IntegerType()),
        T.StructField("ip_address", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("asn", T.IntegerType()),
        T.StructField("user_agent_string", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("login_successful", T.BooleanType()),
        T.StructField("is_attack_ip", T.BooleanType()),
        T.StructField("is_account_takeover", T.IntegerType()),
        T.StructField("browser_name", T.StringType()),
        T.StructField("os_name", T.StringType()),
    ]
)

PROFILE_KEY = ["user_id", "login_hour"]

# Reject reasons, in the order they are checked; the first that applies wins.
REASONS = ["bad_json", "bad_user_id", "bad_timestamp", "bad_ip"]
ACCEPTED = "accepted"

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
