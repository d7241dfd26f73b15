"""Ingest jobs: CSV export lines, fetched HTTP pages and the topic (publish, replay
detection, gap checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.json_codec import record_to_json
from authlens.operators.features import rows_where
from authlens.operators.ordering import dense_positions, rank_within_key, ranked_once
from authlens.plans.profiles import RECORD_ORDER, backfill_profiles
from authlens.schema import FEATURE_SCHEMA, PROFILE_KEY, RECORD_COLUMNS, RECORD_FIELDS
from authlens.session import new_work_dir, use_utc
from authlens.sinks.keyed_table import KeyedTable
from authlens.sinks.messages import write_message_files
from authlens.sources import tables
from authlens.sources.csv_lines import classify_lines, line_report, scan_lines
from authlens.sources.csv_records import scan_records
from authlens.sources.pages import KIND_RECORDS, page_kinds, page_records

# ---------------------------------------------------------------- CSV export lines


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the headed CSV export lines (explicit schema, no inference)."""
    return scan_lines(tables.login_csv_lines(spark, base))


def csv_line_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every raw CSV line as header, repeated_header, blank, data or malformed."""
    return line_report(tables.login_csv_lines(spark, base))


def csv_pages(records: DataFrame, page_size: int = 1000) -> DataFrame:
    """Cut records into JSON pages of consecutive indexes: page_no = index div page_size.

    Each page is one group of at most ``page_size`` records (more only if indexes repeat),
    so the collected list is bounded.
    """
    obj = F.struct(*[F.col(c).alias(f) for f, c in zip(RECORD_FIELDS, RECORD_COLUMNS)])
    grouped = records.groupBy(
        F.floor(F.col("record_index") / F.lit(page_size)).cast("bigint").alias("page_no")
    ).agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.min("record_index").alias("first_index"),
        F.max("record_index").alias("last_index"),
        F.array_sort(F.collect_list(obj)).alias("_items"),
    )
    return grouped.select(
        "page_no", "records", "first_index", "last_index",
        F.to_json("_items", {"ignoreNullFields": "false"}).alias("body"),
    )


def csv_page_serving(spark: SparkSession, base: str) -> DataFrame:
    """The CSV export served as JSON pages of up to 1,000 consecutive records."""
    return csv_pages(scan_lines(tables.login_csv_lines(spark, base)))


def publish_in_order(messages: DataFrame, order: list[str], topic_path: str) -> DataFrame:
    """Write ``value`` and nothing else of ``messages`` to unkeyed message files (partition 0), with
    dense offsets in the order of some columns. Rerunning overwrites the same folder.

    Returns what was written: those columns and the ``value`` read back by offset.
    """
    numbered = dense_positions(messages, order, "offset")
    key, partition = F.lit(None).cast("binary").alias("key"), F.lit(0).alias("partition")
    write_message_files(numbered.select(key, "value", partition, "offset"), topic_path, in_order=True)
    published = messages.sparkSession.read.parquet(topic_path).select("offset", "value")
    return numbered.select("offset", *order).join(published, "offset").select(*order, "value")


def publish_csv_replay(lines: DataFrame, topic_path: str) -> DataFrame:
    """Replay CSV data lines into message files, one JSON message each, in the order of files and
    lines, and return them with their file position."""
    rec = scan_lines(lines).select("file_name", "line_no", record_to_json().alias("value"))
    return publish_in_order(rec, ["file_name", "line_no"], topic_path)


def csv_replay_publish(spark: SparkSession, base: str) -> DataFrame:
    """Replay the CSV export into unkeyed message files (one message per data line) and
    return the messages with their file position."""
    lines = tables.login_csv_lines(spark, base)
    return publish_csv_replay(lines, new_work_dir(spark, "csv-replay") + "/topic")


def csv_multiline_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the CSV export, whose quoted texts may contain line breaks. Malformed lines go to a
    quarantine with their file and number."""
    work = new_work_dir(spark, "csv-multiline")
    records, malformed = scan_records(tables.login_csv_lines(spark, base))
    malformed.write.parquet(f"{work}/malformed_lines")
    return records


def csv_profile_load(spark: SparkSession, base: str) -> DataFrame:
    """CSV lines to the keyed profile table: malformed lines and rejected records are
    quarantined, the latest record per key (largest index) is upserted."""
    use_utc(spark)
    work = new_work_dir(spark, "csv-profile-load")
    lines = classify_lines(tables.login_csv_lines(spark, base))
    malformed = rows_where(
        lines, F.col("status") == "malformed",
        [F.col("file_name"), F.col("line_no"), F.col("line"), F.col("fields")],
    )
    malformed.write.mode("overwrite").parquet(f"{work}/malformed_lines")
    records = scan_lines(tables.login_csv_lines(spark, base)).select(*RECORD_COLUMNS)
    table = KeyedTable(f"{work}/profiles", FEATURE_SCHEMA, PROFILE_KEY, RECORD_ORDER)
    backfill_profiles(records, table, f"{work}/quarantine")
    return table.read(spark)


# ---------------------------------------------------------------- fetched pages


def pages_to_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the fetched pages in page and array order."""
    rec = page_records(tables.login_pages(spark, base))
    return rec.select(
        "page_id", "position", "record_index", "login_timestamp", "user_id",
        F.col("round_trip_ms").cast("string").alias("round_trip_ms"), "ip_address", "country",
        F.col("asn").cast("int").alias("asn"), "user_agent", "browser_name_version",
        "os_name_version", "device_type", "login_successful", "is_attack_ip",
        "is_account_takeover", "region", "city",
    )


def fetch_report(pages: DataFrame) -> DataFrame:
    """Each page's kind, record count and index range, and whether it serves a record page
    again (same first index as an earlier record page)."""
    k = page_kinds(pages)
    el = k.select(
        "page_id", "kind", F.size("elements").alias("_n"), F.explode_outer("elements").alias("element")
    )
    # Elements may hold the bare token NaN, which get_json_object refuses.
    idx = F.from_json(F.col("element"), "index STRING")["index"].try_cast("bigint")
    agg = el.groupBy("page_id", "kind").agg(
        F.max("_n").cast("int").alias("record_count"),
        F.min(idx).alias("first_index"),
        F.max(idx).alias("last_index"),
    )
    is_rec = F.col("kind") == KIND_RECORDS
    agg = agg.select(
        "page_id", "kind",
        F.when(is_rec, F.col("record_count")).alias("record_count"),
        F.when(is_rec, F.col("first_index")).alias("first_index"),
        F.when(is_rec, F.col("last_index")).alias("last_index"),
    )
    firsts = agg.where(is_rec & F.col("first_index").isNotNull()).groupBy("first_index").agg(
        F.min("page_id").alias("_first_page")
    )
    out = agg.join(firsts, "first_index", "left")
    repeat = F.coalesce(is_rec & (F.col("page_id") > F.col("_first_page")), F.lit(False))
    return out.select("page_id", "kind", "record_count", "first_index", "last_index", repeat.alias("repeat"))


def page_fetch_report(spark: SparkSession, base: str) -> DataFrame:
    """Per fetched page: kind, record count, index range and whether it is served again."""
    return fetch_report(tables.login_pages(spark, base))


def page_messages(pages: DataFrame) -> DataFrame:
    """One unkeyed JSON message per record of the record pages (repeats included), in
    (page_id, position) order; NaN tokens are written as null."""
    rec = page_records(pages)
    cols = {f: F.col(c) for f, c in zip(RECORD_FIELDS, RECORD_COLUMNS)}
    return rec.select("page_id", "position", record_to_json(cols).alias("value"))


def publish_pages(pages: DataFrame, topic_path: str) -> DataFrame:
    """Publish every record of the record pages as an unkeyed message, in (page_id, position) order,
    and return the messages with their page position. Other pages yield nothing."""
    return publish_in_order(page_messages(pages), ["page_id", "position"], topic_path)


def page_ingest_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the fetched pages to unkeyed message files and return the messages with their
    page position."""
    return publish_pages(tables.login_pages(spark, base), new_work_dir(spark, "page-ingest") + "/topic")


# ---------------------------------------------------------------- topic


def records_as_messages(records: DataFrame) -> DataFrame:
    """Each distinct record as an unkeyed JSON message; offset = rank of record_index."""
    numbered = ranked_once(records, "record_index", "offset")
    return numbered.select("offset", "record_index", F.lit(None).cast("binary").alias("key"), record_to_json().alias("value"))


def records_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the landed dataset to message files; rerunning overwrites the same files, so
    no message is lost or duplicated."""
    msgs = records_as_messages(tables.login_records(spark, base))
    path = new_work_dir(spark, "records-topic") + "/topic"
    write_message_files(msgs.withColumn("partition", F.lit(0)), path, in_order=True)
    published = spark.read.parquet(path)
    index = F.get_json_object(F.col("value").cast("string"), "$.index").try_cast("bigint")
    return published.select("offset", index.alias("record_index"), "key", "value")


def _arrival() -> F.Column:
    return F.struct("timestamp", "partition", "offset")


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Messages without retried/replayed repeats: the earliest arrival of each distinct
    non-null value; null values are all kept."""
    cols = messages.columns
    keyed = messages.where(F.col("value").isNotNull())
    firsts = keyed.groupBy("value").agg(F.min_by(F.struct(*cols), _arrival()).alias("_m"))
    kept = firsts.select(*[F.col(f"_m.{c}").alias(c) for c in cols])
    return kept.unionByName(messages.where(F.col("value").isNull()))


def message_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The topic without retried and replayed copies: the first arrival of each value."""
    return first_arrivals(tables.login_messages(spark, base))


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value repeats an earlier message, with the first arrival and the copy
    number; a hot value is split by arrival hour."""
    m = messages.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "value", "timestamp", "partition", "offset"
    )
    firsts = m.groupBy("value").agg(F.min(_arrival()).alias("_first"))
    ranked = rank_within_key(
        m, ["value"], ["timestamp", "partition", "offset"], F.date_trunc("hour", "timestamp"), "copy"
    )
    out = ranked.where(F.col("copy") > 0).join(firsts, "value")
    return out.select(
        "partition", "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("copy").cast("int").alias("copy_number"),
    )


def replayed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message repeating an earlier value, with the first arrival and its copy number."""
    return repeated_messages(tables.login_messages(spark, base))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, message count, missing offsets and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        missing.alias("missing"), "first_time", "last_time",
    )


def offset_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, message count, missing offsets and time range."""
    return offset_gaps(tables.login_messages(spark, base))



# DuckDB SQL stating the expected result (views named like the tables).
OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(*) AS messages,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM login_messages GROUP BY topic, "partition"
"""

MESSAGE_REPLAY_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM login_messages WHERE value IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM login_messages WHERE value IS NULL
"""

REPLAYED_MESSAGES_SQL = """
WITH m AS (SELECT * FROM login_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT * FROM (
  SELECT "partition", "offset",
    first_value("partition") OVER w AS first_partition,
    first_value("offset") OVER w AS first_offset,
    CAST(row_number() OVER w - 1 AS INTEGER) AS copy_number
  FROM m WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset")
) WHERE copy_number > 0
"""

# Lines without a trailing CR; field count = commas outside quoted fields + 1.
CSV_LINE_VALIDATION_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM login_csv_lines
),
t AS (
  SELECT *,
    regexp_full_match(text,
      '("([^"]|"")*"|([^,"][^,]*)?)(,("([^"]|"")*"|([^,"][^,]*)?))*') AS closed,
    length(regexp_replace(regexp_replace(text, '"([^"]|"")*"', '', 'g'), '[^,]', '', 'g')) + 1 AS n,
    regexp_extract(text, '^("([^"]|"")*"|[^,]*)', 1) AS first_cell
  FROM l
),
c AS (
  SELECT *, CASE WHEN first_cell LIKE '"%' THEN replace(substr(first_cell, 2, length(first_cell) - 2), '""', '"')
                 ELSE first_cell END AS index_cell
  FROM t
)
SELECT file_name, line_no,
  CASE WHEN line_no = 1 THEN 'header'
       WHEN text = 'index,Login Timestamp,User ID,Round-Trip Time [ms],IP Address,Country,Region,City,ASN,User Agent String,Browser Name and Version,OS Name and Version,Device Type,Login Successful,Is Attack IP,Is Account Takeover' THEN 'repeated_header'
       WHEN text = '' THEN 'blank'
       WHEN closed AND n = 16 AND regexp_full_match(index_cell, '[+-]?[0-9]+')
            AND TRY_CAST(index_cell AS BIGINT) IS NOT NULL THEN 'data'
       ELSE 'malformed' END AS status,
  CASE WHEN text <> '' AND closed THEN CAST(n AS INTEGER) END AS fields
FROM c
"""
