"""Repair quarantined messages whose timestamp is only written differently.

The repaired messages go to the keyed table first and leave the quarantine afterwards. If a run is lost in
between, the next one repairs the same messages again, which changes nothing: every row keeps the arrival
of its message, so it never replaces a later one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.operators.features import feature_columns, normalize_messages, with_checks
from authlens.plans.profiles import TOPIC_ORDER
from authlens.schema import FEATURE_SCHEMA, PROFILE_KEY
from authlens.session import new_work_dir, use_utc
from authlens.sinks.keyed_table import KeyedTable
from authlens.sources import tables
from authlens.streaming.profile_stream import quarantine_table, run_profile_stream_until_caught_up

# Date, one space or T, time, and up to nine digits of a second.
WRITTEN_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?\z"
WRITER = "repair"


def usual_timestamp(text: Column) -> Column:
    """The timestamp with a space and three digits of a second; other text as it is."""
    part = [F.regexp_extract(text, WRITTEN_TIME, i) for i in (1, 2, 3)]
    return F.when(text.rlike(WRITTEN_TIME), F.concat(part[0], F.lit(" "), part[1], F.lit("."), F.rpad(F.substring(part[2], 1, 3), 3, "0"))).otherwise(text)


def repair_quarantine(spark: SparkSession, table: KeyedTable, quarantine: KeyedTable) -> None:
    """Judge the quarantined messages again, with their timestamps rewritten. Those that pass are
    upserted into ``table`` and leave the quarantine; the others stay with their present reason."""
    waiting = quarantine.read(spark).where(F.col("reason").isNotNull())
    messages = normalize_messages(waiting.withColumnRenamed("reason", "before"), ["partition", "offset", "timestamp", "value", "before"])
    judged = with_checks(messages.withColumn("login_timestamp", usual_timestamp(F.col("login_timestamp"))), has_json=True)
    columns = ["partition", "offset", "timestamp", "value", "reason", "before"]
    judged = judged.select(*feature_columns(), *columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repaired = judged.where(F.col("reason").isNull()).withColumn("repaired", F.lit(True))
        table.write_batch(repaired, table.next_batch(spark, WRITER), WRITER)
        attempt = quarantine.next_batch(spark, WRITER)
        changed = judged.where(~F.col("reason").eqNullSafe(F.col("before"))).withColumn("attempt", F.lit(attempt + 1))
        quarantine.write_batch(changed, attempt, WRITER)
    finally:
        judged.unpersist()


def repairable_profile_table(path: str) -> KeyedTable:
    """The keyed profile table with the position of each row's message and whether it was ``repaired``."""
    more = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("repaired", T.BooleanType())]
    return KeyedTable(path, T.StructType([*FEATURE_SCHEMA.fields, *more]), PROFILE_KEY, TOPIC_ORDER)


def reject_reprocess(spark: SparkSession, base: str) -> DataFrame:
    """Consume the login topic into the keyed table and its quarantine, repair what can be repaired, and
    return the table."""
    use_utc(spark)
    work = new_work_dir(spark, "reject-reprocess")
    table = repairable_profile_table(f"{work}/profiles")
    run_profile_stream_until_caught_up(spark, tables.table_path(base, tables.LOGIN_MESSAGES), work, table=table)
    repair_quarantine(spark, table, quarantine_table(f"{work}/quarantine"))
    return table.read(spark).withColumn("repaired", F.coalesce("repaired", F.lit(False)))
