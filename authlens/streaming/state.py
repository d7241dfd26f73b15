"""Stateful streaming jobs: per-user first-seen-country alerts and record deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.json_codec import one_json_value
from authlens.session import new_work_dir, use_utc
from authlens.streaming.common import await_caught_up, feature_stream, topic_stream

def first_country_arrivals(messages: DataFrame) -> DataFrame:
    """Per user and country the first message so far, in arrival order. On a stream, what is known of
    each user is its state; a batch is summed up before it gets there."""
    f = feature_stream(messages, carry=("timestamp", "partition", "offset")).where(F.col("country").isNotNull())
    return f.groupBy("user_id", "country").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))


def start_country_alerts(messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the users' countries that each micro-batch has seen to the batch's own folder under
    ``out``, until the stream has caught up. A retried batch overwrites its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        first_country_arrivals(messages).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def country_alerts(seen: DataFrame) -> DataFrame:
    """First message per user and country, flagged when the user had other countries before."""
    firsts = seen.groupBy("user_id", "country").agg(F.min("first").alias("first"))
    known = F.row_number().over(Window.partitionBy("user_id").orderBy("first")) - 1
    return firsts.withColumn("known_countries", known).select(
        "user_id", "country", "first.partition", "first.offset", "known_countries", (F.col("known_countries") > 0).alias("alert")
    )


def stream_new_country_alerts(spark: SparkSession, base: str) -> DataFrame:
    """First message per user and country on the stream, flagged when the user had others."""
    use_utc(spark)
    work = new_work_dir(spark, "country-alerts")
    await_caught_up(start_country_alerts(topic_stream(spark, base), f"{work}/seen", f"{work}/checkpoint"))
    return country_alerts(spark.read.parquet(f"{work}/seen"))


def _record_index(value: F.Column) -> F.Column:
    """The integer ``index`` of a JSON object value, else null."""
    text = value.cast("string")
    parsed = F.from_json(
        text,
        "index BIGINT, _corrupt_record STRING",
        {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"},
    )
    is_object = text.rlike(r"\A\s*+\{") & one_json_value(text)
    return F.when(
        F.is_valid_utf8(value) & is_object & parsed.isNotNull() & parsed["_corrupt_record"].isNull(),
        parsed["index"],
    )


def dedup_batch_writer(out: str):
    """foreachBatch function: write the batch's earliest arrival of each record index, and
    the messages without an index, to the batch's own folder.

    Work per batch is proportional to the batch: no earlier output is read. A retried batch
    overwrites its own folder, so it has no repeated effect. Readers take the earliest
    arrival per index across batches (``deduplicated_records``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        m = batch.select(
            "partition", "offset", "value", "timestamp",
            _record_index(F.col("value")).alias("record_index"),
        )
        arrival = F.struct("timestamp", "partition", "offset")
        firsts = (
            m.where(F.col("record_index").isNotNull())
            .groupBy("record_index")
            .agg(F.min_by(F.struct("partition", "offset", "value", "timestamp"), arrival).alias("_m"))
            .select("_m.partition", "_m.offset", "record_index", "_m.value", "_m.timestamp")
        )
        passing = m.where(F.col("record_index").isNull()).select(
            "partition", "offset", "record_index", "value", "timestamp"
        )
        firsts.unionByName(passing).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def deduplicated_records(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated stream so far: earliest arrival per record index over all batches
    (combined map-side), plus every message without an index once."""
    log = spark.read.parquet(out)
    arrival = F.struct("timestamp", "partition", "offset")
    keyed = (
        log.where(F.col("record_index").isNotNull())
        .groupBy("record_index")
        .agg(F.min_by(F.struct("partition", "offset", "value"), arrival).alias("_m"))
        .select("_m.partition", "_m.offset", "record_index", "_m.value")
    )
    passing = log.where(F.col("record_index").isNull()).select("partition", "offset", "record_index", "value")
    return keyed.unionByName(passing)


def stream_record_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The topic without repeated records: first arrival per record index."""
    use_utc(spark)
    work = new_work_dir(spark, "record-dedup")
    q = (
        topic_stream(spark, base)
        .writeStream.foreachBatch(dedup_batch_writer(f"{work}/records"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_caught_up(q)
    return deduplicated_records(spark, f"{work}/records")
