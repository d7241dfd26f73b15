"""Sliding windows from panes: each login is counted once, in the short pane that it falls into, and
windows are put together from panes when they are read.

Every micro-batch adds its own counts to a log, in a folder of its own, so a retried batch counts nothing
twice and nothing has to be kept in memory between batches. A login is late if it lies more than an hour
before the latest login that its partition brought in earlier batches. A partition that is read ahead thus
never makes the messages of another one late.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.plans.features import message_features
from authlens.session import new_work_dir, use_utc
from authlens.sources import tables
from authlens.sources.topic import message_file_stream
from authlens.streaming.common import await_caught_up
from authlens.streaming.profile_stream import FILES_PER_BATCH

LATENESS = "INTERVAL 1 HOUR"
BURST = 5  # logins within a minute that look scripted


def start_pane_counts(
    messages: DataFrame, path: str, keys: list[str], pane: str, only: Column | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Count the logins of ``messages`` and the failed ones by ``keys`` and pane (for example
    ``10 seconds``) into a log under ``path``, which also holds the checkpoint. ``only`` selects logins."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logins = message_features(batch, carry=("partition", "login_time")).withColumn("login_time", F.col("login_time").cast("timestamp"))
        logins = logins.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            on_time = logins
            if batch_id:
                seen = spark.read.schema("partition int, latest timestamp, batch_id long").parquet(f"{path}/latest")
                # One row per partition of the topic.
                seen = seen.where(F.col("batch_id") < batch_id).groupBy("partition").agg(F.max("latest").alias("latest"))
                late = F.col("login_time") < F.col("latest") - F.expr(LATENESS)
                on_time = logins.join(F.broadcast(seen), "partition", "left").where(~F.coalesce(late, F.lit(False)))
            counted = on_time if only is None else on_time.where(only)
            panes = counted.groupBy(*keys, F.window("login_time", pane)["start"].alias("pane")).agg(
                F.count(F.lit(1)).alias("logins"), F.count_if(~F.col("login_successful")).alias("failures")
            )
            panes.write.mode("overwrite").parquet(f"{path}/panes/batch_id={batch_id}")
            latest = logins.groupBy("partition").agg(F.max("login_time").alias("latest"))
            latest.write.mode("overwrite").parquet(f"{path}/latest/batch_id={batch_id}")
        finally:
            logins.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{path}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_pane_counts(spark: SparkSession, topic: str, path: str, keys: list[str], pane: str, only: Column | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Count everything on a file-backed topic that was not counted before, and return all panes."""
    await_caught_up(start_pane_counts(message_file_stream(spark, topic, files), path, keys, pane, only, {"availableNow": True}))
    panes = spark.read.parquet(f"{path}/panes").groupBy(*keys, "pane")
    return panes.agg(F.sum("logins").alias("logins"), F.sum("failures").alias("failures"))


def with_windows(panes: DataFrame, size: str, slide: str) -> DataFrame:
    """Each pane in all windows of the given ``size`` that it is part of; panes are as long as the ``slide``."""
    length, step = F.expr(f"INTERVAL {size}"), F.expr(f"INTERVAL {slide}")
    starts = F.sequence(F.col("pane") - length + step, F.col("pane"), step)
    windows = panes.select("*", F.explode(starts).alias("window_start")).drop("pane")
    return windows.withColumn("window_end", F.col("window_start") + length)


def login_bursts(panes: DataFrame) -> DataFrame:
    """Logins and failures of each user in one-minute windows that start every ten seconds, from panes."""
    windows = with_windows(panes, "1 MINUTE", "10 SECONDS").groupBy("user_id", "window_start", "window_end")
    counts = windows.agg(F.sum("logins").alias("logins"), F.sum("failures").alias("failures"))
    return counts.withColumn("burst", F.col("logins") >= BURST)


def login_velocity(spark: SparkSession, base: str) -> DataFrame:
    """How fast each user logs in on a topic with several partitions, in sliding windows of a minute."""
    use_utc(spark)
    topic, work = tables.table_path(base, tables.LOGIN_TOPIC), new_work_dir(spark, "login-velocity")
    return login_bursts(run_pane_counts(spark, topic, work, ["user_id"], "10 seconds"))


def attack_windows(panes: DataFrame) -> DataFrame:
    """Logins and distinct users of each country in one-hour windows that start every five minutes, from
    panes of country and user."""
    windows = with_windows(panes, "1 HOUR", "5 MINUTES")
    users = windows.groupBy("country", "window_start", "window_end", "user_id").agg(F.sum("logins").alias("logins"))
    return users.groupBy("country", "window_start", "window_end").agg(F.sum("logins").alias("attack_logins"), F.count(F.lit(1)).alias("users"))


def sliding_attack_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logins from attack addresses per country in sliding windows of an hour."""
    use_utc(spark)
    topic, work = tables.table_path(base, tables.LOGIN_MESSAGES), new_work_dir(spark, "sliding-attacks")
    return attack_windows(run_pane_counts(spark, topic, work, ["country", "user_id"], "5 minutes", F.col("is_attack_ip")))
