"""Event-time window jobs on the login topic (tumbling and session windows) and running counters.

Windowed jobs keep their state in Spark's state store with a one-hour watermark on the
login time (late rows beyond it are dropped). Finished windows are appended to a folder, and open
ones can be read from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.sequences import last_before
from authlens.plans.features import classified_messages, message_features
from authlens.sources import tables
from authlens.schema import ACCEPTED, REASONS
from authlens.session import new_work_dir, use_utc
from authlens.streaming.common import await_caught_up, feature_stream, topic_stream
from authlens.streaming.profile_stream import FILES_PER_BATCH

WATERMARK = "1 hour"

def failed_window_counts(messages: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per user and tumbling window of login time: failed logins and all logins."""
    f = feature_stream(messages, carry=("login_time",)).withWatermark("login_time", WATERMARK)
    # A sum and a count have different names in the state, which two counts would not have.
    agg = f.groupBy("user_id", F.window("login_time", size)).agg(
        F.sum((~F.col("login_successful")).cast("int")).alias("failures"),
        F.count(F.lit(1)).alias("logins"),
    )
    return agg.select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "failures",
        "logins",
    )


FAILED_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("failures", T.LongType()),
        T.StructField("logins", T.LongType()),
    ]
)


def start_failed_windows_append(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Brute-force watch: append each finished window with a failed login to Parquet."""
    agg = failed_window_counts(messages).where(F.col("failures") > 0)
    w = agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)


def open_failed_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stream of ``failed_window_counts`` has not finished yet, from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    window = F.col(f"key.`{state.schema['key'].dataType.names[1]}`")
    rows = state.select(
        "key.user_id", window["start"].alias("window_start"), window["end"].alias("window_end"),
        F.col("value.sum").alias("failures"), F.col("value.count").alias("logins"),
    )
    return rows.where(F.col("failures") > 0)


def failed_login_windows(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per user in 10-minute windows: those that the stream has finished and
    appended, and those still open when it caught up."""
    use_utc(spark)
    work = new_work_dir(spark, "failed-windows")
    q = start_failed_windows_append(
        topic_stream(spark, base, FILES_PER_BATCH), f"{work}/windows", f"{work}/checkpoint", {"availableNow": True}
    )
    await_caught_up(q)
    finished = spark.read.schema(FAILED_WINDOW_SCHEMA).parquet(f"{work}/windows")
    return finished.unionByName(open_failed_windows(spark, f"{work}/checkpoint"))


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("logins", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("countries", T.LongType()),
    ]
)


def user_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Session windows per user: logins less than ``gap_minutes`` apart form one session.

    Spark joins windows that only touch. Login times have whole milliseconds, so windows one
    millisecond shorter keep logins apart that lie exactly the gap apart.
    """
    gap = f"{gap_minutes * 60_000 - 1} milliseconds"
    f = feature_stream(messages, carry=("login_time",)).withWatermark("login_time", WATERMARK)
    agg = f.groupBy("user_id", F.session_window("login_time", gap)).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(~F.col("login_successful")).alias("failures"),
        F.collect_set("country").alias("_countries"),
    )
    return agg.select(
        "user_id",
        F.col("session_window.start").alias("session_start"),
        (F.col("session_window.end") + F.expr("INTERVAL 0.001 SECONDS")).alias("session_end"),
        "logins",
        "failures",
        F.size("_countries").cast("long").alias("countries"),
    )


def sessions_of(features: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Batch sessionization with the stream's rule: per user, a new session starts when the
    gap to the previous login is ``gap_minutes`` or more; the session ends ``gap_minutes``
    after its last login. The previous login is found with the bucketed ``last_before``,
    so a hot user is not one task."""
    order = ["login_time", "partition", "offset"]
    rows = features.select("user_id", "login_time", "partition", "offset", "login_successful", "country")
    rows = last_before(
        rows, ["user_id"], order, F.col("login_time"), "_prev", F.date_trunc("hour", "login_time")
    )
    starts = F.col("_prev").isNull() | (
        F.col("login_time") >= F.col("_prev") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    )
    rows = rows.withColumn("_is_start", starts)
    rows = last_before(
        rows, ["user_id"], order, F.when(F.col("_is_start"), F.col("login_time")), "_open",
        F.date_trunc("hour", "login_time"),
    )
    session = F.when(F.col("_is_start"), F.col("login_time")).otherwise(F.col("_open"))
    return rows.groupBy("user_id", session.alias("session_start")).agg(
        (F.max("login_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("logins"),
        F.count_if(~F.col("login_successful")).alias("failures"),
        F.countDistinct("country").alias("countries"),
    )


def start_sessions_append(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each finished session (watermark passed its end) to Parquet under ``path``."""
    w = (
        user_sessions(messages).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)


def final_sessions(finished: DataFrame, features: DataFrame) -> DataFrame:
    """Sessions once all input is in: the stream's finished sessions, plus sessions of each
    user's logins after the end of their last finished session (still open in the stream's
    state when it caught up)."""
    last_end = finished.groupBy("user_id").agg(F.max("session_end").alias("_done"))
    tail = features.join(last_end, "user_id", "left").where(
        F.col("_done").isNull() | (F.col("login_time") >= F.col("_done"))
    )
    return finished.unionByName(sessions_of(tail.drop("_done")))


def login_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Session windows per user over the login topic: finished sessions from the stream,
    completed with the sessions still open when it caught up."""
    use_utc(spark)
    work = new_work_dir(spark, "sessions")
    q = start_sessions_append(topic_stream(spark, base), f"{work}/sessions", f"{work}/checkpoint", {"availableNow": True})
    await_caught_up(q)
    finished = spark.read.schema(SESSION_SCHEMA).parquet(f"{work}/sessions")
    feats = feature_stream_batch(spark, base)
    return final_sessions(finished, feats).select(*SESSION_SCHEMA.fieldNames())


def feature_stream_batch(spark: SparkSession, base: str) -> DataFrame:
    """The accepted feature rows of the topic as a batch, with event-time login time."""
    f = message_features(
        tables.login_messages(spark, base), carry=("login_time", "partition", "offset")
    )
    return f.withColumn("login_time", F.col("login_time").cast("timestamp"))


def _run_complete(agg: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Complete-mode output: each batch overwrites ``path`` with the whole result table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reason_counts(messages: DataFrame) -> DataFrame:
    """Running count and last offset of messages per reason (accepted included)."""
    c = classified_messages(messages).select(
        F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("reason"), "offset"
    )
    return c.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset")
    )


def stream_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Streaming running counts of messages per reason (accepted included)."""
    use_utc(spark)
    work = new_work_dir(spark, "reject-counts")
    q = _run_complete(reason_counts(topic_stream(spark, base)), f"{work}/counts", f"{work}/checkpoint")
    await_caught_up(q)
    grid = spark.createDataFrame([(r,) for r in [ACCEPTED, *REASONS]], "reason string")
    counts = spark.read.parquet(f"{work}/counts")
    return grid.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"), "last_offset"
    )


def hour_counts(messages: DataFrame) -> DataFrame:
    """Streaming counts of logins, failures, attack logins and takeovers per hour of day."""
    f = feature_stream(messages)
    return f.groupBy("login_hour").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(~F.col("login_successful")).alias("failures"),
        F.count_if(F.col("is_attack_ip")).alias("attack_ip"),
        F.count_if(F.col("is_account_takeover") == 1).alias("takeovers"),
    )


def stream_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """The hourly dashboard counts once the stream has caught up."""
    use_utc(spark)
    work = new_work_dir(spark, "hourly-counts")
    q = _run_complete(hour_counts(topic_stream(spark, base)), f"{work}/counts", f"{work}/checkpoint")
    await_caught_up(q)
    return spark.read.parquet(f"{work}/counts")
