"""Check each login on the stream against its user's stored profile.

The stored table is read once, when the job starts: a user's rows (one for each hour of day) become one
row with the sets of known values. Every micro-batch looks its users up there and writes only its own
folder, so a retried batch repeats no row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.lookup import looked_up
from authlens.plans.features import message_features
from authlens.session import new_work_dir, use_utc
from authlens.sources import tables
from authlens.sources.topic import message_file_stream
from authlens.streaming.common import await_caught_up
from authlens.streaming.profile_stream import FILES_PER_BATCH

# Result column, and the column compared with the user's profile rows.
COMPARED = {"known_address": "ip_address", "known_country": "country", "known_asn": "asn", "known_user_agent": "user_agent_string"}


def known_values(profiles: DataFrame) -> DataFrame:
    """Per user: the number of profile rows and the sets of their values, nulls left out."""
    sets = [F.collect_set(c).alias(f"_{c}s") for c in ("login_hour", *COMPARED.values())]
    return profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profile_rows"), *sets)


def checked(features: DataFrame, known: DataFrame) -> DataFrame:
    """Feature rows with whether their user's profile has the same hour, address, country, network and
    user agent. A missing value of the login is neither known nor unknown."""
    found = looked_up(features, "user_id", "offset", known)

    def among(column: str):
        return F.coalesce(F.array_contains(f"_{column}s", F.col(column)), F.lit(False))

    return found.select(
        "partition", "offset", "user_id", "login_hour", F.coalesce("profile_rows", F.lit(0)).cast("long").alias("profile_rows"),
        among("login_hour").alias("known_hour"), *[F.when(F.col(c).isNotNull(), among(c)).alias(name) for name, c in COMPARED.items()],
    )


def start_profile_check(messages: DataFrame, known: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the checked logins of ``messages`` to folders under ``out``, one for each micro-batch.
    ``known`` is the path of ``known_values``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        features = message_features(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = checked(features, batch.sparkSession.read.parquet(known))
            rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            features.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_profile_check(spark: SparkSession, topic: str, profiles: DataFrame, work: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Check everything on a file-backed topic that was not checked before, and return all results.
    A run that goes on in the same ``work`` folder keeps the profiles that the first one read."""
    known_values(profiles).write.mode("ignore").parquet(f"{work}/known")
    stream = message_file_stream(spark, topic, files)
    await_caught_up(start_profile_check(stream, f"{work}/known", f"{work}/checks", f"{work}/checkpoint", {"availableNow": True}))
    return spark.read.parquet(f"{work}/checks").drop("batch_id")


def login_profile_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each login of the topic fits its user's stored profile."""
    use_utc(spark)
    return run_profile_check(
        spark, tables.table_path(base, tables.LOGIN_MESSAGES), tables.login_profiles(spark, base), new_work_dir(spark, "profile-check")
    )
