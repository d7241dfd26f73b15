"""Shared pieces of the streaming jobs: the feature stream and run-until-caught-up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.plans.features import message_features
from authlens.sources import tables
from authlens.sources.topic import message_file_stream, reader_shares


def topic_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The login topic of the table folder ``base`` as a stream, from the earliest offset."""
    return message_file_stream(
        spark, tables.table_path(base, tables.LOGIN_MESSAGES), max_files_per_trigger
    )


def feature_stream(messages: DataFrame, carry: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted feature rows of a message stream, with ``login_time`` as an event-time
    timestamp when requested in ``carry``."""
    feats = message_features(messages, carry=carry)
    if "login_time" in carry:
        feats = feats.withColumn("login_time", F.col("login_time").cast("timestamp"))
    return feats


def await_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query ends; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Streams that catch up with a backlog of small batches at the same time. Most of such a batch is
# waiting for its plan and its commit, so there are more of them than a small cluster has cores.
READERS = 16


def run_readers(spark: SparkSession, topic: str, start: Callable[[str], StreamingQuery]) -> None:
    """Run one ``availableNow`` query per share of ``topic`` (``reader_shares``) until all have caught
    up. If one fails, the others stop and its failure is raised; each resumes from its own position."""
    queries: list[StreamingQuery] = []
    try:
        for share in reader_shares(spark, topic):
            queries.append(start(share))
        for query in queries:
            await_caught_up(query)
    finally:
        for query in queries:
            query.stop()
