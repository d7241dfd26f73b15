"""The login topic as a batch or streaming DataFrame with Spark's Kafka source columns.

Production reads Kafka (``kafka_stream``); offline and in tests the topic is a folder of
message files with the same columns (``message_file_stream``), written by
``authlens.sinks.messages.write_message_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.schema import MESSAGE_SCHEMA


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file is turned into a one-file glob
    (the source needs a directory or a pattern)."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_file_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream message files (Kafka source columns) under ``path``, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(streamable_path(spark, path))


def reader_shares(spark: SparkSession, path: str) -> list[str]:
    """The folders ``/reader=K`` into which a file-backed topic is dealt out, or one empty name."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "reader=*")
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return sorted(f"/{x.getPath().getName()}" for x in found or []) or [""]
