"""Read the login tables from a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOGIN_RECORDS = "login_records"
LOGIN_MESSAGES = "login_messages"
LOGIN_PAGES = "login_pages"
LOGIN_CSV_LINES = "login_csv_lines"
LOGIN_PROFILES = "login_profiles"
LOGIN_TOPIC = "login_topic"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``base``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def login_records(spark: SparkSession, base: str) -> DataFrame:
    """The landed login dataset."""
    return read_table(spark, base, LOGIN_RECORDS)


def login_messages(spark: SparkSession, base: str) -> DataFrame:
    """The login topic as stored messages."""
    return read_table(spark, base, LOGIN_MESSAGES)


def login_pages(spark: SparkSession, base: str) -> DataFrame:
    """Fetched HTTP pages of JSON records."""
    return read_table(spark, base, LOGIN_PAGES)


def login_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of exported CSV files."""
    return read_table(spark, base, LOGIN_CSV_LINES)


def login_profiles(spark: SparkSession, base: str) -> DataFrame:
    """An existing keyed profile table."""
    return read_table(spark, base, LOGIN_PROFILES)
