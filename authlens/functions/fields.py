"""Field-level checks and conversions of a login record (ANSI-safe, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authlens.schema import TIMESTAMP_PATTERN

USER_ID_REGEX = r"\A[+-]?[0-9]+\z"
TIMESTAMP_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def parse_user_id(uid: Column) -> Column:
    """Signed 64-bit user id from text, or null.

    Surrounding ASCII spaces are ignored; anything but an optionally signed decimal integer
    (fractions, exponents, other characters) or a value beyond 64 bits gives null. The text is
    never routed through a double, so ids beyond 2^53 keep every digit.
    """
    t = F.trim(uid)
    return F.when(t.rlike(USER_ID_REGEX), t.try_cast("bigint"))


def timestamp_valid(ts: Column) -> Column:
    """True when ``ts`` is exactly ``yyyy-MM-dd HH:mm:ss.SSS`` and names a real date and time."""
    return F.coalesce(
        ts.rlike(TIMESTAMP_REGEX)
        & F.try_to_timestamp(ts, F.lit(TIMESTAMP_PATTERN)).isNotNull(),
        F.lit(False),
    )


def login_time_of(ts: Column) -> Column:
    """Login time as a timestamp_ntz holding the wall-clock value written (no zone shift)."""
    return F.when(
        timestamp_valid(ts),
        F.make_timestamp_ntz(
            F.substring(ts, 1, 4).cast("int"),
            F.substring(ts, 6, 2).cast("int"),
            F.substring(ts, 9, 2).cast("int"),
            F.substring(ts, 12, 2).cast("int"),
            F.substring(ts, 15, 2).cast("int"),
            F.substring(ts, 18, 6).cast("decimal(8,6)"),
        ),
    )


def first_word_or_other(name: Column) -> Column:
    """Browser or OS name: the text before the first space (all of it if there is none,
    empty if it starts with a space), ``Other`` when missing."""
    return F.coalesce(F.substring_index(name, " ", 1), F.lit("Other"))


def flag_or(flag: Column, default: bool | int | None) -> Column:
    """The flag, or ``default`` where it is unknown; without a default it stays null."""
    return flag if default is None else F.coalesce(flag, F.lit(default))


def to_int32(n: Column) -> Column:
    """Integer column narrowed to 32 bits, null when out of range."""
    return F.when((n >= F.lit(_INT_MIN)) & (n <= F.lit(_INT_MAX)), n.cast("int"))
