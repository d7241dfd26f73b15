"""Per-user sequence detections over logins ordered by login time, then record index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators.sequences import (
    first_occurrences,
    last_before,
    neighbour_times,
    prefix_sums_before,
)
from authlens.plans.features import ACCEPTED_LOGINS_SQL, logins
from authlens.session import checkpoint_root

ORDER = ["login_time", "record_index"]


def _hour_bucket() -> F.Column:
    return F.date_trunc("hour", F.col("login_time"))


def _first_login(lg: DataFrame) -> DataFrame:
    return lg.groupBy("user_id").agg(F.min(F.struct(*[F.col(c) for c in ORDER])).alias("_user_first"))


def new_value_logins(lg: DataFrame, values: list[str], non_null: bool) -> DataFrame:
    """Logins (other than each user's first) whose ``values`` combination the user has not
    used before, with the number of distinct earlier combinations."""
    rows = lg.where(F.col(values[0]).isNotNull()) if non_null else lg
    firsts = first_occurrences(rows, ["user_id"], values, ORDER)
    firsts = firsts.join(_first_login(lg), "user_id").where(F.col("_first") != F.col("_user_first"))
    return firsts.select(
        F.col("_first.record_index").alias("record_index"),
        "user_id",
        *values,
        F.col("_first.login_time").cast("timestamp").alias("login_time"),
        "earlier_distinct",
    )


def new_country(lg: DataFrame) -> DataFrame:
    """Logins from a country new to the user, with the count of earlier countries."""
    out = new_value_logins(lg, ["country"], non_null=True)
    return out.select(
        "record_index", "user_id", "country", "login_time",
        F.col("earlier_distinct").alias("previous_countries"),
    )


def new_country_logins(spark: SparkSession, base: str) -> DataFrame:
    """Logins from a country the user never logged in from before."""
    return new_country(logins(spark, base))


def new_device(lg: DataFrame) -> DataFrame:
    """Logins with a (browser, OS, device) new to the user, with earlier combinations."""
    out = new_value_logins(lg, ["browser_name", "os_name", "device_type"], non_null=False)
    return out.select(
        "record_index", "user_id", "browser_name", "os_name", "device_type",
        F.col("earlier_distinct").alias("known_devices"),
    )


def new_device_logins(spark: SparkSession, base: str) -> DataFrame:
    """Logins whose (browser, OS, device type) the user has not used before."""
    return new_device(logins(spark, base))


def country_switches(lg: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Logins whose country differs from the user's previous login less than
    ``max_minutes`` earlier."""
    rows = lg.select("record_index", "user_id", "country", "login_time")
    prev = F.struct(F.col("country").alias("c"), F.col("login_time").alias("t"))
    rows = last_before(rows, ["user_id"], ORDER, prev, "_prev", _hour_bucket())
    gap = F.timestamp_diff("MINUTE", F.col("_prev.t"), F.col("login_time"))
    cond = (
        F.col("country").isNotNull()
        & F.col("_prev.c").isNotNull()
        & (F.col("_prev.c") != F.col("country"))
        & (F.col("login_time") < F.col("_prev.t") + F.expr(f"INTERVAL {max_minutes} MINUTES"))
    )
    return rows.where(cond).select(
        "record_index", "user_id", "country",
        F.col("_prev.c").alias("previous_country"), gap.cast("int").alias("minutes_since"),
    )


def country_switch_logins(spark: SparkSession, base: str) -> DataFrame:
    """Logins whose country differs from the user's previous login within an hour."""
    return country_switches(logins(spark, base))


def failure_streaks(lg: DataFrame, min_length: int = 5) -> DataFrame:
    """Maximal runs of consecutive failed logins per user of at least ``min_length``.

    Failed logins that share the same last preceding success belong to one run, so a run's
    key is that success's position (null before the first success).
    """
    rows = lg.select("record_index", "user_id", "login_time", "login_successful")
    pos = F.struct(*[F.col(c) for c in ORDER])
    rows = last_before(
        rows, ["user_id"], ORDER, F.when(F.col("login_successful"), pos), "_run", _hour_bucket()
    )
    failed = rows.where(~F.col("login_successful"))
    runs = failed.groupBy("user_id", "_run").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min(pos).alias("_start"),
        F.max(pos).alias("_end"),
    ).where(F.col("failures") >= min_length)
    last = lg.groupBy("user_id").agg(F.max(pos).alias("_user_last"))
    out = runs.join(last, "user_id")
    return out.select(
        "user_id",
        F.col("_start.record_index").alias("first_index"),
        F.col("_end.record_index").alias("last_index"),
        F.col("failures").cast("int").alias("failures"),
        F.col("_start.login_time").cast("timestamp").alias("start_time"),
        F.col("_end.login_time").cast("timestamp").alias("end_time"),
        (F.col("_end") < F.col("_user_last")).alias("ended_by_success"),
    )


def failed_login_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of five or more consecutive failed logins per user."""
    return failure_streaks(logins(spark, base))


def _islands(lg: DataFrame, value: str, weight: str, span: F.Column) -> tuple[DataFrame, DataFrame]:
    """Coverage islands of one value per user, as timeline rows, and per-login flags.

    A value is present at t when one of its logins lies in [t - window, t], i.e. when t lies
    in the union of [s, s + window] over its login times s. Per (user, value) those intervals
    merge into islands: +1 at an island's first login, -1 just after its last login plus the
    window. Also returns, per login, whether another login of the same value lies in its own
    window (used to leave the takeover itself out).
    """
    ev = lg.where(F.col(value).isNotNull()).select("user_id", value, "login_time", "record_index")
    ev = neighbour_times(ev, ["user_id", value], "login_time", "record_index", F.date_trunc("hour", "login_time"))
    zero = F.lit(0).cast("long")

    def row(t: F.Column, tie: int, w: int) -> list:
        cols = {"n": zero, "f": zero, "a": zero, "wi": zero, "wc": zero}
        cols[weight] = F.lit(w).cast("long")
        return [
            F.col("user_id"), t.alias("t"), F.lit(tie).alias("tie"),
            *[c.alias(k) for k, c in cols.items()],
            F.lit(None).cast("long").alias("probe"), F.lit(None).cast("string").alias("side"),
        ]

    prev, nxt, t = F.col("_prev_time"), F.col("_next_time"), F.col("login_time")
    starts = ev.where(prev.isNull() | (t > prev + span)).select(*row(t, 1, 1))
    ends = ev.where(nxt.isNull() | (nxt > t + span)).select(*row(t + span, 3, -1))
    other = ev.select(
        "record_index",
        (F.coalesce(prev >= t - span, F.lit(False)) | F.coalesce(nxt == t, F.lit(False))).alias(
            f"_other_{weight}"
        ),
    )
    return starts.unionByName(ends), other


def takeover_windows(lg: DataFrame, hours: int = 24) -> DataFrame:
    """For each takeover login at time t, the user's other logins in [t - hours, t]: count,
    failures, attack-address logins, distinct addresses and distinct countries.

    Computed without pairing logins. Each takeover adds probe rows to its user's timeline at
    t - hours (before logins at that instant) and t (after them); running sums on the
    timeline (bucketed by day) give window counts as differences, and coverage islands per
    (user, value) give distinct counts. Work stays linear in the logins even for a user
    holding most of them.
    """
    checkpoint_root(lg.sparkSession)
    # Several branches read the logins; cut the lineage once so the parse and deduplication
    # are not repeated per branch.
    lg = lg.select(
        "record_index", "user_id", "login_time", "login_successful", "is_attack_ip",
        "is_account_takeover", "ip_text", "country",
    ).checkpoint()
    span = F.expr(f"INTERVAL {hours} HOURS")
    zero = F.lit(0).cast("long")
    takeovers = lg.where(F.col("is_account_takeover") == 1)
    # Only logins on the days that some window of the same user touches can count.
    t = F.col("login_time")
    days = takeovers.select("user_id", F.explode(F.sequence(F.to_date(t - span), F.to_date(t))).alias("_day")).distinct()
    near = (F.col("l.user_id") == F.col("d.user_id")) & (F.to_date("l.login_time") == F.col("d._day"))
    lg = lg.alias("l").join(days.alias("d"), near, "left_semi").checkpoint()
    takeovers = lg.where(F.col("is_account_takeover") == 1)
    logins_rows = lg.select(
        "user_id", F.col("login_time").alias("t"), F.lit(1).alias("tie"),
        F.lit(1).cast("long").alias("n"), (~F.col("login_successful")).cast("long").alias("f"),
        F.col("is_attack_ip").cast("long").alias("a"), zero.alias("wi"), zero.alias("wc"),
        F.lit(None).cast("long").alias("probe"), F.lit(None).cast("string").alias("side"),
    )

    def probe(t: F.Column, tie: int, side: str):
        return takeovers.select(
            "user_id", t.alias("t"), F.lit(tie).alias("tie"), zero.alias("n"), zero.alias("f"),
            zero.alias("a"), zero.alias("wi"), zero.alias("wc"),
            F.col("record_index").alias("probe"), F.lit(side).alias("side"),
        )

    ip_rows, ip_other = _islands(lg, "ip_text", "wi", span)
    country_rows, country_other = _islands(lg, "country", "wc", span)
    timeline = (
        logins_rows.unionByName(ip_rows)
        .unionByName(country_rows)
        .unionByName(probe(F.col("login_time") - span, 0, "lo"))
        .unionByName(probe(F.col("login_time"), 2, "hi"))
    )
    weights = ["n", "f", "a", "wi", "wc"]
    sums = prefix_sums_before(timeline, ["user_id"], ["t", "tie"], weights, F.date_trunc("day", "t"))
    hi = F.col("side") == "hi"
    sign = F.when(hi, 1).otherwise(-1)
    per_probe = sums.where(F.col("probe").isNotNull()).groupBy(F.col("probe").alias("record_index")).agg(
        F.sum(sign * F.col("n_before")).alias("w_logins"),
        F.sum(sign * F.col("f_before")).alias("w_failures"),
        F.sum(sign * F.col("a_before")).alias("w_attack"),
        F.sum(F.when(hi, F.col("wi_before"))).alias("w_addresses"),
        F.sum(F.when(hi, F.col("wc_before"))).alias("w_countries"),
    )
    out = (
        takeovers.join(per_probe, "record_index")
        .join(ip_other, "record_index", "left")
        .join(country_other, "record_index", "left")
    )

    def minus_own(total: str, other: str) -> F.Column:
        own = F.when(F.col(other).isNull() | F.col(other), 0).otherwise(1)
        return (F.col(total) - own).cast("long")

    return out.select(
        "record_index",
        "user_id",
        F.col("login_time").cast("timestamp").alias("login_time"),
        (F.col("w_logins") - 1).alias("prior_logins"),
        (F.col("w_failures") - (~F.col("login_successful")).cast("long")).alias("prior_failures"),
        (F.col("w_attack") - F.col("is_attack_ip").cast("long")).alias("prior_attack_ip"),
        minus_own("w_addresses", "_other_wi").alias("prior_addresses"),
        minus_own("w_countries", "_other_wc").alias("prior_countries"),
    )


def takeover_context(spark: SparkSession, base: str) -> DataFrame:
    """The user's activity in the 24 hours before each account-takeover login."""
    return takeover_windows(logins(spark, base))


# DuckDB SQL stating the expected result (plain per-user windows; fine for checking, not for scale).
NEW_COUNTRY_LOGINS_SQL = ACCEPTED_LOGINS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_time, record_index) AS rn
  FROM logins
),
firsts AS (
  SELECT user_id, country, min(rn) AS first_rn FROM ordered
  WHERE country IS NOT NULL GROUP BY user_id, country
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_rn) - 1 AS earlier FROM firsts
)
SELECT o.record_index, o.user_id, o.country, o.login_time,
  CAST(r.earlier AS INTEGER) AS previous_countries
FROM ranked r JOIN ordered o ON o.user_id = r.user_id AND o.rn = r.first_rn
WHERE r.first_rn > 1
"""

NEW_DEVICE_LOGINS_SQL = ACCEPTED_LOGINS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_time, record_index) AS rn
  FROM logins
),
firsts AS (
  SELECT user_id, min(rn) AS first_rn FROM ordered
  GROUP BY user_id, browser_name, os_name, device_type
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_rn) - 1 AS earlier FROM firsts
)
SELECT o.record_index, o.user_id, o.browser_name, o.os_name, o.device_type,
  CAST(r.earlier AS INTEGER) AS known_devices
FROM ranked r JOIN ordered o ON o.user_id = r.user_id AND o.rn = r.first_rn
WHERE r.first_rn > 1
"""

COUNTRY_SWITCH_LOGINS_SQL = ACCEPTED_LOGINS_SQL + """,
ordered AS (
  SELECT *, lag(country) OVER w AS prev_country, lag(login_time) OVER w AS prev_time
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY login_time, record_index)
)
SELECT record_index, user_id, country, prev_country AS previous_country,
  CAST((epoch_ms(login_time) - epoch_ms(prev_time)) // 60000 AS INTEGER) AS minutes_since
FROM ordered
WHERE country IS NOT NULL AND prev_country IS NOT NULL AND country <> prev_country
  AND login_time < prev_time + INTERVAL 1 HOUR
"""

FAILED_LOGIN_STREAKS_SQL = ACCEPTED_LOGINS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_time, record_index) AS rn,
    count(*) OVER (PARTITION BY user_id) AS n
  FROM logins
),
grouped AS (
  SELECT *, rn - row_number() OVER (PARTITION BY user_id, login_successful ORDER BY rn) AS g
  FROM ordered
),
runs AS (
  SELECT user_id, g, count(*) AS failures, min(rn) AS first_rn, max(rn) AS last_rn, max(n) AS n
  FROM grouped WHERE NOT login_successful GROUP BY user_id, g HAVING count(*) >= 5
)
SELECT r.user_id, a.record_index AS first_index, b.record_index AS last_index,
  CAST(r.failures AS INTEGER) AS failures, a.login_time AS start_time, b.login_time AS end_time,
  r.last_rn < r.n AS ended_by_success
FROM runs r
JOIN ordered a ON a.user_id = r.user_id AND a.rn = r.first_rn
JOIN ordered b ON b.user_id = r.user_id AND b.rn = r.last_rn
"""

TAKEOVER_CONTEXT_SQL = ACCEPTED_LOGINS_SQL + """
SELECT t.record_index, t.user_id, t.login_time,
  count(o.record_index) AS prior_logins,
  count(o.record_index) FILTER (WHERE NOT o.login_successful) AS prior_failures,
  count(o.record_index) FILTER (WHERE o.is_attack_ip) AS prior_attack_ip,
  count(DISTINCT o.ip_text) AS prior_addresses,
  count(DISTINCT o.country) AS prior_countries
FROM logins t
LEFT JOIN logins o ON o.user_id = t.user_id AND o.record_index <> t.record_index
  AND o.login_time BETWEEN t.login_time - INTERVAL 24 HOUR AND t.login_time
WHERE t.is_account_takeover = 1
GROUP BY t.record_index, t.user_id, t.login_time
"""
