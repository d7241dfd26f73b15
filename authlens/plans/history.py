"""What was known before each login about its user and address, and what can be decided from it.

Nothing here looks ahead: a row depends only on logins at strictly earlier times, so it is the same
whether it is worked out on the day of the login or years later. Logins at the same moment don't count
for each other.

Most users have few logins: theirs are brought together once, and windows do the rest. A user with a large
share of all logins is spread over many tasks instead. Those logins are first summed up per moment, running
sums over the moments are cut into hours, and new values are events: the first moment of each (user, value)
pair. Likewise, the logins from an address are brought together, those from a common address day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.operators.ordering import ROWS_OF_A_TASK, common_keys
from authlens.operators.sequences import last_before, prefix_sums_before
from authlens.plans.features import ACCEPTED_LOGINS_SQL, logins
from authlens.session import stored

# Traits of a login that its user may or may not have shown before.
TRAITS = {"seen_address": "ip_text", "seen_country": "country", "seen_asn": "asn", "seen_user_agent": "user_agent_string"}


def sums_before(moments: DataFrame, key: str, weights: list[str]) -> DataFrame:
    """``{weight}_before``: sums over the earlier moments (rows of one ``login_time``) of the key."""
    return prefix_sums_before(moments, [key], ["login_time"], weights, F.date_trunc("hour", "login_time"))


def moment_sums(lg: DataFrame, key: str) -> DataFrame:
    """Logins and failures of each ``key`` at each moment, which may be few or very many."""
    return lg.groupBy(key, "login_time").agg(F.count(F.lit(1)).alias("logins"), F.count_if(~F.col("login_successful")).alias("failures"))


def user_moments(lg: DataFrame) -> DataFrame:
    """Per user and moment: earlier logins and failures, and the time of the latest of them."""
    moments = last_before(moment_sums(lg, "user_id"), ["user_id"], ["login_time"], F.col("login_time"), "previous", F.date_trunc("hour", "login_time"))
    return sums_before(moments, "user_id", ["logins", "failures"]).withColumnsRenamed({"logins_before": "user_logins", "failures_before": "user_failures"})


def new_traits(lg: DataFrame) -> DataFrame:
    """``record_index`` and ``new`` (names of the traits) of logins at the first moment of a trait's value."""
    pairs = [F.struct(F.lit(trait).alias("trait"), F.col(value).cast("string").alias("value")) for trait, value in TRAITS.items()]
    shown = lg.select("record_index", "user_id", "login_time", F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    first = shown.groupBy("user_id", "trait", "value").agg(F.min("login_time").alias("login_time"))
    # The time is part of the key, so a user's common values don't meet in one task.
    new = shown.join(first, ["user_id", "trait", "value", "login_time"], "left_semi")
    return new.groupBy("record_index").agg(F.collect_set("trait").alias("new"))


def history_of_common_users(lg: DataFrame) -> DataFrame:
    """What was known about the user before each login, for users with so many logins that no task should
    hold all of one's. ``new_user`` marks one login at the first moment of each (address, user) pair."""
    users = user_moments(lg).select("user_id", "login_time", "user_logins", "user_failures", "previous")
    out = lg.join(users, ["user_id", "login_time"]).join(new_traits(lg), "record_index", "left")
    new = F.coalesce("new", F.array().cast("array<string>"))
    seen = {trait: F.when(F.col(value).isNotNull(), ~F.array_contains(new, trait)) for trait, value in TRAITS.items()}
    first = lg.groupBy("user_id", "ip_text").agg(F.min_by("record_index", F.struct("login_time", "record_index")).alias("record_index"))
    out = out.withColumns(seen).drop("new")
    return out.join(first.select("record_index", F.lit(True).alias("new_user")), "record_index", "left")


def history_of_users(lg: DataFrame) -> DataFrame:
    """The same for users whose logins fit in one task."""
    own, earlier = Window.partitionBy("user_id"), (Window.unboundedPreceding, -1)
    before = own.orderBy("_at").rangeBetween(*earlier)
    # Long texts are only compared, for which a digest will do.
    short = F.substring(F.unhex(F.sha2("user_agent_string", 256)), 1, 16)
    out = lg.withColumns({"_at": F.unix_micros(F.col("login_time").cast("timestamp")), "_user_agent": short})
    out = out.withColumns({
        "user_logins": F.count(F.lit(1)).over(before),
        "user_failures": F.count_if(~F.col("login_successful")).over(before),
        "previous": F.max("login_time").over(before),
    })
    for trait, value in TRAITS.items():
        value = "_user_agent" if value == "user_agent_string" else value
        first = F.min("_at").over(Window.partitionBy("user_id", value))
        out = out.withColumn(trait, F.when(F.col(value).isNotNull(), first < F.col("_at")))
    first = F.row_number().over(Window.partitionBy("user_id", "ip_text").orderBy("_at", "record_index")) == 1
    return out.withColumn("new_user", first).drop("_at", "_user_agent")


def with_address_history(lg: DataFrame, narrow: DataFrame, fits: int) -> DataFrame:
    """Add what was known about the address before each login. ``lg`` has ``new_user``; ``narrow`` has the
    same logins and is cheap to read again."""
    common = F.broadcast(common_keys(narrow, "ip_text", fits).withColumn("_common", F.lit(True)))
    day = F.to_date("login_time")
    # Earlier days of common addresses, added up.
    often = narrow.join(common, "ip_text").withColumn("_day", day)
    new = often.groupBy("ip_text", "user_id").agg(F.min("_day").alias("_day")).groupBy("ip_text", "_day").agg(F.count(F.lit(1)).alias("users"))
    days = often.groupBy("ip_text", "_day").agg(F.count(F.lit(1)).alias("logins"), F.count_if(~F.col("login_successful")).alias("failures"))
    past = Window.partitionBy("ip_text").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(new, ["ip_text", "_day"], "left")
    days = days.select("ip_text", "_day", *[F.sum(c).over(past).alias(f"_{c}") for c in ("logins", "failures", "users")])
    # Within the day, or over all time for other addresses.
    out = lg.join(common, "ip_text", "left").withColumn("_day", F.when(F.col("_common"), day).otherwise(F.lit("1970-01-01").cast("date")))
    out = out.withColumn("_at", F.unix_micros(F.col("login_time").cast("timestamp")))
    before = Window.partitionBy("ip_text", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    out = out.withColumns({
        "address_logins": F.count(F.lit(1)).over(before),
        "address_failures": F.count_if(~F.col("login_successful")).over(before),
        "address_users": F.count_if("new_user").over(before),
    })
    out = out.join(days, ["ip_text", "_day"], "left")
    sums = {f"address_{c}": F.col(f"address_{c}") + F.coalesce(f"_{c}", F.lit(0)) for c in ("logins", "failures", "users")}
    return out.withColumns(sums).drop("new_user", "_common", "_day", "_at", "_logins", "_failures", "_users")


def with_history(lg: DataFrame, fits: int = ROWS_OF_A_TASK) -> DataFrame:
    """Add to accepted logins what was known before each:

    * ``user_logins``, ``user_failures``, ``ms_since_previous`` (null for the first): the user's logins
    * ``seen_address``, ``seen_country``, ``seen_asn``, ``seen_user_agent``: whether the user had the same
      value before; null if the login has none
    * ``address_logins``, ``address_failures``, ``address_users``: logins by anyone from the same address text

    All columns of ``lg`` are stored on the way, so it should have no others than are needed. Users and
    addresses with more than ``fits`` logins may be spread over several tasks.
    """
    rows = stored(lg, "history")
    common = F.broadcast(common_keys(rows, "user_id", fits))
    out = history_of_users(rows.join(common, "user_id", "left_anti")).unionByName(
        history_of_common_users(rows.join(common, "user_id", "left_semi"))
    )
    out = with_address_history(out, rows, fits)
    # Times without a zone have no number of their own; as times in UTC they have one.
    millis = [F.unix_millis(F.col(c).cast("timestamp")) for c in ("login_time", "previous")]
    return out.withColumn("ms_since_previous", millis[0] - millis[1]).drop("previous")


# What ``with_history`` reads of each login.
JUDGED_BY = ["record_index", "user_id", "login_time", "login_successful", *TRAITS.values()]


HISTORY = [
    "user_logins", "user_failures", "ms_since_previous", *TRAITS, "address_logins", "address_failures", "address_users",
]


def login_history_features(spark: SparkSession, base: str) -> DataFrame:
    """For every landed login, what was known about its user and address beforehand."""
    rows = logins(spark, base).select(*JUDGED_BY, "takeover_label")
    return with_history(rows).select("record_index", "user_id", *HISTORY, F.col("takeover_label").alias("takeover"))


def challenge_policy(history: DataFrame) -> DataFrame:
    """What it would bring to ask for a second factor when at least 1, 2, 3 or 4 traits are unfamiliar.

    Judged are successful logins of users with a history. ``history`` has the columns of ``with_history``
    and ``takeover_label``.
    """
    judged = history.where(F.col("login_successful") & (F.col("user_logins") > 0))
    unfamiliar = sum((F.when(~F.col(trait), 1).otherwise(0) for trait in TRAITS), F.lit(0))
    rows = judged.select("user_id", F.col("takeover_label").alias("takeover"), unfamiliar.alias("unfamiliar"))
    # One row per user, outcome and number of unfamiliar traits is all that the report needs.
    counts = rows.where(F.col("takeover").isNotNull()).groupBy("user_id", "takeover", "unfamiliar").agg(F.count(F.lit(1)).alias("logins"))
    counts = counts.groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("takeover") == kind, F.col("logins"))), F.lit(0)).alias(name) for kind, name in ((True, "takeovers"), (False, "honest"))],
        *[
            F.coalesce(F.sum(F.when((F.col("takeover") == kind) & (F.col("unfamiliar") >= least), F.col("logins"))), F.lit(0)).alias(f"{name}_{least}")
            for kind, name in ((True, "takeovers"), (False, "honest")) for least in range(1, 5)
        ],
    )
    levels = [
        F.struct(
            F.lit(least).alias("min_unfamiliar"), F.col("takeovers"), F.col(f"takeovers_{least}").alias("takeovers_challenged"),
            F.col("honest").alias("honest_logins"), F.col(f"honest_{least}").alias("honest_challenged"),
            F.when(F.col(f"honest_{least}") > 0, 1).otherwise(0).alias("honest_users_challenged"),
        )
        for least in range(1, 5)
    ]
    sums = ["takeovers", "takeovers_challenged", "honest_logins", "honest_challenged", "honest_users_challenged"]
    grid = history.sparkSession.range(1, 5).select(F.col("id").cast("int").alias("min_unfamiliar"))
    totals = counts.select(F.inline(F.array(*levels))).groupBy("min_unfamiliar").agg(*[F.sum(c).alias(c) for c in sums])
    return grid.join(totals, "min_unfamiliar", "left").select("min_unfamiliar", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums])


def challenge_policy_report(spark: SparkSession, base: str) -> DataFrame:
    """Takeovers stopped and honest users bothered by a second factor, for each number of unfamiliar
    traits that triggers it."""
    return challenge_policy(with_history(logins(spark, base).select(*JUDGED_BY, "takeover_label")))


# DuckDB SQL stating the expected rows; windows end one millisecond before a login, as times have whole ones.
_HISTORY_SQL = ACCEPTED_LOGINS_SQL + """,
marked AS (
  SELECT l.*, r.is_account_takeover AS takeover,
    row_number() OVER (PARTITION BY l.ip_text, l.user_id ORDER BY l.login_time) = 1 AS new_user
  FROM logins l JOIN (SELECT DISTINCT record_index, is_account_takeover FROM login_records) r USING (record_index)
),
history AS (
  SELECT record_index, user_id, login_successful,
    count(*) OVER u AS user_logins,
    count(*) FILTER (NOT login_successful) OVER u AS user_failures,
    date_diff('millisecond', max(login_time) OVER u, login_time) AS ms_since_previous,
    min(login_time) OVER (PARTITION BY user_id, ip_text) < login_time AS seen_address,
    CASE WHEN country IS NOT NULL THEN min(login_time) OVER (PARTITION BY user_id, country) < login_time END AS seen_country,
    CASE WHEN asn IS NOT NULL THEN min(login_time) OVER (PARTITION BY user_id, asn) < login_time END AS seen_asn,
    CASE WHEN user_agent_string IS NOT NULL
         THEN min(login_time) OVER (PARTITION BY user_id, user_agent_string) < login_time END AS seen_user_agent,
    count(*) OVER a AS address_logins,
    count(*) FILTER (NOT login_successful) OVER a AS address_failures,
    count(*) FILTER (new_user) OVER a AS address_users,
    takeover
  FROM marked
  WINDOW u AS (PARTITION BY user_id ORDER BY login_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING),
         a AS (PARTITION BY ip_text ORDER BY login_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING)
)
"""
LOGIN_HISTORY_FEATURES_SQL = _HISTORY_SQL + "SELECT * EXCLUDE (login_successful) FROM history"
CHALLENGE_POLICY_REPORT_SQL = _HISTORY_SQL + """,
judged AS (
  SELECT *, coalesce(NOT seen_address, false)::INT + coalesce(NOT seen_country, false)::INT
    + coalesce(NOT seen_asn, false)::INT + coalesce(NOT seen_user_agent, false)::INT AS unfamiliar
  FROM history WHERE login_successful AND user_logins > 0
)
SELECT CAST(least AS INTEGER) AS min_unfamiliar,
  count(*) FILTER (takeover) AS takeovers,
  count(*) FILTER (takeover AND unfamiliar >= least) AS takeovers_challenged,
  count(*) FILTER (NOT takeover) AS honest_logins,
  count(*) FILTER (NOT takeover AND unfamiliar >= least) AS honest_challenged,
  count(DISTINCT user_id) FILTER (NOT takeover AND unfamiliar >= least) AS honest_users_challenged
FROM range(1, 5) AS levels(least) LEFT JOIN judged ON true GROUP BY least
"""
