"""Batch reports over logins: volumes, outcomes and risk signals by hour, day, country,
network, device, address and user.

"Logins" are the accepted rows of the landed dataset, each ``record_index`` once
(``authlens.plans.features.accepted_logins``). Aggregations run partially before their
shuffle, so a hot user or address is combined map-side; top-k reports use
``orderBy().limit()``, which Spark executes as a per-partition top-k (no global sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from authlens.functions.ip import with_ip_analysis
from authlens.operators.features import rows_where
from authlens.plans.features import ACCEPTED_LOGINS_SQL, logins
from authlens.sources import tables


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _failed() -> Column:
    return ~F.col("login_successful")


def hourly_counts(lg: DataFrame) -> DataFrame:
    """Per hour of day: logins, failures, attack-address logins, takeovers, distinct users."""
    return lg.groupBy("login_hour").agg(
        F.count(F.lit(1)).alias("logins"),
        _count_if(_failed()).alias("failures"),
        _count_if(F.col("is_attack_ip")).alias("attack_ip"),
        _count_if(F.col("is_account_takeover") == 1).alias("takeovers"),
        F.countDistinct("user_id").alias("users"),
    )


def hourly_login_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logins, failures, attack-address logins, takeovers and users per hour of day."""
    return hourly_counts(logins(spark, base))


def daily_counts(lg: DataFrame) -> DataFrame:
    """Per calendar day of the login time: logins, distinct users, failures, attack logins."""
    return lg.groupBy("login_date").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("user_id").alias("users"),
        _count_if(_failed()).alias("failures"),
        _count_if(F.col("is_attack_ip")).alias("attack_ip"),
    )


def daily_login_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logins, users, failures and attack-address logins per calendar day."""
    return daily_counts(logins(spark, base))


def country_summary(lg: DataFrame) -> DataFrame:
    """Per country (null is its own group): logins, users, failure/attack/takeover shares."""
    n = F.count(F.lit(1))
    return lg.groupBy("country").agg(
        n.alias("logins"),
        F.countDistinct("user_id").alias("users"),
        (_count_if(_failed()) / n).alias("failure_rate"),
        (_count_if(F.col("is_attack_ip")) / n).alias("attack_rate"),
        (_count_if(F.col("is_account_takeover") == 1) / n).alias("takeover_rate"),
    )


def country_login_summary(spark: SparkSession, base: str) -> DataFrame:
    """Logins, users and failure/attack/takeover shares per country."""
    return country_summary(logins(spark, base))


def asn_attack(lg: DataFrame) -> DataFrame:
    """Per autonomous system: logins, users, attack-address logins and their share."""
    n = F.count(F.lit(1))
    attacks = _count_if(F.col("is_attack_ip"))
    return lg.groupBy("asn").agg(
        n.alias("logins"),
        F.countDistinct("user_id").alias("users"),
        attacks.alias("attack_logins"),
        (attacks / n).alias("attack_share"),
    )


def asn_attack_share(spark: SparkSession, base: str) -> DataFrame:
    """Logins, users and the attack-address share per autonomous system."""
    return asn_attack(logins(spark, base))


def device_mix(lg: DataFrame) -> DataFrame:
    """Per (device type, browser name, OS name): logins, successes, distinct users."""
    return lg.groupBy("device_type", "browser_name", "os_name").agg(
        F.count(F.lit(1)).alias("logins"),
        _count_if(F.col("login_successful")).alias("successes"),
        F.countDistinct("user_id").alias("users"),
    )


def device_browser_mix(spark: SparkSession, base: str) -> DataFrame:
    """Logins, successes and users per device type, browser name and OS name."""
    return device_mix(logins(spark, base))


def hour_coverage(profiles: DataFrame) -> DataFrame:
    """Distribution of the number of hours of day each user's profile covers."""
    per_user = profiles.groupBy("user_id").agg(F.countDistinct("login_hour").alias("hours"))
    return per_user.groupBy(F.col("hours").cast("int").alias("hours")).agg(
        F.count(F.lit(1)).alias("users")
    ).withColumn("rows", F.col("users") * F.col("hours"))


def user_hour_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many users' profiles cover 1..24 hours of the day."""
    return hour_coverage(tables.login_profiles(spark, base))


def _ranked_top(agg: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``agg`` by ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` is a per-partition top-k; the rank window then runs over at
    most ``k`` rows.
    """
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_attack_addresses(lg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses (as written) with the most attack-flagged logins."""
    agg = (
        lg.where(F.col("is_attack_ip"))
        .groupBy(F.col("ip_text").alias("ip_address"))
        .agg(
            F.count(F.lit(1)).alias("attack_logins"),
            F.countDistinct("user_id").alias("users"),
            _count_if(F.col("login_successful")).alias("successes"),
        )
    )
    top = _ranked_top(agg, [F.desc("attack_logins"), F.asc("ip_address")], k)
    return top.select("rank", "ip_address", "attack_logins", "users", "successes")


def top_attack_ips(spark: SparkSession, base: str) -> DataFrame:
    """The 20 addresses with the most attack-flagged logins."""
    return top_attack_addresses(logins(spark, base))


def heavy_users(lg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most logins, their share of all logins and distinct
    addresses. The total is a scalar subquery, evaluated once."""
    agg = lg.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("ip_text").alias("addresses"),
    )
    total = lg.select(F.count(F.lit(1))).scalar()
    top = _ranked_top(agg, [F.desc("logins"), F.asc("user_id")], k)
    return top.select(
        "rank", "user_id", "logins", (F.col("logins") / total).alias("share"), "addresses"
    )


def heavy_users_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The 20 users with the most logins and their share of all logins."""
    return heavy_users(logins(spark, base))


def rare_user_agents(lg: DataFrame, max_users: int = 2) -> DataFrame:
    """User agent strings used by 1 .. ``max_users`` distinct users."""
    agg = (
        lg.where(F.col("user_agent_string").isNotNull())
        .groupBy(F.col("user_agent_string").alias("user_agent"))
        .agg(
            F.countDistinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("logins"),
            _count_if(_failed()).alias("failures"),
        )
    )
    return agg.where(F.col("users") <= max_users).withColumn(
        "length", F.char_length("user_agent").cast("int")
    )


def ua_rarity(spark: SparkSession, base: str) -> DataFrame:
    """User agent strings seen from fewer than three users."""
    return rare_user_agents(logins(spark, base))


def attack_success(lg: DataFrame) -> DataFrame:
    """Per browser name: attack-address logins and successes against the others."""
    attack = F.col("is_attack_ip")
    ok = F.col("login_successful")
    return lg.groupBy("browser_name").agg(
        _count_if(attack).alias("attack_logins"),
        _count_if(attack & ok).alias("attack_successes"),
        _count_if(~attack).alias("other_logins"),
        _count_if(~attack & ok).alias("other_successes"),
    )


def attack_success_by_browser(spark: SparkSession, base: str) -> DataFrame:
    """Success of attack-address logins against other logins, per browser name."""
    return attack_success(logins(spark, base))


def user_stats(lg: DataFrame) -> DataFrame:
    """Per user: volume, failures, distinct addresses/countries/networks/devices, active
    period and distinct hours of day."""
    return lg.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        _count_if(_failed()).alias("failures"),
        F.countDistinct("ip_text").alias("addresses"),
        F.countDistinct("country").alias("countries"),
        F.countDistinct("asn").alias("asns"),
        F.countDistinct("device_type").alias("devices"),
        F.min("login_time").cast("timestamp").alias("first_login"),
        F.max("login_time").cast("timestamp").alias("last_login"),
        F.countDistinct("login_hour").cast("int").alias("hours"),
    )


def user_login_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-user volume, outcomes, distinct addresses/countries/networks/devices and period."""
    return user_stats(logins(spark, base))


def stuffing_addresses(lg: DataFrame, min_users: int = 10) -> DataFrame:
    """(address, day) pairs whose failed logins cover at least ``min_users`` users."""
    failed = _failed()
    agg = lg.groupBy(F.col("ip_text").alias("ip_address"), "login_date").agg(
        F.countDistinct(F.when(failed, F.col("user_id"))).alias("failed_users"),
        _count_if(failed).alias("failures"),
        _count_if(F.col("login_successful")).alias("successes"),
    )
    return agg.where(F.col("failed_users") >= min_users)


# Ways in which each user's logins are spread when they look up the user's first entry.
USER_SALTS = 16


def accounts_entered_by_attackers(lg: DataFrame) -> DataFrame:
    """Users with a successful login from an address that any login marks as an attack address, with
    those entries and what the user did afterwards. Only a stored takeover label confirms one."""
    attack_ips = lg.where("is_attack_ip").select("ip_text").distinct()
    entries = lg.where("login_successful").join(attack_ips, "ip_text", "left_semi")
    entered = entries.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(~F.col("is_attack_ip")).alias("unmarked_entries"),
        F.countDistinct("ip_text").alias("addresses"),
        F.min("login_time").alias("first_entry"),
        F.max("login_time").alias("last_entry"),
        F.coalesce(F.max("takeover_label"), F.lit(False)).alias("confirmed"),
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(USER_SALTS - 1))).alias("_salt")
    firsts = entered.select("user_id", "first_entry", salts)
    later = lg.select("user_id", "login_time", F.pmod("record_index", F.lit(USER_SALTS)).cast("int").alias("_salt"))
    later = later.join(firsts, ["user_id", "_salt"]).where(F.col("login_time") > F.col("first_entry"))
    since = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("logins_since"))
    return entered.join(since, "user_id", "left").select(
        "user_id", "entries", "unmarked_entries", "addresses", F.col("first_entry").cast("timestamp").alias("first_entry"),
        F.col("last_entry").cast("timestamp").alias("last_entry"), F.coalesce("logins_since", F.lit(0)).alias("logins_since"),
        "confirmed",
    )


def compromised_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The accounts to lock after an attack."""
    return accounts_entered_by_attackers(logins(spark, base))


def credential_stuffing_ips(spark: SparkSession, base: str) -> DataFrame:
    """Addresses failing logins for at least ten users in one day."""
    return stuffing_addresses(logins(spark, base))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each ``record_index`` once (repeated rows are identical copies)."""
    return records.dropDuplicates(["record_index"])


def rtt_values(records: DataFrame) -> DataFrame:
    """Round-trip samples: distinct records with a non-null, non-NaN round-trip time."""
    rtt = F.col("round_trip_ms")
    return distinct_records(
        records.select("record_index", "country", "round_trip_ms").where(
            rtt.isNotNull() & ~F.isnan(rtt)
        )
    )


def rtt_stats(records: DataFrame) -> DataFrame:
    """Exact round-trip statistics per country."""
    return rtt_values(records).groupBy("country").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("round_trip_ms").alias("mean_ms"),
        F.min("round_trip_ms").alias("min_ms"),
        F.max("round_trip_ms").alias("max_ms"),
    )


def rtt_stats_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Exact round-trip count, mean, minimum and maximum per country."""
    return rtt_stats(tables.login_records(spark, base))


def rtt_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of round-trip time per country
    (Greenwald-Khanna sketches merged across partitions; rank error 1/accuracy)."""
    q = F.percentile_approx("round_trip_ms", [0.5, 0.9, 0.99], accuracy)
    agg = rtt_values(records).groupBy("country").agg(
        F.count(F.lit(1)).alias("samples"), q.alias("q")
    )
    return agg.select(
        "country",
        "samples",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def rtt_quantiles_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Approximate round-trip median, 90th and 99th percentiles per country."""
    return rtt_quantiles(tables.login_records(spark, base))


def ip_versions(records: DataFrame) -> DataFrame:
    """Per country: IPv4, IPv6, IPv6 beyond the 32-bit column, invalid and missing
    addresses, over distinct records."""
    rows = with_ip_analysis(
        distinct_records(records.select("record_index", "country", "ip_address")),
        "ip_address",
        prefix="ip_",
    )
    kind = F.col("ip_kind")
    lost = (kind == "ipv6") & F.col("ip_int32").isNull()
    return rows.groupBy("country").agg(
        F.count_if(kind == "ipv4").alias("ipv4"),
        F.count_if(kind == "ipv6").alias("ipv6"),
        F.count_if(lost).alias("ipv6_lost"),
        F.count_if(kind == "invalid").alias("invalid"),
        F.count_if(kind == "missing").alias("missing"),
    )


def ip_version_mix(spark: SparkSession, base: str) -> DataFrame:
    """IPv4, IPv6, lost IPv6, invalid and missing addresses per country."""
    return ip_versions(tables.login_records(spark, base))


def address_bytes(records: DataFrame) -> DataFrame:
    """Lossless address of every distinct record with a valid address: version and bytes."""
    rows = with_ip_analysis(
        distinct_records(records.select("record_index", "ip_address")), "ip_address", prefix="ip_"
    )
    return rows_where(
        rows,
        F.col("ip_kind").isin("ipv4", "ipv6"),
        [
            F.col("record_index"),
            F.when(F.col("ip_kind") == "ipv4", 4).otherwise(6).alias("ip_version"),
            F.col("ip_bytes"),
        ],
    )


def ipv6_number(spark: SparkSession, base: str) -> DataFrame:
    """The 4- or 16-byte address of every record with a valid address."""
    return address_bytes(tables.login_records(spark, base))


# DuckDB SQL stating the expected result of the reports above (views named like the tables).
HOURLY_LOGIN_COUNTS_SQL = ACCEPTED_LOGINS_SQL + """
SELECT login_hour, count(*) AS logins,
  count(*) FILTER (WHERE NOT login_successful) AS failures,
  count(*) FILTER (WHERE is_attack_ip) AS attack_ip,
  count(*) FILTER (WHERE is_account_takeover = 1) AS takeovers,
  count(DISTINCT user_id) AS users
FROM logins GROUP BY login_hour
"""

DAILY_LOGIN_COUNTS_SQL = ACCEPTED_LOGINS_SQL + """
SELECT login_date, count(*) AS logins, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE NOT login_successful) AS failures,
  count(*) FILTER (WHERE is_attack_ip) AS attack_ip
FROM logins GROUP BY login_date
"""

COUNTRY_LOGIN_SUMMARY_SQL = ACCEPTED_LOGINS_SQL + """
SELECT country, count(*) AS logins, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE NOT login_successful) / count(*) AS failure_rate,
  count(*) FILTER (WHERE is_attack_ip) / count(*) AS attack_rate,
  count(*) FILTER (WHERE is_account_takeover = 1) / count(*) AS takeover_rate
FROM logins GROUP BY country
"""

ASN_ATTACK_SHARE_SQL = ACCEPTED_LOGINS_SQL + """
SELECT asn, count(*) AS logins, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
  count(*) FILTER (WHERE is_attack_ip) / count(*) AS attack_share
FROM logins GROUP BY asn
"""

DEVICE_BROWSER_MIX_SQL = ACCEPTED_LOGINS_SQL + """
SELECT device_type, browser_name, os_name, count(*) AS logins,
  count(*) FILTER (WHERE login_successful) AS successes,
  count(DISTINCT user_id) AS users
FROM logins GROUP BY device_type, browser_name, os_name
"""

USER_HOUR_COVERAGE_SQL = """
WITH per_user AS (
  SELECT user_id, CAST(count(DISTINCT login_hour) AS INTEGER) AS hours
  FROM login_profiles GROUP BY user_id
)
SELECT hours, count(*) AS users, count(*) * hours AS rows FROM per_user GROUP BY hours
"""

TOP_ATTACK_IPS_SQL = ACCEPTED_LOGINS_SQL + """,
agg AS (
  SELECT ip_text AS ip_address, count(*) AS attack_logins, count(DISTINCT user_id) AS users,
    count(*) FILTER (WHERE login_successful) AS successes
  FROM logins WHERE is_attack_ip GROUP BY ip_text
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY attack_logins DESC, ip_address ASC) AS INTEGER) AS rank,
    ip_address, attack_logins, users, successes
  FROM agg
) WHERE rank <= 20
"""

HEAVY_USERS_TOP_K_SQL = ACCEPTED_LOGINS_SQL + """,
agg AS (
  SELECT user_id, count(*) AS logins, count(DISTINCT ip_text) AS addresses
  FROM logins GROUP BY user_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY logins DESC, user_id ASC) AS INTEGER) AS rank,
    user_id, logins, logins / (SELECT count(*) FROM logins) AS share, addresses
  FROM agg
) WHERE rank <= 20
"""

UA_RARITY_SQL = ACCEPTED_LOGINS_SQL + """
SELECT user_agent_string AS user_agent, count(DISTINCT user_id) AS users, count(*) AS logins,
  count(*) FILTER (WHERE NOT login_successful) AS failures,
  CAST(length(user_agent_string) AS INTEGER) AS length
FROM logins WHERE user_agent_string IS NOT NULL
GROUP BY user_agent_string HAVING count(DISTINCT user_id) <= 2
"""

ATTACK_SUCCESS_BY_BROWSER_SQL = ACCEPTED_LOGINS_SQL + """
SELECT browser_name,
  count(*) FILTER (WHERE is_attack_ip) AS attack_logins,
  count(*) FILTER (WHERE is_attack_ip AND login_successful) AS attack_successes,
  count(*) FILTER (WHERE NOT is_attack_ip) AS other_logins,
  count(*) FILTER (WHERE NOT is_attack_ip AND login_successful) AS other_successes
FROM logins GROUP BY browser_name
"""

USER_LOGIN_STATS_SQL = ACCEPTED_LOGINS_SQL + """
SELECT user_id, count(*) AS logins,
  count(*) FILTER (WHERE NOT login_successful) AS failures,
  count(DISTINCT ip_text) AS addresses, count(DISTINCT country) AS countries,
  count(DISTINCT asn) AS asns, count(DISTINCT device_type) AS devices,
  min(login_time) AS first_login, max(login_time) AS last_login,
  CAST(count(DISTINCT login_hour) AS INTEGER) AS hours
FROM logins GROUP BY user_id
"""

CREDENTIAL_STUFFING_IPS_SQL = ACCEPTED_LOGINS_SQL + """
SELECT ip_text AS ip_address, login_date,
  count(DISTINCT user_id) FILTER (WHERE NOT login_successful) AS failed_users,
  count(*) FILTER (WHERE NOT login_successful) AS failures,
  count(*) FILTER (WHERE login_successful) AS successes
FROM logins GROUP BY ip_text, login_date
HAVING count(DISTINCT user_id) FILTER (WHERE NOT login_successful) >= 10
"""

RTT_STATS_BY_COUNTRY_SQL = """
WITH recs AS (SELECT DISTINCT record_index, country, round_trip_ms FROM login_records
              WHERE round_trip_ms IS NOT NULL AND NOT isnan(round_trip_ms))
SELECT country, count(*) AS samples, avg(round_trip_ms) AS mean_ms,
  min(round_trip_ms) AS min_ms, max(round_trip_ms) AS max_ms
FROM recs GROUP BY country
"""

IP_VERSION_MIX_SQL = ACCEPTED_LOGINS_SQL + """
SELECT country,
  count(*) FILTER (WHERE ip_version = 4) AS ipv4,
  count(*) FILTER (WHERE ip_version = 6) AS ipv6,
  count(*) FILTER (WHERE ip_version = 6 AND NOT below) AS ipv6_lost,
  count(*) FILTER (WHERE ip_address IS NOT NULL AND ip_version IS NULL) AS invalid,
  count(*) FILTER (WHERE ip_address IS NULL) AS missing
FROM addressed GROUP BY country
"""

IPV6_NUMBER_SQL = ACCEPTED_LOGINS_SQL + """
SELECT record_index, ip_version, ip_bytes FROM addressed WHERE ip_version IS NOT NULL
"""
