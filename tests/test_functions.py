"""Column functions on hand-written edge cases, checked against Python's ipaddress."""

from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F

from authlens.functions.fields import login_time_of, parse_user_id, timestamp_valid
from authlens.functions.ip import with_ip_analysis

# Addresses made up for the test: valid and invalid IPv4/IPv6 spellings, zones and tails.
ADDRESSES = [
    "1.2.3.4", "0.0.0.0", "255.255.255.255", "127.255.255.255", "128.0.0.0", "999.1.1.1",
    "1.2.3", "01.2.3.4", "1.2.3.4.5", " 1.2.3.4", "1.2.3.4 ", "1.2.3.04", "256.1.1.1", "",
    "::", "::1", "1::", "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "2001:db8:0:0:0:0:0:0:1",
    "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1::3:4:5:6:7:8", ":::",
    "1:::2", "::ffff:1.2.3.4", "::ffff:1.2.3.04", "1.2.3.4::", "fe80::1%eth0", "fe80::1%",
    "fe80::1%a%b", "::1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "12345::1",
    "g::1", "1:2", "8000::", "::8000:0:0:0", "::7fff:ffff:ffff:ffff", "::1:2:3:4",
    "0:0:0:0:0:0:0:0", "a:b:c:d:e:f:1.2.3.4", "::ffff:255.255.255.255", "1::2::3", None,
]


def _expected(text):
    if text is None:
        return "missing", None
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return "invalid", None
    n = int(a)
    if a.version == 6 and n >= 2**63:
        return "ipv6", None
    n %= 2**32
    return f"ipv{a.version}", n - 2**32 if n >= 2**31 else n


def test_address_analysis_matches_ipaddress(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    got = with_ip_analysis(df, "ip").select("ip", "ip_kind", "ip_int32", "ip_bytes").collect()
    for row in got:
        kind, n = _expected(row.ip)
        assert (row.ip_kind, row.ip_int32) == (kind, n), row.ip
        if kind in ("ipv4", "ipv6"):
            assert bytes(row.ip_bytes) == ipaddress.ip_address(row.ip).packed, row.ip


def test_user_id_parsing(spark):
    # User ids made up for the test.
    cases = {
        "741642906626118785": 741642906626118785, " -5 ": -5, "+7": 7, "1.5": None,
        "-3.26e+18": None, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "abc": None, "": None, "\t5": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r.u: r.v for r in df.select("u", parse_user_id(F.col("u")).alias("v")).collect()}
    assert got == cases


def test_timestamp_rules(spark):
    cases = {
        "2026-04-01 12:34:56.789": (True, 12), "2026-04-01 12:34:56": (False, None),
        "2026-04-01T12:34:56.789": (False, None), "2026-04-01 12:34:56.789123": (False, None),
        "2026-02-30 10:00:00.000": (False, None), "2026-04-01 24:00:00.000": (False, None),
        "not-a-time": (False, None), "": (False, None), None: (False, None),
        "2026-03-29 02:30:00.000": (True, 2),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    ok = timestamp_valid(F.col("t"))
    rows = df.select("t", ok.alias("ok"), F.hour(F.when(ok, login_time_of(F.col("t")))).alias("h")).collect()
    assert {r.t: (r.ok, r.h) for r in rows} == cases
