"""IP address columns: validation, IPv4/IPv6 numbers, 16-byte form and the 32-bit table value.

Validity follows the textual forms accepted by Python's ``ipaddress`` module:

* IPv4: four dot-separated decimal parts 0..255, no leading zeros, no spaces.
* IPv6: eight 1-4 digit hex groups, one ``::`` standing for at least one zero group, an
  optional dotted IPv4 tail in place of the last two groups, and an optional ``%zone``
  suffix (non-empty, without a second ``%``).

The analysis is a short chain of projections (``with_ip_analysis``) so that each
intermediate value is computed once and the plan stays small; everything is a built-in
expression and runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = _OCTET + r"(\." + _OCTET + r"){3}"
IPV4_REGEX = r"\A" + _IPV4 + r"\z"

_H = r"[0-9A-Fa-f]{1,4}"
# RFC 4291 text forms, once any IPv4 tail has been rewritten as two hex groups.
_IPV6_FORMS = [
    rf"({_H}:){{7}}{_H}",
    rf"({_H}:){{1,7}}:",
    rf"({_H}:){{1,6}}:{_H}",
    rf"({_H}:){{1,5}}(:{_H}){{1,2}}",
    rf"({_H}:){{1,4}}(:{_H}){{1,3}}",
    rf"({_H}:){{1,3}}(:{_H}){{1,4}}",
    rf"({_H}:){{1,2}}(:{_H}){{1,5}}",
    rf"{_H}:(:{_H}){{1,6}}",
    rf":((:{_H}){{1,7}}|:)",
]
IPV6_HEX_REGEX = r"\A(" + "|".join(_IPV6_FORMS) + r")\z"

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def ipv4_valid(ip: Column) -> Column:
    """True when ``ip`` is a dotted-quad IPv4 address; null when ``ip`` is null."""
    return ip.rlike(IPV4_REGEX)


def octets_number(ip: Column) -> Column:
    """Big-endian number of a dotted quad already known to be valid."""
    octets = [
        F.substring_index(ip, ".", 1),
        F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
        F.substring_index(F.substring_index(ip, ".", -2), ".", 1),
        F.substring_index(ip, ".", -1),
    ]
    n = octets[0].cast("bigint")
    for o in octets[1:]:
        n = n * F.lit(256) + o.cast("bigint")
    return n


def ip_int32(n: Column) -> Column:
    """Wrap a number 0 .. 2^32-1 to a signed 32-bit integer (128.0.0.0 -> -2147483648)."""
    return F.when(n >= F.lit(_TWO_31), n - F.lit(_TWO_32)).otherwise(n).cast("int")


def ipv6_below_2_63(hex32: Column) -> Column:
    """Whether a 32-hex-digit IPv6 value is below 2^63 (its high 65 bits are zero)."""
    return (F.substring(hex32, 1, 16) == F.lit("0" * 16)) & F.substring(hex32, 17, 1).isin(
        *"01234567"
    )


def with_ip_analysis(df: DataFrame, ip: str, prefix: str = "ip_") -> DataFrame:
    """Add the analysis of address column ``ip``:

    * ``{prefix}kind``: 'ipv4', 'ipv6', 'invalid' or 'missing'
    * ``{prefix}v4``: IPv4 number 0 .. 2^32-1 (bigint), null otherwise
    * ``{prefix}v6hex``: 32 lower-case hex digits of an IPv6 address, null otherwise
    * ``{prefix}int32``: the keyed table's value: IPv4 number, or IPv6 number if below 2^63,
      taken modulo 2^32 and wrapped to signed 32 bits; null for missing/invalid/large IPv6
    * ``{prefix}bytes``: network byte order, 4 bytes (IPv4) or 16 bytes (IPv6)

    The IPv6 steps only run for text that is not IPv4 and contains a colon. Temporary
    columns start with ``_ipa_`` and are dropped.
    """
    c = F.col(ip)
    s1 = df.withColumn("_ipa_is4", F.coalesce(ipv4_valid(c), F.lit(False)))
    is4 = F.col("_ipa_is4")
    # IPv6 candidates: everything below is null for other rows.
    cand = F.when(~is4 & (F.instr(c, ":") > 0), c)
    s2 = s1.withColumns({"_ipa_c": cand, "_ipa_zone_at": F.instr(cand, "%")})
    cc = F.col("_ipa_c")
    at = F.col("_ipa_zone_at")
    zone = F.substring(cc, at + 1, 1 << 30)
    s3 = s2.withColumns(
        {
            "_ipa_addr": F.when(at > 0, F.substring_index(cc, "%", 1)).otherwise(cc),
            "_ipa_zone_ok": (at == 0) | ((F.length(zone) > 0) & (F.instr(zone, "%") == 0)),
        }
    )
    addr = F.col("_ipa_addr")
    s4 = s3.withColumn("_ipa_last", F.substring_index(addr, ":", -1))
    last = F.col("_ipa_last")
    has_tail = F.instr(last, ".") > 0
    s5 = s4.withColumns(
        {
            "_ipa_has_tail": has_tail,
            "_ipa_tail": F.when(has_tail & ipv4_valid(last), octets_number(last)),
        }
    )
    tail = F.col("_ipa_tail")
    rewritten = F.concat(
        F.substring(addr, F.lit(1), F.length(addr) - F.length(last)),
        F.lower(F.hex(F.floor(tail / 65536).cast("bigint"))),
        F.lit(":"),
        F.lower(F.hex(F.pmod(tail, F.lit(65536)))),
    )
    s6 = s5.withColumn(
        "_ipa_hexaddr", F.when(F.col("_ipa_has_tail"), rewritten).otherwise(addr)
    )
    hexaddr = F.col("_ipa_hexaddr")
    s7 = s6.withColumn(
        "_ipa_h",
        F.when(F.col("_ipa_zone_ok") & hexaddr.rlike(IPV6_HEX_REGEX), hexaddr),
    )
    h = F.col("_ipa_h")
    gap_at = F.instr(h, "::")
    left = F.substring_index(h, "::", 1)
    right = F.substring(h, gap_at + 2, 1 << 30)
    empty = F.array().cast("array<string>")
    larr = F.when(left == "", empty).otherwise(F.split(left, ":"))
    rarr = F.when(right == "", empty).otherwise(F.split(right, ":"))
    filler = F.array_repeat(F.lit("0"), F.lit(8) - F.size(larr) - F.size(rarr))
    groups = F.when(gap_at > 0, F.concat(larr, filler, rarr)).otherwise(F.split(h, ":"))
    s8 = s7.withColumns(
        {
            f"{prefix}v4": F.when(is4, octets_number(c)),
            "_ipa_groups": F.when(h.isNotNull(), groups),
        }
    )
    g = F.col("_ipa_groups")
    s9 = s8.withColumn(
        f"{prefix}v6hex",
        F.when(g.isNotNull(), F.lower(F.concat(*[F.lpad(F.get(g, i), 4, "0") for i in range(8)]))),
    )
    v4 = F.col(f"{prefix}v4")
    v6 = F.col(f"{prefix}v6hex")
    v6_low32 = F.when(ipv6_below_2_63(v6), F.conv(F.substring(v6, 25, 8), 16, 10).cast("bigint"))
    s10 = s9.withColumns(
        {
            f"{prefix}kind": F.when(c.isNull(), F.lit("missing"))
            .when(v4.isNotNull(), F.lit("ipv4"))
            .when(v6.isNotNull(), F.lit("ipv6"))
            .otherwise(F.lit("invalid")),
            f"{prefix}int32": ip_int32(F.coalesce(v4, v6_low32)),
            f"{prefix}bytes": F.when(v4.isNotNull(), F.unhex(F.lpad(F.hex(v4), 8, "0"))).otherwise(
                F.unhex(v6)
            ),
        }
    )
    return s10.drop(*[x for x in s10.columns if x.startswith("_ipa_")])
