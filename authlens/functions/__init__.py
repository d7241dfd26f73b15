"""Column -> Column functions (and small column-adding steps). All run inside the JVM (no
Python UDFs) and are safe with ANSI mode on."""

from authlens.functions.fields import (
    flag_or,
    first_word_or_other,
    login_time_of,
    parse_user_id,
    timestamp_valid,
    to_int32,
)
from authlens.functions.ip import (
    ip_int32,
    ipv4_valid,
    ipv6_below_2_63,
    octets_number,
    with_ip_analysis,
)

__all__ = [
    "flag_or",
    "first_word_or_other",
    "ip_int32",
    "ipv4_valid",
    "ipv6_below_2_63",
    "login_time_of",
    "octets_number",
    "parse_user_id",
    "timestamp_valid",
    "to_int32",
    "with_ip_analysis",
]
