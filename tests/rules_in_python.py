"""Plain-Python statement of the login rules, used as a brute-force check of the Spark code
on small tables (it relies on json and ipaddress from the standard library)."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import math
import re

FIELDS = [
    "index", "Login Timestamp", "User ID", "Round-Trip Time [ms]", "IP Address", "Country",
    "Region", "City", "ASN", "User Agent String", "Browser Name and Version",
    "OS Name and Version", "Device Type", "Login Successful", "Is Attack IP", "Is Account Takeover",
]
_UID = re.compile(r"[+-]?[0-9]+")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
INT64 = (-(2**63), 2**63 - 1)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _text(v):
    """A JSON value read as text: strings as they are, other tokens as their JSON text."""
    if _missing(v):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def user_id_of(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _UID.fullmatch(t):
        return None
    n = int(t)
    return n if INT64[0] <= n <= INT64[1] else None


def timestamp_ok(text) -> bool:
    if text is None or not _TS.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return False
    return True


def ip_of(text):
    if not isinstance(text, str):
        return None
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def ip_int32(addr):
    n = int(addr)
    if addr.version == 6 and n >= 2**63:
        return None
    n %= 2**32
    return n - 2**32 if n >= 2**31 else n


def first_word(text):
    return "Other" if text is None else text.split(" ", 1)[0]


def features(rec: dict, asn) -> tuple:
    """The 12 feature values of an accepted normalized record."""
    addr = ip_of(rec["ip"])
    flag = rec["takeover"]
    return (
        user_id_of(rec["uid"]),
        int(rec["ts"][11:13]),
        ip_int32(addr),
        rec["country"],
        asn,
        rec["ua"],
        rec["device"],
        True if rec["success"] is None else rec["success"],
        False if rec["attack"] is None else rec["attack"],
        1 if flag is None else int(flag),
        first_word(rec["browser"]),
        first_word(rec["os"]),
    )


def reason(rec: dict):
    if user_id_of(rec["uid"]) is None:
        return "bad_user_id"
    if not timestamp_ok(rec["ts"]):
        return "bad_timestamp"
    if ip_of(rec["ip"]) is None:
        return "bad_ip"
    return None


def _bool(v):
    return v if isinstance(v, bool) else None


def message(value: bytes | None):
    """(reason, features) of one topic message value."""
    if value is None:
        return "bad_json", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    if not isinstance(obj, dict) or not any(k in obj for k in FIELDS):
        return "bad_json", None
    asn = obj.get("ASN")
    asn = asn if isinstance(asn, int) and not isinstance(asn, bool) and -(2**31) <= asn < 2**31 else None
    rec = {
        "uid": _text(obj.get("User ID")),
        "ts": _text(obj.get("Login Timestamp")),
        "ip": _text(obj.get("IP Address")),
        "country": _text(obj.get("Country")),
        "ua": _text(obj.get("User Agent String")),
        "device": _text(obj.get("Device Type")),
        "browser": _text(obj.get("Browser Name and Version")),
        "os": _text(obj.get("OS Name and Version")),
        "success": _bool(obj.get("Login Successful")),
        "attack": _bool(obj.get("Is Attack IP")),
        "takeover": _bool(obj.get("Is Account Takeover")),
    }
    r = reason(rec)
    return r, (None if r else features(rec, asn))


def landed(row: dict):
    """(reason, features) of one landed-dataset row (typed columns)."""
    rec = {
        "uid": row["user_id"], "ts": row["login_timestamp"], "ip": row["ip_address"],
        "country": row["country"], "ua": row["user_agent"], "device": row["device_type"],
        "browser": row["browser_name_version"], "os": row["os_name_version"],
        "success": row["login_successful"], "attack": row["is_attack_ip"],
        "takeover": row["is_account_takeover"],
    }
    asn = row["asn"]
    asn = int(asn) if asn is not None and not (isinstance(asn, float) and math.isnan(asn)) and -(2**31) <= int(asn) < 2**31 else None
    r = reason(rec)
    return r, (None if r else features(rec, asn))
