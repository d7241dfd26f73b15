"""Find personal data in texts by anchors that are expanded.

One Aho-Corasick automaton finds the signs that personal data can't do without: at-signs, ``://``,
digits, plus signs before digits, and words that announce an identifier. At each of them a small parser
reads the text to both sides, sets the borders and checks what it found. The rest of the text is never
looked at again, so the work grows with the anchors and not with the number of kinds.

========= ==================================================================================
email     name, at-sign and a host of several labels, all in ASCII letters, digits and signs
ip        four numbers of at most 255 between points
card      16 to 19 digits with single spaces or hyphens between them, with a right check digit
phone     plus sign and 8 to 15 digits, with spaces, points, hyphens and brackets between them
mailbox   an email address with other letters, where ``email`` sees a part of it or nothing
address   a web address that names a person: one with a user before the host, or a profile page
account   the identifier after words such as ``IBAN``, ``account no.`` or ``token``
========= ==================================================================================
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.text import read

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLAIN = ("email", "ip", "card", "phone")
FURTHER = ("mailbox", "address", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Words that announce an identifier, in English, German, French and Spanish.
CUES = (
    "account", "acct", "api key", "api_key", "apikey", "cuenta", "iban", "konto", "kontonummer", "passport", "passwd",
    "password", "passwort", "pasaporte", "reisepass", "secret", "ssn", "steuernummer", "token",
)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ANY_NAME = re.compile(r"[\w.%+-]+\Z")
ANY_HOST = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
ADDRESS = re.compile(r"[^\s\"'<>\\^`{|}]*[^\s\"'<>\\^`{|}.,;:!?)\]]")
PERSON = re.compile(r"[^/?#@]+@|[^/?#]+/(?:[^?#]*/)?(?:~|@|(?:u|user|users|profile|people|in)/)[\w.%-]+")
# An optional "no." or the like, a sign of equality, and the identifier, which may be quoted.
IDENTIFIER = re.compile(r"(?:[ _-]?(?:no|nr|number|nummer|id|key)\b\.?)?\s?[:=#]?\s?[\"']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9_]){5,63})")
NEAR = 80  # characters looked at after a cue, and steps to look back in


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether ``text`` is an international bank account number with right check digits."""
    text = text.replace(" ", "").upper()
    shape = re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text)
    return bool(shape) and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def identifier_end(found: re.Match) -> int:
    """Where the identifier after a cue ends: the whole of a bank account number, else one word
    with at least four digits; 0 if there is none."""
    first, text = found.start(1), found.group(1)
    for end in sorted({m.start() for m in re.finditer(r"[ -]|\Z", text)}, reverse=True):
        if is_iban(text[:end]):
            return first + end
    word = re.match(r"[A-Za-z0-9_]+(?:-[A-Za-z0-9_]+)*", text).group()
    return first + len(word) if len(word) >= 6 and sum(c.isdigit() for c in word) >= 4 else 0


class Finder:
    """Finds the spans of one text after the other. Spans of a kind never overlap: a parser goes on
    where its last one ended."""

    def __init__(self) -> None:
        import ahocorasick

        self.anchors = ahocorasick.Automaton()
        for anchor, parser in [("@", "at_sign"), ("://", "scheme")]:
            self.anchors.add_word(anchor, (parser, len(anchor)))
        for digit in "0123456789":
            self.anchors.add_word(digit, ("digit", 1))
            self.anchors.add_word("+" + digit, ("plus", 2))
        for cue in CUES:
            for written in (cue, cue.capitalize(), cue.upper()):
                self.anchors.add_word(written, ("cue", len(cue)))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All spans: kind, start and end (exclusive) in code points, by kind and start."""
        self.text, self.found = text, {kind: [] for kind in PLAIN + FURTHER}
        self.done = dict.fromkeys((*self.found, "numbers"), 0)
        parsers = {name: getattr(self, name) for name in ("at_sign", "scheme", "digit", "plus", "cue")}
        for last, (parser, length) in self.anchors.iter(text) if text else ():
            parsers[parser](last - length + 1, last + 1)
        return [(kind, *span) for kind, spans in self.found.items() for span in spans]

    def add(self, kind: str, start: int, end: int) -> None:
        self.found[kind].append((start, end))
        self.done[kind] = end

    def reach_back(self, end: int, kind: str, strip: Callable[[str], int]) -> int:
        """Where the signs before ``end`` begin that belong to a span of ``kind``."""
        start, low = end, self.done[kind]
        while start > low:
            part = self.text[max(low, start - NEAR) : start]
            own = strip(part)
            start -= own
            if own < len(part):
                break
        return start

    def at_sign(self, at: int, after: int) -> None:
        host = HOST.match(self.text, after)
        start = self.reach_back(at, "email", lambda part: len(part) - len(part.rstrip(LOCAL))) if host else at
        if start < at:
            self.add("email", start, host.end())
        host = ANY_HOST.match(self.text, after)
        if host:
            whole = self.reach_back(at, "mailbox", lambda part: len(m.group()) if (m := ANY_NAME.search(part)) else 0)
            if whole < at and (whole, host.end()) != (start, self.done["email"]):
                self.add("mailbox", whole, host.end())

    def digit(self, at: int, after: int) -> None:
        if at >= self.done["numbers"]:
            numbers = NUMBERS.match(self.text, at)
            self.done["numbers"] = numbers.end()
            parts, start = numbers.group().split("."), at
            for i in range(0, len(parts) - 3, 4):
                four = parts[i : i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in four):
                    self.add("ip", start, end)
                start = end + 1
        if at >= self.done["card"]:
            card = CARD.match(self.text, at)
            self.done["card"] = card.end() if card else after
            if card and card.end() - at >= 16:
                digits = card.group().replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    self.add("card", at, card.end())

    def plus(self, at: int, after: int) -> None:
        phone = PHONE.match(self.text, at)
        if phone and 8 <= sum(map(phone.group().count, "0123456789")) <= 15:
            self.add("phone", at, phone.end())

    def scheme(self, at: int, after: int) -> None:
        if at < self.done["address"]:
            return  # an address within another
        name = SCHEME.search(self.text, max(self.done["address"], at - NEAR), at)
        rest = ADDRESS.match(self.text, after)
        if name and rest:
            self.done["address"] = rest.end()
            if PERSON.match(rest.group()):
                self.add("address", name.start(), rest.end())

    def cue(self, at: int, after: int) -> None:
        if at and (self.text[at - 1].isalnum() or at < self.done["account"]):
            return
        found = IDENTIFIER.match(self.text, after, after + NEAR) if not self.text[after : after + 1].isalnum() else None
        end = identifier_end(found) if found else 0
        if end:
            self.add("account", found.start(1), end)


def personal_data(text: Column) -> Column:
    """The spans of personal data in ``text``: an array of ``kind``, ``start`` and ``end`` (exclusive,
    in code points from 0), by kind as listed above, then start.

    A null or empty text has none. Spans of one kind don't overlap, those of different kinds may.
    """

    def find(texts: pd.Series) -> pd.Series:
        finder = Finder()
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in finder.spans(text or "")] for text in texts], dtype="object")

    # Else the optimizer would copy the search into every column that reads the result.
    return F.pandas_udf(find, SPANS).asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Of overlapping spans the first
    one counts, and of those that begin together the longest."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(F.concat(done["out"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("out"), span["end"].alias("at"))
        return F.when(span["start"] >= done["at"], new).otherwise(done)

    return F.aggregate(ordered, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data: numbers of the plain kinds, a checksum of their spans, and
    all spans."""
    docs = read(spark, tables, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in PLAIN]
    return docs.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
