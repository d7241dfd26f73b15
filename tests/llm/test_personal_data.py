"""Spans found from anchors against plain patterns, and texts that hold other personal data or none. All
names, numbers and credentials are made up for the tests."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from authlens.llm.personal_data import PLAIN, Finder, document_personal_data, masked, personal_data

PARTS = ["a", "@", ".", "1", "25", "300", "+", "-", " ", "(", ")", "x.", "é", "4111 1111 1111 1111", "a@b.c", "0", "7.", "\n", "://", "token "]


def checks_out(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def by_patterns(text):
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m.group())
        if 16 <= len(digits) <= 19 and checks_out(digits):
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            yield "phone", *m.span()


def test_plain_kinds_equal_patterns():
    pick, finder = random.Random(5), Finder()
    for _ in range(50_000):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randrange(25)))
        assert [s for s in finder.spans(text) if s[0] in PLAIN] == list(by_patterns(text)), text


def test_further_kinds():
    finder = Finder()
    cases = {
        "mail jörg@müller.de now": ["jörg@müller.de"],
        "see https://example.com/users/bob.": ["https://example.com/users/bob"],
        "IBAN: DE89 3704 0044 0532 0130 00 is mine": ["DE89 3704 0044 0532 0130 00"],
        'TOKEN = "9c8b45435718dcc7"': ["9c8b45435718dcc7"],
        "Account no. 12345678, please": ["12345678"],
        "on that account 2020 was good; tokens 123456; https://example.com/page?u=1 and 10:30@noon": [],
    }
    for text, expected in cases.items():
        assert [text[a:b] for kind, a, b in finder.spans(text) if kind not in PLAIN] == expected, text


def test_long_texts_take_linear_time():
    finder, begun = Finder(), time.time()
    for part in ("a", "1", "1.", "@", "a@", "http://a/", "+1", "token ", "1 ", "a.", "é"):
        finder.spans(part * 100_000)
    assert time.time() - begun < 30


def test_columns(spark, odd_documents):
    found = odd_documents.select("doc_id", "_text", personal_data(F.col("text")).alias("spans"))
    assert found.where(F.size("spans") > 0).count() == 0 and found.count() == odd_documents.count()
    text = "\U0001f600 a@b.example or +1 (509) 555-6973, 10.0.0.1."
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select("text", personal_data(F.col("text")).alias("spans"))
    out = [r[0] for r in rows.select(masked(F.col("text"), F.col("spans"))).collect()]
    assert out == ["\U0001f600 <email> or <phone>, <ip>.", None, ""]


def test_documents(spark, tmp_path):
    texts = {1: "a@b.c 1.2.3.4 é 5.6.7.8 +1 509 555 6973 token: 12345678", 2: None, 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in document_personal_data(spark, str(tmp_path)).collect()}
    spans = [":".join(map(str, span)) for span in by_patterns(texts[1])]
    assert found[1] == (1, 2, 0, 1, hashlib.sha256(",".join(spans).encode()).hexdigest(), ",".join([*spans, "account:47:55"]))
    assert found[2] == found[3] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
