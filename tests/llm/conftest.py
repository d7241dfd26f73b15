"""Hand-made documents for the document steps. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and water house with that stone from light over garden were there green".split(),
    "de": "der und haus wasser nicht mit stein über garten licht grün waren dort eine".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "", f"{pick.randrange(99)}"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, wordless and very long texts, null ids and sources, repeated ids and rows, and
    columns whose names the steps could use themselves."""
    long_text = "\n".join(prose(i, 40) for i in range(2000))
    rows = [
        (1, prose(1, 80), "en", "a", 1),
        (1, prose(1, 80), "en", "a", 1),
        (1, prose(2, 30), "en", "b", 1),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \n\t ", "de", "b", 4),
        (5, "123 ... \x00 \U0001f600", None, "b", 4),
        (6, long_text, "en", "a", len(long_text)),
        (None, prose(3, 50, "de"), "de", "c", 9),
        (7, "漢字 и ещё слова", None, "c", 9),
        (8, prose(1, 80), "en", None, 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("_key", "_own", "_id", "size", "mix", "language", "fp", "node", "removed_lines", "_text", "hash", "served"):
        docs = docs.selectExpr("*", f"'kept' AS `{name}`")
    return docs
