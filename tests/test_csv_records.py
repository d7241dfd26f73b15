"""CSV records over several lines against a reader that goes through the file line by line."""

from __future__ import annotations

import random
import re

import pytest

from authlens.plans import ingest

FIELD = r'(?:"(?:[^"]|"")*"|(?:[^,"][^,\n]*)?)'
RECORD = re.compile(rf"{FIELD}(?:,{FIELD}){{15}}")


def test_files_without_line_breaks_give_the_same_records(spark, sf0001):
    several = ingest.csv_multiline_scan(spark, sf0001)
    assert several.where("lines > 1").count() == 0
    assert sorted(map(str, several.drop("lines").collect())) == sorted(map(str, ingest.csv_scan(spark, sf0001).collect()))
