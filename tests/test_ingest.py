"""CSV lines, pages and topic publishing against plain-Python statements of their rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from authlens.functions.json_codec import parse_record_json
from authlens.plans import ingest
from authlens.schema import RECORD_COLUMNS, RECORD_FIELDS


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def split_csv(text: str):
    """Fields of one line under the export's quoting rules, or None if a quote stays open."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and text[k + 1] == '"':
                    buf.append(text[j:k + 1])
                    j = k + 2
                    continue
                buf.append(text[j:k])
                i = k + 1
                break
            if i < n and text[i] != ",":
                return None
            out.append("".join(buf))
        else:
            k = text.find(",", i)
            out.append(text[i:] if k < 0 else text[i:k])
            i = n if k < 0 else k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def _num(cell, kind):
    if cell is None:
        return None
    try:
        if kind == "int":
            if not cell.lstrip("+-").isdigit():
                return None
            return int(cell)
        return float(cell)
    except ValueError:
        return None


def test_csv_scan_matches_plain_parser(spark, tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/login_csv_lines.parquet")
    header = ",".join(RECORD_FIELDS)
    expected = {}
    for r in lines.itertuples(index=False):
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == header or text == "":
            continue
        cells = split_csv(text)
        if cells is None or len(cells) != 16 or _num(cells[0], "int") is None:
            continue
        cells = [c if c != "" else None for c in cells]
        flags = [None if c is None else {"true": True, "false": False}.get(c.lower()) for c in cells[13:]]
        expected[(r.file_name, int(r.line_no))] = (
            _num(cells[0], "int"), *cells[1:3], _num(cells[3], "float"), *cells[4:8],
            _num(cells[8], "int"), *cells[9:13], *flags,
        )
    got = ingest.csv_scan(spark, tables_dir).toPandas()
    got_rows = {}
    for r in got.to_dict("records"):
        vals = tuple(None if (v is None or (isinstance(v, float) and v != v)) else v for v in (r[c] for c in RECORD_COLUMNS))
        got_rows[(r["file_name"], int(r["line_no"]))] = vals
    assert got_rows == expected


def test_csv_pages_round_trip(spark, tables_dir):
    records = ingest.csv_scan(spark, tables_dir)
    pages = ingest.csv_page_serving(spark, tables_dir)
    schema = "ARRAY<STRUCT<" + ", ".join(
        f"`{f}`: {t}" for f, t in zip(RECORD_FIELDS, [
            "BIGINT", "STRING", "STRING", "DOUBLE", "STRING", "STRING", "STRING", "STRING", "BIGINT",
            "STRING", "STRING", "STRING", "STRING", "BOOLEAN", "BOOLEAN", "BOOLEAN"])
    ) + ">>"
    back = pages.select(F.inline(F.from_json("body", schema))).toDF(*RECORD_COLUMNS)
    original = records.select(*RECORD_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert pages.where(F.col("records") > 1000).count() == 0


def test_pages_to_records_matches_json(spark, tables_dir):
    pages = pd.read_parquet(f"{tables_dir}/login_pages.parquet")
    expected = {}
    for p in pages.itertuples(index=False):
        if p.status != 200 or p.body is None or not p.body.lstrip().startswith("["):
            continue
        try:
            items = json.loads(p.body)
        except ValueError:
            continue
        for pos, item in enumerate(items):
            if isinstance(item, dict):
                idx = item.get("index")
                expected[(int(p.page_id), pos)] = idx if isinstance(idx, int) else None
    got = ingest.pages_to_records(spark, tables_dir).select("page_id", "position", "record_index").collect()
    assert {(r.page_id, r.position): r.record_index for r in got} == expected


def test_records_topic_offsets_and_values(spark, tables_dir):
    msgs = ingest.records_topic_publish(spark, tables_dir)
    rows = msgs.select("offset", "record_index", parse_record_json(F.col("value").cast("string")).alias("r")).collect()
    offsets = sorted((r.offset, r.record_index) for r in rows)
    assert [o for o, _ in offsets] == list(range(len(offsets)))
    assert [i for _, i in offsets] == sorted(i for _, i in offsets)
    assert all(r.r["index"] == r.record_index for r in rows)


def test_page_fetch_report_matches_json(spark, tables_dir):
    pages = pd.read_parquet(f"{tables_dir}/login_pages.parquet").sort_values("page_id")
    expected, first_seen = {}, {}
    for p in pages.itertuples(index=False):
        body = p.body
        try:
            parsed = json.loads(body) if body is not None else None
        except ValueError:
            parsed = None
        if p.status == 200 and isinstance(parsed, list):
            idx = [e.get("index") for e in parsed if isinstance(e, dict) and isinstance(e.get("index"), int)]
            first = min(idx) if idx else None
            repeat = first is not None and first in first_seen
            if first is not None:
                first_seen.setdefault(first, p.page_id)
            expected[int(p.page_id)] = ("records", len(parsed), first, max(idx) if idx else None, repeat)
        elif isinstance(parsed, dict) and "message" in parsed:
            expected[int(p.page_id)] = ("end_of_data", None, None, None, False)
        else:
            expected[int(p.page_id)] = ("failed", None, None, None, False)
    got = {
        r.page_id: (r.kind, r.record_count, r.first_index, r.last_index, r.repeat)
        for r in ingest.page_fetch_report(spark, tables_dir).collect()
    }
    assert got == expected


def test_page_records_keep_number_text(spark, tables_dir):
    pages = pd.read_parquet(f"{tables_dir}/login_pages.parquet")
    expected = {}
    for p in pages.itertuples(index=False):
        if p.status != 200 or p.body is None or not p.body.lstrip().startswith("["):
            continue
        try:
            items = json.loads(p.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        for pos, item in enumerate(items):
            if isinstance(item, dict):
                uid = item.get("User ID")
                expected[(int(p.page_id), pos)] = None if uid in (None, "NaN") else uid
    got = ingest.pages_to_records(spark, tables_dir).select("page_id", "position", "user_id").collect()
    assert {(r.page_id, r.position): r.user_id for r in got} == expected
