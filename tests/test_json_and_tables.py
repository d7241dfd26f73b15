"""Complete JSON values, page elements, the keyed table's order, sessions and published messages, on
hand-made rows. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from authlens.operators.indexing import apply_index, fit_index
from authlens.plans.features import message_features, message_rejects
from authlens.plans.ingest import publish_pages
from authlens.plans.reports import accounts_entered_by_attackers

RECORD = {
    "index": 1, "Login Timestamp": "2026-04-01 10:00:00.000", "User ID": 5, "IP Address": "10.0.0.1", "Country": "NO",
    "ASN": 7, "User Agent String": "x", "Login Successful": True, "Is Attack IP": False, "Is Account Takeover": False,
}


def messages(spark, values):
    rows = [(v.encode(), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long").selectExpr(
        "cast(null as binary) AS key", "value", "'t' AS topic", "0 AS partition", "offset",
        "timestamp'2026-07-01 00:00:00' AS timestamp", "0 AS timestampType",
    )


def test_only_complete_json_objects_are_records(spark):
    good = json.dumps(RECORD)
    nested = json.dumps(RECORD | {"extra": {"User ID": 9, "list": [1, "}"]}})
    mistyped = json.dumps(RECORD | {"ASN": "many"})
    bad = [good + " xyz", good + good, good + "}", good.replace('"', "'"), nested + "]", good + "," + good, "[" + good + "]"]
    topic = messages(spark, [good, "\n " + nested + "\n", mistyped, *bad])
    assert sorted((r.offset, r.user_id, r.asn) for r in message_features(topic).collect()) == [(0, 5, 7), (1, 5, 7), (2, 5, None)]
    assert {(r.offset, r.reason) for r in message_rejects(topic).collect()} == {(i + 3, "bad_json") for i in range(len(bad))}


def test_published_pages_come_back_in_order(spark, tmp_path):
    rows = [(p, 200, json.dumps([{"index": 10 * p + i} for i in range(7)])) for p in (3, 1, 2)]
    found = publish_pages(spark.createDataFrame(rows, "page_id long, status int, body string"), str(tmp_path / "topic")).collect()
    index = {(r.page_id, r.position): json.loads(bytes(r.value))["index"] for r in found}
    assert index == {(p, i): 10 * p + i for p in (1, 2, 3) for i in range(7)}
    topic = spark.read.parquet(str(tmp_path / "topic")).orderBy("offset").collect()
    assert [r.offset for r in topic] == list(range(21))
    assert [json.loads(bytes(r.value))["index"] for r in topic] == sorted(index.values())


def test_category_indexes_are_applied_row_by_row(spark):
    labels = ["a"] * 50 + ["b"] * 50 + ["c"] * 3 + [f"rare{i}" for i in range(2000)] + [None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    index = fit_index(df, {"own": "label"})
    order = ["a", "b", "c", *sorted(f"rare{i}" for i in range(2000))]
    assert {r.label: r.label_index for r in index.collect()} == {x: float(i) for i, x in enumerate(order)}
    asked = spark.createDataFrame([("a",), ("c",), ("rare7",), ("unseen",), (None,)], "label string")
    found = {r.label: r.ix for r in apply_index(asked, index, "own", "label", "ix").collect()}
    assert found == {"a": 0.0, "c": 2.0, "rare7": float(order.index("rare7")), "unseen": 2003.0, None: 2003.0}


def test_accounts_entered_by_attackers(spark):
    rows = [  # record, user, hour, address, attack, success, takeover label
        (1, 1, 9, "x", True, False, None), (2, 2, 10, "x", False, True, None), (3, 2, 11, "y", False, False, True),
        (4, 2, 10, "y", False, True, True), (5, 3, 12, "z", True, True, True), (6, 4, 13, "y", False, True, True),
    ]
    logins = spark.createDataFrame(
        rows, "record_index long, user_id long, hour int, ip_text string, is_attack_ip boolean, login_successful boolean, takeover_label boolean"
    ).selectExpr("*", "make_timestamp_ntz(2026, 4, 1, hour, 0, 0) AS login_time")
    found = {r.user_id: (r.entries, r.unmarked_entries, r.addresses, r.logins_since, r.confirmed) for r in accounts_entered_by_attackers(logins).collect()}
    assert found == {2: (1, 1, 1, 1, False), 3: (1, 0, 1, 0, True)}
