"""Feature rows, rejects and keyed tables against the plain-Python rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from authlens.plans import features as P
from authlens.schema import FEATURE_COLUMNS
from tests import rules_in_python as R


def _none(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    return v.item() if hasattr(v, "item") else v


def _messages(path: str) -> pd.DataFrame:
    return pd.read_parquet(f"{path}/login_messages.parquet")


def expected_message_rows(path: str):
    feats, rejects = {}, {}
    for m in _messages(path).itertuples(index=False):
        reason, f = R.message(m.value)
        key = (int(m.partition), int(m.offset))
        if reason:
            rejects[key] = reason
        else:
            feats[key] = f + (pd.Timestamp(m.timestamp),)
    return feats, rejects


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_features_and_rejects_match_rules(spark, tables):
    feats, rejects = expected_message_rows(tables)
    got_f = P.login_features(spark, tables).toPandas()
    got_r = P.login_rejects(spark, tables).toPandas()
    assert len(got_f) + len(got_r) == len(_messages(tables))
    got_rejects = {(int(r.partition), int(r.offset)): r.reason for r in got_r.itertuples()}
    assert got_rejects == rejects
    got_feats = {
        (int(r["partition"]), int(r["offset"])): tuple(_none(r[c]) for c in FEATURE_COLUMNS)
        for r in got_f.to_dict("records")
    }
    assert got_feats == {k: v[:12] for k, v in feats.items()}


def _latest_topic_rows(tables, key_len):
    feats, _ = expected_message_rows(tables)
    latest = {}
    for (part, off), f in feats.items():
        key = f[:key_len]
        order = (f[12], part, off)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, f[:12])
    return {k: v[1] for k, v in latest.items()}
