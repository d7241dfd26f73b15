"""Windowed and stateful streams against batch statements of the same results."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from authlens.plans.features import login_rejects, message_features
from authlens.sources import tables
from authlens.streaming import panes, state, windows


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """Accepted feature rows in arrival order, with a late flag (login time more than an
    hour before the largest login time of earlier arrivals)."""
    f = message_features(
        tables.login_messages(spark, sf001),
        carry=("login_time", "timestamp", "partition", "offset"),
    ).orderBy("timestamp", "partition", "offset").collect()
    out, top = [], None
    for r in f:
        late = top is not None and r.login_time < top - timedelta(hours=1)
        out.append((r, late))
        top = r.login_time if top is None else max(top, r.login_time)
    return out


def test_failed_windows_within_late_bounds(spark, sf001, arrivals):
    full, strict = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r, late in arrivals:
        start = r.login_time.replace(minute=r.login_time.minute // 10 * 10, second=0, microsecond=0)
        for d in ([full] if late else [full, strict]):
            d[(r.user_id, start)][1] += 1
            d[(r.user_id, start)][0] += 0 if r.login_successful else 1
    got = {(r.user_id, r.window_start): (r.failures, r.logins)
           for r in windows.failed_login_windows(spark, sf001).collect()}
    for key, (fails, logins) in strict.items():
        if fails:
            assert key in got
            assert fails <= got[key][0] <= full[key][0]
            assert logins <= got[key][1] <= full[key][1]
    assert all(full[k][0] > 0 for k in got)


def test_sessions_equal_batch_sessions(spark, sf001):
    feats = windows.feature_stream_batch(spark, sf001)
    expected = windows.sessions_of(feats).select(*windows.SESSION_SCHEMA.fieldNames())
    got = windows.login_sessions(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_reject_and_hourly_stream_counts(spark, sf001):
    rejects = login_rejects(spark, sf001).groupBy("reason").count().collect()
    got = {r.reason: r.messages for r in windows.stream_reject_counts(spark, sf001).collect()}
    for r in rejects:
        assert got[r.reason] == r["count"]
    total = tables.login_messages(spark, sf001).count()
    assert sum(got.values()) == total
    hourly = {r.login_hour: r.logins for r in windows.stream_hourly_counts(spark, sf001).collect()}
    feats = message_features(tables.login_messages(spark, sf001))
    assert hourly == {r.login_hour: r["count"] for r in feats.groupBy("login_hour").count().collect()}


def test_new_country_alerts_follow_arrival_order(spark, sf001, arrivals):
    seen, expected = defaultdict(list), {}
    for r, _ in arrivals:
        if r.country is None or r.country in seen[r.user_id]:
            continue
        expected[(r.user_id, r.country)] = (r.partition, r.offset, len(seen[r.user_id]))
        seen[r.user_id].append(r.country)
    got = {(r.user_id, r.country): (r.partition, r.offset, r.known_countries)
           for r in state.stream_new_country_alerts(spark, sf001).collect()}
    assert got == expected


def test_record_dedup_keeps_first_arrival(spark, sf001):
    got = state.stream_record_dedup(spark, sf001)
    keyed = got.where(F.col("record_index").isNotNull())
    assert keyed.count() == keyed.select("record_index").distinct().count()
    expected_first = {}
    msgs = tables.login_messages(spark, sf001).orderBy("timestamp", "partition", "offset").collect()
    for m in msgs:
        try:
            obj = json.loads(bytes(m.value).decode("utf-8")) if m.value is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        idx = obj.get("index") if isinstance(obj, dict) else None
        if isinstance(idx, int) and not isinstance(idx, bool) and idx not in expected_first:
            expected_first[idx] = (m.partition, m.offset)
    expected = set(expected_first.values())
    assert {(r.partition, r.offset) for r in keyed.collect()} == expected


def test_sliding_attack_windows_within_late_bounds(spark, sf001, arrivals):
    full, strict = defaultdict(lambda: [0, set()]), defaultdict(lambda: [0, set()])
    for r, late in arrivals:
        if not r.is_attack_ip:
            continue
        t = r.login_time
        base = t.replace(minute=t.minute // 5 * 5, second=0, microsecond=0)
        for i in range(12):
            start = base - timedelta(minutes=5 * i)
            for d in ([full] if late else [full, strict]):
                d[(r.country, start)][0] += 1
                d[(r.country, start)][1].add(r.user_id)
    got = {(r.country, r.window_start): (r.attack_logins, r.users)
           for r in panes.sliding_attack_counts(spark, sf001).collect()}
    for key, (n, users) in strict.items():
        assert key in got
        assert n <= got[key][0] <= full[key][0]
        assert len(users) <= got[key][1] <= len(full[key][1])
    assert set(got) <= set(full)
