"""History columns against a count by hand, where many logins share a moment, a user or an address."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from authlens.plans.history import HISTORY, TRAITS, history_of_users, with_history

SCHEMA = (
    "record_index long, user_id long, login_time timestamp_ntz, login_successful boolean, ip_text string, country string, "
    "asn int, user_agent_string string"
)


def made_up_logins(n: int):
    pick, start = random.Random(4), dt.datetime(2026, 4, 1, 23, 58)
    for i in range(n):
        user = pick.choice([1, 1, 1, 2, 3, 4])
        time = start + dt.timedelta(minutes=pick.choice([0, 0, 1, 2, 3, 90, 3000]), milliseconds=pick.choice([0, 0, 1]))
        yield i, user, time, pick.random() < 0.6, pick.choice("aab"), pick.choice(["DE", "NA", None]), pick.choice([1, None]), pick.choice(["x", "y"])


def expected(rows, row):
    _, user, time, _, address, *_ = row
    own = [r for r in rows if r[1] == user and r[2] < time]
    there = [r for r in rows if r[4] == address and r[2] < time]
    since = (time - max(r[2] for r in own)) // dt.timedelta(milliseconds=1) if own else None
    seen = [None if row[i] is None else any(r[i] == row[i] for r in own) for i in range(4, 4 + len(TRAITS))]
    return (len(own), sum(not r[3] for r in own), since, *seen, len(there), sum(not r[3] for r in there), len({r[1] for r in there}))


@pytest.mark.parametrize("fits", [0, 70, 10_000])
def test_history_counts_strictly_earlier_logins(spark, fits):
    """Whether the logins of a user or an address are in one task or spread over several."""
    rows = list(made_up_logins(200))
    found = with_history(spark.createDataFrame(rows, SCHEMA), fits).select("record_index", *HISTORY).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {row[0]: expected(rows, row) for row in rows}
    # Later logins never change a row.
    early = [row for row in rows if row[2] < dt.datetime(2026, 4, 2)]
    again = with_history(spark.createDataFrame(early, SCHEMA), fits).select("record_index", *HISTORY).collect()
    assert set(again) <= set(found) and len(again) == len(early)


def shuffles(df) -> int:
    """Shuffles by a key in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line for line in plan.splitlines())


def test_history_brings_logins_together_once_per_user_and_address(spark):
    """Joins of all logins to their moments would take many times the room."""
    rows = spark.createDataFrame(list(made_up_logins(50)), SCHEMA)
    assert shuffles(history_of_users(rows)) == 1
