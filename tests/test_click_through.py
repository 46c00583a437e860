"""Clicks and the searches they belong to.  All log entries are made up."""

import datetime as dt
import random

import pytest

from searchtrends.operators import click_through as K
from searchtrends.operators.sessions import log_entries
from searchtrends.schemas import SEARCH_LOG
from searchtrends.streaming import click_through as SK

from .conftest import rows

T0 = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def by_loop(log):
    """(clicks of each search, clicks without a search)"""
    log = {(i, u, q.lower(), c, t) for i, u, q, c, t in log if q}
    found, alone = {e[0]: [] for e in log if not e[3]}, set()
    for i, u, q, clicked, t in log:
        if clicked:
            own = [(s[4], s[0]) for s in log if not s[3] and s[1:3] == (u, q) and 0 <= (t - s[4]).total_seconds() <= 1800]
            found[max(own)[1]].append(i) if own else alone.add(i)
    return found, alone


def test_latest_search_within_half_an_hour(spark):
    log = [(1, 1, "TV", False, at(0)), (2, 1, "tv", False, at(0)), (3, 1, "tv", True, at(0)), (4, 1, "tv", True, at(30)),
           (5, 1, "tv", True, at(30.001)), (6, 2, "tv", True, at(1)), (7, 1, "tv ", True, at(1)), (3, 1, "tv", True, at(0)),
           (8, 1, None, True, at(0)), (9, 1, "", False, at(0))]
    entries = log_entries(spark.createDataFrame(log, SEARCH_LOG))
    matched = K.clicks_with_search(entries)
    assert rows(matched.select("entry_id", "search.entry_id")) == [(3, 2), (4, 2), (5, None), (6, None), (7, None)]
    (got,) = K.click_through(K.daily_outcomes(entries, matched)).collect()
    assert tuple(got) == ("tv", dt.date(2026, 3, 1), 2, 1, 2, 0.5, 0.0)


@pytest.mark.parametrize("cuts", [[0, 400], [0, 90, 91, 250, 400]])
def test_any_order_of_arrival_gives_the_same_rates(spark, tmp_path, cuts):
    r = random.Random(4)
    log = [(i, r.randrange(2), r.choice(["a", "A", "b", ""]), r.random() < 0.6, at(r.randrange(300) * 2)) for i in range(300)]
    log += r.choices(log, k=100)
    r.shuffle(log)
    for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(log[start:end], SEARCH_LOG)
        for _ in range(1 + (batch_id == 2)):  # one batch runs twice, as after a failure
            SK.add_entries(batch, batch_id, str(tmp_path))
    found, alone = by_loop(log)
    got = SK.current_rates(spark, str(tmp_path)).collect()
    assert sum(g.searches for g in got) == len(found)
    assert sum(g.clicked for g in got) == sum(bool(c) for c in found.values())
    assert sum(g.clicks for g in got) == sum(map(len, found.values()))
    assert {c.entry_id for c in SK.unmatched_clicks(spark, str(tmp_path)).collect()} == alone
    whole = log_entries(spark.createDataFrame(log, SEARCH_LOG))
    expected = K.click_through(K.daily_outcomes(whole, K.clicks_with_search(whole)))
    assert sorted(map(tuple, got), key=repr) == rows(expected)
