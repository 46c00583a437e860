"""Sessions and reformulations against a plain loop.  All log entries are made up."""

import datetime as dt
import random
from collections import Counter

import pytest

from searchtrends.operators import sessions as V
from searchtrends.schemas import SEARCH_LOG

from .conftest import rows

T0 = dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def by_loop(log):
    """Entries of every session of every user, in order."""
    sessions = {}
    usable = {e for e in log if e[2]}
    for user in {e[1] for e in usable}:
        mine = sorted((e for e in usable if e[1] == user), key=lambda e: (e[4], e[0]))
        cut = [[mine[0]]]
        for one, other in zip(mine, mine[1:]):
            if other[4] - one[4] >= dt.timedelta(minutes=30):
                cut.append([])
            cut[-1].append(other)
        sessions[user] = cut
    return sessions


@pytest.fixture(scope="module")
def log():
    r = random.Random(12)
    entries = [(i, r.randrange(6), r.choice(["tv", "TV", "Tv ", "radio", "", None, "ΣΟΦΟΣ"]), r.random() < 0.4,
                at(r.choice([0, 10, 30, 60, 60 * 24 * r.randrange(4)]) + r.randrange(3) * 30)) for i in range(150)]
    return entries + entries[:20]


def test_exact_gaps_copies_and_equal_times(spark):
    data = [(2, 1, "B", False, at(0)), (1, 1, "a", False, at(0)), (3, 1, "b", True, at(29)), (3, 1, "b", True, at(29)),
            (4, 1, "b", True, at(59)), (5, 1, None, False, at(60)), (6, 1, "c", False, at(88.99))]
    paths = V.session_paths(V.log_entries(spark.createDataFrame(data, SEARCH_LOG))).orderBy("session").collect()
    assert [(r.session, r.path, r.ends_in_click, r.click_share) for r in paths] == [
        (1, ["a", "b"], True, 0.5), (2, ["c"], False, 0.5)]


def test_paths_match_a_loop(spark, log):
    expected = []
    for user, sessions in by_loop(log).items():
        found = []
        for s in sessions:
            path = [e[2].lower() for e in s if not e[3]]
            found.append((path, s[-1][3] and bool(path) and path[-1] == s[-1][2].lower()))
        share = sum(end for _, end in found) / len(found)
        expected += [(user, i + 1, path, end, round(share, 9)) for i, (path, end) in enumerate(found)]
    got = V.session_paths(V.log_entries(spark.createDataFrame(log, SEARCH_LOG))).collect()
    assert sorted((r.user_id, r.session, r.path, r.ends_in_click, round(r.click_share, 9)) for r in got) == sorted(expected)


def test_reformulations_match_a_loop(spark, log):
    times, users = Counter(), {}
    for user, sessions in by_loop(log).items():
        for s in sessions:
            for one, other in zip(s, s[1:]):
                pair = (one[2].lower(), other[2].lower())
                if not one[3] and not other[3] and pair[0] != pair[1]:
                    times[pair] += 1
                    users.setdefault(pair, set()).add(user)
    got = rows(V.reformulations(V.log_entries(spark.createDataFrame(log, SEARCH_LOG))))
    assert times and got == sorted(((*p, n, len(users[p])) for p, n in times.items()), key=repr)
