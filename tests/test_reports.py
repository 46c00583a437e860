"""Campaign reports, suggestions, lexicon review and tuning on small tables made up for the tests."""

import datetime as dt

import pytest

from searchtrends import cli
from searchtrends.operators import suggestions as G
from searchtrends.operators import tuning as U
from searchtrends.schemas import SEARCH_LOG

from .conftest import rows

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def click(i, query="tv", at="2026-03-02 12:00:00", user="u", category="C", country="x", spent="1"):
    return i, user, "s", category, query, at, None, None, country, None, spent, T0


@pytest.fixture
def searches(spark):
    data = [(1, 1, " TV\n", False, T0), (1, 1, " TV\n", False, T0), (2, 2, "tv", False, T0), (3, 1, "tv set", False, T0),
            (4, 3, "tv", True, T0), (5, 1, None, False, T0), (6, 1, "\t ", False, T0), (7, 1, "tv 😀", False, T0)]
    return spark.createDataFrame(data, SEARCH_LOG)


def test_suggestions_for_every_prefix(searches):
    got = rows(G.suggestions(searches, k=2))
    assert [r for r in got if r[0] == "t"] == [("t", 1, "tv", 2), ("t", 2, "tv set", 1)]
    assert [r for r in got if r[0] == "tv "] == [("tv ", 1, "tv set", 1), ("tv ", 2, "tv 😀", 1)]
    assert ("tv 😀", 1, "tv 😀", 1) in got and len({r[0] for r in got}) == 7


def test_published_suggestions_replace_the_ones_before(spark, searches, tmp_path):
    G.publish(G.suggestions(searches), str(tmp_path))
    before = G.current(spark, str(tmp_path))
    assert [r.query for r in G.suggest(spark, str(tmp_path), " Tv").collect()] == ["tv", "tv set", "tv 😀"]
    G.publish(G.suggestions(searches.where("entry_id = 3")), str(tmp_path))
    assert [r.query for r in G.suggest(spark, str(tmp_path), "tv").collect()] == ["tv set"]
    assert before.where("prefix = 'tv'").count() == 3  # a reader of the former table still has it whole


def test_tuning_command_tries_the_given_settings(spark, tmp_path):
    lines = [f"{3 * x + x % 2},{x}" for x in range(60)] + ["bad", "x,1"]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    cli.main(["tune-regression", "--input", str(tmp_path / "lines.txt"), "--text", "--out", str(tmp_path / "out"),
              "--reg-params", "0.1", "50", "--elastic-nets", "1"])
    tried = {r.reg_param: r for r in spark.read.parquet(str(tmp_path / "out" / "settings")).collect()}
    assert tried[0.1].chosen and not tried[50.0].chosen and tried[0.1].rmse < 1 < tried[50.0].rmse
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors.n_test > 10 and errors.rmse < errors.usual_rmse
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 2
    assert spark.read.parquet(str(tmp_path / "out" / "model")).first().slope == pytest.approx(3, abs=0.1)


def test_folds_without_points_take_no_part(spark):
    points = spark.createDataFrame([(0, 1.0, 1.0), (0, 3.0, 2.0), (1, 2.0, 1.0), (1, 4.0, 2.0), (None, 9.0, 9.0)],
                                   "fold int, label double, feature double")
    (got,) = U.cross_validated(points, [0.0], [0.0]).collect()
    assert got.rmse == pytest.approx(1)
