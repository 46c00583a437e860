import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchtrends.operators import clicks as C
from searchtrends.plans.clicks import click_archive_overwrite_days, rewrite_archive_days, run_clickstream_job
from searchtrends.schemas import SEARCH_CLICKS
from searchtrends.sources import archive
from searchtrends.sources.archive import append_archive, compact_archive, read_archive

from .conftest import rows


def clicks(spark, items):
    """Clicks made up for the test."""
    return spark.createDataFrame(
        [(cid, "u", "s", "c", q, t, t, "x", "y", "z", "1", dt.datetime(2026, 3, d, 12))
         for cid, q, t, d in items], SEARCH_CLICKS)


def test_append_twice_doubles_and_day_stays_text(spark, tmp_path):
    df = C.valid_clicks(clicks(spark, [(1, "a", "2026-03-01 10:00:00", 1),
                                       (2, "b", "03/01/2026 10:00", 1)]))
    path = str(tmp_path / "archive")
    append_archive(df, path)
    append_archive(df, path)
    back = read_archive(spark, path)
    assert dict(back.dtypes)["date_partition"] == "string"
    assert rows(back.groupBy("click_id").count()) == [(1, 2), (2, 2)]
    assert rows(back, "date_partition") == [("03/01/2026",)] * 2 + [("2026-03-01",)] * 2


def test_day_scan_prunes_partitions(spark, tmp_path):
    df = C.valid_clicks(clicks(spark, [(i, "q", f"2026-03-{i:02d} 10:00:00", 1) for i in range(1, 21)]))
    path = str(tmp_path / "archive")
    append_archive(df, path)
    scan = read_archive(spark, path, "2026-03-10", "2026-03-16")
    assert scan.count() == 7
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date_partition" in plan


def test_rewrite_days_replaces_only_touched_days(spark, tmp_path):
    path = str(tmp_path / "archive")
    first = clicks(spark, [(1, "a", "2026-03-01 10:00:00", 1), (2, "b", "2026-03-02 10:00:00", 2)])
    rewrite_archive_days(first, first, path)
    late = clicks(spark, [(3, "c", "2026-03-01 11:00:00", 3)])
    so_far = first.unionByName(late)
    rewrite_archive_days(late, so_far, path)
    rewrite_archive_days(late, so_far, path)
    assert rows(read_archive(spark, path), "click_id", "date_partition") == [
        (1, "2026-03-01"), (2, "2026-03-02"), (3, "2026-03-01")]


def test_daily_rewrites_do_not_shuffle_the_clicks_again(spark, tmp_path, monkeypatch):
    items = [(i, "Q", f"2026-03-{1 + i % 3:02d} 10:00:00", 1 + i % 5) for i in range(30)]
    clicks(spark, items + items[:9]).write.parquet(str(tmp_path / "search_clicks.parquet"))
    laid_out = []
    monkeypatch.setattr(archive, "_layout", lambda df, _: laid_out.append(df) or df)
    back = click_archive_overwrite_days(spark, str(tmp_path))
    assert sorted((r.click_id, r.date_partition) for r in back.collect()) == [(i, t[:10]) for i, _, t, _ in items]
    assert not laid_out


def test_clickstream_job_outputs(spark, tmp_path):
    raw = clicks(spark, [(1, "TV", "2026-03-01 10:00:00", 1), (2, "tv", "2026-03-01 10:05:00", 1),
                         (2, "tv", "2026-03-01 10:05:00", 1), (3, "", "2026-03-01 10:00:00", 1),
                         (4, "radio", "2026-03-02 10:00:00", 2)])
    res = run_clickstream_job(spark, raw, str(tmp_path / "job"))
    assert res.clicks == 3
    top = res.report.where(F.col("direction") == "top").orderBy("rank").collect()
    assert [(r.query, r.n) for r in top] == [("tv", 2), ("radio", 1)]
    assert spark.read.parquet(res.quarantine_path).first().reason == "query_missing"
    assert read_archive(spark, res.archive_path).count() == 3


def test_archive_clicks_quarantines_invalid_rows(spark, tmp_path):
    from searchtrends.plans.clicks import archive_clicks
    raw = clicks(spark, [(1, "a", "2026-03-01 10:00:00", 1), (2, "", "2026-03-01 10:00:00", 1),
                         (3, "b", "2026", 1)])
    archive_clicks(raw, str(tmp_path / "archive"), str(tmp_path / "quarantine"))
    assert rows(read_archive(spark, str(tmp_path / "archive")), "click_id") == [(1,)]
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(q, "click_id", "reason") == [(2, "query_missing"), (3, "click_time_short")]


def test_compaction_that_breaks_off_loses_no_click(spark, tmp_path, monkeypatch):
    path, journal = str(tmp_path / "archive"), str(tmp_path / "journal")
    df = C.valid_clicks(clicks(spark, [(i, "q", f"{t} 10:00:00", 1) for i, t in enumerate(
        ["2026-03-01", "2026-03-01", "2026-03-02", "03/14/2026", "          "])]))
    for _ in range(3):
        append_archive(df, path)
    expected = rows(df)

    def breaks_off(rows_, path_):
        """Replaces one day by nothing but a single click and stops."""
        whole(rows_.where("date_partition = '2026-03-01'").limit(1), path_)
        raise OSError("lost the connection")

    whole = archive.overwrite_archive_days
    monkeypatch.setattr(archive, "overwrite_archive_days", breaks_off)
    with pytest.raises(OSError):
        compact_archive(spark, path, journal)
    monkeypatch.undo()
    assert read_archive(spark, path).distinct().count() == 4
    compact_archive(spark, path, journal)
    assert rows(read_archive(spark, path)) == expected
    assert rows(compact_archive(spark, path, journal)) == [
        ("          ", 1, 1), ("03/14/2026", 1, 1), ("2026-03-01", 2, 2), ("2026-03-02", 1, 1)]
