import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchtrends.plans.click_export import csv_daily_counts, run_click_csv_files_job
from searchtrends.schemas import CLICK_EXPORT_LINES, CLICK_FIELDS
from searchtrends.sources.click_csv import parse_export_lines

from .conftest import rows

HEADER = "user;sku;category;query;click_time;query_time;city;country;location;time_spent"


def lines(spark, items):
    """Export lines made up for the test; some are malformed on purpose."""
    return spark.createDataFrame([("f1.csv", i + 1, s) for i, s in enumerate(items)],
                                 CLICK_EXPORT_LINES)


def test_quoted_fields_and_rejects(spark):
    df = lines(spark, [
        HEADER + "\r",
        'u1;s1;toys;"tv; hd";2026-03-01 10:00:00;q;c;DE;"1,2";5\r\r',
        'u2;s2;toys;"say ""hi""";2026-03-01 10:00:00;q;c;DE;loc;7',
        "",
        "   \t",
        ";;;;;;;;;",
        "u3;s3;toys;tv;2026-03-01 10:00:00;q;c;DE;loc",
        "u4;s4;toys;tv;2026-03-01 10:00:00;q;c;DE;loc;1;extra",
    ])
    good, bad = parse_export_lines(df)
    got = rows(good, "line_no", "query", "location", "time_spent")
    assert got == [(2, "tv; hd", "1,2", "5"), (3, 'say "hi"', "loc", "7"), (6, "", "", "")]
    assert rows(bad, "line_no", "fields") == [(7, 9), (8, 11)]
    assert rows(bad, "line")[0][0] == "u3;s3;toys;tv;2026-03-01 10:00:00;q;c;DE;loc"
    counts = csv_daily_counts(good)
    assert rows(counts) == [('say "hi"', "2026-03-01", 1), ("tv; hd", "2026-03-01", 1)]


def test_reading_export_files(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join([
        HEADER,
        'u1;s1;toys;"TV; HD";2026-03-01 10:00:00;q;c;DE;loc;5',
        "u2;s2;toys;tv;2026-03-01 11:00:00;q;c;DE;loc;4",
        "u3;s3;toys;tv;2026-03-01 11:00:00;q;c;DE;loc",
    ]) + "\n")
    counts = run_click_csv_files_job(spark, str(path), str(tmp_path / "out"))
    assert rows(counts) == [("tv", "2026-03-01", 1), ("tv; hd", "2026-03-01", 1)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine_lines"))
    assert rejected.count() == 1
    archived = spark.read.parquet(str(tmp_path / "out" / "archive"))
    assert archived.where(F.col("query") == "tv").count() == 1


field_text = st.text(alphabet=st.sampled_from(list('ab ;"\tİς1')), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field_text, min_size=10, max_size=10), min_size=1, max_size=40))
def test_written_rows_parse_back(spark, records):
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", quotechar='"', lineterminator="\n",
               quoting=csv.QUOTE_MINIMAL).writerows(records)
    body = buf.getvalue().split("\n")[:-1]
    df = lines(spark, [HEADER] + body)
    good, bad = parse_export_lines(df)
    got = {r.line_no: [r[c] for c in CLICK_FIELDS] for r in good.collect()}
    for i, rec in enumerate(records):
        assert got[i + 2] == rec
    assert bad.count() == 0
