"""Export readers and the CSV report sink: round trips, malformed lines, overwrites."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from venue_analytics.plans import job
from venue_analytics.sources.exports import load_table, read_export
from venue_analytics.sources.sinks import read_report_csv, report_is_complete, write_report_csv


def test_json_export_with_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="va-json-")
    # Made-up review lines for the test, including broken ones.
    lines = [
        json.dumps({"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5,
                    "useful": 1, "funny": 0, "cool": 0, "text": "ok", "date": "2020-01-01 00:00:00",
                    "extra": "ignored"}),
        '{"review_id": "r2", "stars": "five"}',
        "not json at all",
        json.dumps({"review_id": "r3", "stars": 4.0}),
    ]
    with open(os.path.join(folder, "yelp_academic_dataset_review.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = load_table(spark, folder, "review").collect()
    assert len(rows) == 4
    assert rows[0]["review_id"] == "r1" and rows[0]["stars"] == 5.0
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])
    assert rows[3]["review_id"] == "r3" and rows[3]["user_id"] is None


def test_parquet_export_equals_table(spark, sf001):
    for entity in ("business", "reviewer", "review", "checkin", "tip"):
        df = read_export(spark, f"{sf001}/{entity}.parquet", entity)
        raw = spark.read.parquet(f"{sf001}/{entity}.parquet")
        assert df.columns == raw.columns
        assert df.count() == raw.count()


REPORT = StructType([StructField("business_id", StringType()), StructField("name", StringType()),
                     StructField("is_open", IntegerType()), StructField("hours", DoubleType()),
                     StructField("reviews", LongType())])


def test_csv_round_trip_and_overwrite(spark):
    # Made-up report rows holding commas, quotes, line breaks, spaces, NULL and ''.
    rows = [("b1", 'Joe\'s "Best", Diner', 1, 40.0, 10),
            ("b2", "  padded  ", 0, None, 3),
            ("b3", "", 1, 0.1 + 0.2, 2),
            ("b4", None, None, 1e-17, 1),
            ("b5", "two\nlines", 1, 12345678.123456789, 0)]
    df = spark.createDataFrame(rows, REPORT)
    folder = os.path.join(tempfile.mkdtemp(prefix="va-csv-"), "report.csv")
    write_report_csv(df, folder)
    write_report_csv(df, folder)
    assert report_is_complete(spark, folder)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    back = [tuple(r) for r in read_report_csv(spark, folder, REPORT).collect()]
    assert back == rows
    with open(os.path.join(folder, parts[0])) as f:
        text = f.read()
    assert not text.startswith("business_id")
    assert '"Joe\'s \\"Best\\", Diner"' in text
    assert 'b3,"",1,' in text


def test_report_query_replaces_its_folder(spark, sf001):
    from venue_analytics.plans.exports import write_report_csv as report_query
    folder = os.path.join(tempfile.mkdtemp(prefix="va-report-"), "top.csv")
    first = [tuple(r) for r in report_query(spark, sf001, folder).collect()]
    second = [tuple(r) for r in report_query(spark, sf001, folder).collect()]
    assert first == second and len(first) == 20
    assert len([p for p in os.listdir(folder) if p.startswith("part-")]) == 1


def test_reports_of_a_stopped_run_are_not_current(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "reports")
    assert not job.reports_are_current(spark, out)
    job.run_daily_reports(spark, sf001, out, show_profile=False)
    assert job.reports_are_current(spark, out)
    written = []

    def stop_at_second(report, folder):
        if written:
            raise OSError("stopped")
        written.append(folder)
        write_report_csv(report, folder)

    monkeypatch.setattr(job, "write_report_csv", stop_at_second)
    with pytest.raises(OSError):
        job.run_daily_reports(spark, sf001, out, show_profile=False)
    assert not job.reports_are_current(spark, out)
    monkeypatch.undo()
    job.rerun_reports_after_failure(spark, sf001, out)
    assert job.reports_are_current(spark, out)
