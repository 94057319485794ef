"""The daily job: profile the business export and overwrite the three ranked CSV reports.

Run it with ``spark-submit -m venue_analytics.plans.job --input <root> --output <root>``
or ``python -m venue_analytics.plans.job``. Inputs are the four exports (tips
are not needed); each report folder under the output root is replaced whole.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from venue_analytics.operators.business import business_dimension
from venue_analytics.plans.reports import (CHECKIN_REPORT, REVIEW_REPORT, USER_REPORT,
                                             business_table_profile, top_checkin_businesses,
                                           top_reviewed_businesses, top_users)
from venue_analytics.session import build_session, scratch_path
from venue_analytics.sources.exports import load_table, path_exists
from venue_analytics.sources.sinks import read_report_csv, report_is_complete, write_report_csv

SUMMARY_SCHEMA = StructType([StructField("report", StringType()),
                             StructField("folder", StringType()),
                             StructField("rows", LongType())])


#: Folder beside the reports that tells whether they all come from one finished run.
STATUS = "run_status"


def _set_status(spark: SparkSession, output_root: str, status: str) -> None:
    (spark.range(0, 1, 1, 1).select(F.lit(status).alias("status"))
     .write.mode("overwrite").text(f"{output_root}/{STATUS}"))


def reports_are_current(spark: SparkSession, output_root: str) -> bool:
    """Whether the reports below ``output_root`` are all those of the last run started there.

    It is False while a run replaces them one by one, and after a run that stopped part-way.
    """
    folder = f"{output_root.rstrip('/')}/{STATUS}"
    return path_exists(spark, folder) and spark.read.text(folder).where("value = 'complete'").count() == 1


def report_dimension(spark: SparkSession, input_root: str) -> DataFrame:
    """The six business-dimension columns the two business reports use."""
    return (business_dimension(load_table(spark, input_root, "business"))
            .select("business_id", "name", "state", "city", "is_open", "total_business_hours"))


def build_reports(spark: SparkSession, input_root: str, k_users: int = 50, k_businesses: int = 20,
                  min_hours: float = 40.0, dimension: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three reports as DataFrames, keyed by folder name.

    Both business reports read ``dimension`` (by default ``report_dimension``);
    the daily job passes it persisted so it is computed once.
    """
    if dimension is None:
        dimension = report_dimension(spark, input_root)
    review = load_table(spark, input_root, "review")
    return {
        USER_REPORT: top_users(load_table(spark, input_root, "reviewer"), review, k_users),
        CHECKIN_REPORT: top_checkin_businesses(dimension, load_table(spark, input_root, "checkin"),
                                               k_businesses, min_hours),
        REVIEW_REPORT: top_reviewed_businesses(dimension, review, k_businesses),
    }


def run_daily_reports(spark: SparkSession, input_root: str, output_root: str | None = None,
                      show_profile: bool = True) -> DataFrame:
    """Run the whole job; return one row per report with its folder name and data lines.

    ``output_root`` defaults to a fresh folder below the checkpoint root.

    Each report is written with Spark's overwrite mode: the old folder is
    replaced and the new files are published only when the write commits, so
    rerunning after a failure (or twice) leaves exactly one clean copy.
    ``reports_are_current`` tells readers when all three are of this run.
    """
    business_table_profile(spark, input_root, show=show_profile)
    out = (output_root or scratch_path(spark, "daily-reports")).rstrip("/")
    _set_status(spark, out, "running")
    summary = []
    # The dimension feeds two reports: persist it once (memory, spilling to
    # disk); a lost block is recomputed from its lineage.
    dimension = report_dimension(spark, input_root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in build_reports(spark, input_root, dimension=dimension).items():
            folder = f"{out}/{name}.csv"
            write_report_csv(report, folder)
            if not report_is_complete(spark, folder):
                raise RuntimeError(f"report folder {folder} was not committed")
            rows = read_report_csv(spark, folder, report.schema).count()
            summary.append((name, f"{name}.csv", rows))
    finally:
        dimension.unpersist()
    _set_status(spark, out, "complete")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def rerun_reports_after_failure(spark: SparkSession, input_root: str,
                                output_root: str) -> DataFrame:
    """Rerun the job over an output root that an interrupted run may have left behind.

    Folders left by an earlier run (complete, partial or stale) are each
    replaced whole by the rerun's committed write, so the result equals a
    single clean run and a second rerun changes nothing.
    """
    return run_daily_reports(spark, input_root, output_root, show_profile=False)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``--input`` exports folder, ``--output`` reports folder."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--input", required=True, help="folder holding the exports")
    parser.add_argument("--output", required=True, help="folder receiving the report folders")
    args = parser.parse_args(argv)
    spark = build_session("daily-reports")
    run_daily_reports(spark, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
