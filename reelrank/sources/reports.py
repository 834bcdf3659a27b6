"""Write reports as CSV files."""

from functools import partial

from pyspark.sql import DataFrame

from reelrank.functions.times import UTC_TIME_OPTIONS
from reelrank.scratch import materialize
from reelrank.session import run_concurrently

# Standard CSV (quotes escaped by doubling) that preserves leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **UTC_TIME_OPTIONS,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, overwriting ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def publish_report(report: DataFrame, report_dir: str, name: str) -> DataFrame:
    """Materialize a report once, write it to ``<report_dir>/<name>.csv`` and return it."""
    report = materialize(report)
    write_csv(report, f"{report_dir}/{name}.csv")
    return report


def publish_reports(report_dir: str, **reports: DataFrame) -> tuple[DataFrame, ...]:
    """Publish several reports concurrently, using each keyword as the report name."""
    spark = next(iter(reports.values())).sparkSession
    jobs = [
        partial(publish_report, report, report_dir, name)
        for name, report in reports.items()
    ]
    return tuple(run_concurrently(spark, jobs))
