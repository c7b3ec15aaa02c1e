"""Filtering and listing of report files in the landing folder.

Jobs receive the folder as a DataFrame of ``(path, modified_at, content)``, read either from a
directory through :mod:`tallyhouse.sources.inventory` or from a table that stores the files. Jobs
that only list reports also accept an inventory, which has ``size_bytes`` instead of ``content``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NoReportsError
from tallyhouse.functions.dates import report_date

IS_REPORT = "endswith(path, '.pdf') AND NOT contains(path, '/')"

_NO_REPORTS_MESSAGE = "the landing folder holds no *.pdf file"


def filter_report_files(files: DataFrame) -> DataFrame:
    """Filter to top-level ``*.pdf`` files, with the file name in the ``source`` column."""
    if "size_bytes" not in files.columns:
        files = files.withColumn("size_bytes", F.length("content").cast("long"))
    return files.filter(IS_REPORT).withColumnRenamed("path", "source")


def list_reports(files: DataFrame) -> DataFrame:
    """List each report with the date parsed from its file name. Raises if there are no reports."""
    reports_df = filter_report_files(files)
    if reports_df.isEmpty():
        raise NoReportsError(_NO_REPORTS_MESSAGE)
    date_col = report_date("source").alias("report_date")
    return reports_df.select("source", date_col, "size_bytes", "modified_at")


def get_latest_report_name(files: DataFrame) -> DataFrame:
    """Return the report name that sorts last, or null if there is none. Reads file names only."""
    return filter_report_files(files).agg(F.max("source"))


def newest_report(files: DataFrame) -> DataFrame:
    """Return the report whose name sorts last, ignoring arrival time. Raises if there is none."""
    (latest_name,) = get_latest_report_name(files).first()
    if latest_name is None:
        raise NoReportsError(_NO_REPORTS_MESSAGE)
    return filter_report_files(files).filter(F.col("source") == latest_name)[
        "source", "size_bytes", "modified_at"
    ]
