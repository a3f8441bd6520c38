"""Command line: run the analysis job, and optionally the report job, or convert CSV files first.

    python -m tillroll convert CSV_FILES INVOICE_LINES_PARQUET QUARANTINE_DIR
    python -m tillroll INVOICE_LINES_PARQUET RESULTS_DIR [REPORTS_DIR]
    spark-submit tillroll/__main__.py INVOICE_LINES_PARQUET RESULTS_DIR [REPORTS_DIR]

Uses the active session when there is one (for example under spark-submit),
otherwise a local one.  Prints each written table's row count.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tillroll.plans.jobs import REPORT_NAMES, build_reports, run_all
from tillroll.session import local_session
from tillroll.sources.csv_exports import csv_to_parquet


def main(argv: list[str]) -> int:
    if len(argv) == 4 and argv[0] == "convert":
        lines = csv_to_parquet(SparkSession.getActiveSession() or local_session(), *argv[1:])
        lines.printSchema()
        return 0
    if len(argv) not in (2, 3):
        print(__doc__)
        return 2
    spark = SparkSession.getActiveSession() or local_session()
    for name, count in run_all(spark, argv[0], argv[1]).items():
        print(f"{name}\t{count}")
    if len(argv) == 3:
        tables = build_reports(spark, argv[1], argv[2])
        for name in REPORT_NAMES:
            print(f"{name}\t{tables[name].count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
