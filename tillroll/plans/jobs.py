"""Whole jobs: the analysis run that writes the seven results, and the report run that
turns stored results into every report table."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.predicates import has_no_admin_keyword, has_no_code_prefix, is_product_code, is_sale
from tillroll.functions.timeparse import invoice_time_local
from tillroll.operators import customers, products, reports, timing
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.results import read_result, write_result
from tillroll.sources.tables import read_transactions

RESULT_NAMES = [
    "rfm_segmentation",
    "aov_clv_summary",
    "product_affinity",
    "return_rates",
    "peak_purchase_hours",
    "peak_purchase_days",
    "purchase_cadence",
]

REPORT_NAMES = [
    "top_segments",
    "top_pairs_15",
    "top_pairs_10",
    "top_return_rates",
    "aov_histogram",
    "clv_histogram",
    "cadence_histogram",
    "aov_density",
    "clv_density",
    "cadence_density",
    "mean_cadence",
    "peak_purchase_hours",
    "peak_days_named",
]

# Order in which each result is stored: (column, descending).
RESULT_ORDER = {
    "product_affinity": ("PurchaseCount", True),
    "return_rates": ("ReturnRate", True),
    "peak_purchase_hours": ("Hour", False),
    "peak_purchase_days": ("DayOfWeek", False),
    "purchase_cadence": ("AvgPurchaseCadence_Days", False),
}


def _order(name: str):
    if name not in RESULT_ORDER:
        return None
    column, descending = RESULT_ORDER[name]
    return [F.col(column).desc() if descending else F.col(column).asc()]


def run_all(spark: SparkSession, src: str, out: str) -> dict[str, int]:
    """Scan the invoice lines once, build both bases, write all seven results under ``out``.

    The projected lines (parsed time and exact amount instead of the date
    text) are persisted once and both bases are filters of them; the cache is
    released when the job ends, successful or not.  Any failure raises, so a
    caller never sees success with a partial set.  Returns each result's
    stored row count.
    """
    ensure_checkpoint_dir(spark)
    lines = read_transactions(spark, src).select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country",
        invoice_time_local("InvoiceDate").alias("ts"), line_amount().alias("amount"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sales = lines.where(is_sale())
        returns = lines.where(is_product_code() & has_no_code_prefix() & has_no_admin_keyword())
        results: dict[str, DataFrame] = {
            "rfm_segmentation": customers.rfm_segmentation(sales),
            "aov_clv_summary": customers.aov_clv_summary(sales),
            "product_affinity": products.product_affinity(products.product_pair_counts(sales)),
            "return_rates": products.return_rates(products.return_totals(returns)),
            "peak_purchase_hours": timing.peak_purchase_hours(sales),
            "peak_purchase_days": timing.peak_purchase_days(sales),
            "purchase_cadence": customers.purchase_cadence(sales),
        }
        for name in RESULT_NAMES:
            write_result(results[name], out, name, order_by=_order(name))
    finally:
        lines.unpersist()
    return {name: read_result(spark, out, name).count() for name in RESULT_NAMES}


def build_reports(spark: SparkSession, results: str, out: str | None = None) -> dict[str, DataFrame]:
    """Every report table from the seven stored results; each is written to ``out`` when given.

    A missing stored result raises; no report is silently skipped.
    """
    stored = {name: read_result(spark, results, name) for name in RESULT_NAMES}
    aov, cadence = stored["aov_clv_summary"], stored["purchase_cadence"]
    tables = {
        "top_segments": reports.top_segments(stored["rfm_segmentation"]),
        "top_pairs_15": reports.top_pairs(stored["product_affinity"], 15),
        "top_pairs_10": reports.top_pairs(stored["product_affinity"], 10),
        "top_return_rates": reports.top_return_rates(stored["return_rates"]),
        "aov_histogram": reports.histogram(aov, "AOV", 0, 1000, 50),
        "clv_histogram": reports.histogram(aov, "CLV", 0, 5000, 50),
        "cadence_histogram": reports.histogram(cadence, "AvgPurchaseCadence_Days", 1, 90, 45),
        "aov_density": reports.density(aov, "AOV", 0, 1000, 50),
        "clv_density": reports.density(aov, "CLV", 0, 5000, 50),
        "cadence_density": reports.density(cadence, "AvgPurchaseCadence_Days", 1, 90, 45),
        "mean_cadence": reports.mean_cadence(cadence),
        "peak_purchase_hours": stored["peak_purchase_hours"],
        "peak_days_named": timing.peak_days_named(stored["peak_purchase_days"]),
    }
    if out is not None:
        for name in REPORT_NAMES:
            write_result(tables[name], out, name, single_file=True)
        tables = {name: read_result(spark, out, name) for name in REPORT_NAMES}
    return tables


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's outputs under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def _counts(spark: SparkSession, counts: dict[str, int], label: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{label} string, RowCount bigint")


def retail_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the analysis job over ``base_dir``'s invoice lines; one row per written result."""
    out = new_run_folder(spark, "results")
    counts = run_all(spark, f"{base_dir.rstrip('/')}/invoice_lines.parquet", out)
    return _counts(spark, counts, "ResultName")


def report_tables_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the analysis job, then the report job over its stored results; one row per report."""
    results = new_run_folder(spark, "results")
    run_all(spark, f"{base_dir.rstrip('/')}/invoice_lines.parquet", results)
    tables = build_reports(spark, results, new_run_folder(spark, "reports"))
    return _counts(spark, {name: tables[name].count() for name in REPORT_NAMES}, "ReportName")


# -- SQL checks (DuckDB, over the view ``invoice_lines``): row counts of each written table ------


def _count_union(label: str, statements: dict[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS {label}, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS RowCount"
        for name, sql in statements.items()
    ]
    return "\nUNION ALL\n".join(parts)


def _result_statements() -> dict[str, str]:
    from tillroll.operators.customers import AOV_CLV_SUMMARY_SQL, PURCHASE_CADENCE_SQL, RFM_SEGMENTATION_SQL
    from tillroll.operators.products import PRODUCT_AFFINITY_SQL, RETURN_RATES_SQL
    from tillroll.operators.timing import PEAK_PURCHASE_DAYS_SQL, PEAK_PURCHASE_HOURS_SQL

    return {
        "rfm_segmentation": RFM_SEGMENTATION_SQL,
        "aov_clv_summary": AOV_CLV_SUMMARY_SQL,
        "product_affinity": PRODUCT_AFFINITY_SQL,
        "return_rates": RETURN_RATES_SQL,
        "peak_purchase_hours": PEAK_PURCHASE_HOURS_SQL,
        "peak_purchase_days": PEAK_PURCHASE_DAYS_SQL,
        "purchase_cadence": PURCHASE_CADENCE_SQL,
    }


def _report_statements() -> dict[str, str]:
    from tillroll.operators.customers import TOP_SEGMENTS_SQL
    from tillroll.operators.products import TOP_PAIRS_10_SQL, TOP_PAIRS_15_SQL, TOP_RETURN_RATES_SQL
    from tillroll.operators.timing import PEAK_DAYS_NAMED_SQL, PEAK_PURCHASE_HOURS_SQL
    from tillroll.plans import queries as q

    return {
        "top_segments": TOP_SEGMENTS_SQL,
        "top_pairs_15": TOP_PAIRS_15_SQL,
        "top_pairs_10": TOP_PAIRS_10_SQL,
        "top_return_rates": TOP_RETURN_RATES_SQL,
        "aov_histogram": q.AOV_HISTOGRAM_SQL,
        "clv_histogram": q.CLV_HISTOGRAM_SQL,
        "cadence_histogram": q.CADENCE_HISTOGRAM_SQL,
        "aov_density": q.AOV_DENSITY_SQL,
        "clv_density": q.CLV_DENSITY_SQL,
        "cadence_density": q.CADENCE_DENSITY_SQL,
        "mean_cadence": q.MEAN_CADENCE_SQL_CHECK,
        "peak_purchase_hours": PEAK_PURCHASE_HOURS_SQL,
        "peak_days_named": PEAK_DAYS_NAMED_SQL,
    }


RETAIL_ANALYSIS_RUN_SQL = _count_union("ResultName", _result_statements())
REPORT_TABLES_RUN_SQL = _count_union("ReportName", _report_statements())
