"""One job per analysis, over the tables in ``base_dir``.

Every job reads ``invoice_lines`` (or ``export_text`` / ``file_deliveries``)
from ``base_dir`` and returns a DataFrame; only a few bounded helper values
(split points, scalar statistics) are computed eagerly.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    catalogue,
    cleaning,
    customers,
    deliveries,
    graph,
    invoices,
    lifecycle,
    prepare,
    products,
    reports,
    sequences,
    sharing,
    sketches,
    stock,
    timing,
)
from tillroll.operators.customers import AOV_CLV_SUMMARY_SQL, PURCHASE_CADENCE_SQL
from tillroll.operators.reports import DENSITY_SQL, HISTOGRAM_SQL, MEAN_CADENCE_SQL
from tillroll.sources.results import read_result, write_result
from tillroll.sources.tables import read_export_text, read_file_deliveries, read_invoice_lines
from tillroll.streaming.live import customer_sessions

# Report ranges: (low, high, bins) for average order value, lifetime value and cadence.
AOV_RANGE = (0, 1000, 50)
CLV_RANGE = (0, 5000, 50)
CADENCE_RANGE = (1, 90, 45)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_invoice_lines(spark, base_dir)


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.sales_lines(_lines(spark, base_dir))


# -- preparation ----------------------------------------------------------------------------------


def parse_invoice_time(spark, base_dir):
    return prepare.parse_invoice_time(_lines(spark, base_dir))


def line_total(spark, base_dir):
    return prepare.line_total(_lines(spark, base_dir))


def sales_base(spark, base_dir):
    return prepare.sales_base(_lines(spark, base_dir))


def returns_base(spark, base_dir):
    return prepare.returns_base(_lines(spark, base_dir))


def exclude_non_product_codes(spark, base_dir):
    return prepare.exclude_codes(_lines(spark, base_dir))


def exclude_code_prefixes(spark, base_dir):
    return prepare.exclude_code_prefixes(_lines(spark, base_dir))


def exclude_admin_rows(spark, base_dir):
    return prepare.exclude_admin_rows(_lines(spark, base_dir))


# -- customers ------------------------------------------------------------------------------------


def rfm_metrics(spark, base_dir):
    return customers.rfm_metrics(_sales(spark, base_dir))


def rfm_segmentation(spark, base_dir):
    return customers.rfm_segmentation(_sales(spark, base_dir))


def rfm_segment_summary(spark, base_dir):
    return customers.rfm_segment_summary(rfm_segmentation(spark, base_dir))


def rfm_segment_transitions(spark, base_dir):
    return customers.rfm_segment_transitions(_sales(spark, base_dir))


def top_segments(spark, base_dir):
    return reports.top_segments(rfm_segmentation(spark, base_dir))


def aov_clv_summary(spark, base_dir):
    return customers.aov_clv_summary(_sales(spark, base_dir))


def purchase_gaps(spark, base_dir):
    return customers.purchase_gaps(_sales(spark, base_dir))


def purchase_cadence(spark, base_dir):
    return customers.purchase_cadence(_sales(spark, base_dir))


def net_revenue_by_customer(spark, base_dir):
    return customers.net_revenue_by_customer(_lines(spark, base_dir))


def cohort_retention(spark, base_dir):
    return customers.cohort_retention(_sales(spark, base_dir))


def customer_360(spark, base_dir):
    lines = _lines(spark, base_dir)
    return customers.customer_360(lines, prepare.sales_lines(lines))


def customer_country_conflicts(spark, base_dir):
    return customers.customer_country_conflicts(_lines(spark, base_dir))


def repeat_purchase_rate(spark, base_dir):
    return customers.repeat_purchase_rate(aov_clv_summary(spark, base_dir))


def country_summary(spark, base_dir):
    return customers.country_summary(_sales(spark, base_dir))


# -- products -------------------------------------------------------------------------------------


def basket_items(spark, base_dir):
    return products.basket_items(_sales(spark, base_dir))


def product_pair_counts(spark, base_dir):
    return products.product_pair_counts(_sales(spark, base_dir))


def product_affinity(spark, base_dir):
    return products.product_affinity(product_pair_counts(spark, base_dir))


def top_pairs_15(spark, base_dir):
    return reports.top_pairs(product_affinity(spark, base_dir), 15)


def top_pairs_10(spark, base_dir):
    return reports.top_pairs(product_affinity(spark, base_dir), 10)


def return_totals(spark, base_dir):
    return products.return_totals(prepare.returns_lines(_lines(spark, base_dir)))


def return_rates(spark, base_dir):
    return products.return_rates(return_totals(spark, base_dir))


def top_return_rates(spark, base_dir):
    return reports.top_return_rates(return_rates(spark, base_dir))


def returns_matched_to_sales(spark, base_dir):
    lines = _lines(spark, base_dir)
    return products.returns_matched_to_sales(lines, prepare.sales_lines(lines))


def canonical_descriptions(spark, base_dir):
    return products.canonical_descriptions(_lines(spark, base_dir))


def product_monthly_trend(spark, base_dir):
    return products.product_monthly_trend(_sales(spark, base_dir))


def product_sales_summary(spark, base_dir):
    return products.product_sales_summary(_lines(spark, base_dir))


def price_change_history(spark, base_dir):
    return products.price_change_history(_sales(spark, base_dir))


def large_order_cancellations(spark, base_dir):
    return products.large_order_cancellations(_lines(spark, base_dir))


def basket_size_distribution(spark, base_dir):
    return products.basket_size_distribution(_sales(spark, base_dir))


def top_products_by_country(spark, base_dir):
    return products.top_products_by_country(_sales(spark, base_dir))


# -- time -----------------------------------------------------------------------------------------


def peak_purchase_hours(spark, base_dir):
    return timing.peak_purchase_hours(_sales(spark, base_dir))


def peak_purchase_days(spark, base_dir):
    return timing.peak_purchase_days(_sales(spark, base_dir))


def weekday_hour_orders(spark, base_dir):
    return timing.weekday_hour_orders(_sales(spark, base_dir))


def peak_days_named(spark, base_dir):
    return timing.peak_days_named(peak_purchase_days(spark, base_dir))


def daily_sales_summary(spark, base_dir):
    return timing.daily_sales_summary(_lines(spark, base_dir))


def monthly_revenue_country_rollup(spark, base_dir):
    return timing.monthly_revenue_country_rollup(_sales(spark, base_dir))


def daily_revenue_trend(spark, base_dir):
    return timing.daily_revenue_trend(daily_sales_summary(spark, base_dir))


# -- invoices -------------------------------------------------------------------------------------


def invoice_totals(spark, base_dir):
    return invoices.invoice_totals(_lines(spark, base_dir))


def invoice_consistency_check(spark, base_dir):
    return invoices.invoice_consistency_check(_lines(spark, base_dir))


# -- report distributions -------------------------------------------------------------------------


def aov_histogram(spark, base_dir):
    return reports.histogram(aov_clv_summary(spark, base_dir), "AOV", *AOV_RANGE)


def clv_histogram(spark, base_dir):
    return reports.histogram(aov_clv_summary(spark, base_dir), "CLV", *CLV_RANGE)


def cadence_histogram(spark, base_dir):
    return reports.histogram(purchase_cadence(spark, base_dir), "AvgPurchaseCadence_Days", *CADENCE_RANGE)


def aov_density(spark, base_dir):
    return reports.density(aov_clv_summary(spark, base_dir), "AOV", *AOV_RANGE)


def clv_density(spark, base_dir):
    return reports.density(aov_clv_summary(spark, base_dir), "CLV", *CLV_RANGE)


def cadence_density(spark, base_dir):
    return reports.density(purchase_cadence(spark, base_dir), "AvgPurchaseCadence_Days", *CADENCE_RANGE)


def mean_cadence(spark, base_dir):
    return reports.mean_cadence(purchase_cadence(spark, base_dir))


# -- SQL checks for the report distributions (DuckDB, over the view ``invoice_lines``) -----------

_AOV_VALUES = f"SELECT AOV AS x FROM ({AOV_CLV_SUMMARY_SQL})"
_CLV_VALUES = f"SELECT CLV AS x FROM ({AOV_CLV_SUMMARY_SQL})"
_CADENCE_VALUES = f"SELECT AvgPurchaseCadence_Days AS x FROM ({PURCHASE_CADENCE_SQL})"

AOV_HISTOGRAM_SQL = HISTOGRAM_SQL.format(values=_AOV_VALUES, lo=0, hi=1000, bins=50)
CLV_HISTOGRAM_SQL = HISTOGRAM_SQL.format(values=_CLV_VALUES, lo=0, hi=5000, bins=50)
CADENCE_HISTOGRAM_SQL = HISTOGRAM_SQL.format(values=_CADENCE_VALUES, lo=1, hi=90, bins=45)
AOV_DENSITY_SQL = DENSITY_SQL.format(values=_AOV_VALUES, lo=0, hi=1000, bins=50, points=200)
CLV_DENSITY_SQL = DENSITY_SQL.format(values=_CLV_VALUES, lo=0, hi=5000, bins=50, points=200)
CADENCE_DENSITY_SQL = DENSITY_SQL.format(values=_CADENCE_VALUES, lo=1, hi=90, bins=45, points=200)
MEAN_CADENCE_SQL_CHECK = MEAN_CADENCE_SQL.format(values=_CADENCE_VALUES)


# -- raw exports ----------------------------------------------------------------------------------


# -- deliveries -----------------------------------------------------------------------------------


def delivery_coverage_gaps(spark, base_dir):
    return deliveries.delivery_coverage_gaps(read_file_deliveries(spark, base_dir))


def delivery_arrival_delays(spark, base_dir):
    return deliveries.delivery_arrival_delays(read_file_deliveries(spark, base_dir))


def resent_file_changes(spark, base_dir):
    return deliveries.resent_file_changes(_lines(spark, base_dir), read_file_deliveries(spark, base_dir))


def late_line_impact(spark, base_dir):
    return deliveries.late_line_impact(_lines(spark, base_dir), read_file_deliveries(spark, base_dir))


# -- stock control and follow-up orders -----------------------------------------------------------


def product_abc_classes(spark, base_dir):
    return stock.product_abc_classes(_lines(spark, base_dir))


def product_demand_forecast(spark, base_dir):
    return stock.product_demand_forecast(_sales(spark, base_dir))


def next_order_products(spark, base_dir):
    return sequences.next_order_products(_sales(spark, base_dir))


# -- sketches, baskets and the co-purchase graph --------------------------------------------------


def approx_daily_distinct_customers(spark, base_dir):
    return sketches.approx_daily_distinct_customers(_sales(spark, base_dir))


def approx_monetary_quantiles(spark, base_dir):
    return sketches.approx_quantiles(rfm_metrics(spark, base_dir), "Monetary")


def approx_rfm_scores(spark, base_dir):
    return sketches.approx_rfm_scores(rfm_metrics(spark, base_dir))


def heavy_hitter_products(spark, base_dir):
    return sketches.heavy_hitter_products(_lines(spark, base_dir))


def product_graph_components(spark, base_dir):
    return graph.product_graph_components(_sales(spark, base_dir))


def product_pagerank(spark, base_dir):
    return graph.product_pagerank(_sales(spark, base_dir))


def streaming_customer_sessions(spark, base_dir):
    """Sessions computed over the whole table; equal to the streamed result in any arrival order."""
    return customer_sessions(_sales(spark, base_dir))


# -- customer life cycle, catalogue care and sharing ------------------------------------------------


def monthly_revenue_bridge(spark, base_dir):
    return lifecycle.monthly_revenue_bridge(_sales(spark, base_dir))


def second_order_timing(spark, base_dir):
    return lifecycle.second_order_timing(_sales(spark, base_dir))


def customer_sessions_summary(spark, base_dir):
    return lifecycle.customer_sessions_summary(_sales(spark, base_dir))


def description_drift(spark, base_dir):
    return catalogue.description_drift(_sales(spark, base_dir))


def same_product_codes(spark, base_dir):
    return catalogue.same_product_codes(_lines(spark, base_dir))


def return_filter_audit(spark, base_dir):
    return catalogue.return_filter_audit(_lines(spark, base_dir))


# -- models and look-alikes -----------------------------------------------------------------------
