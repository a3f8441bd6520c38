"""Preparation: parsed time, line value, the sales base and the returns base.

Two bases feed every analysis:

* the **sales base** -- lines with a customer, a positive quantity and a
  positive, non-NaN price.  Fees and admin codes stay in it, as do repeated
  lines and lines whose date does not parse;
* the **returns base** -- product lines of either sign: fee and admin codes,
  voucher prefixes and administrative descriptions removed, any customer.

All filters are plain Catalyst expressions, so NULL checks and comparisons
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import LOADED_COLUMNS
from tillroll.functions.money import line_amount
from tillroll.functions.predicates import (
    ADMIN_KEYWORDS,
    NON_PRODUCT_CODES,
    NON_PRODUCT_PREFIXES,
    has_no_admin_keyword,
    has_no_code_prefix,
    is_product_code,
    is_sale,
)
from tillroll.functions.sql import IS_RETURNS_BASE_SQL, IS_SALE_SQL
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_time_local, invoice_timestamp


def parse_invoice_time(lines: DataFrame) -> DataFrame:
    """Add ``InvoiceTimestamp``; text that does not parse gives NULL and the row stays."""
    return lines.withColumn("InvoiceTimestamp", invoice_timestamp("InvoiceDate"))


def line_total(lines: DataFrame) -> DataFrame:
    """Add the signed line value ``TotalSales = Quantity * UnitPrice`` (double)."""
    return lines.withColumn("TotalSales", F.col("Quantity") * F.col("UnitPrice"))


def valid_sales(lines: DataFrame) -> DataFrame:
    """Keep sales-base rows: known customer, ``Quantity > 0``, ``UnitPrice > 0`` and not NaN."""
    return lines.where(is_sale())


def exclude_codes(lines: DataFrame, codes: Sequence[str] = NON_PRODUCT_CODES) -> DataFrame:
    """Drop NULL stock codes and exact, case-sensitive matches of ``codes``."""
    return lines.where(is_product_code(codes))


def exclude_code_prefixes(lines: DataFrame, prefixes: Sequence[str] = NON_PRODUCT_PREFIXES) -> DataFrame:
    """Drop codes whose lower-cased text starts with a listed prefix (``_`` is literal)."""
    return lines.where(has_no_code_prefix(prefixes))


def exclude_admin_rows(lines: DataFrame, keywords: Sequence[str] = ADMIN_KEYWORDS) -> DataFrame:
    """Drop NULL descriptions and those whose lower-cased text contains a keyword anywhere."""
    return lines.where(has_no_admin_keyword(keywords))


def sales_lines(lines: DataFrame) -> DataFrame:
    """Sales base for internal use: adds wall-clock ``ts`` (NTZ) and exact decimal ``amount``."""
    return valid_sales(lines).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "UnitPrice",
        "CustomerID",
        "Country",
        invoice_time_local("InvoiceDate").alias("ts"),
        line_amount().alias("amount"),
    )


def sales_base(lines: DataFrame) -> DataFrame:
    """The sales base as stored: source columns, ``InvoiceTimestamp`` and ``TotalSales``."""
    return valid_sales(lines).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "UnitPrice",
        "CustomerID",
        "Country",
        invoice_timestamp("InvoiceDate").alias("InvoiceTimestamp"),
        (F.col("Quantity") * F.col("UnitPrice")).alias("TotalSales"),
    )


def returns_lines(
    lines: DataFrame,
    codes: Sequence[str] = NON_PRODUCT_CODES,
    prefixes: Sequence[str] = NON_PRODUCT_PREFIXES,
    keywords: Sequence[str] = ADMIN_KEYWORDS,
) -> DataFrame:
    """Returns base with every column kept."""
    return lines.where(is_product_code(codes) & has_no_code_prefix(prefixes) & has_no_admin_keyword(keywords))


def returns_base(lines: DataFrame, **lists) -> DataFrame:
    """The returns base as stored: code, description, quantity, customer and invoice."""
    return returns_lines(lines, **lists).select("InvoiceNo", "StockCode", "Description", "Quantity", "CustomerID")


def bad_date_quarantine(lines: DataFrame) -> DataFrame:
    """Lines whose ``InvoiceDate`` is missing or does not parse, with a ``Reason``.

    ``missing`` for NULL or empty text, ``format`` otherwise.  Repeats stay.
    """
    text = F.col("InvoiceDate")
    return lines.where(invoice_time_local(text).isNull()).select(
        *LOADED_COLUMNS,
        F.when(text.isNull() | (text == ""), F.lit("missing")).otherwise(F.lit("format")).alias("Reason"),
    )


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

PARSE_INVOICE_TIME_SQL = f"SELECT *, {INVOICE_TIME_SQL} AS InvoiceTimestamp FROM invoice_lines"

LINE_TOTAL_SQL = "SELECT *, Quantity * UnitPrice AS TotalSales FROM invoice_lines"

SALES_BASE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerID, Country,
       {INVOICE_TIME_SQL} AS InvoiceTimestamp, Quantity * UnitPrice AS TotalSales
FROM invoice_lines WHERE {IS_SALE_SQL}
"""

RETURNS_BASE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, CustomerID
FROM invoice_lines WHERE {IS_RETURNS_BASE_SQL}
"""

EXCLUDE_NON_PRODUCT_CODES_SQL = """
SELECT * FROM invoice_lines
WHERE StockCode IS NOT NULL
  AND StockCode NOT IN ('POST', 'D', 'M', 'BANK CHARGE', 'AMAZONFEE', 'CRUK', 'DOT', 'S', 'gift_0001_20')
"""

EXCLUDE_CODE_PREFIXES_SQL = r"""
SELECT * FROM invoice_lines
WHERE StockCode IS NULL OR NOT (
    starts_with(lower(StockCode), 'gift_') OR starts_with(lower(StockCode), 'post')
    OR starts_with(lower(StockCode), 'bank') OR starts_with(lower(StockCode), 'amazonfee')
    OR starts_with(lower(StockCode), 'fee') OR starts_with(lower(StockCode), 'cruk'))
"""

EXCLUDE_ADMIN_ROWS_SQL = """
SELECT * FROM invoice_lines
WHERE Description IS NOT NULL AND NOT regexp_matches(lower(Description),
  'manual|adjust|error|test|wrongly coded|incorrectly credited|broken|found|thrown away|gift card|postage|bank charge')
"""

BAD_DATE_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN InvoiceDate IS NULL OR InvoiceDate = '' THEN 'missing' ELSE 'format' END AS Reason
FROM invoice_lines WHERE ({INVOICE_TIME_SQL}) IS NULL
"""

