"""Invoice-level summaries and consistency checks over all loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.sql import LINE_AMOUNT_SQL
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_timestamp


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per invoice number: lines, units, exact value, smallest customer, earliest time, credit flag."""
    rows = lines.where(F.col("InvoiceNo").isNotNull()).select(
        "InvoiceNo", "Quantity", "CustomerID", line_amount().alias("amount"), invoice_timestamp("InvoiceDate").alias("t")
    )
    per = rows.groupBy("InvoiceNo").agg(
        F.count("*").alias("Lines"),
        F.sum("Quantity").cast("long").alias("Units"),
        F.sum("amount").cast("double").alias("Value"),
        F.min("CustomerID").alias("CustomerID"),
        F.min("t").alias("InvoiceTime"),
    )
    return per.withColumn("IsCredit", F.col("InvoiceNo").startswith("C"))


def _distinct_with_null(c: str):
    """Distinct values of ``c`` where NULL counts as one value of its own."""
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def invoice_consistency_check(lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or invoice time text."""
    per = (
        lines.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(
            _distinct_with_null("CustomerID").cast("long").alias("Customers"),
            _distinct_with_null("Country").cast("long").alias("Countries"),
            _distinct_with_null("InvoiceDate").cast("long").alias("Times"),
            F.count("*").alias("Lines"),
        )
    )
    return per.where((F.col("Customers") > 1) | (F.col("Countries") > 1) | (F.col("Times") > 1))


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

INVOICE_TOTALS_SQL = f"""
SELECT InvoiceNo, CAST(count(*) AS BIGINT) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(sum({LINE_AMOUNT_SQL}) FILTER (WHERE NOT isnan(UnitPrice)) AS DOUBLE) AS Value,
       min(CustomerID) AS CustomerID, min({INVOICE_TIME_SQL}) AS InvoiceTime, starts_with(InvoiceNo, 'C') AS IsCredit
FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo"""

INVOICE_CONSISTENCY_CHECK_SQL = """
WITH per AS (
    SELECT InvoiceNo,
           CAST(count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Customers,
           CAST(count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Countries,
           CAST(count(DISTINCT InvoiceDate) + max(CASE WHEN InvoiceDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Times,
           CAST(count(*) AS BIGINT) AS Lines
    FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
)
SELECT * FROM per WHERE Customers > 1 OR Countries > 1 OR Times > 1"""
