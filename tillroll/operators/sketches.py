"""Approximate analyses: distinct counts, quantile edges, approximate RFM scores, heavy hitters.

All are single aggregations with mergeable, bounded-size partial states, so
they cost one scan and a tiny shuffle regardless of how the data is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.timeparse import INVOICE_TIME_SQL

QUINTILE_EDGES = [0.2, 0.4, 0.6, 0.8]


def approx_daily_distinct_customers(sales: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct buying customers per day from a Theta sketch, and exact line counts.

    A Theta sketch keeps up to 2^``lg_nom_entries`` hashes per group: below
    that it is exact, above it the relative standard error is about
    1/sqrt(2^lg) (0.8% for the default), with a fixed memory bound per day.
    """
    timed = sales.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("Day"), "CustomerID")
    per = timed.groupBy("Day").agg(
        F.theta_sketch_agg("CustomerID", lg_nom_entries).alias("sketch"), F.count("*").alias("ExactLines")
    )
    return per.select("Day", F.round(F.theta_sketch_estimate("sketch")).cast("long").alias("ApproxCustomers"), "ExactLines")


def approx_quantiles(values: DataFrame, col: str, quantiles=QUINTILE_EDGES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col``: one row per requested quantile (none when empty).

    ``percentile_approx`` keeps a bounded summary per partition; its rank
    error is at most n / ``accuracy``.
    """
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    edges = values.agg(F.percentile_approx(F.col(col).cast("double"), q, accuracy).alias("v"))
    return edges.where(F.col("v").isNotNull()).select(
        F.explode(F.arrays_zip(q.alias("Quantile"), F.col("v").alias("Value"))).alias("z")
    ).select(F.col("z.Quantile").alias("Quantile"), F.col("z.Value").alias("Value"))


def _score(key: Column, edges: Column) -> Column:
    """1 + number of quintile edges strictly below ``key`` (lower key = better score)."""
    score = F.lit(1)
    for j in range(1, len(QUINTILE_EDGES) + 1):
        score = score + F.when(key > F.element_at(edges, j), 1).otherwise(0)
    return score.cast("int")


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """RFM scores from approximate quintile edges instead of a full ranking.

    Each metric is mapped to an ascending key (recency ascending with NULL
    first, frequency and spend descending); the four edges come from one
    ``percentile_approx`` scalar subquery, and a customer's score is one plus
    the number of edges below its key, so equal values always score equally.
    """
    keys = {
        "R_Score": F.coalesce(F.col("Recency").cast("double"), F.lit(-1.0e18)),
        "F_Score": -F.col("Frequency").cast("double"),
        "M_Score": -F.col("Monetary"),
    }
    q = F.array(*[F.lit(x) for x in QUINTILE_EDGES])
    edges = metrics.select(
        F.struct(*[F.percentile_approx(k, q, accuracy).alias(name) for name, k in keys.items()])
    ).scalar()
    return metrics.select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        *[_score(k, edges.getField(name)).alias(name) for name, k in keys.items()],
    )


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes on at least ``share`` of all lines, with their line counts.

    The code catalogue is small and grows slowly, so an exact count per code
    with map-side combining is a single scan whose shuffle holds one row per
    code and partition; the total comes from the same aggregate (the NULL
    code group included) through a window over those few rows.
    """
    per = lines.groupBy("StockCode").agg(F.count("*").alias("ApproxLines"))
    total = F.sum("ApproxLines").over(Window.partitionBy())
    return (
        per.withColumn("n", total)
        .where(F.col("StockCode").isNotNull() & (F.col("ApproxLines") >= F.col("n") * share))
        .select("StockCode", "ApproxLines")
    )


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------
# Exact counterparts; the approximate queries must agree within their stated bounds.

EXACT_DAILY_DISTINCT_CUSTOMERS_SQL = f"""
SELECT CAST({INVOICE_TIME_SQL} AS DATE) AS Day, count(DISTINCT CustomerID) AS ExactCustomers, count(*) AS ExactLines
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice) AND ({INVOICE_TIME_SQL}) IS NOT NULL
GROUP BY 1"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT StockCode, CAST(count(*) AS BIGINT) AS ApproxLines FROM invoice_lines
WHERE StockCode IS NOT NULL GROUP BY StockCode
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)"""
