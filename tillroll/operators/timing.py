"""Time-of-purchase analyses, daily and monthly summaries and the revenue trend.

Hours, weekdays, dates and months come from the wall-clock (``TIMESTAMP_NTZ``)
time, so they never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.predicates import is_sale
from tillroll.functions.sql import LINE_AMOUNT_SQL, SALES_BASE_CTE
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_time_local

# Short weekday names for day numbers 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def peak_purchase_hours(sales: DataFrame) -> DataFrame:
    """Distinct sales invoices per hour of day (NULL hour for unparseable times)."""
    return sales.groupBy(F.hour("ts").alias("Hour")).agg(F.countDistinct("InvoiceNo").alias("TotalOrders"))


def peak_purchase_days(sales: DataFrame) -> DataFrame:
    """Distinct sales invoices per weekday, 1 = Sunday to 7 = Saturday."""
    return sales.groupBy(F.dayofweek("ts").alias("DayOfWeek")).agg(F.countDistinct("InvoiceNo").alias("TotalOrders"))


def weekday_hour_orders(sales: DataFrame) -> DataFrame:
    """Distinct sales invoices per (weekday, hour) for a heat map; parseable times only."""
    return (
        sales.where(F.col("ts").isNotNull())
        .groupBy(F.dayofweek("ts").alias("DayOfWeek"), F.hour("ts").alias("Hour"))
        .agg(F.countDistinct("InvoiceNo").alias("TotalOrders"))
    )


def peak_days_named(days: DataFrame) -> DataFrame:
    """Weekday counts with ``DayName`` and a Monday-first ``SortOrder``."""
    dow = F.col("DayOfWeek")
    return days.select(
        "DayOfWeek",
        F.when(dow.between(1, 7), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow)).alias("DayName"),
        "TotalOrders",
        ((dow + 5) % 7).cast("int").alias("SortOrder"),
    )


def daily_sales_summary(lines: DataFrame) -> DataFrame:
    """Per calendar day with any parseable line: sales invoices, customers, revenue, units, refunds."""
    price = F.col("UnitPrice")
    rows = lines.select(
        F.to_date(invoice_time_local("InvoiceDate")).alias("Day"),
        "InvoiceNo",
        "CustomerID",
        "Quantity",
        is_sale().alias("sale"),
        line_amount().alias("amount"),
        ((F.col("Quantity") < 0) & price.isNotNull() & ~F.isnan(price)).alias("refund"),
    ).where(F.col("Day").isNotNull())
    s = F.col("sale")
    return rows.groupBy("Day").agg(
        F.countDistinct(F.when(s, F.col("InvoiceNo"))).alias("Invoices"),
        F.countDistinct(F.when(s, F.col("CustomerID"))).alias("Customers"),
        F.coalesce(F.sum(F.when(s, F.col("amount"))).cast("double"), F.lit(0.0)).alias("Revenue"),
        F.coalesce(F.sum(F.when(s, F.col("Quantity"))), F.lit(0)).cast("long").alias("Units"),
        F.coalesce(F.sum(F.when(F.col("refund"), -F.col("amount"))).cast("double"), F.lit(0.0)).alias("Refunds"),
    )


def monthly_revenue_country_rollup(sales: DataFrame) -> DataFrame:
    """Revenue and invoices by (month, country), month, country and overall, via ``cube``.

    ``Level`` comes from ``grouping_id`` so a NULL country in the data stays
    distinguishable from a total row.
    """
    timed = sales.where(F.col("ts").isNotNull()).select(
        F.trunc(F.to_date("ts"), "month").alias("Month"), "Country", "InvoiceNo", "amount"
    )
    cubed = timed.cube("Month", "Country").agg(
        F.grouping_id().alias("gid"),
        F.sum("amount").cast("double").alias("Revenue"),
        F.countDistinct("InvoiceNo").alias("Invoices"),
    )
    level = (
        F.when(F.col("gid") == 0, "month_country")
        .when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 2, "country")
        .otherwise("all")
    )
    return cubed.select(level.alias("Level"), "Month", "Country", "Revenue", "Invoices")


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line through (days since first day, revenue) over the daily summary.

    One global aggregate of sums; with fewer than two distinct days the slope
    and R2 are NULL and the intercept is the mean revenue.
    """
    first = daily.select(F.min("Day")).scalar()
    pts = daily.select(F.datediff("Day", first).cast("double").alias("x"), F.col("Revenue").alias("y"))
    agg = pts.agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    r2 = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0)),
    )
    return agg.select(
        F.col("n").alias("Days"),
        slope.alias("Slope"),
        F.when(slope.isNotNull(), F.col("my") - slope * F.col("mx")).otherwise(F.col("my")).alias("Intercept"),
        r2.alias("R2"),
    )


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

PEAK_PURCHASE_HOURS_SQL = f"""WITH {SALES_BASE_CTE}
SELECT CAST(hour(ts) AS INTEGER) AS Hour, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders FROM sales GROUP BY 1"""

PEAK_PURCHASE_DAYS_SQL = f"""WITH {SALES_BASE_CTE}
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS DayOfWeek, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders FROM sales GROUP BY 1"""

WEEKDAY_HOUR_ORDERS_SQL = f"""WITH {SALES_BASE_CTE}
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS DayOfWeek, CAST(hour(ts) AS INTEGER) AS Hour,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders
FROM sales WHERE ts IS NOT NULL GROUP BY 1, 2"""

PEAK_DAYS_NAMED_SQL = f"""WITH {SALES_BASE_CTE},
d AS (SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS DayOfWeek, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders FROM sales GROUP BY 1)
SELECT DayOfWeek, (['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'])[DayOfWeek] AS DayName, TotalOrders,
       CAST((DayOfWeek + 5) % 7 AS INTEGER) AS SortOrder
FROM d"""

DAILY_SALES_SUMMARY_SQL = f"""
WITH x AS (
    SELECT CAST({INVOICE_TIME_SQL} AS DATE) AS Day, *,
           (CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)) AS sale,
           (Quantity < 0 AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)) AS refund,
           {LINE_AMOUNT_SQL} AS amount
    FROM invoice_lines
)
SELECT Day,
       CAST(count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS BIGINT) AS Invoices,
       CAST(count(DISTINCT CustomerID) FILTER (WHERE sale) AS BIGINT) AS Customers,
       CAST(coalesce(sum(amount) FILTER (WHERE sale), 0) AS DOUBLE) AS Revenue,
       CAST(coalesce(sum(Quantity) FILTER (WHERE sale), 0) AS BIGINT) AS Units,
       CAST(coalesce(sum(-amount) FILTER (WHERE refund), 0) AS DOUBLE) AS Refunds
FROM x WHERE Day IS NOT NULL GROUP BY Day"""

MONTHLY_REVENUE_COUNTRY_ROLLUP_SQL = f"""WITH {SALES_BASE_CTE},
t AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS Month, Country, InvoiceNo, amount FROM sales WHERE ts IS NOT NULL)
SELECT CASE grouping(Month, Country) WHEN 0 THEN 'month_country' WHEN 1 THEN 'month' WHEN 2 THEN 'country' ELSE 'all' END AS Level,
       Month, Country, CAST(sum(amount) AS DOUBLE) AS Revenue, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices
FROM t GROUP BY CUBE (Month, Country)"""

DAILY_REVENUE_TREND_SQL = f"""
WITH d AS (
    SELECT CAST({INVOICE_TIME_SQL} AS DATE) AS Day,
           coalesce(sum({LINE_AMOUNT_SQL}) FILTER (WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)), 0) AS rev
    FROM invoice_lines GROUP BY 1 HAVING Day IS NOT NULL
),
p AS (SELECT CAST(Day - (SELECT min(Day) FROM d) AS DOUBLE) AS x, CAST(rev AS DOUBLE) AS y FROM d)
SELECT CAST(count(*) AS BIGINT) AS Days, regr_slope(y, x) AS Slope,
       coalesce(regr_intercept(y, x), avg(y)) AS Intercept, regr_r2(y, x) AS R2
FROM p"""
