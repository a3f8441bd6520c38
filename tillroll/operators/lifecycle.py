"""How customers come, stay and leave: revenue bridge, time to the second order, month-end features, session habits.

A customer's rows are first reduced to one per month, day or session.  The
calendar bounds these, so windows by customer stay small for an account of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sql import SALES_BASE_CTE
from tillroll.streaming.live import exact_sessions

def _by_customer():
    return Window.partitionBy("CustomerID").orderBy("Month")


def _month(time="ts"):
    return F.trunc(F.to_date(time), "month")


def monthly_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each month's revenue, and what changed it since the month before.

    ``New`` comes from customers never active before, ``Returned`` from those who
    skipped the previous month; ``Grown`` and ``Shrunk`` are the rises and falls of
    those active in both, ``Lost`` is last month's revenue of those who stayed away.
    Months without any sale are listed too.
    """
    spent = sales.where("ts is not null").groupBy("CustomerID", _month().alias("Month")).agg(F.sum("amount").alias("now"))
    known = spent.select(
        "Month", "now",
        F.lag("Month").over(_by_customer()).alias("last_month"),
        F.lag("now").over(_by_customer()).alias("before"),
        F.lead("Month").over(_by_customer()).alias("next_month"),
    )
    stayed = "last_month = add_months(Month, -1)"
    here = known.select(
        "Month",
        F.col("now").alias("Revenue"),
        F.expr("if(last_month is null, now, 0)").alias("New"),
        F.expr(f"if(last_month is not null and not {stayed}, now, 0)").alias("Returned"),
        F.expr(f"if({stayed}, greatest(now - before, 0), 0)").alias("Grown"),
        F.expr(f"if({stayed}, greatest(before - now, 0), 0)").alias("Shrunk"),
        F.expr("if(next_month = add_months(Month, 1), 0, now)").alias("left"),
    )
    parts = ["Revenue", "New", "Returned", "Grown", "Shrunk"]
    months = here.groupBy("Month").agg(*(F.sum(c).alias(c) for c in [*parts, "left"]))
    calendar = months.select(F.explode(F.expr("sequence(min(Month), max(Month), interval 1 month)")).alias("Month"))
    gone = months.select(F.add_months("Month", 1).alias("Month"), F.col("left").alias("Lost"))
    found = calendar.join(months, "Month", "left").join(gone, "Month", "left")
    return found.select("Month", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in [*parts, "Lost"]))


def second_order_timing(sales: DataFrame) -> DataFrame:
    """Days from the first to the second purchase day, as a Kaplan-Meier estimate.

    Customers without a second day count as waiting until the last day of the
    data, so those who joined recently neither hide nor inflate the waits.
    """
    days = sales.where("ts is not null").select("CustomerID", F.to_date("ts").alias("day")).distinct()
    last = days.select(F.max("day")).scalar()
    firsts = days.groupBy("CustomerID").agg(F.array_sort(F.collect_list("day")).alias("days"))
    waits = firsts.select(
        F.datediff(F.coalesce(F.get("days", F.lit(1)), last), F.get("days", F.lit(0))).alias("Day"), (F.size("days") > 1).alias("again")
    )
    counts = waits.groupBy("Day").agg(F.count("*").alias("n"), F.count_if("again").alias("Reordered"))
    onward = Window.orderBy("Day").rowsBetween(0, Window.unboundedFollowing)  # one row per day of the calendar
    at_risk = counts.withColumn("AtRisk", F.sum("n").over(onward)).where("Reordered > 0")
    share = F.product(1 - F.col("Reordered") / F.col("AtRisk")).over(Window.orderBy("Day"))
    return at_risk.select("Day", "AtRisk", "Reordered", share.alias("NotYetShare"))


def customer_month_features(sales: DataFrame) -> DataFrame:
    """What was known of every customer at each month's end, and whether they bought in the next month.

    Rows start with a customer's first month.  ``BuysNext`` alone looks ahead; it is
    NULL in the latest month.  An invoice that spans two months counts once to date.
    """
    dated = sales.where("ts is not null")
    invoices = dated.groupBy("CustomerID", "InvoiceNo", _month().alias("Month")).agg(
        F.sum("amount").alias("amount"), F.max(F.to_date("ts")).alias("latest")
    )
    first = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("Month")) == 1
    active = invoices.withColumn("opens", first & F.col("InvoiceNo").isNotNull()).groupBy("CustomerID", "Month").agg(
        F.count("InvoiceNo").alias("orders"), F.count_if("opens").alias("opened"),
        F.sum("amount").alias("revenue"), F.max("latest").alias("latest"),
    )
    so_far = _by_customer().rowsBetween(Window.unboundedPreceding, 0)
    known = active.select(
        "CustomerID", "orders", "revenue", "latest",
        F.col("Month").alias("active"),
        F.lead("Month").over(_by_customer()).alias("next"),
        F.sum("opened").over(so_far).alias("OrdersToDate"),
        F.sum("revenue").over(so_far).cast("double").alias("RevenueToDate"),
    )
    months = dated.select(_month().alias("Month")).distinct().select(F.array_sort(F.collect_list("Month")).alias("months"))
    # One row of months, a few hundred dates at most; a customer's state holds until the month they buy again.
    held = known.crossJoin(F.broadcast(months)).withColumn(
        "Month", F.explode(F.expr("filter(months, m -> m >= active and (next is null or m < next))"))
    )
    return held.select(
        "CustomerID", "Month",
        F.expr("if(Month = active, orders, 0)").alias("MonthOrders"),
        F.expr("if(Month = active, cast(revenue as double), 0)").alias("MonthRevenue"),
        "OrdersToDate", "RevenueToDate",
        F.datediff(F.last_day("Month"), "latest").alias("DaysSinceLast"),
        F.expr("if(Month = array_max(months), null, coalesce(next = add_months(Month, 1), false))").alias("BuysNext"),
    )


def customer_sessions_summary(sales: DataFrame) -> DataFrame:
    """Number, length in minutes and revenue of each customer's shopping sessions."""
    minutes = F.expr("timestampdiff(MINUTE, start, end)")
    found = exact_sessions(sales).groupBy("CustomerID").agg(
        F.count("*").alias("Sessions"), F.avg(minutes).alias("AvgMinutes"), F.max(minutes).alias("LongestMinutes"),
        F.sum("amount").cast("double").alias("Revenue"),
    )
    return found.withColumn("AvgRevenue", F.col("Revenue") / F.col("Sessions"))


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

_DATED_CTE = f"""{SALES_BASE_CTE},
dated AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS Month FROM sales WHERE ts IS NOT NULL)"""

MONTHLY_REVENUE_BRIDGE_SQL = f"""WITH {_DATED_CTE},
spent AS (SELECT CustomerID, Month, sum(amount) AS amount FROM dated GROUP BY ALL),
starts AS (SELECT CustomerID, min(Month) AS first FROM spent GROUP BY ALL),
calendar AS (SELECT CAST(unnest(generate_series(min(Month), max(Month), INTERVAL 1 MONTH)) AS DATE) AS Month FROM spent),
pairs AS (
    SELECT c.Month, s.first, coalesce(n.amount, 0) AS now, coalesce(p.amount, 0) AS before
    FROM calendar c CROSS JOIN starts s
    LEFT JOIN spent n ON n.CustomerID = s.CustomerID AND n.Month = c.Month
    LEFT JOIN spent p ON p.CustomerID = s.CustomerID AND p.Month = c.Month - INTERVAL 1 MONTH
)
SELECT Month, CAST(sum(now) AS DOUBLE) AS Revenue,
       CAST(coalesce(sum(now) FILTER (first = Month), 0) AS DOUBLE) AS New,
       CAST(coalesce(sum(now) FILTER (first < Month AND before = 0), 0) AS DOUBLE) AS Returned,
       CAST(coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) AS DOUBLE) AS Grown,
       CAST(coalesce(sum(before - now) FILTER (now > 0 AND now < before), 0) AS DOUBLE) AS Shrunk,
       CAST(coalesce(sum(before) FILTER (now = 0), 0) AS DOUBLE) AS Lost
FROM pairs GROUP BY Month"""

SECOND_ORDER_TIMING_SQL = f"""WITH {_DATED_CTE},
days AS (SELECT DISTINCT CustomerID, CAST(ts AS DATE) AS day FROM dated),
ends AS (SELECT max(day) AS last FROM days),
first AS (SELECT CustomerID, min(day) AS day FROM days GROUP BY ALL),
second AS (SELECT d.CustomerID, min(d.day) AS day FROM days d JOIN first f ON d.CustomerID = f.CustomerID AND d.day > f.day GROUP BY ALL),
waits AS (
    SELECT coalesce(s.day, last) - f.day AS wait, s.day IS NOT NULL AS again
    FROM first f LEFT JOIN second s ON s.CustomerID = f.CustomerID, ends
),
rows_ AS (
    SELECT wait, count(*) AS n, (SELECT count(*) FROM waits w WHERE w.wait >= waits.wait) AS risk
    FROM waits WHERE again GROUP BY wait
)
SELECT CAST(wait AS INTEGER) AS Day, CAST(risk AS BIGINT) AS AtRisk, CAST(n AS BIGINT) AS Reordered,
       product(1 - n / risk) OVER (ORDER BY wait) AS NotYetShare
FROM rows_"""

CUSTOMER_MONTH_FEATURES_SQL = f"""WITH {_DATED_CTE},
months AS (SELECT DISTINCT Month FROM dated),
grid AS (SELECT CustomerID, m.Month FROM (SELECT CustomerID, min(Month) AS first FROM dated GROUP BY ALL) c JOIN months m ON m.Month >= first)
SELECT g.CustomerID, g.Month,
       CAST(count(DISTINCT InvoiceNo) FILTER (d.Month = g.Month) AS BIGINT) AS MonthOrders,
       CAST(coalesce(sum(amount) FILTER (d.Month = g.Month), 0) AS DOUBLE) AS MonthRevenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS OrdersToDate, CAST(sum(amount) AS DOUBLE) AS RevenueToDate,
       CAST(last_day(g.Month) - max(CAST(ts AS DATE)) AS INTEGER) AS DaysSinceLast,
       CASE WHEN g.Month < (SELECT max(Month) FROM months)
            THEN (g.CustomerID, CAST(g.Month + INTERVAL 1 MONTH AS DATE)) IN (SELECT (CustomerID, Month) FROM dated) END AS BuysNext
FROM grid g JOIN dated d ON d.CustomerID = g.CustomerID AND d.Month <= g.Month
GROUP BY g.CustomerID, g.Month"""

CUSTOMER_SESSIONS_SUMMARY_SQL = f"""WITH {_DATED_CTE},
times AS (SELECT CustomerID, ts, sum(amount) AS amount FROM dated GROUP BY ALL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY CustomerID ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens FROM times),
numbered AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY CustomerID ORDER BY ts) AS session FROM marked),
sessions AS (SELECT CustomerID, session, date_diff('minute', min(ts), max(ts)) AS minutes, sum(amount) AS amount FROM numbered GROUP BY ALL)
SELECT CustomerID, CAST(count(*) AS BIGINT) AS Sessions, avg(minutes) AS AvgMinutes, CAST(max(minutes) AS BIGINT) AS LongestMinutes,
       CAST(sum(amount) AS DOUBLE) AS Revenue, CAST(sum(amount) AS DOUBLE) / count(*) AS AvgRevenue
FROM sessions GROUP BY CustomerID"""
