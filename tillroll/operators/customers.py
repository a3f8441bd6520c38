"""Customer analytics over the sales base: RFM, value, cadence, cohorts, profiles.

Inputs are the frames of :mod:`tillroll.operators.prepare`: ``sales`` is
``sales_lines(lines)`` (wall-clock ``ts`` and exact decimal ``amount``) and
``lines`` the loaded invoice lines.

Skew: one wholesale account holds a large share of all lines.  Every
per-customer aggregate here is a hash aggregate with a map-side partial
step, and distinct counts are planned by Spark as a two-level aggregate on
(customer, value) first, so the hot account never moves as raw lines into
one task.  Windows partitioned by customer run only over pre-deduplicated
(customer, minute) or (customer, month) rows, whose number per customer is
bounded by the fixed date range rather than by data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, line_amount
from tillroll.functions.sql import LINE_AMOUNT_SQL, SALES_BASE_CTE
from tillroll.functions.timeparse import local_to_timestamp
from tillroll.operators.ranking import add_exact_tiles
from tillroll.session import ensure_checkpoint_dir


def _snapshot(sales: DataFrame, as_of=None):
    if as_of is None:
        return sales.select(F.max("ts")).scalar()
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def rfm_metrics(sales: DataFrame, as_of=None) -> DataFrame:
    """Per customer: ``Recency`` (days from last purchase date to the snapshot date),
    ``Frequency`` (distinct invoices) and ``Monetary`` (exact spend).

    The snapshot is the latest sale time unless ``as_of`` is given; it is a
    scalar subquery, so the plan stays lazy and needs no join.
    """
    snapshot = _snapshot(sales, as_of)
    per = sales.groupBy("CustomerID").agg(
        F.max("ts").alias("last_ts"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        exact_sum(F.col("amount")).alias("Monetary"),
    )
    return per.select(
        "CustomerID",
        F.datediff(F.to_date(snapshot), F.to_date("last_ts")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """Equal-count quintiles, 1 best: recency ascending (NULL first), frequency and
    spend descending, ties by ``CustomerID`` ascending."""
    return add_exact_tiles(
        metrics,
        {
            "R_Score": F.coalesce(F.col("Recency").cast("double"), F.lit(-1.0e18)),
            "F_Score": -F.col("Frequency").cast("double"),
            "M_Score": -F.col("Monetary"),
        },
        id_col="CustomerID",
        tiles=tiles,
        partitions=partitions,
    )


def rfm_segment(scores: DataFrame) -> DataFrame:
    """Combine scores: ``RFM_Segment`` is the three digits as text, ``RFM_ScoreSum`` their sum."""
    return scores.select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        "R_Score",
        "F_Score",
        "M_Score",
        F.concat(
            F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")
        ).alias("RFM_Segment"),
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("double").alias("RFM_ScoreSum"),
    )


def rfm_segmentation(sales: DataFrame, as_of=None, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """RFM metrics, scores and segment per customer.

    The metrics are checkpointed once (to ``spark.checkpoint.dir``) because the
    distributed ranking reads them several times.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    metrics = rfm_metrics(sales, as_of).checkpoint()
    return rfm_segment(rfm_scores(metrics, tiles, partitions))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size and average metrics of every segment present."""
    return segments.groupBy("RFM_Segment").agg(
        F.count("*").alias("Customers"),
        F.avg("Recency").alias("AvgRecency"),
        F.avg("Frequency").alias("AvgFrequency"),
        F.sum(F.col("Monetary").cast("decimal(28,6)")).cast("double").alias("TotalMonetary"),
    )


def rfm_segment_transitions(sales: DataFrame, cut: str = "2023-07-01 00:00", partitions: int | None = None) -> DataFrame:
    """Segment of each customer before and after ``cut``, counted per (before, after) pair.

    Each half is scored on its own: own snapshot, own quintiles.  The sales are read once
    for both, and grouped by order first.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    late = (F.col("ts") >= F.lit(cut).cast("timestamp_ntz")).alias("late")
    orders = sales.where(F.col("ts").isNotNull()).groupBy("CustomerID", late, "InvoiceNo").agg(F.max("ts").alias("ts"), F.sum("amount").alias("amount"))
    customers = orders.groupBy("CustomerID", "late").agg(
        F.max("ts").alias("last_ts"), F.count("InvoiceNo").alias("Frequency"), exact_sum(F.col("amount")).alias("Monetary")
    ).checkpoint()

    def segments(half: DataFrame) -> DataFrame:
        recency = F.datediff(F.to_date(half.select(F.max("last_ts")).scalar()), F.to_date("last_ts"))
        return rfm_segment(rfm_scores(half.select("CustomerID", recency.alias("Recency"), "Frequency", "Monetary"), partitions=partitions))

    before, after = segments(customers.where("not late")), segments(customers.where("late"))
    return (
        before.select("CustomerID", F.col("RFM_Segment").alias("SegmentBefore"))
        .join(after.select("CustomerID", F.col("RFM_Segment").alias("SegmentAfter")), "CustomerID")
        .groupBy("SegmentBefore", "SegmentAfter")
        .agg(F.count("*").alias("Customers"))
    )


def aov_clv_summary(sales: DataFrame) -> DataFrame:
    """Per (customer, country): ``CLV`` = past revenue, ``TotalOrders`` = distinct invoices,
    ``AOV`` = CLV / orders (NULL without orders)."""
    per = sales.groupBy("CustomerID", "Country").agg(
        exact_sum(F.col("amount")).alias("CLV"),
        F.countDistinct("InvoiceNo").alias("TotalOrders"),
    )
    return per.select("CustomerID", "Country", "CLV", "TotalOrders", F.try_divide("CLV", "TotalOrders").alias("AOV"))


def _purchase_times(sales: DataFrame) -> DataFrame:
    """Distinct (customer, minute) purchase times; at most one row per minute of the date range."""
    return sales.where(F.col("ts").isNotNull()).select("CustomerID", "ts").distinct()


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Each purchase time after a customer's first, with the previous time and the calendar-day gap."""
    w = Window.partitionBy("CustomerID").orderBy("ts")
    gaps = _purchase_times(sales).withColumn("prev", F.lag("ts").over(w)).where(F.col("prev").isNotNull())
    return gaps.select(
        "CustomerID",
        local_to_timestamp(F.col("ts")).alias("InvoiceTimestamp"),
        local_to_timestamp(F.col("prev")).alias("PrevPurchaseDate"),
        F.datediff(F.to_date("ts"), F.to_date("prev")).alias("DaysBetween"),
    )


def purchase_cadence(sales: DataFrame) -> DataFrame:
    """Mean calendar-day gap between consecutive purchase times, for customers with two or more.

    Consecutive gaps telescope, so the mean is (last date - first date) /
    (distinct times - 1); no window is needed.
    """
    per = (
        sales.where(F.col("ts").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.countDistinct("ts").alias("times"))
    )
    return per.where(F.col("times") >= 2).select(
        "CustomerID",
        (F.datediff(F.to_date("last"), F.to_date("first")) / (F.col("times") - 1)).cast("double").alias(
            "AvgPurchaseCadence_Days"
        ),
    )


def net_revenue_by_customer(lines: DataFrame) -> DataFrame:
    """Gross sales, refunds and net revenue per customer, netting credit-note lines."""
    price = F.col("UnitPrice")
    rows = lines.where(
        F.col("CustomerID").isNotNull() & F.col("Quantity").isNotNull() & price.isNotNull() & ~F.isnan(price)
    ).select("CustomerID", "Quantity", line_amount().alias("amount"))
    q = F.col("Quantity")
    per = rows.groupBy("CustomerID").agg(
        F.coalesce(F.sum(F.when(q > 0, F.col("amount"))), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(q < 0, -F.col("amount"))), F.lit(0)).alias("refunds"),
        F.count(F.when(q > 0, 1)).alias("SalesLines"),
        F.count(F.when(q < 0, 1)).alias("ReturnLines"),
    )
    return per.select(
        "CustomerID",
        F.col("gross").cast("double").alias("Gross"),
        F.col("refunds").cast("double").alias("Refunds"),
        (F.col("gross") - F.col("refunds")).cast("double").alias("Net"),
        "SalesLines",
        "ReturnLines",
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers active k months after their first purchase month, per cohort month."""
    months = (
        sales.where(F.col("ts").isNotNull())
        .select("CustomerID", F.trunc(F.to_date("ts"), "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("CustomerID")
    active = months.withColumn("cohort", F.min("month").over(w)).withColumn(
        "offset",
        ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int"),
    )
    per = active.groupBy("cohort", "offset").agg(F.count("*").alias("Customers"))
    size = per.where(F.col("offset") == 0).select("cohort", F.col("Customers").alias("CohortSize"))
    return per.join(F.broadcast(size), "cohort").select(
        F.col("cohort").alias("CohortMonth"), F.col("offset").alias("MonthOffset"), "Customers", "CohortSize"
    )


def customer_360(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """One wide profile row per sales-base customer: RFM, first and last purchase, countries,
    cadence, units returned on any line and the most-bought stock code."""
    snapshot = _snapshot(sales)
    timed = F.col("ts")
    profile = sales.groupBy("CustomerID").agg(
        F.max(timed).alias("last_ts"),
        F.min(timed).alias("first_ts"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        exact_sum(F.col("amount")).alias("Monetary"),
        F.countDistinct("Country").alias("Countries"),
        F.countDistinct(timed).alias("times"),
    )
    top = (
        sales.where(F.col("StockCode").isNotNull())
        .groupBy("CustomerID", "StockCode")
        .agg(F.sum("Quantity").alias("units"))
        .groupBy("CustomerID")
        .agg(F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("StockCode").alias("code"))).alias("best"))
        .select("CustomerID", F.col("best.code").alias("TopStockCode"))
    )
    returned = (
        lines.where((F.col("Quantity") < 0) & F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.sum(-F.col("Quantity")).alias("ReturnedUnits"))
    )
    return (
        profile.join(top, "CustomerID", "left")
        .join(returned, "CustomerID", "left")
        .select(
            "CustomerID",
            F.datediff(F.to_date(snapshot), F.to_date("last_ts")).alias("Recency"),
            "Frequency",
            "Monetary",
            local_to_timestamp(F.col("first_ts")).alias("FirstPurchase"),
            local_to_timestamp(F.col("last_ts")).alias("LastPurchase"),
            "Countries",
            F.when(
                F.col("times") >= 2,
                F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) / (F.col("times") - 1),
            )
            .cast("double")
            .alias("AvgPurchaseCadence_Days"),
            F.coalesce(F.col("ReturnedUnits"), F.lit(0)).cast("long").alias("ReturnedUnits"),
            "TopStockCode",
        )
    )


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Customers recorded with two or more countries, one row per (customer, country)."""
    per = (
        lines.where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.count("*").alias("Lines"), F.countDistinct("InvoiceNo").alias("Invoices"))
    )
    w = Window.partitionBy("CustomerID")
    return (
        per.withColumn("Countries", F.count("*").over(w))
        .where(F.col("Countries") >= 2)
        .select("CustomerID", "Country", "Lines", "Invoices", F.col("Countries").cast("long"))
    )


def repeat_purchase_rate(aov_clv: DataFrame) -> DataFrame:
    """Share of (customer, country) rows with two or more orders, per country."""
    per = aov_clv.groupBy("Country").agg(
        F.count("*").alias("Customers"), F.count(F.when(F.col("TotalOrders") >= 2, 1)).alias("RepeatCustomers")
    )
    return per.select(
        "Country", "Customers", "RepeatCustomers", (F.col("RepeatCustomers") / F.col("Customers")).alias("RepeatRate")
    )


def country_summary(sales: DataFrame) -> DataFrame:
    """Per country: customers, orders, revenue, AOV and share of all sales revenue."""
    total = sales.select(F.sum("amount")).scalar()
    per = sales.groupBy("Country").agg(
        F.countDistinct("CustomerID").alias("Customers"),
        F.countDistinct("InvoiceNo").alias("Orders"),
        F.sum("amount").alias("revenue"),
    )
    return per.select(
        "Country",
        "Customers",
        "Orders",
        F.col("revenue").cast("double").alias("Revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("Orders")).alias("AOV"),
        (F.col("revenue").cast("double") / total.cast("double")).alias("RevenueShare"),
    )


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

_METRICS_CTE = f"""{SALES_BASE_CTE},
snap AS (SELECT max(ts) AS s FROM sales),
metrics AS (
    SELECT CustomerID,
           CAST(date_diff('day', CAST(max(ts) AS DATE), CAST((SELECT s FROM snap) AS DATE)) AS INTEGER) AS Recency,
           CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
           CAST(sum(amount) AS DOUBLE) AS Monetary
    FROM sales GROUP BY CustomerID
)"""

RFM_METRICS_SQL = f"WITH {_METRICS_CTE} SELECT * FROM metrics"

_SEGMENTATION_CTE = f"""{_METRICS_CTE},
scored AS (
    SELECT *,
        CAST(ntile(5) OVER (ORDER BY Recency ASC NULLS FIRST, CustomerID) AS INTEGER) AS R_Score,
        CAST(ntile(5) OVER (ORDER BY Frequency DESC, CustomerID) AS INTEGER) AS F_Score,
        CAST(ntile(5) OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS M_Score
    FROM metrics
),
segments AS (
    SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Segment,
           CAST(R_Score + F_Score + M_Score AS DOUBLE) AS RFM_ScoreSum
    FROM scored
)"""

RFM_SEGMENTATION_SQL = f"WITH {_SEGMENTATION_CTE} SELECT * FROM segments"

RFM_SEGMENT_SUMMARY_SQL = f"""WITH {_SEGMENTATION_CTE}
SELECT RFM_Segment, CAST(count(*) AS BIGINT) AS Customers, avg(Recency) AS AvgRecency,
       avg(Frequency) AS AvgFrequency, CAST(sum(CAST(Monetary AS DECIMAL(28,6))) AS DOUBLE) AS TotalMonetary
FROM segments GROUP BY RFM_Segment"""

TOP_SEGMENTS_SQL = f"""WITH {_SEGMENTATION_CTE},
counted AS (SELECT RFM_Segment, CAST(count(*) AS BIGINT) AS CustomerCount FROM segments GROUP BY RFM_Segment)
SELECT CAST(row_number() OVER (ORDER BY CustomerCount DESC, RFM_Segment) AS INTEGER) AS Rank, RFM_Segment, CustomerCount
FROM counted ORDER BY CustomerCount DESC, RFM_Segment LIMIT 15"""

AOV_CLV_SUMMARY_SQL = f"""WITH {SALES_BASE_CTE}
SELECT CustomerID, Country, CAST(sum(amount) AS DOUBLE) AS CLV,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CASE WHEN count(DISTINCT InvoiceNo) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(DISTINCT InvoiceNo) END AS AOV
FROM sales GROUP BY CustomerID, Country"""

_TIMES_CTE = f"""{SALES_BASE_CTE},
times AS (SELECT DISTINCT CustomerID, ts FROM sales WHERE ts IS NOT NULL)"""

PURCHASE_GAPS_SQL = f"""WITH {_TIMES_CTE},
lagged AS (SELECT CustomerID, ts, lag(ts) OVER (PARTITION BY CustomerID ORDER BY ts) AS prev FROM times)
SELECT CustomerID, ts AS InvoiceTimestamp, prev AS PrevPurchaseDate,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(ts AS DATE)) AS INTEGER) AS DaysBetween
FROM lagged WHERE prev IS NOT NULL"""

PURCHASE_CADENCE_SQL = f"""WITH {_TIMES_CTE},
lagged AS (SELECT CustomerID, ts, lag(ts) OVER (PARTITION BY CustomerID ORDER BY ts) AS prev FROM times)
SELECT CustomerID, CAST(avg(date_diff('day', CAST(prev AS DATE), CAST(ts AS DATE))) AS DOUBLE) AS AvgPurchaseCadence_Days
FROM lagged WHERE prev IS NOT NULL GROUP BY CustomerID"""

NET_REVENUE_BY_CUSTOMER_SQL = f"""
WITH rows AS (
    SELECT CustomerID, Quantity, {LINE_AMOUNT_SQL} AS amount FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)
)
SELECT CustomerID,
       CAST(coalesce(sum(amount) FILTER (WHERE Quantity > 0), 0) AS DOUBLE) AS Gross,
       CAST(coalesce(sum(-amount) FILTER (WHERE Quantity < 0), 0) AS DOUBLE) AS Refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE Quantity > 0), 0) - coalesce(sum(-amount) FILTER (WHERE Quantity < 0), 0) AS DOUBLE) AS Net,
       CAST(count(*) FILTER (WHERE Quantity > 0) AS BIGINT) AS SalesLines,
       CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS ReturnLines
FROM rows GROUP BY CustomerID"""

COHORT_RETENTION_SQL = f"""WITH {SALES_BASE_CTE},
m AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', ts) AS DATE) AS month FROM sales WHERE ts IS NOT NULL),
c AS (SELECT CustomerID, min(month) AS cohort FROM m GROUP BY CustomerID),
a AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS off, m.CustomerID FROM m JOIN c USING (CustomerID))
SELECT cohort AS CohortMonth, off AS MonthOffset, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST((SELECT count(*) FROM c WHERE c.cohort = a.cohort) AS BIGINT) AS CohortSize
FROM a GROUP BY cohort, off"""

CUSTOMER_360_SQL = f"""WITH {SALES_BASE_CTE},
snap AS (SELECT max(ts) AS s FROM sales),
p AS (
    SELECT CustomerID,
           CAST(date_diff('day', CAST(max(ts) AS DATE), CAST((SELECT s FROM snap) AS DATE)) AS INTEGER) AS Recency,
           CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
           CAST(sum(amount) AS DOUBLE) AS Monetary,
           min(ts) AS FirstPurchase, max(ts) AS LastPurchase,
           CAST(count(DISTINCT Country) AS BIGINT) AS Countries,
           CASE WHEN count(DISTINCT ts) >= 2 THEN
               CAST(date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) AS DOUBLE) / (count(DISTINCT ts) - 1)
           END AS AvgPurchaseCadence_Days
    FROM sales GROUP BY CustomerID
),
r AS (SELECT CustomerID, sum(-Quantity) AS ru FROM invoice_lines WHERE Quantity < 0 AND CustomerID IS NOT NULL GROUP BY CustomerID),
u AS (SELECT CustomerID, StockCode, sum(Quantity) AS units FROM sales WHERE StockCode IS NOT NULL GROUP BY CustomerID, StockCode),
t AS (SELECT CustomerID, arg_min(StockCode, (-units, StockCode)) AS TopStockCode FROM u GROUP BY CustomerID)
SELECT p.*, CAST(coalesce(r.ru, 0) AS BIGINT) AS ReturnedUnits, t.TopStockCode
FROM p LEFT JOIN r USING (CustomerID) LEFT JOIN t USING (CustomerID)"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = """
WITH per AS (
    SELECT CustomerID, Country, CAST(count(*) AS BIGINT) AS Lines, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices
    FROM invoice_lines WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY CustomerID, Country
),
n AS (SELECT CustomerID, CAST(count(*) AS BIGINT) AS Countries FROM per GROUP BY CustomerID HAVING count(*) >= 2)
SELECT per.*, n.Countries FROM per JOIN n USING (CustomerID)"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {SALES_BASE_CTE},
a AS (SELECT CustomerID, Country, count(DISTINCT InvoiceNo) AS TotalOrders FROM sales GROUP BY CustomerID, Country)
SELECT Country, CAST(count(*) AS BIGINT) AS Customers, CAST(count(*) FILTER (WHERE TotalOrders >= 2) AS BIGINT) AS RepeatCustomers,
       CAST(count(*) FILTER (WHERE TotalOrders >= 2) AS DOUBLE) / count(*) AS RepeatRate
FROM a GROUP BY Country"""

COUNTRY_SUMMARY_SQL = f"""WITH {SALES_BASE_CTE}
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Orders, CAST(sum(amount) AS DOUBLE) AS Revenue,
       CASE WHEN count(DISTINCT InvoiceNo) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(DISTINCT InvoiceNo) END AS AOV,
       CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM sales) AS DOUBLE) AS RevenueShare
FROM sales GROUP BY Country"""

RFM_SEGMENT_TRANSITIONS_SQL = f"""WITH {SALES_BASE_CTE},
halves AS (SELECT *, ts >= TIMESTAMP '2023-07-01 00:00:00' AS late FROM sales WHERE ts IS NOT NULL),
snaps AS (SELECT late, max(ts) AS s FROM halves GROUP BY late),
metrics AS (
    SELECT h.late, CustomerID,
           date_diff('day', CAST(max(ts) AS DATE), CAST(any_value(s.s) AS DATE)) AS Recency,
           count(DISTINCT InvoiceNo) AS Frequency, CAST(sum(amount) AS DOUBLE) AS Monetary
    FROM halves h JOIN snaps s USING (late) GROUP BY h.late, CustomerID
),
scored AS (
    SELECT late, CustomerID,
        CAST(ntile(5) OVER (PARTITION BY late ORDER BY Recency ASC NULLS FIRST, CustomerID) AS VARCHAR)
        || CAST(ntile(5) OVER (PARTITION BY late ORDER BY Frequency DESC, CustomerID) AS VARCHAR)
        || CAST(ntile(5) OVER (PARTITION BY late ORDER BY Monetary DESC, CustomerID) AS VARCHAR) AS seg
    FROM metrics
)
SELECT b.seg AS SegmentBefore, a.seg AS SegmentAfter, CAST(count(*) AS BIGINT) AS Customers
FROM scored b JOIN scored a ON b.CustomerID = a.CustomerID AND NOT b.late AND a.late
GROUP BY b.seg, a.seg"""
