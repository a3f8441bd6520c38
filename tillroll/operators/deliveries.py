"""File deliveries: validation of loaded files, coverage gaps and arrival delays.

``file_deliveries`` grows with the data, so it is never broadcast by hand;
joins against it are left to AQE, which broadcasts only when the measured
size is below the threshold.  Coverage works on (channel, day) rows, whose
number per channel is bounded by the calendar, not by the delivery count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import LOADED_COLUMNS, SOURCE_COLUMNS
from tillroll.functions.money import exact_sum, line_amount
from tillroll.functions.predicates import is_sale
from tillroll.functions.sql import SALES_BASE_CTE
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_time_local
from tillroll.operators.partitions import spread


def flag_resent(deliveries: DataFrame) -> DataFrame:
    """Add ``Resent``: another delivery of the same file name arrived earlier
    (``received_at``, ties by smaller ``delivery_id``)."""
    w = Window.partitionBy("file_name").orderBy("received_at", "delivery_id")
    return deliveries.withColumn("Resent", F.row_number().over(w) > 1)


def delivery_validation_report(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per loaded delivery: lines, unparseable dates, anonymous lines, lines dated before or
    after the file's period, exact repeats, and whether the file was sent before."""
    day = F.to_date(invoice_time_local("InvoiceDate"))
    per_day = (
        lines.select("DeliveryId", day.alias("day"), F.col("CustomerID").isNull().alias("anon"))
        .groupBy("DeliveryId", "day")
        .agg(F.count("*").alias("n"), F.count(F.when(F.col("anon"), 1)).alias("anon_n"))
    )
    periods = flag_resent(deliveries).select(
        F.col("delivery_id").alias("DeliveryId"), "file_name", "period_first", "period_last", "Resent"
    )
    joined = per_day.join(periods, "DeliveryId")
    d = F.col("day")
    counts = joined.groupBy("DeliveryId", "file_name", "Resent").agg(
        F.sum("n").alias("Lines"),
        F.coalesce(F.sum(F.when(d.isNull(), F.col("n"))), F.lit(0)).alias("BadDates"),
        F.sum("anon_n").alias("NoCustomer"),
        F.coalesce(F.sum(F.when(d < F.col("period_first"), F.col("n"))), F.lit(0)).alias("Late"),
        F.coalesce(F.sum(F.when(d > F.col("period_last"), F.col("n"))), F.lit(0)).alias("AfterPeriod"),
    )
    spread_lines = spread(lines.select(*LOADED_COLUMNS), lines.count(), *(c for c in LOADED_COLUMNS if c != "UnitPrice"))
    distinct_rows = spread_lines.distinct().groupBy("DeliveryId").agg(F.count("*").alias("distinct_n"))
    return counts.join(distinct_rows, "DeliveryId").select(
        F.col("DeliveryId").alias("delivery_id"),
        "file_name",
        F.col("Lines").cast("long"),
        F.col("BadDates").cast("long"),
        F.col("NoCustomer").cast("long"),
        F.col("Late").cast("long"),
        F.col("AfterPeriod").cast("long"),
        (F.col("Lines") - F.col("distinct_n")).cast("long").alias("Repeats"),
        "Resent",
    )


def delivery_coverage_gaps(deliveries: DataFrame) -> DataFrame:
    """Runs of days inside a channel's span that no delivery period covers."""
    days = (
        deliveries.select("channel", F.explode(F.sequence("period_first", "period_last")).alias("day"))
        .distinct()
    )
    w = Window.partitionBy("channel").orderBy("day")
    with_prev = days.withColumn("prev", F.lag("day").over(w))
    gaps = with_prev.where(F.datediff("day", "prev") > 1)
    return gaps.select(
        "channel",
        F.date_add("prev", 1).alias("GapFirst"),
        F.date_sub("day", 1).alias("GapLast"),
        (F.datediff("day", "prev") - 1).cast("int").alias("Days"),
    )


def delivery_arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Per channel: files, deliveries, resends, and arrival delay after the period's end
    (hours from midnight UTC after ``period_last``) over first arrivals."""
    end_seconds = (F.unix_date("period_last") + 1).cast("double") * 86400.0
    delay = (F.unix_micros("received_at") / 1.0e6 - end_seconds) / 3600.0
    rows = flag_resent(deliveries).select("channel", "file_name", "Resent", delay.alias("delay"))
    first = ~F.col("Resent")
    return rows.groupBy("channel").agg(
        F.countDistinct("file_name").alias("Files"),
        F.count("*").alias("Deliveries"),
        F.count(F.when(F.col("Resent"), 1)).alias("Resent"),
        F.max(F.when(first, F.col("delay"))).alias("MaxDelayHours"),
        F.avg(F.when(first, F.col("delay"))).alias("AvgDelayHours"),
        F.count(F.when(first & (F.col("delay") > 48), 1)).alias("LateFiles"),
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The earliest received delivery of every file; files sent again are left out."""
    return flag_resent(deliveries).where("not Resent").drop("Resent")


def resent_file_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How the lines of each file sent again differ from those of its previous version.

    Lines are compared over all source columns, NULLs being equal, and repeats count: a
    line found twice before and three times now is one added line.  Both versions are
    counted together, one up and one down, so no line is joined with another.
    """
    versions = Window.partitionBy("file_name").orderBy("received_at", "delivery_id")
    resent = deliveries.withColumn("previous", F.lag("delivery_id").over(versions)).where("previous is not null")
    sides = resent.select("delivery_id", F.expr("stack(2, delivery_id, 1, previous, -1) as (DeliveryId, sign)"))
    differences = lines.join(sides, "DeliveryId").groupBy("delivery_id", *SOURCE_COLUMNS).agg(
        F.sum("sign").alias("more"), F.count(F.when(F.col("sign") > 0, 1)).alias("lines")
    )
    changes = differences.groupBy("delivery_id").agg(
        F.sum("lines").alias("Lines"),
        F.sum(F.greatest("more", F.lit(0))).alias("AddedLines"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("RemovedLines"),
    )
    return changes.join(resent, "delivery_id").select(
        "delivery_id", "file_name", F.col("previous").alias("PreviousDeliveryId"), "Lines", "AddedLines", "RemovedLines"
    )


def late_line_impact(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sales per month as first closed, and as restated by lines that came in the file of a later month.

    A line belongs to the month of its invoice time, and is late if its file covers only
    days after that month.  Files sent again don't count.
    """
    files = first_deliveries(deliveries).select(F.col("delivery_id").alias("DeliveryId"), "period_first")
    sales = lines.where(is_sale()).select("DeliveryId", "InvoiceNo", invoice_time_local().alias("ts"), line_amount().alias("amount"))
    month = F.to_date(F.date_trunc("month", "ts"))
    dated = sales.where("ts is not null").join(files, "DeliveryId").withColumn("Month", month)
    dated = dated.withColumn("late", F.col("period_first") > F.last_day("Month"))
    on_time = ~F.col("late")
    invoices = dated.groupBy("Month", "InvoiceNo").agg(
        F.sum("amount").alias("amount"), F.sum(F.when(on_time, F.col("amount"))).alias("closed"),
        F.bool_or(on_time).alias("on_time"), F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    return invoices.groupBy("Month").agg(
        F.coalesce(exact_sum(F.col("closed")), F.lit(0.0)).alias("ClosedRevenue"),
        exact_sum(F.col("amount")).alias("RestatedRevenue"),
        F.count(F.when(F.col("on_time"), F.col("InvoiceNo"))).alias("ClosedInvoices"),
        F.count("InvoiceNo").alias("RestatedInvoices"),
        F.sum("late").alias("LateLines"),
    )


# -- SQL checks (DuckDB, over the views ``invoice_lines`` and ``file_deliveries``) ---------------

_RESENT_CTE = """d AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) > 1 AS Resent
    FROM file_deliveries
)"""

DELIVERY_VALIDATION_REPORT_SQL = f"""WITH {_RESENT_CTE},
l AS (SELECT *, CAST({INVOICE_TIME_SQL} AS DATE) AS day FROM invoice_lines),
c AS (
    SELECT DeliveryId, count(*) AS Lines, count(*) FILTER (WHERE day IS NULL) AS BadDates,
           count(*) FILTER (WHERE CustomerID IS NULL) AS NoCustomer
    FROM l GROUP BY DeliveryId
),
p AS (
    SELECT l.DeliveryId, count(*) FILTER (WHERE l.day < d.period_first) AS Late,
           count(*) FILTER (WHERE l.day > d.period_last) AS AfterPeriod
    FROM l JOIN d ON l.DeliveryId = d.delivery_id GROUP BY l.DeliveryId
),
u AS (SELECT DeliveryId, count(*) AS dn FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY DeliveryId)
SELECT d.delivery_id, d.file_name, CAST(c.Lines AS BIGINT) AS Lines, CAST(c.BadDates AS BIGINT) AS BadDates,
       CAST(c.NoCustomer AS BIGINT) AS NoCustomer, CAST(p.Late AS BIGINT) AS Late, CAST(p.AfterPeriod AS BIGINT) AS AfterPeriod,
       CAST(c.Lines - u.dn AS BIGINT) AS Repeats, d.Resent
FROM d JOIN c ON c.DeliveryId = d.delivery_id JOIN p ON p.DeliveryId = d.delivery_id JOIN u ON u.DeliveryId = d.delivery_id"""

DELIVERY_COVERAGE_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT channel, CAST(unnest(generate_series(period_first, period_last, INTERVAL 1 DAY)) AS DATE) AS day
    FROM file_deliveries
),
l AS (SELECT channel, day, lag(day) OVER (PARTITION BY channel ORDER BY day) AS prev FROM days)
SELECT channel, CAST(prev + 1 AS DATE) AS GapFirst, CAST(day - 1 AS DATE) AS GapLast, CAST(day - prev - 1 AS INTEGER) AS Days
FROM l WHERE day - prev > 1"""

DELIVERY_ARRIVAL_DELAYS_SQL = f"""WITH {_RESENT_CTE},
x AS (SELECT *, (epoch(received_at) - (CAST(period_last AS DATE) - DATE '1970-01-01' + 1) * 86400.0) / 3600.0 AS delay FROM d)
SELECT channel, CAST(count(DISTINCT file_name) AS BIGINT) AS Files, CAST(count(*) AS BIGINT) AS Deliveries,
       CAST(count(*) FILTER (WHERE Resent) AS BIGINT) AS Resent,
       max(delay) FILTER (WHERE NOT Resent) AS MaxDelayHours, avg(delay) FILTER (WHERE NOT Resent) AS AvgDelayHours,
       CAST(count(*) FILTER (WHERE NOT Resent AND delay > 48) AS BIGINT) AS LateFiles
FROM x GROUP BY channel"""

RESENT_FILE_CHANGES_SQL = f"""
WITH d AS (SELECT *, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS previous FROM file_deliveries),
r AS (SELECT * FROM d WHERE previous IS NOT NULL),
a AS (SELECT r.delivery_id, {", ".join(SOURCE_COLUMNS)}, count(*) AS n FROM r JOIN invoice_lines l ON l.DeliveryId = r.delivery_id GROUP BY ALL),
b AS (SELECT r.delivery_id, {", ".join(SOURCE_COLUMNS)}, count(*) AS n FROM r JOIN invoice_lines l ON l.DeliveryId = r.previous GROUP BY ALL),
c AS (
    SELECT coalesce(a.delivery_id, b.delivery_id) AS delivery_id, coalesce(a.n, 0) AS now, coalesce(b.n, 0) AS before
    FROM a FULL JOIN b ON a.delivery_id = b.delivery_id AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SOURCE_COLUMNS)}
)
SELECT r.delivery_id, r.file_name, r.previous AS PreviousDeliveryId, CAST(sum(now) AS BIGINT) AS Lines,
       CAST(sum(greatest(now - before, 0)) AS BIGINT) AS AddedLines, CAST(sum(greatest(before - now, 0)) AS BIGINT) AS RemovedLines
FROM c JOIN r USING (delivery_id) GROUP BY ALL"""

LATE_LINE_IMPACT_SQL = f"""WITH {_RESENT_CTE}, {SALES_BASE_CTE},
m AS (
    SELECT *, CAST(date_trunc('month', ts) AS DATE) AS Month, period_first > last_day(ts) AS late
    FROM sales JOIN d ON DeliveryId = delivery_id WHERE NOT Resent AND ts IS NOT NULL
)
SELECT Month, CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DOUBLE) AS ClosedRevenue, CAST(sum(amount) AS DOUBLE) AS RestatedRevenue,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT late) AS ClosedInvoices, count(DISTINCT InvoiceNo) AS RestatedInvoices,
       count(*) FILTER (WHERE late) AS LateLines
FROM m GROUP BY Month"""
