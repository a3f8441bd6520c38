"""Event-time streams: daily revenue behind a watermark, and shopping sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import line_amount
from tillroll.functions.predicates import is_sale
from tillroll.functions.sql import IS_SALE_SQL, LINE_AMOUNT_SQL
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_time_local, local_to_timestamp
from tillroll.streaming.common import batch_path, read_all_batches, read_batches_before, run_until_caught_up

MARK_SCHEMA = T.StructType([T.StructField("DeliveryId", T.LongType()), T.StructField("max_ts", T.TimestampNTZType())])
KEPT_SCHEMA = T.StructType(
    [
        T.StructField("Day", T.DateType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 9)),
    ]
)


def daily_revenue_stream(stream: DataFrame, target: str, checkpoint: str, delay_days: int = 3) -> DataFrame:
    """Daily sales totals from a line stream, dropping rows behind the event-time watermark.

    A delivery's watermark is the latest parsed time of any row of the deliveries that
    came before it, kept or not, minus ``delay_days``; the first delivery has none.  Deliveries of
    one batch count in the order of their files' times.  Rows of the delivery itself
    don't count, so a delivery in several files is treated as one.  A sales row is kept when its
    time is at or after the watermark.  Each batch records its maximum times and its kept
    rows under its batch id, so the watermarks and the totals survive a restart exactly.
    """
    spark = stream.sparkSession
    marks, kept = f"{target}/_watermarks", f"{target}/kept"
    stream = stream.select("*", F.col("_metadata.file_modification_time").alias("arrived"))

    def process(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("ts", invoice_time_local("InvoiceDate"))
        timed.groupBy("DeliveryId").agg(F.max("ts").alias("max_ts"), F.min("arrived").alias("arrived")).write.mode(
            "overwrite"
        ).parquet(batch_path(marks, batch_id))
        own = spark.read.parquet(batch_path(marks, batch_id))
        # The two latest of earlier batches: one of them is from another delivery.
        latest = read_batches_before(spark, marks, batch_id, MARK_SCHEMA).groupBy("DeliveryId").agg(F.max("max_ts").alias("before"))
        latest = latest.orderBy(F.desc_nulls_last("before")).limit(2).withColumnRenamed("DeliveryId", "other")
        before = Window.orderBy("arrived", "DeliveryId").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = (
            own.withColumn("running", F.max("max_ts").over(before))
            .join(F.broadcast(latest), ~F.col("DeliveryId").eqNullSafe(F.col("other")), "left")
            .groupBy(F.col("DeliveryId").alias("delivery"))
            .agg((F.max(F.greatest("running", "before")) - F.expr(f"INTERVAL {delay_days} DAYS")).alias("watermark"))
        )
        rows = timed.where(is_sale() & F.col("ts").isNotNull()).join(
            F.broadcast(watermarks), F.col("DeliveryId").eqNullSafe(F.col("delivery"))
        ).where("watermark is null or ts >= watermark")
        rows.select(F.to_date("ts").alias("Day"), "InvoiceNo", line_amount().alias("amount")).write.mode(
            "overwrite"
        ).parquet(batch_path(kept, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    return daily_totals(read_all_batches(spark, kept, KEPT_SCHEMA))


def daily_totals(kept: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines per day from kept (Day, InvoiceNo, amount) rows."""
    return kept.groupBy("Day").agg(
        F.sum("amount").cast("double").alias("Revenue"),
        F.countDistinct("InvoiceNo").alias("Invoices"),
        F.count("*").alias("Lines"),
    )


SESSION_GAP = "1801 seconds"


def exact_sessions(sales: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Shopping sessions with wall-clock ``start`` and ``end`` and the exact decimal ``amount``: a customer's purchase times where each is at most 30 minutes after the
    previous one.

    Times have whole minutes, so "at most 30 minutes" equals Spark's session
    window with a gap of 30 minutes and one second.  Lines are first reduced
    to one row per (customer, minute, invoice) with the exact amount, which
    bounds a customer's rows by the calendar, not the data volume.
    """
    points = (
        sales.where(F.col("ts").isNotNull())
        .groupBy("CustomerID", "ts", "InvoiceNo")
        .agg(F.sum("amount").alias("amount"))
    )
    return points.groupBy("CustomerID", F.session_window(F.col("ts").cast("timestamp"), gap).alias("w")).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.countDistinct("InvoiceNo").alias("Invoices"),
        F.sum("amount").alias("amount"),
    )


def customer_sessions(sales: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Shopping sessions as stored: start, end, invoices and revenue."""
    return exact_sessions(sales, gap).select(
        "CustomerID",
        local_to_timestamp(F.col("start")).alias("SessionStart"),
        local_to_timestamp(F.col("end")).alias("SessionEnd"),
        "Invoices",
        F.col("amount").cast("double").alias("Revenue"),
    )


POINT_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 9)),
    ]
)


def session_stream(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Sessions over a line stream whose files may arrive in any order.

    Late files are common, so no row may be dropped; each batch appends its
    sales points to a table, and sessions are computed over the whole table,
    which makes the result independent of arrival order.
    """
    spark = stream.sparkSession
    points = f"{target}/points"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.where(is_sale()).select(
            "CustomerID", invoice_time_local("InvoiceDate").alias("ts"), "InvoiceNo",
            line_amount().alias("amount"),
        ).write.mode("overwrite").parquet(batch_path(points, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    return customer_sessions(read_all_batches(spark, points, POINT_SCHEMA))


# -- SQL check (DuckDB, over the view ``invoice_lines``): sessions over the whole table ---------

CUSTOMER_SESSIONS_SQL = f"""
WITH s AS (SELECT CustomerID, InvoiceNo, {INVOICE_TIME_SQL} AS ts, {LINE_AMOUNT_SQL} AS amount FROM invoice_lines WHERE {IS_SALE_SQL}),
t AS (SELECT DISTINCT CustomerID, ts FROM s WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY CustomerID ORDER BY ts) >= ts - INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM t),
i AS (SELECT *, sum(new) OVER (PARTITION BY CustomerID ORDER BY ts) AS sid FROM g),
b AS (SELECT CustomerID, sid, min(ts) AS SessionStart, max(ts) AS SessionEnd FROM i GROUP BY ALL)
SELECT b.CustomerID, b.SessionStart, b.SessionEnd, CAST(count(DISTINCT s.InvoiceNo) AS BIGINT) AS Invoices,
       CAST(sum(s.amount) AS DOUBLE) AS Revenue
FROM b JOIN s ON s.CustomerID = b.CustomerID AND s.ts BETWEEN b.SessionStart AND b.SessionEnd
GROUP BY b.CustomerID, b.SessionStart, b.SessionEnd"""
