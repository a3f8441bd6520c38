"""What customers buy in their next order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sql import SALES_BASE_CTE
from tillroll.operators.products import SLICE_ITEMS
from tillroll.operators.ranking import add_running_totals
from tillroll.session import materialize


def next_order_products(sales: DataFrame, min_count: int = 20) -> DataFrame:
    """How often an order with one product is followed by an order with another, per pair of stock codes.

    A step is two neighbouring orders of one customer, by time and invoice number.
    Returns the pairs with at least ``min_count`` steps: ``Steps``, ``Confidence`` (their
    share of the steps whose first order holds ``FromCode``) and ``Lift`` (that share over
    the share of all steps whose second order holds ``ToCode``).

    Orders are numbered over all customers at once, so a customer with very many orders
    is spread over many tasks.  Codes that occur in too few steps are left out before
    orders are paired, and the products of a very large order are cut into slices.
    """
    order = ["CustomerID", "InvoiceNo"]
    products = materialize(sales.where(F.col("InvoiceNo").isNotNull()).groupBy(*order, "StockCode").agg(F.min("ts").alias("ts")))
    orders = products.groupBy(*order).agg(F.min("ts").alias("ts"), F.count("StockCode").alias("codes")).where("ts is not null")
    numbered = add_running_totals(orders, [F.col(c) for c in ("CustomerID", "ts", "InvoiceNo")], {"number": F.lit(1)}).checkpoint()
    a, b = numbered.alias("a"), numbered.alias("b")
    steps = a.join(b, F.expr("a.number + 1 = b.number and a.CustomerID = b.CustomerID")).select(
        F.col("a.number").alias("step"), "a.CustomerID", F.col("a.InvoiceNo").alias("first"), F.col("b.InvoiceNo").alias("second"),
        F.greatest(F.ceil(F.col("a.codes") / SLICE_ITEMS), F.lit(1)).cast("int").alias("slices"),
    ).checkpoint()

    coded = products.where(F.col("StockCode").isNotNull()).select(*order, "StockCode")

    def side(invoice: str, code: str, count: str) -> tuple[DataFrame, DataFrame]:
        """The products of one order of every step, and in how many steps each frequent one is."""
        held = steps.withColumnRenamed(invoice, "InvoiceNo").join(coded, order).select("step", "slices", F.col("StockCode").alias(code))
        counts = held.groupBy(code).agg(F.count("*").alias(count)).where(F.col(count) >= min_count)
        return held.join(counts, code, "left_semi"), counts

    before, from_counts = side("first", "FromCode", "from_steps")
    after, to_counts = side("second", "ToCode", "to_steps")
    before = before.select("step", "FromCode", F.expr("cast(pmod(xxhash64(FromCode), slices) as int)").alias("slice"))
    after = after.select("step", "ToCode", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"))
    pairs = before.join(after, ["step", "slice"]).groupBy("FromCode", "ToCode").agg(F.count("*").alias("Steps")).where(F.col("Steps") >= min_count)
    all_steps = steps.select(F.count("*")).scalar()
    confidence = F.col("Steps") / F.col("from_steps")
    return pairs.join(from_counts, "FromCode").join(to_counts, "ToCode").select(
        "FromCode", "ToCode", "Steps", confidence.alias("Confidence"), (confidence / (F.col("to_steps") / all_steps)).alias("Lift")
    )


# -- SQL check (DuckDB, over the view ``invoice_lines``) ------------------------------------------

NEXT_ORDER_PRODUCTS_SQL = f"""WITH {SALES_BASE_CTE},
o AS (
    SELECT CustomerID, InvoiceNo, min(ts) AS ts, coalesce(list(DISTINCT StockCode) FILTER (WHERE StockCode IS NOT NULL), []) AS codes
    FROM sales WHERE InvoiceNo IS NOT NULL GROUP BY ALL HAVING min(ts) IS NOT NULL
),
s AS (
    SELECT codes AS first, lead(codes) OVER w AS second, lead(InvoiceNo) OVER w IS NOT NULL AS step
    FROM o WINDOW w AS (PARTITION BY CustomerID ORDER BY ts, InvoiceNo)
),
t AS (SELECT row_number() OVER () AS id, first, second FROM s WHERE step),
f AS (SELECT id, unnest(first) AS FromCode FROM t),
n AS (SELECT id, unnest(second) AS ToCode FROM t),
fc AS (SELECT FromCode, count(*) AS c FROM f GROUP BY ALL),
nc AS (SELECT ToCode, count(*) AS c FROM n GROUP BY ALL),
p AS (SELECT FromCode, ToCode, count(*) AS Steps FROM f JOIN n USING (id) GROUP BY ALL HAVING count(*) >= 20)
SELECT FromCode, ToCode, Steps, Steps / fc.c AS Confidence, Steps / fc.c / (nc.c / (SELECT count(*) FROM t)) AS Lift
FROM p JOIN fc USING (FromCode) JOIN nc USING (ToCode)"""
