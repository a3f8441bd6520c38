"""Product analytics: baskets, co-purchased pairs, returns, descriptions, prices.

An *item* is a (stock code, description) pair, so two spellings of one code
are two items.  Codes compare as text in binary order (``'10' < '9'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, line_amount
from tillroll.functions.sql import IS_RETURNS_BASE_SQL, LINE_AMOUNT_SQL, SALES_BASE_CTE
from tillroll.functions.timeparse import INVOICE_TIME_SQL, invoice_time_local, local_to_timestamp
from tillroll.functions.predicates import is_sale
from tillroll.operators.partitions import TASK_ROWS, spread
from tillroll.operators.prepare import returns_lines
from tillroll.session import ensure_checkpoint_dir

#: Items of one invoice that a task pairs with all others of that invoice.
SLICE_ITEMS = 1000
PAIR_KEYS = ["Item_A_Code", "Item_A_Desc", "Item_B_Code", "Item_B_Desc"]


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (invoice, code, description) of the sales base; quantity is ignored."""
    return sales.select("InvoiceNo", "StockCode", "Description").distinct()


def numbered(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` with their count ``rows`` and an ``item`` number in the order of their columns.

    There are as many as the catalogue has products, so the result fits a task and a broadcast.
    """
    ensure_checkpoint_dir(values.sparkSession)
    order = Window.orderBy(*values.columns)
    counted = values.groupBy(*values.columns).agg(F.count("*").alias("rows"))
    return counted.withColumn("item", F.row_number().over(order)).checkpoint()


def pairs_within_invoices(items: DataFrame, rows: int = 0) -> DataFrame:
    """Rows of ``items`` joined as ``a`` and ``b`` where one invoice holds both and code A < code B.

    The A side of an invoice is cut into slices of about ``SLICE_ITEMS`` rows and
    its B side is copied to each, so the pairs of a very large invoice come from
    several tasks.  Items that are already partitioned by invoice are not
    shuffled again to be counted.  The number of partitions is set here because the input is
    small next to the pairs, and would otherwise be merged into few tasks.  It grows with the
    number of ``rows``, if given, so that a task's pairs don't.
    """
    partitions = max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    count = F.count("*").over(Window.partitionBy("InvoiceNo"))
    sized = items.withColumn("slices", F.ceil(count / SLICE_ITEMS).cast("int"))
    a = sized.withColumn("slice", F.expr("cast(pmod(xxhash64(StockCode), slices) as int)"))
    b = sized.withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
    a, b = (side.drop("slices").repartition(partitions, "InvoiceNo", "slice").alias(name) for side, name in ((a, "a"), (b, "b")))
    together = (F.col("a.InvoiceNo") == F.col("b.InvoiceNo")) & (F.col("a.slice") == F.col("b.slice"))
    return a.join(b, together & (F.col("a.StockCode") < F.col("b.StockCode")))


def product_pair_counts(sales: DataFrame) -> DataFrame:
    """Invoices holding each pair of items with code A < code B.

    Items are numbered by code and description, so that a pair is one number while it is
    counted, map-side first; their texts come back to the counted pairs.
    """
    named = sales.where(F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull()).select("InvoiceNo", "StockCode", "Description")
    catalogue = numbered(named.select("StockCode", "Description"))
    first = F.min("item").over(Window.partitionBy("StockCode"))  # orders items by their codes alone
    numbers = catalogue.select(F.col("StockCode").alias("code"), F.col("Description").alias("desc"), "item", first.alias("first"))
    same = (F.col("StockCode") == F.col("code")) & F.col("Description").eqNullSafe(F.col("desc"))
    items = named.join(F.broadcast(numbers), same).select("InvoiceNo", F.col("first").alias("StockCode"), F.col("item").alias("Description"))
    pair = F.expr("shiftleft(cast(a.Description as bigint), 32) | b.Description")
    rows = catalogue.agg(F.sum("rows")).first()[0] or 0
    counts = pairs_within_invoices(basket_items(spread(items, rows, "InvoiceNo")), rows).groupBy(pair.alias("pair")).agg(
        F.count("*").alias("PurchaseCount")
    )
    for side, number in (("A", F.expr("shiftright(pair, 32)")), ("B", F.expr("pair & 4294967295"))):
        texts = catalogue.select(
            F.col("item").cast("bigint").alias(f"item_{side}"),
            F.col("StockCode").alias(f"Item_{side}_Code"), F.col("Description").alias(f"Item_{side}_Desc"),
        )
        counts = counts.join(F.broadcast(texts), number == F.col(f"item_{side}"))
    return counts.select(*PAIR_KEYS, "PurchaseCount")


def item_label(code, desc, label_len: int = 40):
    """The code alone for a NULL or empty description, else ``<first 40 chars> (<code>)``."""
    code, desc = F.col(code), F.col(desc)
    return F.when(desc.isNull() | (desc == ""), code).otherwise(
        F.concat(F.substring(desc, 1, label_len), F.lit(" ("), code, F.lit(")"))
    )


def product_affinity(pair_counts: DataFrame, label_len: int = 40) -> DataFrame:
    """Pair counts with a readable ``PairLabel`` (``label A + label B``)."""
    return pair_counts.select(
        *PAIR_KEYS,
        F.concat(
            item_label("Item_A_Code", "Item_A_Desc", label_len), F.lit(" + "), item_label("Item_B_Code", "Item_B_Desc", label_len)
        ).alias("PairLabel"),
        "PurchaseCount",
    )


def return_totals(returns: DataFrame) -> DataFrame:
    """Per (code, description) of the returns base: units sold and units returned."""
    q = F.col("Quantity")
    return returns.groupBy("StockCode", "Description").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("TotalSold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("TotalReturned"),
    )


def return_rates(totals: DataFrame, min_sold: int = 100, smoothing: int = 1) -> DataFrame:
    """``ReturnRate = TotalReturned / (TotalSold + smoothing)`` for products with ``TotalSold > min_sold``."""
    return totals.where(F.col("TotalSold") > min_sold).withColumn(
        "ReturnRate", (F.col("TotalReturned") / (F.col("TotalSold") + smoothing)).cast("double")
    )


def returns_matched_to_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Link each return line to the customer's latest purchase of the same code at or before it.

    An as-of join written as a union and a running ``last(ignorenulls)``
    window per (customer, code).  Sales are reduced to one row per
    (customer, code, minute) holding the smallest invoice number and returns
    to their distinct (customer, code, minute) keys, so a window partition
    holds at most two rows per minute of the fixed date range however skewed
    the data is; sales sort before returns at equal times.  The match of each
    key is then joined back to every return line.
    Only sales of (customer, code) keys that have a return are kept, by a
    semi-join that AQE broadcasts when the key set is measured small.
    """
    ts = F.col("ts")
    returns = lines.where(
        (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull()
    ).select(
        "CustomerID",
        "StockCode",
        F.col("InvoiceNo"),
        F.col("Quantity"),
        invoice_time_local("InvoiceDate").alias("ts"),
    ).where(ts.isNotNull())
    keys = returns.select("CustomerID", "StockCode").distinct()
    sale_points = (
        sales.where(F.col("StockCode").isNotNull() & ts.isNotNull())
        .join(keys, ["CustomerID", "StockCode"], "left_semi")
        .groupBy("CustomerID", "StockCode", "ts")
        .agg(F.min("InvoiceNo").alias("sale_invoice"))
    )
    return_keys = returns.select("CustomerID", "StockCode", "ts").distinct()
    unioned = sale_points.select(
        "CustomerID", "StockCode", "ts", F.lit(0).alias("kind"), "sale_invoice",
    ).unionByName(
        return_keys.select(
            "CustomerID", "StockCode", "ts", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("sale_invoice"),
        )
    )
    w = Window.partitionBy("CustomerID", "StockCode").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, 0)
    sale = F.when(F.col("kind") == 0, F.struct(F.col("ts").alias("t"), F.col("sale_invoice").alias("inv")))
    matched = (
        unioned.withColumn("m", F.last(sale, ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select("CustomerID", "StockCode", "ts", "m")
    )
    return returns.join(matched, ["CustomerID", "StockCode", "ts"], "left").select(
        "InvoiceNo",
        "StockCode",
        "CustomerID",
        local_to_timestamp(F.col("ts")).alias("ReturnTime"),
        "Quantity",
        F.col("m.inv").alias("MatchedInvoiceNo"),
        local_to_timestamp(F.col("m.t")).alias("MatchedTime"),
    )


def canonical_descriptions(lines: DataFrame) -> DataFrame:
    """Per stock code: the most frequent non-empty description (ties to the smallest text),
    the number of distinct non-empty spellings and all lines of the code."""
    desc = F.col("Description")
    per = (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count("*").alias("n"))
    )
    valid = desc.isNotNull() & (desc != "")
    best = F.min(F.when(valid, F.struct((-F.col("n")).alias("neg"), desc.alias("d"))))
    return per.groupBy("StockCode").agg(
        best.alias("best"), F.count(F.when(valid, 1)).alias("Variants"), F.sum("n").alias("Lines")
    ).select("StockCode", F.col("best.d").alias("Description"), "Variants", "Lines")


def product_monthly_trend(sales: DataFrame) -> DataFrame:
    """Monthly units and revenue per code, with the previous calendar month's revenue and the change.

    The window per code holds one row per month of the fixed date range.
    """
    monthly = (
        sales.where(F.col("StockCode").isNotNull() & F.col("ts").isNotNull())
        .groupBy("StockCode", F.trunc(F.to_date("ts"), "month").alias("Month"))
        .agg(F.sum("Quantity").cast("long").alias("Units"), F.sum("amount").alias("rev"))
    )
    w = Window.partitionBy("StockCode").orderBy("Month")
    prev_month = F.lag("Month").over(w)
    prev_rev = F.lag("rev").over(w)
    adjacent = F.add_months(prev_month, 1) == F.col("Month")
    with_prev = monthly.select("*", F.when(adjacent, prev_rev).alias("prev"))
    return with_prev.select(
        "StockCode",
        "Month",
        "Units",
        F.col("rev").cast("double").alias("Revenue"),
        F.col("prev").cast("double").alias("PrevRevenue"),
        (F.col("rev") - F.col("prev")).cast("double").alias("Change"),
    )


def product_sales_summary(lines: DataFrame) -> DataFrame:
    """Per stock code on any line: units, revenue, orders and buyers from sales, units returned anywhere."""
    sale = is_sale()
    q = F.col("Quantity")
    rows = lines.where(F.col("StockCode").isNotNull()).select(
        "StockCode", "InvoiceNo", "CustomerID", "Quantity", sale.alias("sale"), line_amount().alias("amount")
    )
    is_s = F.col("sale")
    number = lines.count()

    def different(column: str, name: str) -> DataFrame:
        held = rows.where(is_s & F.col(column).isNotNull()).select("StockCode", column)
        return spread(held, number, "StockCode", column).distinct().groupBy("StockCode").agg(F.count("*").alias(name))

    totals = rows.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(is_s, q)), F.lit(0)).cast("long").alias("Units"),
        F.coalesce(F.sum(F.when(is_s, F.col("amount"))).cast("double"), F.lit(0.0)).alias("Revenue"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("ReturnedUnits"),
    )
    joined = totals.join(different("InvoiceNo", "Orders"), "StockCode", "left").join(different("CustomerID", "Buyers"), "StockCode", "left")
    return joined.fillna(0, ["Orders", "Buyers"]).select("StockCode", "Units", "Revenue", "Orders", "Buyers", "ReturnedUnits")


def price_change_history(sales: DataFrame) -> DataFrame:
    """Every change of a code's selling price: distinct (time, price) pairs in order, kept where
    the price differs from the preceding pair's."""
    pts = (
        sales.where(F.col("StockCode").isNotNull() & F.col("ts").isNotNull())
        .select("StockCode", "ts", "UnitPrice")
        .distinct()
    )
    w = Window.partitionBy("StockCode").orderBy("ts", "UnitPrice")
    changed = pts.withColumn("old", F.lag("UnitPrice").over(w)).where(
        F.col("old").isNotNull() & (F.col("old") != F.col("UnitPrice"))
    )
    return changed.select(
        "StockCode",
        local_to_timestamp(F.col("ts")).alias("ChangedAt"),
        F.col("old").alias("OldPrice"),
        F.col("UnitPrice").alias("NewPrice"),
    )


def large_order_cancellations(lines: DataFrame, threshold: int = 1000) -> DataFrame:
    """Lines with ``Quantity >= threshold`` and whether the customer has a line of the same code
    with exactly the negated quantity (at any time)."""
    keyed = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull()
    large = lines.where(keyed & (F.col("Quantity") >= threshold))
    cancels = (
        lines.where(keyed & (F.col("Quantity") <= -threshold))
        .select("CustomerID", "StockCode", (-F.col("Quantity")).alias("Quantity"))
        .distinct()
        .withColumn("Cancelled", F.lit(True))
    )
    return large.join(cancels, ["CustomerID", "StockCode", "Quantity"], "left").select(
        "InvoiceNo", "StockCode", "CustomerID", "Quantity", "UnitPrice", "InvoiceDate",
        F.coalesce(F.col("Cancelled"), F.lit(False)).alias("Cancelled"),
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Number of sales invoices per basket size (distinct items), with the pairs they produce."""
    sizes = (
        basket_items(sales).where(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo").agg(F.count("*").alias("Items"))
    )
    per = sizes.groupBy("Items").agg(F.count("*").alias("Invoices"))
    return per.select(
        "Items", "Invoices", (F.col("Invoices") * F.col("Items") * (F.col("Items") - 1) / 2).cast("long").alias("Pairs")
    )


def top_products_by_country(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue codes in each country (revenue descending, code ascending)."""
    per = (
        sales.where(F.col("Country").isNotNull() & F.col("StockCode").isNotNull())
        .groupBy("Country", "StockCode")
        .agg(exact_sum(F.col("amount")).alias("Revenue"), F.sum("Quantity").cast("long").alias("Units"))
    )
    w = Window.partitionBy("Country").orderBy(F.col("Revenue").desc(), F.col("StockCode"))
    return (
        per.withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= k)
        .select("Country", F.col("Rank").cast("int"), "StockCode", "Revenue", "Units")
    )


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

BASKET_ITEMS_SQL = f"WITH {SALES_BASE_CTE} SELECT DISTINCT InvoiceNo, StockCode, Description FROM sales"

_PAIRS_CTE = f"""{SALES_BASE_CTE},
items AS (SELECT DISTINCT InvoiceNo, StockCode, Description FROM sales WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
pairs AS (
    SELECT a.StockCode AS Item_A_Code, a.Description AS Item_A_Desc, b.StockCode AS Item_B_Code, b.Description AS Item_B_Desc,
           CAST(count(*) AS BIGINT) AS PurchaseCount
    FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
    GROUP BY ALL
),
affinity AS (
    SELECT Item_A_Code, Item_A_Desc, Item_B_Code, Item_B_Desc,
           CASE WHEN Item_A_Desc IS NULL OR Item_A_Desc = '' THEN Item_A_Code ELSE substring(Item_A_Desc, 1, 40) || ' (' || Item_A_Code || ')' END
           || ' + ' ||
           CASE WHEN Item_B_Desc IS NULL OR Item_B_Desc = '' THEN Item_B_Code ELSE substring(Item_B_Desc, 1, 40) || ' (' || Item_B_Code || ')' END
           AS PairLabel, PurchaseCount
    FROM pairs
)"""

PRODUCT_PAIR_COUNTS_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"
PRODUCT_AFFINITY_SQL = f"WITH {_PAIRS_CTE} SELECT * FROM affinity"

_TOP_PAIRS = """SELECT CAST(row_number() OVER (ORDER BY PurchaseCount DESC, Item_A_Code ASC NULLS FIRST, Item_A_Desc ASC NULLS FIRST,
       Item_B_Code ASC NULLS FIRST, Item_B_Desc ASC NULLS FIRST) AS INTEGER) AS Rank, *
FROM affinity ORDER BY Rank LIMIT {k}"""
TOP_PAIRS_15_SQL = f"WITH {_PAIRS_CTE} " + _TOP_PAIRS.format(k=15)
TOP_PAIRS_10_SQL = f"WITH {_PAIRS_CTE} " + _TOP_PAIRS.format(k=10)

_RETURN_TOTALS_CTE = f"""totals AS (
    SELECT StockCode, Description,
           CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS TotalSold,
           CAST(coalesce(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS TotalReturned
    FROM invoice_lines WHERE {IS_RETURNS_BASE_SQL}
    GROUP BY StockCode, Description
),
rates AS (SELECT *, TotalReturned / (TotalSold + 1) AS ReturnRate FROM totals WHERE TotalSold > 100)"""

RETURN_TOTALS_SQL = f"WITH {_RETURN_TOTALS_CTE} SELECT * FROM totals"
RETURN_RATES_SQL = f"WITH {_RETURN_TOTALS_CTE} SELECT * FROM rates"
TOP_RETURN_RATES_SQL = f"""WITH {_RETURN_TOTALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY ReturnRate DESC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST) AS INTEGER) AS Rank, *
FROM rates ORDER BY Rank LIMIT 15"""

RETURNS_MATCHED_TO_SALES_SQL = f"""WITH {SALES_BASE_CTE},
r AS (
    SELECT InvoiceNo, StockCode, CustomerID, {INVOICE_TIME_SQL} AS ts, Quantity, row_number() OVER () AS rid
    FROM invoice_lines WHERE Quantity < 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL
),
rr AS (SELECT * FROM r WHERE ts IS NOT NULL),
c AS (
    SELECT rr.rid, s.ts AS st, s.InvoiceNo AS si FROM rr JOIN sales s
      ON s.CustomerID = rr.CustomerID AND s.StockCode = rr.StockCode AND s.ts <= rr.ts
),
best AS (SELECT rid, max(st) AS mt FROM c GROUP BY rid),
inv AS (SELECT c.rid, min(c.si) AS mi FROM c JOIN best b ON c.rid = b.rid AND c.st = b.mt GROUP BY c.rid)
SELECT rr.InvoiceNo, rr.StockCode, rr.CustomerID, rr.ts AS ReturnTime, rr.Quantity, inv.mi AS MatchedInvoiceNo, best.mt AS MatchedTime
FROM rr LEFT JOIN best USING (rid) LEFT JOIN inv USING (rid)"""

CANONICAL_DESCRIPTIONS_SQL = """
WITH per AS (SELECT StockCode, Description, count(*) AS n FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY ALL)
SELECT StockCode,
       arg_min(Description, (-n, Description)) FILTER (WHERE Description IS NOT NULL AND Description <> '') AS Description,
       CAST(count(*) FILTER (WHERE Description IS NOT NULL AND Description <> '') AS BIGINT) AS Variants,
       CAST(sum(n) AS BIGINT) AS Lines
FROM per GROUP BY StockCode"""

PRODUCT_MONTHLY_TREND_SQL = f"""WITH {SALES_BASE_CTE},
m AS (
    SELECT StockCode, CAST(date_trunc('month', ts) AS DATE) AS Month, CAST(sum(Quantity) AS BIGINT) AS Units, sum(amount) AS rev
    FROM sales WHERE StockCode IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT a.StockCode, a.Month, a.Units, CAST(a.rev AS DOUBLE) AS Revenue, CAST(b.rev AS DOUBLE) AS PrevRevenue,
       CAST(a.rev - b.rev AS DOUBLE) AS Change
FROM m a LEFT JOIN m b ON a.StockCode = b.StockCode AND b.Month = CAST(a.Month - INTERVAL 1 MONTH AS DATE)"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH x AS (
    SELECT *, (CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)) AS sale,
           {LINE_AMOUNT_SQL} AS amount
    FROM invoice_lines WHERE StockCode IS NOT NULL
)
SELECT StockCode,
       CAST(coalesce(sum(Quantity) FILTER (WHERE sale), 0) AS BIGINT) AS Units,
       CAST(coalesce(sum(amount) FILTER (WHERE sale), 0) AS DOUBLE) AS Revenue,
       CAST(count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS BIGINT) AS Orders,
       CAST(count(DISTINCT CustomerID) FILTER (WHERE sale) AS BIGINT) AS Buyers,
       CAST(coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS ReturnedUnits
FROM x GROUP BY StockCode"""

PRICE_CHANGE_HISTORY_SQL = f"""WITH {SALES_BASE_CTE},
p AS (SELECT DISTINCT StockCode, ts, UnitPrice FROM sales WHERE StockCode IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT *, lag(UnitPrice) OVER (PARTITION BY StockCode ORDER BY ts, UnitPrice) AS old FROM p)
SELECT StockCode, ts AS ChangedAt, old AS OldPrice, UnitPrice AS NewPrice FROM l WHERE old IS NOT NULL AND old <> UnitPrice"""

LARGE_ORDER_CANCELLATIONS_SQL = """
SELECT l.InvoiceNo, l.StockCode, l.CustomerID, l.Quantity, l.UnitPrice, l.InvoiceDate,
       EXISTS (SELECT 1 FROM invoice_lines c WHERE c.CustomerID = l.CustomerID AND c.StockCode = l.StockCode
               AND c.Quantity = -l.Quantity) AS Cancelled
FROM invoice_lines l
WHERE l.Quantity >= 1000 AND l.CustomerID IS NOT NULL AND l.StockCode IS NOT NULL"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {SALES_BASE_CTE},
b AS (SELECT InvoiceNo, count(*) AS Items FROM (SELECT DISTINCT InvoiceNo, StockCode, Description FROM sales WHERE InvoiceNo IS NOT NULL) GROUP BY InvoiceNo)
SELECT CAST(Items AS BIGINT) AS Items, CAST(count(*) AS BIGINT) AS Invoices, CAST(count(*) * Items * (Items - 1) / 2 AS BIGINT) AS Pairs
FROM b GROUP BY Items"""

TOP_PRODUCTS_BY_COUNTRY_SQL = f"""WITH {SALES_BASE_CTE},
p AS (
    SELECT Country, StockCode, CAST(sum(amount) AS DOUBLE) AS Revenue, CAST(sum(Quantity) AS BIGINT) AS Units
    FROM sales WHERE Country IS NOT NULL AND StockCode IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY Revenue DESC, StockCode) AS INTEGER) AS Rank FROM p)
SELECT Country, Rank, StockCode, Revenue, Units FROM r WHERE Rank <= 5"""
