"""DuckDB fragments shared by the SQL statements that check the analyses.

Each analysis module keeps its own check statement next to its code; these
fragments spell the shared definitions (parsed time, exact amount, sales
base) once, in DuckDB's dialect, over a view named ``invoice_lines``.
"""

from tillroll.functions.timeparse import INVOICE_TIME_SQL

# Exact decimal line amount, as in ``tillroll.functions.money.line_amount``.
LINE_AMOUNT_SQL = "CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(27,9))"

# Sales-base test.
IS_SALE_SQL = "CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)"

# The sales base with parsed time ``ts`` and exact ``amount``.
SALES_BASE_CTE = f"""sales AS (
    SELECT *, {INVOICE_TIME_SQL} AS ts, {LINE_AMOUNT_SQL} AS amount
    FROM invoice_lines
    WHERE {IS_SALE_SQL}
)"""

# Returns-base test with the default code, prefix and keyword lists.
IS_RETURNS_BASE_SQL = r"""StockCode IS NOT NULL
    AND StockCode NOT IN ('POST', 'D', 'M', 'BANK CHARGE', 'AMAZONFEE', 'CRUK', 'DOT', 'S', 'gift_0001_20')
    AND NOT (lower(StockCode) LIKE 'gift\_%' ESCAPE '\' OR starts_with(lower(StockCode), 'post')
             OR starts_with(lower(StockCode), 'bank') OR starts_with(lower(StockCode), 'amazonfee')
             OR starts_with(lower(StockCode), 'fee') OR starts_with(lower(StockCode), 'cruk'))
    AND Description IS NOT NULL
    AND NOT regexp_matches(lower(Description),
        'manual|adjust|error|test|wrongly coded|incorrectly credited|broken|found|thrown away|gift card|postage|bank charge')"""
