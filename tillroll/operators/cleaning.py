"""One clean copy of the loaded invoice lines, for other systems to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.deliveries import first_deliveries
from tillroll.operators.partitions import spread

# The forms in which sales channels write invoice times: the shape and its pattern.
TIME_FORMS = {
    r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$": "M/d/yyyy H:mm",
    r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$": "M/d/yyyy H:mm:ss",
    r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}$": "M/d/yy H:mm",
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$": "yyyy-MM-dd HH:mm:ss",
    r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$": "dd.MM.yyyy HH:mm",
}


def repaired_time(text: Column) -> Column:
    """The invoice time written in any known form; NULL for other text and impossible dates."""
    return F.coalesce(*(F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(form))) for shape, form in TIME_FORMS.items()))


def tidy_text(text: Column) -> Column:
    """Text without blanks at its ends and without double blanks; empty text becomes NULL."""
    return F.nullif(F.trim(F.regexp_replace(text, "  +", " ")), F.lit(""))


def cleaned_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every different line once, from the first delivery of each file, with tidy text and repaired times.

    Nothing else is removed: returns, fees, and lines without a customer or a time stay.
    """
    files = first_deliveries(deliveries).select(F.col("delivery_id").alias("DeliveryId"))
    tidy = lines.join(files, "DeliveryId", "left_semi").select(
        tidy_text(F.col("InvoiceNo")).alias("InvoiceNo"),
        tidy_text(F.col("StockCode")).alias("StockCode"),
        tidy_text(F.col("Description")).alias("Description"),
        "Quantity",
        repaired_time(F.col("InvoiceDate")).alias("InvoiceTimestamp"),
        "UnitPrice",
        "CustomerID",
        tidy_text(F.col("Country")).alias("Country"),
    )
    return spread(tidy, lines.count(), *(c for c in tidy.columns if c != "UnitPrice")).distinct()


# -- SQL check (DuckDB, over the views ``invoice_lines`` and ``file_deliveries``) -----------------


def _tidy_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace({column}, '  +', ' ', 'g'), ' '), '') AS {column}"


CLEANED_LINES_SQL = rf"""
WITH d AS (SELECT delivery_id, row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS version FROM file_deliveries)
SELECT DISTINCT {_tidy_sql("InvoiceNo")}, {_tidy_sql("StockCode")}, {_tidy_sql("Description")}, Quantity,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}') THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(InvoiceDate, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}:\d{{2}}') THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '\d{{1,2}}/\d{{1,2}}/\d{{2}} \d{{1,2}}:\d{{2}}')
                THEN try_strptime(regexp_replace(InvoiceDate, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(InvoiceDate, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(InvoiceDate, '\d{{2}}\.\d{{2}}\.\d{{4}} \d{{2}}:\d{{2}}') THEN try_strptime(InvoiceDate, '%d.%m.%Y %H:%M')
       END AS InvoiceTimestamp, UnitPrice, CustomerID, {_tidy_sql("Country")}
FROM invoice_lines WHERE DeliveryId IN (SELECT delivery_id FROM d WHERE version = 1)"""
