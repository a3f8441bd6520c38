"""A copy of the invoice lines that can be given to outside analysts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import SOURCE_COLUMNS


def shareable_lines(lines: DataFrame, secret: bytes, min_customers: int = 10) -> DataFrame:
    """Invoice lines with a keyed hash (HMAC-SHA-256) in place of customer numbers, and rare countries as ``Other``.

    The same secret gives the same keys in every run, so exports can be joined.
    A country stays if its lines name at least ``min_customers`` customers.  The
    secret travels as a one-row table, so it appears in no plan or event log.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = [(bytearray(x ^ 0x36 for x in block), bytearray(x ^ 0x5C for x in block))]
    keys = lines.sparkSession.createDataFrame(pads, "inner_pad binary, outer_pad binary")
    common = lines.groupBy("Country").agg(F.countDistinct("CustomerID").alias("n")).where(F.col("n") >= min_customers)
    marked = lines.join(common.select("Country", F.lit(True).alias("common")), "Country", "left").crossJoin(F.broadcast(keys))
    inner = "unhex(sha2(concat(inner_pad, cast(cast(CustomerID as string) as binary)), 256))"
    replaced = {
        "CustomerID": F.expr(f"sha2(concat(outer_pad, {inner}), 256)").alias("CustomerKey"),
        "Country": F.expr("if(Country is null or common, Country, 'Other')").alias("Country"),
    }
    return marked.select(*(replaced.get(c, F.col(c)) for c in SOURCE_COLUMNS))
