"""Row tests that define the two analysis bases, with their default lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee and admin stock codes removed from product analyses; exact, case-sensitive matches.
NON_PRODUCT_CODES = ["POST", "D", "M", "BANK CHARGE", "AMAZONFEE", "CRUK", "DOT", "S", "gift_0001_20"]

# Prefixes of the lower-cased stock code that mark fees and vouchers.
NON_PRODUCT_PREFIXES = ["gift_", "post", "bank", "amazonfee", "fee", "cruk"]

# Words in the lower-cased description that mark administrative rows, matched anywhere.
ADMIN_KEYWORDS = [
    "manual",
    "adjust",
    "error",
    "test",
    "wrongly coded",
    "incorrectly credited",
    "broken",
    "found",
    "thrown away",
    "gift card",
    "postage",
    "bank charge",
]


def is_sale() -> Column:
    """Sales-base test: a known customer, positive quantity, positive non-NaN price."""
    price = F.col("UnitPrice")
    return (
        F.col("CustomerID").isNotNull()
        & (F.col("Quantity") > 0)
        & (price > 0)
        & ~F.isnan(price)
    )


def is_product_code(codes: Sequence[str] = NON_PRODUCT_CODES) -> Column:
    """Stock code present and not exactly one of ``codes``."""
    code = F.col("StockCode")
    test = code.isNotNull()
    if codes:
        test = test & ~code.isin(list(codes))
    return test


def _any_of(text: Column, test, values: Sequence[str]) -> Column:
    """True when ``test(text, value)`` holds for a value.

    ``text`` is bound once through a one-element array, so an expensive
    expression such as ``lower`` is evaluated once per row, not once per value.
    """

    def hit(t: Column) -> Column:
        result = None
        for v in values:
            cond = test(t, F.lit(v))
            result = cond if result is None else (result | cond)
        return result

    return F.exists(F.array(text), hit)


def has_no_code_prefix(prefixes: Sequence[str] = NON_PRODUCT_PREFIXES) -> Column:
    """Lower-cased stock code starts with none of ``prefixes``; NULL codes pass."""
    if not prefixes:
        return F.lit(True)
    lowered = F.lower(F.col("StockCode"))
    return F.col("StockCode").isNull() | ~_any_of(lowered, lambda t, v: t.startswith(v), prefixes)


def has_no_admin_keyword(keywords: Sequence[str] = ADMIN_KEYWORDS) -> Column:
    """Description present and its lower-cased text contains none of ``keywords``."""
    desc = F.col("Description")
    test = desc.isNotNull()
    if keywords:
        test = test & ~_any_of(F.lower(desc), lambda t, v: F.contains(t, v), keywords)
    return test
