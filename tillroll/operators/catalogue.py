"""Care of the product catalogue: recoded products, codes for the same product, and what the return filters drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import ADMIN_KEYWORDS, NON_PRODUCT_CODES, NON_PRODUCT_PREFIXES, is_sale
from tillroll.functions.sql import IS_RETURNS_BASE_SQL, SALES_BASE_CTE
from tillroll.operators.prepare import returns_lines


def tidy_description() -> Column:
    """The description in lower case, with single blanks and none at its ends."""
    return F.trim(F.regexp_replace(F.lower("Description"), " +", " "))


def _usual_description(rows: DataFrame, *keys: str) -> DataFrame:
    """The tidy description on most rows of each key, ties to the smallest text."""
    counts = rows.withColumn("form", tidy_description()).where("form <> ''").groupBy(*keys, "form").count()
    return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("count"), "form")).getField("form").alias("form"))


def description_drift(sales: DataFrame) -> DataFrame:
    """Months in which a stock code's usual description differs from that of its latest earlier month."""
    dated = sales.where("StockCode is not null and ts is not null").withColumn("Month", F.trunc(F.to_date("ts"), "month"))
    usual = _usual_description(dated, "StockCode", "Month")
    before = F.lag("form").over(Window.partitionBy("StockCode").orderBy("Month"))
    changed = usual.withColumn("OldDescription", before).where("form <> OldDescription")
    return changed.select("StockCode", "Month", "OldDescription", F.col("form").alias("NewDescription"))


def same_product_codes(lines: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of stock codes whose usual descriptions hold the same digits and differ by at most ``max_edits`` edits.

    Texts that are so close become equal when each loses at most ``max_edits``
    characters.  Distinct descriptions are therefore joined on what is left of them
    after such deletions, never each with each; the edit distance confirms a pair.
    """
    codes = _usual_description(returns_lines(lines).where(is_sale()), "StockCode")
    forms = codes.select("form").distinct().withColumn("rest", F.col("form"))
    for _ in range(max_edits):
        shorter = "transform(sequence(0, char_length(rest)), i -> concat(left(rest, i), substring(rest, i + 2)))"
        forms = forms.select("form", F.explode(F.expr(f"array_distinct({shorter})")).alias("rest"))
    digits = F.regexp_replace("form", "[^0-9]", "")
    keyed = forms.select("form", F.xxhash64(digits, "rest").alias("key"), digits.alias("digits")).distinct()
    a, b = keyed.alias("a"), keyed.alias("b")
    near = a.join(b, F.expr("a.key = b.key and a.digits = b.digits and a.form < b.form")).select(
        F.col("a.form").alias("one"), F.col("b.form").alias("other")
    ).distinct().withColumn("Edits", F.levenshtein("one", "other")).where(F.col("Edits") <= max_edits)
    same = codes.select(F.col("form").alias("one"), F.col("form").alias("other"), F.lit(0).alias("Edits")).distinct()
    links = near.unionByName(near.select(F.col("other").alias("one"), F.col("one").alias("other"), "Edits")).unionByName(same)
    first = codes.select(F.col("StockCode").alias("CodeA"), F.col("form").alias("one"))
    second = codes.select(F.col("StockCode").alias("CodeB"), F.col("form").alias("other"))
    return links.join(first, "one").join(second, "other").where("CodeA < CodeB").select(
        "CodeA", "CodeB", F.col("one").alias("DescriptionA"), F.col("other").alias("DescriptionB"), "Edits"
    )


def return_filter_audit(
    lines: DataFrame, codes=NON_PRODUCT_CODES, prefixes=NON_PRODUCT_PREFIXES, keywords=ADMIN_KEYWORDS
) -> DataFrame:
    """What each fee, voucher and administrative rule of the return analysis drops, in all and alone.

    Lines are counted by code and description first, so the rules are tested once
    per distinct pair instead of once per line.
    """
    code, text = F.col("StockCode"), F.col("Description")
    rules = [("code", x, code == x) for x in codes]
    rules += [("prefix", x, F.startswith(F.lower(code), F.lit(x))) for x in prefixes]
    rules += [("keyword", x, F.contains(F.lower(text), F.lit(x))) for x in keywords]
    rules += [("missing", name, F.col(name).isNull()) for name in ("StockCode", "Description")]
    listed = lines.sparkSession.createDataFrame([(i, kind, rule) for i, (kind, rule, _) in enumerate(rules)], "id int, Kind string, Rule string")

    pairs = lines.groupBy(code, text).agg(F.count("*").alias("n"))
    hits = pairs.withColumn("ids", F.array_compact(F.array(*(F.when(test, F.lit(i)) for i, (_, _, test) in enumerate(rules)))))
    by_code = hits.select(code, "n", F.when(F.size("ids") == 1, F.col("n")).otherwise(0).alias("alone"), F.explode("ids").alias("id"))
    by_code = by_code.groupBy("id", "StockCode").agg(F.sum("n").alias("n"), F.sum("alone").alias("alone"))
    found = by_code.groupBy("id").agg(F.sum("n").alias("Lines"), F.sum("alone").alias("OnlyLines"), F.count("StockCode").alias("Codes"))
    return listed.join(found, "id", "left").select("Kind", "Rule", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("Lines", "OnlyLines", "Codes")))


# -- SQL checks (DuckDB, over the view ``invoice_lines``) ---------------------------------------

_TIDY_SQL = "trim(regexp_replace(lower(Description), ' +', ' ', 'g'), ' ')"

DESCRIPTION_DRIFT_SQL = f"""WITH {SALES_BASE_CTE},
forms AS (
    SELECT StockCode, CAST(date_trunc('month', ts) AS DATE) AS Month, {_TIDY_SQL} AS form, count(*) AS n
    FROM sales WHERE StockCode IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
usual AS (SELECT * FROM forms WHERE form <> '' QUALIFY row_number() OVER (PARTITION BY StockCode, Month ORDER BY n DESC, form) = 1),
steps AS (SELECT *, lag(form) OVER (PARTITION BY StockCode ORDER BY Month) AS old FROM usual)
SELECT StockCode, Month, old AS OldDescription, form AS NewDescription FROM steps WHERE old <> form"""

# DuckDB measures edits in bytes; at most 4 of them can be one character, which the last test then settles.
SAME_PRODUCT_CODES_SQL = f"""WITH {SALES_BASE_CTE},
forms AS (SELECT StockCode, {_TIDY_SQL} AS form, count(*) AS n FROM sales WHERE {IS_RETURNS_BASE_SQL} GROUP BY ALL),
usual AS (
    SELECT *, regexp_replace(form, '[^0-9]', '', 'g') AS digits FROM forms WHERE form <> ''
    QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, form) = 1
),
near AS (
    SELECT a.StockCode AS CodeA, b.StockCode AS CodeB, a.form AS x, b.form AS y
    FROM usual a JOIN usual b ON a.digits = b.digits AND a.StockCode < b.StockCode
    WHERE abs(length(a.form) - length(b.form)) <= 1 AND levenshtein(a.form, b.form) <= 4
)
SELECT CodeA, CodeB, x AS DescriptionA, y AS DescriptionB, CAST(x <> y AS INTEGER) AS Edits FROM near
WHERE x = y OR len(list_filter(range(0, length(x) + 1), lambda i: left(x, i) = left(y, i) AND (
    substring(x, i + 2) = substring(y, i + 2) OR substring(x, i + 1) = substring(y, i + 2) OR substring(x, i + 2) = substring(y, i + 1)))) > 0"""

_RULES_SQL = ", ".join(
    f"('{kind}', '{rule}')"
    for kind, rules in (
        ("code", NON_PRODUCT_CODES), ("prefix", NON_PRODUCT_PREFIXES), ("keyword", ADMIN_KEYWORDS), ("missing", ["StockCode", "Description"]),
    )
    for rule in rules
)

RETURN_FILTER_AUDIT_SQL = f"""WITH rules(Kind, Rule) AS (VALUES {_RULES_SQL}),
numbered AS (SELECT *, row_number() OVER () AS line FROM invoice_lines),
hits AS (
    SELECT Kind, Rule, line, StockCode, count(*) OVER (PARTITION BY line) AS rules_hit
    FROM rules JOIN numbered ON CASE Kind
        WHEN 'code' THEN StockCode = Rule
        WHEN 'prefix' THEN starts_with(lower(StockCode), Rule)
        WHEN 'keyword' THEN contains(lower(Description), Rule)
        ELSE CASE Rule WHEN 'StockCode' THEN StockCode IS NULL ELSE Description IS NULL END END
)
SELECT Kind, Rule, CAST(count(line) AS BIGINT) AS Lines, CAST(count(line) FILTER (rules_hit = 1) AS BIGINT) AS OnlyLines,
       CAST(count(DISTINCT StockCode) AS BIGINT) AS Codes
FROM rules LEFT JOIN hits USING (Kind, Rule) GROUP BY Kind, Rule"""
