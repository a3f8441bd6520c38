"""Stock control: product classes by revenue and a demand forecast per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.predicates import is_sale
from tillroll.functions.sql import IS_RETURNS_BASE_SQL, SALES_BASE_CTE
from tillroll.operators.prepare import returns_lines
from tillroll.operators.ranking import add_running_totals

#: Weights of the newest week that a product's forecast is chosen from.
SMOOTHING = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7)


def product_abc_classes(lines: DataFrame, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """Class every product by its place in the order of revenue, best first.

    A product is in class A while the better ones hold less than ``a_limit`` of all
    revenue, in B while they hold less than ``b_limit``, else in C.  Fees, vouchers and
    administrative rows are no products.  Ties are ranked by stock code.
    """
    sold = returns_lines(lines).where(is_sale()).select("StockCode", line_amount().alias("amount"))
    products = sold.groupBy("StockCode").agg(F.sum("amount").cast("decimal(38,9)").alias("exact"))
    products = products.withColumn("Revenue", F.col("exact").cast("double"))
    ranked = add_running_totals(products, [F.desc("Revenue"), F.asc("StockCode")], {"Rank": F.lit(1), "running": F.col("exact")})
    total = ranked.select(F.max("running")).scalar().cast("double")
    better = (F.col("running") - F.col("exact")).cast("double") / total
    return ranked.select(
        "StockCode",
        "Revenue",
        "Rank",
        (F.col("running").cast("double") / total).alias("CumulativeShare"),
        F.when(better < a_limit, "A").when(better < b_limit, "B").otherwise("C").alias("Class"),
    )


def _smoothed(series: Column, weight: float) -> Column:
    """Exponential smoothing of a series: the last level, and the mean squared error of one-week forecasts on the way."""
    start = F.struct(F.element_at(series, 1).alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, value: Column) -> Column:
        miss = value - state.level
        return F.struct((state.level + weight * miss).alias("level"), (state.error + miss * miss).alias("error"))

    return F.aggregate(F.slice(series, 2, F.greatest(F.size(series) - 1, F.lit(0))), start, step)


def product_demand_forecast(sales: DataFrame, weeks_ahead: int = 4, weights: Sequence[float] = SMOOTHING) -> DataFrame:
    """Weekly units per product in the last ``weeks_ahead`` weeks, forecast from the weeks before them only.

    Each product's weekly units, on a logarithmic scale and with 0 for weeks without a
    sale, are smoothed exponentially.  Its weight is the one that would have forecast its
    own past best, one week ahead.  All test weeks get the last level.  A product's series
    has at most as many weeks as the sales cover.
    """
    sold = sales.where(F.col("StockCode").isNotNull() & F.col("ts").isNotNull())
    week = F.to_date(F.date_trunc("week", "ts"))
    weekly = sold.groupBy("StockCode", week.alias("Week")).agg(F.sum("Quantity").alias("Units"))
    first_test = F.date_sub(sold.select(F.to_date(F.date_trunc("week", F.max("ts")))).scalar(), 7 * (weeks_ahead - 1))

    dated = weekly.withColumn("first_test", first_test)
    weeks_before = (F.datediff("first_test", "Week") / 7).cast("int")
    past = dated.where("Week < first_test").groupBy("StockCode", "first_test").agg(
        F.map_from_entries(F.collect_list(F.struct(weeks_before, F.log1p("Units")))).alias("sold"), F.max(weeks_before).alias("oldest")
    )
    series = past.withColumn("series", F.expr("transform(sequence(oldest, 1, -1), w -> coalesce(sold[w], 0D))"))
    fits = F.array(*(_smoothed(F.col("series"), weight) for weight in weights))
    best = F.array_min(F.transform(fits, lambda fit: F.struct(fit.error, fit.level)))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks_ahead - 1)), lambda i: F.date_add("first_test", 7 * i)))
    forecast = series.select("StockCode", F.expm1(best.level).alias("PredictedUnits"), ahead.alias("Week"))
    return forecast.join(weekly, ["StockCode", "Week"], "left").select(
        "StockCode", "Week", F.greatest("PredictedUnits", F.lit(0.0)).alias("PredictedUnits"), F.coalesce("Units", F.lit(0)).alias("ActualUnits")
    )


# -- SQL check (DuckDB, over the view ``invoice_lines``) ------------------------------------------

PRODUCT_ABC_CLASSES_SQL = f"""WITH {SALES_BASE_CTE},
p AS (SELECT StockCode, sum(amount) AS exact, CAST(sum(amount) AS DOUBLE) AS Revenue FROM sales WHERE {IS_RETURNS_BASE_SQL} GROUP BY StockCode),
r AS (
    SELECT *, row_number() OVER o AS Rank, CAST(sum(exact) OVER (o ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running,
           CAST(sum(exact) OVER (o ROWS UNBOUNDED PRECEDING) - exact AS DOUBLE) AS better, CAST(sum(exact) OVER () AS DOUBLE) AS total
    FROM p WINDOW o AS (ORDER BY Revenue DESC, StockCode)
)
SELECT StockCode, Revenue, Rank, running / total AS CumulativeShare,
       CASE WHEN better / total < 0.8 THEN 'A' WHEN better / total < 0.95 THEN 'B' ELSE 'C' END AS Class
FROM r"""
