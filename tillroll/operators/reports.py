"""Report tables behind the charts: top-k lists, histograms, density curves, means.

These stay Spark frames.  Top-k uses ``orderBy().limit()``, which Spark runs
as a per-partition top-k merge (``TakeOrderedAndProject``); the ``Rank``
window then runs over at most ``k`` rows.  Histograms and densities take
their range from scalar subqueries and aggregate map-side, so no value list
is ever collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.products import PAIR_KEYS


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"), *df.columns)


def top_segments(segments: DataFrame, k: int = 15, by: str = "RFM_Segment") -> DataFrame:
    """The ``k`` segments with most customers, ties by segment ascending."""
    counted = segments.groupBy(by).agg(F.count("*").alias("CustomerCount"))
    return _ranked(counted, [F.col("CustomerCount").desc(), F.col(by).asc()], k)


def top_pairs(affinity: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most co-purchased pairs, ties by the four pair keys ascending, NULLs first."""
    order = [F.col("PurchaseCount").desc()] + [F.col(c).asc_nulls_first() for c in PAIR_KEYS]
    return _ranked(affinity, order, k)


def top_return_rates(rates: DataFrame, k: int = 15, min_sold: int = 100) -> DataFrame:
    """The ``k`` highest return rates among products selling more than ``min_sold``."""
    order = [F.col("ReturnRate").desc(), F.col("StockCode").asc_nulls_first(), F.col("Description").asc_nulls_first()]
    return _ranked(rates.where(F.col("TotalSold") > min_sold), order, k)


def _in_range(values: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return values.select(F.col(col).cast("double").alias("x")).where(F.col("x").between(lo, hi))


def histogram(values: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` over ``lo <= x <= hi``.

    Bins span the kept values' observed min to max (widened by 0.5 each way
    when they are equal); the last bin is closed.  Every bin is listed, empty
    ones with 0.  No rows when no value is kept.
    """
    spark: SparkSession = values.sparkSession
    kept = _in_range(values, col, lo, hi)
    same = F.min("x") == F.max("x")
    stats = kept.select(
        F.struct(
            F.when(same, F.min("x") - 0.5).otherwise(F.min("x")).alias("mn"),
            F.when(same, F.max("x") + 0.5).otherwise(F.max("x")).alias("mx"),
        )
    ).scalar()
    mn, mx = stats.getField("mn"), stats.getField("mx")
    width = (mx - mn) / bins
    binned = kept.select(F.least(F.floor((F.col("x") - mn) / width), F.lit(bins - 1)).cast("int").alias("Bin"))
    counts = binned.groupBy("Bin").agg(F.count("*").alias("Count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("Bin"))
    return (
        grid.join(F.broadcast(counts), "Bin", "left")
        .where(mn.isNotNull())
        .select(
            "Bin",
            (mn + F.col("Bin") * width).alias("BinStart"),
            (mn + F.col("Bin") * width + width).alias("BinEnd"),
            F.coalesce(F.col("Count"), F.lit(0)).cast("long").alias("Count"),
        )
    )


def density(values: DataFrame, col: str, lo: float, hi: float, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` over ``lo <= x <= hi`` on ``points`` evenly spaced points,
    scaled to histogram counts.

    Bandwidth by Scott's rule (sample standard deviation times n^(-1/5)).
    Each value is expanded to every grid point by a generator and the
    per-point sums are aggregated map-side, so the work is n * points with one
    tiny shuffle and no join.  No rows when n < 2 or all values are equal.
    """
    kept = _in_range(values, col, lo, hi)
    stats = kept.select(
        F.struct(
            F.min("x").alias("mn"),
            F.max("x").alias("mx"),
            F.count("*").alias("n"),
            (F.stddev_samp("x") * F.pow(F.count("*").cast("double"), F.lit(-0.2))).alias("h"),
        )
    ).scalar()
    mn, mx, n, h = (stats.getField(f) for f in ("mn", "mx", "n", "h"))
    step = (mx - mn) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    spread = kept.where((n >= 2) & (h > 0)).select("x", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("Point"))
    contrib = spread.select("Point", F.exp(-F.pow((mn + F.col("Point") * step - F.col("x")) / h, 2) / 2).alias("k"))
    sums = contrib.groupBy("Point").agg(F.sum("k").alias("s"))
    dens = F.col("s") / norm
    return sums.select(
        F.col("Point").cast("int").alias("Point"),
        (mn + F.col("Point") * step).alias("X"),
        dens.alias("Density"),
        (dens * n * (mx - mn) / bins).alias("ScaledCount"),
    )


def mean_cadence(cadence: DataFrame, lo: float = 1, hi: float = 90) -> DataFrame:
    """One row: the unweighted mean cadence over customers within ``lo..hi`` days, and their number."""
    kept = _in_range(cadence, "AvgPurchaseCadence_Days", lo, hi)
    return kept.agg(F.avg("x").alias("MeanCadence_Days"), F.count("*").alias("Customers"))


# -- SQL checks (DuckDB); ``{values}`` is a subquery yielding column ``x`` -------------------------

HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x BETWEEN {lo} AND {hi}),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS mn,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS mx FROM v),
b AS (SELECT CAST(least(floor((x - mn) / ((mx - mn) / {bins})), {bins} - 1) AS INTEGER) AS Bin FROM v, s),
g AS (SELECT CAST(range AS INTEGER) AS Bin FROM range({bins}))
SELECT g.Bin, mn + g.Bin * ((mx - mn) / {bins}) AS BinStart, mn + g.Bin * ((mx - mn) / {bins}) + (mx - mn) / {bins} AS BinEnd,
       CAST((SELECT count(*) FROM b WHERE b.Bin = g.Bin) AS BIGINT) AS Count
FROM g, s WHERE s.mn IS NOT NULL"""

DENSITY_SQL = """
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x BETWEEN {lo} AND {hi}),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS Point FROM range({points})),
k AS (
    SELECT g.Point, s.mn + g.Point * (s.mx - s.mn) / ({points} - 1) AS X, s.n, s.h, s.mn, s.mx,
           exp(-pow((s.mn + g.Point * (s.mx - s.mn) / ({points} - 1) - v.x) / s.h, 2) / 2) AS kern
    FROM g, s, v WHERE s.n >= 2 AND s.h > 0
)
SELECT Point, X, sum(kern) / (n * h * sqrt(2 * pi())) AS Density,
       sum(kern) / (n * h * sqrt(2 * pi())) * n * (mx - mn) / {bins} AS ScaledCount
FROM k GROUP BY Point, X, n, h, mn, mx"""

MEAN_CADENCE_SQL = """
SELECT avg(x) AS MeanCadence_Days, CAST(count(x) AS BIGINT) AS Customers
FROM ({values}) WHERE x BETWEEN 1 AND 90"""
