"""Exact positions and running totals over a global order, without a single-partition window.

A window without ``PARTITION BY`` sends every row to one task.  Here the rows are
range-partitioned by the order and written to the checkpoint once, so that the
partitions stay as they are.  Each partition is summed up on its own, and the
totals of all earlier partitions are added.  Only one row per partition meets in a
single task.  The number of partitions is that of any other shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def add_running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, for each name, the sum of its value over this row and all rows before it in ``order``.

    ``order`` must be total for the result to be defined.  With ``F.lit(1)`` as
    value the total is the row's position, from 1.
    """
    ensure_checkpoint_dir(df.sparkSession)
    valued = df.select("*", *(value.alias(name) for name, value in totals.items()))
    dealt = valued.repartitionByRange(*([partitions] if partitions else []), *order)
    parts = dealt.withColumn("__part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("__part").agg(*(F.sum(name).alias(f"__{name}") for name in totals))
    before = sums.select("__part", *(F.sum(f"__{name}").over(earlier).alias(f"__{name}") for name in totals))
    within = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in df.columns if c not in totals]
    return parts.join(before, "__part").select(
        *kept, *((F.sum(name).over(within) + F.coalesce(f"__{name}", F.lit(0))).alias(name) for name in totals)
    )


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """``ntile`` numbering: ``n`` rows in ``tiles`` groups, the first ``n mod tiles`` one larger."""
    small = F.floor(n / tiles)
    large_rows = (n % tiles) * (small + 1)
    in_large = F.floor((rank - 1) / (small + 1)) + 1
    return F.when(rank <= large_rows, in_large).otherwise(F.floor((rank - 1 - large_rows) / F.greatest(small, F.lit(1))) + n % tiles + 1).cast("int")


def add_exact_tiles(
    df: DataFrame, orderings: dict[str, Column], id_col: str = "CustomerID", tiles: int = 5, partitions: int | None = None
) -> DataFrame:
    """Add one tile column per ordering, equal to ``ntile`` over the whole table.

    ``orderings`` maps an output column to a non-NULL sort key (ascending); ties are
    broken by ``id_col``, which must be unique.  All orderings are ranked together:
    each row takes part once per ordering, as a narrow row.
    """
    keys = F.array(*(key.cast("double") for key in orderings.values()))
    rows = df.select(id_col, F.posexplode(keys).alias("ordering", "key"))
    ranked = add_running_totals(rows, [F.col("ordering"), F.col("key"), F.col(id_col)], {"rank": F.lit(1)}, partitions)
    n = df.select(F.count("*")).scalar()
    tile = tile_of_rank(F.col("rank") - F.col("ordering") * n, n, tiles)
    scores = ranked.select(id_col, "ordering", tile.alias("tile")).groupBy(id_col).agg(
        *(F.max(F.when(F.col("ordering") == i, F.col("tile"))).alias(name) for i, name in enumerate(orderings))
    )
    return df.join(scores, id_col)
