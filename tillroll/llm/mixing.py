"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Of
all rates that give each source its target number of words, the ones closest in
entropy to taking every document once are exponentially tilted by document size:
``min(limit, exp(tilt * size / mean size))``.  One tilt per source solves the
convex dual; Newton steps find it, each one an aggregation over the table of
(source, size) counts.  Rates then become whole copies.

A null text has size 0.  Null is a source of its own.  Documents of size 0 are
never taken.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: Copies of one document, and words of one source as a multiple of its size.
LIMIT = 3
WEIGHTS = (5, 2, 1)
#: Parts into which the documents of one source and size are cut when copies are dealt out.
PARTS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """Target words for every source, from one row of ``source`` and ``source_size`` each.

    Sources in code point order, null last, take the weights in turn and share
    all words by them.  No target exceeds ``limit`` times its source; the excess
    is shared again by weight among the others until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = materialize(sizes.select("source", "source_size", weight.alias("weight")))
    most = limit * F.col("source_size")
    total, level = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], 0.0
    while True:
        above = F.col("weight") * level > most
        held, free = ranked.agg(F.sum(F.when(above, most).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        raised = (total - held) / free if free else level
        if raised <= level:
            return ranked.select("source", "source_size", F.least(F.col("weight") * level, most.cast("double")).alias("target"))
        level = raised


def solve_tilts(counts: DataFrame, targets: DataFrame, limit: int = LIMIT, steps: int = 60) -> DataFrame:
    """The ``tilt`` of every source, by Newton steps on the logarithm of its words.

    ``counts`` holds ``source_key``, ``size`` (positive) and ``n``, ``targets``
    holds ``source_key`` and ``target``.  A step that leaves the bracket of the
    solution halves the bracket instead.  Raises if a source is not within a
    thousandth of its target after ``steps`` steps.
    """
    ceiling = F.lit(math.log(limit))
    state = materialize(
        counts.groupBy("source_key").agg(F.expr("sum(n * size) / sum(n)").alias("mean")).join(targets, "source_key").select(
            "source_key", "mean", "target", F.lit(0.0).alias("tilt"), F.lit(-700.0).alias("low"), (F.col("mean") * ceiling).alias("high")
        )
    )
    exponent = F.least(F.expr("tilt * size / mean"), ceiling)
    words = F.expr("n * size") * F.exp(exponent)
    slope = F.when(exponent < ceiling, words * F.expr("size / mean")).otherwise(0.0)
    for _ in range(steps):
        reached = counts.join(state, "source_key").groupBy("source_key", "mean", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope")
        )
        bracketed = reached.withColumns({
            "low": F.expr("if(words < target, tilt, low)"),
            "high": F.expr("if(words < target, high, tilt)"),
            "newton": F.expr("tilt - try_divide(words * ln(words / target), slope)"),
            "off": F.expr("abs(words / target - 1)"),
        })
        state = materialize(bracketed.select(
            "source_key", "mean", "target", "low", "high", "off",
            F.expr("case when off < 0.001 then tilt when newton > low and newton < high then newton else (low + high) / 2 end").alias("tilt"),
        ))
        if state.where("off >= 0.001").isEmpty():
            return state.select("source_key", "mean", "tilt")
    raise RuntimeError("the tilts of some sources have not converged")


def _whole_copies(limit: int):
    def deal(cells: pd.DataFrame) -> pd.DataFrame:
        """Round one source's expected copies, from large documents to small, carrying the difference on."""
        cells = cells.sort_values(["size", "part"], ascending=[False, True], ignore_index=True)
        copies, owed = [], 0.0
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            owed += size * n * rate
            take = min(max(round(owed / size), 0), limit * n) if size else 0
            owed -= take * size
            copies.append(take)
        return cells.assign(copies=np.array(copies, np.int64))[["source_key", "size", "part", "n", "copies"]]

    return deal


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """How often each document enters a mix in which every source has its target share of words.

    Reads ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size``,
    ``source_size`` and ``target`` of its source, ``copies`` (0 to ``limit``) and
    ``taken``, the words that the mix takes from it.  Which of several documents
    of equal size get a copy more depends on a hash of their ids alone.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = materialize(docs.select(
        "doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
    ))
    cells = materialize(sized.groupBy("source", "source_key", "size", "part").agg(F.count("*").alias("n")))
    sizes = cells.groupBy("source", "source_key").agg(F.expr("sum(n * size)").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, limit).withColumn("source_key", key))
    counts = materialize(cells.where("size > 0").groupBy("source_key", "size").agg(F.sum("n").alias("n")))
    tilts = solve_tilts(counts, targets.where("source_size > 0").select("source_key", "target"), limit)
    rate = F.exp(F.least(F.expr("tilt * size / mean"), F.lit(math.log(limit))))
    rates = cells.join(tilts, "source_key").select("source_key", "size", "part", "n", rate.alias("rate"))
    dealt = rates.groupBy("source_key").applyInPandas(
        _whole_copies(limit), "source_key string, size bigint, part bigint, n bigint, copies bigint"
    )
    plan = materialize(targets.drop("source").join(dealt, "source_key", "left"))
    order = Window.partitionBy("source_key", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    placed = sized.withColumn("place", F.row_number().over(order))
    copies = F.expr("coalesce(copies div n + if(place <= copies % n, 1, 0), 0)")
    return placed.join(plan, ["source_key", "size", "part"], "left").select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents, its sources weighted 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))
