"""Helpers shared by the corpus operators: reading, shared tables and connected groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected edge list.

    ``edges`` has the bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``group``, the smallest node that can be reached; nodes without an edge are
    absent.  Alternates the large-star and small-star steps, which turn every
    component into a star around its smallest node in a logarithmic number of
    passes; each pass is a minimum per node and a join, never a collected
    neighbour list.
    """
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.expr("array(named_struct('a', a, 'm', m), named_struct('a', b, 'm', m))")).alias("e"))
        current = materialize(small.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = current.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 16
_POWERS = np.cumprod(np.full(_PIECE, _BASE, np.uint64), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(_PIECE, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words are separated by ASCII blanks.

    A word's hash is a difference of prefix sums over the bytes.  The text is
    worked on in pieces; what a piece has of an unfinished word is carried on.
    """
    found, carried, length = [], 0, 0
    for start in range(0, len(text), _PIECE):
        piece = np.frombuffer(text, np.uint8, min(_PIECE, len(text) - start), start)
        letters = np.zeros(len(piece) + 2, bool)
        letters[1:-1] = (piece != 32) & ((piece < 9) | (piece > 13))
        edges = np.flatnonzero(letters[1:] != letters[:-1])
        first, last = edges[::2], edges[1::2]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * _POWERS[: len(piece)], out=total[1:])
        sums = (total[last] - total[first]) * _INVERSE[first]
        if length and letters[1]:
            sums[0] = (carried + int(sums[0]) * pow(_BASE, length, 1 << 64)) % (1 << 64)
        elif length:
            found.append(np.array([carried], np.uint64))
        grown = length if length and letters[1] else 0
        length = 0
        if letters[-2]:
            carried = int(sums[-1])
            length = int(last[-1] - first[-1]) + (grown if len(sums) == 1 else 0)
            sums = sums[:-1]
        found.append(sums)
    if length:
        found.append(np.array([carried], np.uint64))
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, A-Z read as a-z.

    A text with fewer words is one run; a null text or one without words has none.
    """
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower())
    run = min(words, len(hashes))
    if not run:
        return hashes
    joined = np.full(len(hashes) - run + 1, run, np.uint64)
    for i in range(run):
        joined = joined * np.uint64(_BASE) + (hashes[i : len(hashes) - run + 1 + i] >> np.uint64(i))
    return np.unique(mix(joined))
