"""Jaccard self-join of documents on word n-grams, by vertical partitioning.

The global order of the n-grams (by hash) is cut into fragments.  Two sets as
similar as asked for differ in so few n-grams that at least one fragment must be
equal in both.  Of a document's fragments only the rarest count, just as many as are
sure to include an equal one, so a common passage doesn't bring unrelated documents
together.  Candidates are then compared exactly: overlaps are counted fragment by
fragment and summed per pair.

Equal sets are joined first and take part once.  Pairs are never written out:
each comparison returns a spanning forest of its links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import connected_groups, materialize, read_table, shingles

#: Documents and n-grams that one side of a comparison holds, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 1200, 1_500_000
#: Rows that leave a Python worker together.
OUTPUT_ROWS = 1 << 16
#: Columns of the 0/1 matrix that one partial count multiplies.
FRAGMENT = 4096
#: N-grams in fewer documents of a block are counted pair by pair, the others by matrix products.
RARE = 24


def size_classes(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Classes of set sizes, one row each: lower bound, n-grams in which linked sets can differ, spare fragments.

    Sizes that can link lie at most one class apart.  The spare fragments allow
    for those that are empty by chance in the smallest sets of the class.
    """
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * (250 - percent) // 100, bounds[-1] * 100 // percent + 1))
    low, high = np.array(bounds[:-1]), np.array(bounds[1:]) - 1
    changes = 2 * high * (100 - percent) // (100 + percent)
    count = 1 + changes * 1.1
    empty = count * np.exp(-low * percent / 100 / count)
    return np.stack([low, changes, 1 + np.minimum(empty + 2 * np.sqrt(empty), changes // 4).astype(np.int64)], 1)


def fragment_keys(grams: np.ndarray, percent: int, classes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each size class that a set takes part in: its number, the fragments to spare, and hashes of the set's fragments.

    There are more fragments than n-grams in which linked sets can differ, so some stay
    untouched.  In any order that all sets share, the first untouched fragment of two
    linked sets comes before the last ``spare`` ones of both.  Only if a set leaves more
    fragments empty than planned can the untouched ones all be empty; such a rare set also
    gives every n-gram by itself, and spares none.
    """
    size = len(grams)
    own = int(np.searchsorted(classes[:, 0], size, "right")) - 1
    for at in (own, own + 1) if size * 100 // percent >= classes[own + 1, 0] else (own,):
        _, changes, extra = map(int, classes[at])
        if not changes:
            continue
        count = changes + 1 + extra
        number = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        start = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        salt = np.uint64((at * 0x2545F4914F6CDD1D) % (1 << 64))
        keys = np.add.reduceat(grams * (grams | np.uint64(1)), start) ^ salt
        if len(start) > changes:
            yield at, len(start) - changes - 1, keys
        else:
            yield at, 0, np.r_[keys, grams ^ ~salt]


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "size": pa.array(map(len, sets), pa.int64()), "set": pa.array(keys, pa.binary())}
            )

    return describe


def _cut(words: int, percent: int):
    classes = size_classes(percent)

    def packed(rows: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        names, numbers, spares, keys = zip(*rows)
        sizes = [len(x) for x in keys]
        columns = {"doc_id": np.array(names, np.int64), "class": np.array(numbers, np.int16), "spare": np.array(spares, np.int32)}
        return pa.RecordBatch.from_pydict({k: np.repeat(v, sizes) for k, v in columns.items()} | {"part": np.concatenate(keys).view(np.int64)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if len(grams := shingles(text.as_py(), words)):
                    for found in fragment_keys(grams, percent, classes):
                        held.append((name, *found))
                        rows += len(found[-1])
                if rows >= OUTPUT_ROWS:
                    yield packed(held)
                    held, rows = [], 0
        if rows:
            yield packed(held)

    return cut


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two sets share, counted fragment by fragment of the n-gram order and summed."""
    number, sizes = len(sets), [len(s) for s in sets]
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    codes, doc = codes[order], np.repeat(np.arange(number), sizes)[order]

    rare = (uses[codes] > 1) & (uses[codes] < RARE)
    gram, owner = codes[rare], doc[rare]
    total = np.zeros(number * number, np.int64)
    for apart in range(1, RARE - 1):  # the owners of an n-gram stand side by side, in ascending order
        same = np.flatnonzero(gram[apart:] == gram[:-apart])
        if not len(same):
            break
        total += np.bincount(owner[same] * number + owner[same + apart], minlength=number * number)
    total = total.reshape(number, number)
    total += total.T

    frequent = np.flatnonzero(uses >= RARE)
    column = np.searchsorted(frequent, codes[uses[codes] >= RARE])
    owner = doc[uses[codes] >= RARE]
    for start in range(0, len(frequent), FRAGMENT):
        part = slice(*np.searchsorted(column, [start, start + FRAGMENT]))
        held = np.zeros((number, min(FRAGMENT, len(frequent) - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def _links(words: int, percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc_id")
        ids = block["doc_id"].to_numpy(np.int64)
        sets = [shingles(t, words) for t in block["text"]]
        sizes = np.array([len(s) for s in sets])
        linked = (100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes[None, :])
        np.fill_diagonal(linked, True)
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least
            least = np.array([before[row].min() for row in linked])
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    return links


def place_in_blocks(sized: DataFrame, percent: int) -> DataFrame:
    """The comparisons that every document takes part in: ``doc_id``, ``group`` and two blocks, ``low`` and ``high``.

    ``sized`` has ``node``, ``group`` and ``size``.  A group that fits one block
    is compared at once.  A larger one is cut into bands of set sizes, so wide
    that links reach no further than the next band, and these into blocks; only
    blocks of the same and of neighbouring bands meet.
    """
    fits = (F.count("*") <= BLOCK_DOCS) & (F.sum("size") <= BLOCK_SHINGLES)
    whole = sized.groupBy("group").agg(fits.alias("fits"))
    band = F.floor(F.log("size") / math.log(100.1 / percent)).cast("int")
    banded = sized.join(whole, "group").withColumn("band", F.when(F.col("fits"), 0).otherwise(band))
    load = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    loads = banded.groupBy("group", "band").agg(load.alias("blocks"))
    beside = loads.select("group", F.explode(F.expr("array(band - 1, band, band + 1)")).alias("band"), F.struct("band", "blocks").alias("near"))
    met = loads.join(beside.groupBy("group", "band").agg(F.collect_list("near").alias("near")), ["group", "band"])

    number = "shiftleft(cast({} as bigint), 32) + {}"
    own = number.format("band", "pmod(xxhash64(node), blocks)")
    others = f"flatten(transform(near, b -> transform(sequence(0, b.blocks - 1), i -> {number.format('b.band', 'i')})))"
    placed = banded.join(met, ["group", "band"]).withColumn("own", F.expr(own)).withColumn("others", F.expr(others))
    placed = placed.select(F.col("node").alias("doc_id"), "group", "own", F.size("others").alias("n"), F.explode("others").alias("other"))
    return placed.where("own <> other or n = 1").select(
        "doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.  A null text and
    a text without words have no n-grams and stand alone.  Rows with a null
    ``doc_id`` come back with the component of equal texts, or null.
    """
    texts = docs.select("doc_id", "text")
    described = materialize(texts.mapInArrow(_describe(words), "doc_id bigint, size bigint, set binary"))
    classes = materialize(described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first")))
    copies = described.join(classes, "set").where("doc_id <> first").select("doc_id").distinct()
    leaders = texts.where("doc_id is not null").join(materialize(copies), "doc_id", "left_anti")
    keyed = leaders.mapInArrow(_cut(words, percent), "doc_id bigint, class smallint, spare int, part bigint")
    shared = materialize(keyed.withColumn("uses", F.count("*").over(Window.partitionBy("part"))).where("uses > 1"))
    frequent_first = Window.partitionBy("doc_id", "class").orderBy(F.desc("uses"), F.desc("part"))
    rare = materialize(shared.withColumn("place", F.row_number().over(frequent_first)).where("place > spare").select("doc_id", "part"))
    hubs = rare.groupBy("part").agg(F.min("doc_id").alias("hub"))
    stars = rare.join(hubs, "part").where("doc_id <> hub")
    near = materialize(connected_groups(stars.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))))

    sized = near.join(described.select(F.col("doc_id").alias("node"), "size").dropDuplicates(["node"]), "node")
    blocks = texts.join(materialize(place_in_blocks(sized, percent)), "doc_id")
    links = blocks.groupBy("group", "low", "high").applyInPandas(_links(words, percent), "a bigint, b bigint")
    joined = connected_groups(links)
    named = materialize(
        classes.join(joined.select(F.col("node").alias("first"), "group"), "first", "left")
        .select("set", F.coalesce("group", "first").alias("component"))
    )
    return described.select("doc_id", "size", "set").join(named, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word runs."""
    return jaccard_groups(read_table(spark, base_dir, "documents"), words=3, percent=90)
