"""Exact document de-duplication with an index of content digests.

The index is cut into shards by digest.  Each shard keeps a cuckoo filter over
its live digests in front of buckets with the digests themselves: a miss in the
filter proves that a text is new, a hit is verified in its bucket.  Unlike a
Bloom filter a cuckoo filter can forget, so withdrawn contents are deleted.  A
filter that overflows is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: Digests in a shard, on average.
SHARD_ROWS = 100_000
#: Rows that one digest sends to its shard at most, however many copies it has.
SLICES = 16
INDEX_SCHEMA = "digest string, keep_id bigint, copies bigint"


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion; buckets of four 16-bit fingerprints."""

    SLOTS, KICKS = 4, 200

    def __init__(self, buckets: int = 1 << 10):
        self.mask = buckets - 1  # a power of two less one
        self.table: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & self.mask
        return mark, first, first ^ self._jump(mark)

    def _jump(self, mark: int) -> int:
        return (mark * 0x5BD1E995) & self.mask

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return mark in self.table[first] or mark in self.table[second]

    def insert(self, key: int) -> bool:
        """Add a key; False means that the filter is full and must be rebuilt larger."""
        mark, at, second = self._places(key)
        if len(self.table[at]) >= self.SLOTS:
            at = second
        for kick in range(self.KICKS):
            if len(self.table[at]) < self.SLOTS:
                self.table[at].append(mark)
                return True
            turn = kick % self.SLOTS
            mark, self.table[at][turn] = self.table[at][turn], mark
            at ^= self._jump(mark)
        return False

    def delete(self, key: int) -> None:
        """Remove one key that was inserted before."""
        mark, first, second = self._places(key)
        self.table[first if mark in self.table[first] else second].remove(mark)


class DigestShard:
    """Live digests with the document that stays and the number of copies."""

    def __init__(self, buckets: int = 1 << 10):
        self._resize(buckets, [])

    def _resize(self, buckets: int, entries: list[list]) -> None:
        while True:
            self.filter = CuckooFilter(buckets)
            self.buckets: list[list[list]] = [[] for _ in range(buckets)]
            if all(self._store(entry) for entry in entries):
                return
            buckets *= 2

    def _bucket(self, digest: str) -> list[list]:
        return self.buckets[int(digest[16:32], 16) & self.filter.mask]

    def _store(self, entry: list) -> bool:
        self._bucket(entry[0]).append(entry)
        return self.filter.insert(int(entry[0][:16], 16))

    def find(self, digest: str) -> list | None:
        """The entry of a live digest."""
        if int(digest[:16], 16) not in self.filter:
            return None
        return next((entry for entry in self._bucket(digest) if entry[0] == digest), None)

    def insert(self, digest: str, doc_id: int | None, copies: int) -> None:
        """Add copies of a content; the largest document id stays."""
        if entry := self.find(digest):
            entry[1] = max((x for x in (entry[1], doc_id) if x is not None), default=None)
            entry[2] += copies
        elif not self._store([digest, doc_id, copies]):
            self._resize(2 * len(self.buckets), list(self.entries()))

    def delete(self, digest: str) -> None:
        """Forget a content and all its copies; unknown digests are ignored."""
        if entry := self.find(digest):
            self._bucket(digest).remove(entry)
            self.filter.delete(int(digest[:16], 16))

    def entries(self) -> Iterator[list]:
        """All live entries."""
        return (entry for bucket in self.buckets for entry in bucket)


def _update_shard(changes: pd.DataFrame) -> pd.DataFrame:
    shard = DigestShard()
    for step in ("stored", "deleted", "inserted"):
        rows = changes[changes["step"] == step]
        for digest, doc_id, copies in zip(rows["digest"], rows["keep_id"], rows["copies"]):
            if step == "deleted":
                shard.delete(digest)
            else:
                shard.insert(digest, None if pd.isna(doc_id) else int(doc_id), int(copies))
    found = pd.DataFrame(list(shard.entries()), columns=["digest", "keep_id", "copies"])
    return found.astype({"keep_id": "Int64", "copies": "int64"})


def content_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 with A-Z lower-cased, as lowercase hex; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.sha2(lowered.cast("binary"), 256)


def update_index(digests: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Fold new documents into an index of live digests.

    ``digests`` has ``doc_id`` and ``digest``; ``index`` is an earlier result;
    ``withdrawn`` lists digests to delete before the new documents are added.
    Returns ``digest``, ``keep_id`` (the largest document id, null if all are
    null) and ``copies``.  Copies are folded before the shuffle and in slices,
    so a content that fills a third of the table costs its shard a few rows.
    """
    slices = digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    changes = slices.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")).select(
        "digest", "keep_id", "copies", F.lit("inserted").alias("step")
    )
    if index is not None:
        changes = changes.unionByName(index.select("digest", "keep_id", "copies", F.lit("stored").alias("step")))
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        changes = changes.unionByName(gone.selectExpr("digest", "cast(null as bigint) keep_id", "0L copies", "'deleted' step"))
    changes = materialize(changes)
    shards = max(1, -(-changes.count() // SHARD_ROWS))
    shard = F.pmod(F.conv(F.substring("digest", 33, 8), 16, 10).cast("bigint"), F.lit(max(shards, 12)))
    return changes.groupBy(shard.alias("shard")).applyInPandas(_update_shard, INDEX_SCHEMA)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which copy of its content stays, and how many there are.

    Reads only ``doc_id`` and ``text``.  Null texts equal empty ones.  A row is
    kept if its id is the group's largest; rows that repeat that id are kept alike.
    """
    hashed = materialize(docs.select("doc_id", content_digest(F.col("text")).alias("digest")))
    index = materialize(update_index(hashed))
    return hashed.join(index, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.expr("doc_id <=> keep_id").alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_groups(read_table(spark, base_dir, "documents"))
