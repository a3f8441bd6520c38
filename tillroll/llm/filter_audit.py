"""How document filters interact: what every filter removes at every place of every order.

Each set of failed filters is mapped once to a wide integer with a field of 64 bits
for every step of every order; a field is 1 where that step removes the document.
Summing these integers over the documents of a part counts all outcomes at once.
No field can overflow into the next, since a table has fewer than 2**64 rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: The filters by letter; bit i of a document's ``failed`` is set if it fails the i-th.
FILTERS = "ABCDE"
ORDERS = list(itertools.permutations(range(len(FILTERS))))
#: One field for every step of every order, and one that counts the documents.
FIELDS = len(ORDERS) * len(FILTERS) + 1
#: Parts whose sums a task holds before it passes them on.
OPEN_PARTS = 2000
#: Tasks that first add up the sums of one part.
SPREAD = 32
SUMS = ("documents", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, filter string, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


@functools.cache
def packed_outcomes(failed: int) -> int:
    """The wide integer of a document that fails these filters."""
    fields = np.zeros(FIELDS, "<u8")
    fields[-1] = 1
    for number, order in enumerate(ORDERS):
        for step, place in enumerate(order):
            if failed >> place & 1:
                fields[number * len(FILTERS) + step] = 1
                break
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of wide integers."""
    return np.frombuffer(total.to_bytes(8 * FIELDS, "little"), "<u8").astype(np.int64)


def _add_up(values: Callable[[pa.RecordBatch], Iterator[tuple[str, tuple[int, ...]]]]):
    """A function for ``mapInArrow`` that sums wide integers by part."""

    def packed(sums: dict[str, list[int]]) -> pa.RecordBatch:
        columns = {name: [x[i].to_bytes(8 * FIELDS, "little") for x in sums.values()] for i, name in enumerate(SUMS)}
        return pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.string())} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = {}
        for batch in batches:
            for part, numbers in values(batch):
                if part not in sums and len(sums) == OPEN_PARTS:  # all of them are complete if rows come sorted
                    yield packed(sums)
                    sums = {}
                held = sums.setdefault(part, [0] * len(SUMS))
                for i, number in enumerate(numbers):
                    held[i] += number
        yield packed(sums)

    return add_up


def _of_documents(batch: pa.RecordBatch) -> Iterator[tuple[str, tuple[int, ...]]]:
    for part, failed, good, toxic in zip(*(batch.column(c).to_pylist() for c in ("part", "failed", "good", "toxic"))):
        number = packed_outcomes(failed)
        yield part, (number, number * good, number * toxic)


def _of_sums(batch: pa.RecordBatch) -> Iterator[tuple[str, tuple[int, ...]]]:
    for part, *numbers in zip(*(batch.column(c).to_pylist() for c in ("part", *SUMS))):
        yield part, tuple(int.from_bytes(x, "little") for x in numbers)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = np.tile(np.arange(len(FILTERS)), len(ORDERS))
    place = np.array(ORDERS).reshape(-1)
    names = ["".join(FILTERS[i] for i in order) for order in ORDERS for _ in order]
    for batch in batches:
        for part, numbers in _of_sums(batch):
            (*removed, documents), (*good, _), (*toxic, _) = (unpack(x) for x in numbers)
            removed = np.array(removed)
            of_filter = [removed[place == i] for i in range(len(FILTERS))]
            step_of = [steps[place == i] for i in range(len(FILTERS))]
            fails = np.array([x[at == 0][0] for x, at in zip(of_filter, step_of)])
            alone = np.array([x[at == len(FILTERS) - 1][0] for x, at in zip(of_filter, step_of)])
            kept = documents - removed.reshape(len(ORDERS), -1).cumsum(1).reshape(-1)
            yield pa.RecordBatch.from_pydict({
                "part": [part] * len(place), "filter_order": names, "step": pa.array(steps + 1, pa.int32()),
                "filter": [FILTERS[i] for i in place], "kept": kept, "removed": removed, "redundant": fails[place] - removed,
                "unique_fails": alone[place], "good_lost": good, "toxic_lost": toxic,
                "shapley": np.array([x.sum() for x in of_filter])[place],
            })


def interactions(documents: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step.

    ``documents`` has ``part``, ``failed`` (bits of ``FILTERS``), ``good`` and ``toxic``
    (0 or 1).  Every task adds up its own documents; the sums of a part then meet in
    up to ``SPREAD`` tasks and at last in one, however many documents the part has.
    """
    schema = "part string, " + ", ".join(f"{name} binary" for name in SUMS)
    sums = documents.select("part", "failed", "good", "toxic").mapInArrow(_add_up(_of_documents), schema)
    spread = sums.withColumn("spread", F.pmod(F.spark_partition_id(), F.lit(SPREAD)))
    near = spread.repartition("part", "spread").drop("spread").mapInArrow(_add_up(_of_sums), schema)
    whole = near.repartition("part").sortWithinPartitions("part").mapInArrow(_add_up(_of_sums), schema)
    return whole.mapInArrow(_report, AUDIT_SCHEMA)


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: under 200 words; B: fewer than half of its words are different; C: over 3 % of its
    characters are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    checks = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((check.cast("int") * (1 << i) for i, check in enumerate(checks)), F.lit(0))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the text filters A to D and E, which removes texts equal to that of a smaller ``doc_id``.

    Reads ``doc_id``, ``text`` and ``lang`` of the documents and ``doc_id``, ``quality`` and
    ``toxic`` of the labels.  Parts are the languages; a null language is the part ''.  A
    null text counts as empty.  Rows without an id never repeat another; rows that repeat
    an id count each, and none of them repeats the other.  Documents without a label are
    neither good nor toxic; of several labels one with 1 is enough.  Without documents
    there are no parts and no rows.
    """
    text = F.coalesce("text", F.lit(""))
    facts = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    ))
    firsts = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    first = F.expr("d.doc_id = f.doc_id and d.digest = f.digest")
    joined = facts.alias("d").join(firsts.alias("f"), first, "left").join(marks.alias("m"), F.expr("d.doc_id = m.doc_id"), "left")
    repeats = F.expr("d.doc_id is not null and f.doc_id is null")
    return interactions(joined.select(
        "d.part", (F.col("d.failed") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
        F.coalesce("m.quality", F.lit(0)).alias("good"), F.coalesce("m.toxic", F.lit(0)).alias("toxic"),
    ))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each language, alone and in every order."""
    return audit_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
