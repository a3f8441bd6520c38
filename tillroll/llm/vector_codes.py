"""Short codes for vectors by product quantisation, with Orchard's search for the nearest entry.

A vector of integers is cut into equal parts, and each part is replaced by the
number of the nearest entry of that part's codebook.  Orchard's search keeps, for
every entry, all entries sorted by their distance from it.  A part walks the list
of the best entry found so far, jumps to the list of any better one, marks what it
has visited, and stops where the list is more than twice as far away as the part:
nothing beyond can be nearer.

Distances and means are integers, so codes don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: Integer steps per unit of a component.
SCALE = 4096
#: Components beyond this many steps count as this many, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def orchard_search(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point and its squared distance; of equally near ones the first."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best, turn = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    nearest = ((points - entries[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    walking = np.arange(len(points))
    while len(walking):
        met = lists[best[walking], turn[walking]]
        within = apart[best[walking], met] <= 4 * nearest[walking]
        walking, met = walking[within], met[within]
        turn[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        distance = ((points[rows] - entries[met]) ** 2).sum(1)
        better = (distance < nearest[rows]) | (distance == nearest[rows]) & (met < best[rows])
        rows = rows[better]
        best[rows], nearest[rows], turn[rows] = met[better], distance[better], 0
        walking = walking[turn[walking] < len(entries)]
    return best, nearest


def integer_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers, cut into ``parts`` of ``width`` components; missing ones at the end are 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid = np.zeros((len(sizes), parts * width))
    grid[row, place] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(grid * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(sizes), parts, width)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is complete and finite."""
    return vectors.where("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf'))")


def _entry_sums(codebooks: np.ndarray):
    parts, entries, width = codebooks.shape

    def entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts the parts
        for batch in batches:
            points = integer_parts(batch.column("embedding"), parts, width)
            for part in range(parts if len(points) else 0):
                code, _ = orchard_search(points[:, part], codebooks[part])
                np.add.at(total[part, :, :width], code, points[:, part])
                total[part, :, width] += np.bincount(code, minlength=entries)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "total": total.reshape(-1)[place]})

    return entry_sums


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of integers, indexed by part, entry and component.

    They start with the parts of the vectors with the smallest ``vec_id`` and are
    refined on all vectors ``rounds`` times.  There are fewer entries if there are
    fewer vectors.  Each task sums its own parts, so only sums of the codebooks'
    size are shuffled and reach the driver.
    """
    kept = usable(vectors).select("vec_id", "embedding")
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    first = kept.where("vec_id is not null").orderBy("vec_id", "embedding").limit(entries).collect()
    start = pa.array([r.embedding for r in first], pa.list_(pa.float64()))
    codebooks = integer_parts(start, parts, -(-longest // parts)).transpose(1, 0, 2)
    for _ in range(rounds if codebooks.size else 0):
        sums = kept.select("embedding").mapInArrow(_entry_sums(codebooks), "place bigint, total bigint")
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for place, value in sums.groupBy("place").agg(F.sum("total")).collect():
            total.reshape(-1)[place] = value
        uses = total[:, :, -1:]
        codebooks = np.where(uses > 0, total[:, :, :-1] // np.maximum(uses, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The ``code`` of every usable vector, two hex digits a part, and its squared ``error``; ``vec_id`` and ``label`` stay."""
    parts, entries, width = codebooks.shape

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = integer_parts(batch.column("embedding"), parts, width)
            found = [orchard_search(points[:, part], codebooks[part]) for part in range(parts)] if entries else []
            written = np.stack([code for code, _ in found], 1).astype(np.uint8) if found else np.zeros((len(points), parts), np.uint8)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [row.tobytes().hex() for row in written],
                "error": sum((error for _, error in found), np.zeros(len(points), np.int64)),
            })

    kept = usable(vectors).select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    return kept.mapInArrow(codes, "vec_id bigint, label bigint, code string, error bigint")


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors under codebooks learned from them.

    Reads ``vec_id``, ``embedding`` and ``label``.  Vectors that are null or hold a
    null, NaN or infinite component are left out; shorter ones count as ending in
    zeros, and an empty one as all zeros.  Repeated rows are coded and counted each.
    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the error of all vectors
    with the same label, nulls together) and ``codebooks_sha256``.  An empty table
    gives an empty result.
    """
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = materialize(encode(vectors, codebooks))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = coded.alias("v").join(labels.alias("l"), F.expr("v.label <=> l.label"))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def coded_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector of the embeddings table."""
    return vector_codes(read_table(spark, base_dir, "embeddings"))
