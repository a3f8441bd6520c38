"""Shared pieces of the delivery streams: sources, batch folders, ledgers."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import LOADED_LINE_SCHEMA

EXPORT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def delivery_stream(spark: SparkSession, landing: str, schema=LOADED_LINE_SCHEMA, batch_bytes: int = 1 << 28) -> DataFrame:
    """Stream the Parquet files under ``landing``, oldest first, in micro-batches of about ``batch_bytes``.

    A micro-batch holds many small deliveries, so that a backlog takes time by its size and
    not by its number of files.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")  # a delivery counts however old its file is
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches_before(spark: SparkSession, base: str, batch_id: int, schema) -> DataFrame:
    """Rows written by batches with a smaller id (an empty frame before the first)."""
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(base).where(
        F.col("batch") < batch_id
    ).drop("batch")


def read_all_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(base).drop("batch")


#: Keeps state on the executors' disks, in files that the checkpoint stores; memory only holds a cache.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start in this block keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("delivery_id", T.LongType())])


def new_deliveries(batch: DataFrame, deliveries: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """Deliveries of this batch whose file name no other delivery loaded before; within the batch
    the earliest-arriving delivery of a file name wins.  A delivery may come in several files and
    batches.  Columns ``delivery_id``, ``file_name``."""
    spark = batch.sparkSession
    ids = batch.select(F.col("DeliveryId").alias("delivery_id")).distinct()
    meta = ids.join(deliveries.select("delivery_id", "file_name", "received_at"), "delivery_id")
    seen = read_batches_before(spark, ledger, batch_id, LEDGER_SCHEMA).groupBy("file_name").agg(F.first("delivery_id").alias("loaded"))
    open_names = meta.join(seen, "file_name", "left").where("loaded is null or loaded = delivery_id")
    w = Window.partitionBy("file_name").orderBy("received_at", "delivery_id")
    return open_names.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).select("delivery_id", "file_name")
