"""Reading the input tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import LOADED_LINE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types (no-op when they match)."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded invoice lines: eight source columns plus ``DeliveryId``."""
    return conform(read_table(spark, base_dir, "invoice_lines"), LOADED_LINE_SCHEMA)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Invoice-line Parquet at any Hadoop path, cast to the line schema.

    ``DeliveryId`` is kept when present, so loaded tables and plain
    conversions of a single CSV file are both accepted.
    """
    df = spark.read.parquet(path)
    fields = [f for f in LOADED_LINE_SCHEMA.fields if f.name in df.columns]
    return conform(df, T.StructType(fields))


def read_export_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_text").select(
        F.col("delivery_id").cast("bigint"), F.col("line_no").cast("int"), F.col("line").cast("string")
    )


def read_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_deliveries").select(
        F.col("delivery_id").cast("bigint"),
        F.col("file_name").cast("string"),
        F.col("channel").cast("string"),
        F.col("period_first").cast("date"),
        F.col("period_last").cast("date"),
        F.col("received_at").cast("timestamp"),
    )
