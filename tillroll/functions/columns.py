"""Column names and schemas of the invoice-line data."""

from pyspark.sql import types as T

# The eight fields of an export record, in file order.
SOURCE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Header line of every CSV export file.
EXPORT_HEADER = ",".join(SOURCE_COLUMNS)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

LOADED_LINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("DeliveryId", T.LongType())])

LOADED_COLUMNS = SOURCE_COLUMNS + ["DeliveryId"]
