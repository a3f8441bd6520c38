"""tillroll: retail invoice-line analytics on Apache Spark.

Every analysis is a lazy DataFrame function built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan shuffles; nothing is collected to the driver except
size-bounded helper values (split points, bucket counts).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
