"""Incremental and streaming jobs over deliveries arriving as files.

Deliveries land as files in a folder; a Structured Streaming file source
reads one file per micro-batch in arrival (modification-time) order.  Spark's
checkpoint fixes each batch's files, so after a stop a batch is replayed with
exactly the same input; every ``foreachBatch`` writer here overwrites only the
output of its own batch id, which makes a replay idempotent and the outputs
append-only across batches.
"""
