"""Strict parsing of invoice times written as ``M/d/yyyy H:mm``.

Month, day and hour have one or two digits, minutes two, the year four, one
blank between date and time and nothing else.  Anything else, an impossible
calendar date, an empty string or NULL parses to NULL; rows are never dropped
by parsing.

Two forms are produced:

* ``invoice_timestamp`` is a ``TIMESTAMP``, the type stored in results;
* ``invoice_time_local`` is the same wall clock as ``TIMESTAMP_NTZ``.  Hours,
  weekdays, dates and months are taken from it.

Times carry no zone.  Run sessions with ``spark.sql.session.timeZone=UTC``
(as :func:`tillroll.session.local_session` does) so that no wall-clock time
falls into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"
INVOICE_DATE_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_timestamp(text="InvoiceDate") -> Column:
    """Invoice time as ``TIMESTAMP``; NULL when the text does not have the exact shape or is
    not a real calendar time.  The shape test is a cheap ``rlike``; the calendar check is
    the strict datetime parser."""
    text = _as_column(text)
    return F.when(text.rlike(INVOICE_DATE_REGEX), F.try_to_timestamp(text, F.lit(INVOICE_DATE_FORMAT)))


def invoice_time_local(text="InvoiceDate") -> Column:
    """Wall-clock invoice time (``TIMESTAMP_NTZ``), NULL when the text does not parse."""
    return invoice_timestamp(text).cast("timestamp_ntz")


def local_to_timestamp(local: Column) -> Column:
    """Convert a wall-clock ``TIMESTAMP_NTZ`` back to the ``TIMESTAMP`` used in results."""
    return local.cast("timestamp")


# DuckDB spelling of the same parse, for SQL checks over the raw tables.
INVOICE_TIME_SQL = (
    r"CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') "
    r"THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END"
)
