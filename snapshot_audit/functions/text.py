"""Text formats of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_text(ts: Column) -> Column:
    """Timestamp as 'YYYY-MM-DD hh:mm:ss', plus '.' and the fraction of a second
    without trailing zeros when it is not zero ('2026-03-04 05:06:07.12').

    Formatted in the session time zone, which the readers pin to UTC.
    """
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1000000))
    frac = F.rtrim(F.lpad(micros.cast("string"), 6, "0"), F.lit("0"))
    return F.when(ts.isNotNull(), F.concat(base, F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit(""))))
