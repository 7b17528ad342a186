"""Times without a zone, computed without passing through one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The start of the hour of a zone-less timestamp, zone-less too.

    ``date_trunc`` would read it in the session's zone, where an hour may be
    skipped or repeated when clocks change.
    """
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))
