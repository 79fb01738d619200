"""Points in time as Spark literals, whatever the time zone of the machine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(when: dt.datetime) -> dt.datetime:
    """``when`` as an aware time; one without a zone is read as UTC."""
    return when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)


def instant(when: dt.datetime | str) -> Column:
    """A timestamp literal. A text is read in the session's time zone."""
    return F.lit(utc(when) if isinstance(when, dt.datetime) else when).cast("timestamp")
