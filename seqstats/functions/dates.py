"""Log timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format time, e.g. 12/Mar/2026:08:02:35 +0100.
CLF_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def log_time(line: Column | str) -> Column:
    """Instant of a log line's bracketed time; NULL when there is none."""
    c = F.col(line) if isinstance(line, str) else line
    return F.try_to_timestamp(F.regexp_extract(c, r"\[([^\]]*)\]", 1), F.lit(CLF_TIME))


def log_day(line: Column | str) -> Column:
    """UTC calendar date of a log line's bracketed time; NULL when there is none.

    The date is derived from the instant (epoch seconds), so it does not depend
    on the session time zone.
    """
    return F.date_from_unix_date(F.floor(F.unix_seconds(log_time(line)) / 86400).cast("int"))
