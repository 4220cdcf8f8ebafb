"""Typed log and reading tables and keyed means.

A mean is carried as a mergeable (total, n) pair: Spark's ``avg`` buffer does
this for a single pass, and ``bytes_partials``/``avg_from_partials`` make it
explicit so stored summaries combine without rescanning the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.functions.dates import log_day
from seqstats.functions.numbers import strict_int
from seqstats.functions.tokens import fields, is_blank


def _keep(df: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in df.columns]


def _log_fields(lines: DataFrame, line: str, with_day: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    keep = _keep(lines, "file", "offset", *also)
    day = [log_day(line).alias("day")] if with_day else []
    return lines.select(*keep, *day, fields(line).alias("_f")).filter(F.size("_f") > 0)


def access_log_table(lines: DataFrame, line: str = "line", with_day: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse web access log lines into (file, offset, host, bytes).

    The host is the first whitespace-separated field and the response size the
    last one.  A size that is not a strict 32-bit integer (``-``, ``512.0``,
    overflow) is 0 and still counts.  ``with_day`` adds the UTC ``day`` of the
    bracketed time (NULL when a line has none) and ``keep`` names further columns to pass on.  Whitespace-only lines have no fields and
    give no row; an empty line is host ``""`` with 0 bytes.
    """
    f = _log_fields(lines, line, with_day, keep)
    return f.select(
        *_keep(f, "file", "offset", "day", *keep),
        F.get("_f", 0).alias("host"),
        F.coalesce(strict_int(F.element_at("_f", -1)), F.lit(0)).alias("bytes"),
    )


def access_log_status(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse log lines into (file, offset, host, status, bytes).

    ``status`` is the second-to-last field as a strict integer (NULL when it is
    not one, or when a line has a single field); host and bytes as in
    ``access_log_table``.
    """
    f = _log_fields(lines, line)
    keep = _keep(f, "file", "offset")
    status = F.when(F.size("_f") >= 2, strict_int(F.element_at("_f", -2)))
    return f.select(
        *keep,
        F.get("_f", 0).alias("host"),
        status.alias("status"),
        F.coalesce(strict_int(F.element_at("_f", -1)), F.lit(0)).alias("bytes"),
    )


def avg_bytes_by_host_status(log: DataFrame) -> DataFrame:
    """Responses and mean bytes per host and status code: (host, status, n, avg_bytes double)."""
    return log.groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("bytes").cast("bigint")) / F.count(F.lit(1))).alias("avg_bytes"),
    )


def access_log_invalid_bytes(lines: DataFrame, line: str = "line") -> DataFrame:
    """Log lines whose size field is not a valid integer: (file, offset, host, field)."""
    f = _log_fields(lines, line)
    keep = _keep(f, "file", "offset")
    last = F.element_at("_f", -1)
    return f.filter(strict_int(last).isNull()).select(
        *keep, F.get("_f", 0).alias("host"), last.alias("field")
    )


def avg_bytes_by_host(log: DataFrame) -> DataFrame:
    """Mean response size per host, zero sizes included: (host, avg_bytes double)."""
    return log.groupBy("host").agg(
        (F.sum(F.col("bytes").cast("bigint")) / F.count(F.lit(1))).alias("avg_bytes")
    )


def avg_bytes_by_host_day(log: DataFrame) -> DataFrame:
    """Lines and mean response size per host and day: (host, day, n, avg_bytes double)."""
    return log.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("bytes").cast("bigint")) / F.count(F.lit(1))).alias("avg_bytes"),
    )


def bytes_partials(log: DataFrame, shard: str = "file") -> DataFrame:
    """Mergeable per-(shard, host) summaries: (shard, host, total bigint, n bigint)."""
    return log.groupBy(shard, "host").agg(
        F.sum(F.col("bytes").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def avg_from_partials(partials: DataFrame, key: str = "host") -> DataFrame:
    """Merge (total, n) summaries into a weighted mean: (key, total, n, mean double).

    Any grouping of the summaries (per file, day or server) gives the same
    result as a full rescan; the mean of shard means would not.
    """
    return (
        partials.groupBy(key)
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(key, "total", "n", (F.col("total") / F.col("n")).alias("mean"))
    )


def _reading_pieces(lines: DataFrame, line: str) -> DataFrame:
    keep = _keep(lines, "file", "offset")
    return lines.filter(~is_blank(line)).select(
        *keep, F.col(line).alias("line"), F.split(F.col(line), ",").alias("_p")
    )


def readings_table(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``year,temp`` lines into (file, offset, year string, temp int).

    Blank lines are skipped.  The year is the first comma piece, unchanged;
    the temperature is the second piece as a strict integer and further pieces
    are ignored.  Any other line makes every action fail, quoting the line: the
    check is a filter, which Spark keeps even when ``temp`` is not used.
    """
    p = _reading_pieces(lines, line)
    keep = _keep(p, "file", "offset")
    temp = strict_int(F.get("_p", 1))
    bad = F.raise_error(F.concat(F.lit("malformed reading line: "), F.col("line")))
    return p.filter(F.coalesce(temp, bad).isNotNull()).select(*keep, F.get("_p", 0).alias("year"), temp.alias("temp"))


def readings_validate(lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-blank reading lines without a valid temperature: (file, offset, line)."""
    p = _reading_pieces(lines, line)
    keep = _keep(p, "file", "offset")
    return p.filter(strict_int(F.get("_p", 1)).isNull()).select(*keep, "line")


def valid_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Readings with a valid temperature only: (file, offset, year, temp)."""
    p = _reading_pieces(lines, line)
    keep = _keep(p, "file", "offset")
    temp = strict_int(F.get("_p", 1))
    return p.filter(temp.isNotNull()).select(*keep, F.get("_p", 0).alias("year"), temp.alias("temp"))


def exact_float_ratio(num: Column, den: Column) -> Column:
    """num / den of two bigints, rounded once to the nearest float whatever their size.

    The numerator is scaled so that the whole quotient has at least 17 digits.
    One more digit tells whether a remainder is left, so that a quotient just
    above the middle of two floats is not taken for the middle.  Numbers up to
    2^24 need none of this: their double quotient rounds to the nearest float.
    """
    zeros = F.greatest(17 + F.length(den.cast("string")) - F.length(num.cast("string")), F.lit(0))
    scaled = F.concat(num.cast("string"), F.repeat(F.lit("0"), zeros)).cast("decimal(38,0)")
    whole = den.cast("decimal(38,0)")
    rest = scaled % whole
    digits = ((scaled - rest) / whole).cast("decimal(38,0)").cast("string")
    exact = F.concat(digits, F.when(rest == 0, "0").otherwise("1"), F.lit("E-"), (zeros + 1).cast("string")).cast("float")
    small = (F.abs(num) <= 1 << 24) & (den <= 1 << 24)
    return F.when(small, (num / den).cast("float")).otherwise(exact)


def avg_temp_by_year(readings: DataFrame) -> DataFrame:
    """Mean temperature per year, accumulated exactly, rounded to float last."""
    return readings.groupBy("year").agg(
        exact_float_ratio(F.sum(F.col("temp").cast("bigint")), F.count(F.lit(1))).alias("avg_temp")
    )


def avg_temp_by_year_counted(readings: DataFrame) -> DataFrame:
    """Mean temperature and number of readings per year: (year, avg_temp float, n)."""
    return readings.groupBy("year").agg(
        exact_float_ratio(F.sum(F.col("temp").cast("bigint")), F.count(F.lit(1))).alias("avg_temp"),
        F.count(F.lit(1)).alias("n"),
    )
