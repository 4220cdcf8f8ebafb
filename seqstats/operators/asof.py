"""As-of joins: pair every row with the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier(rows: DataFrame, sources: DataFrame, key: str, time: str, ties: list[str]) -> DataFrame:
    """``rows`` with the struct ``source``: the latest row of ``sources`` with the same key and an earlier time, or NULL.

    The struct holds the time, the columns ``ties``, which decide between sources
    at the same time (the greatest wins), and the others.  Rows and sources without
    key or time match nothing.

    The rows of a key are ordered hour by hour: each hour starts with the latest
    source of the hours before, found from one row per key and hour.  So a busy key
    is dealt over many tasks, and nothing is collected per key.
    """
    others = [c for c in sources.columns if c not in (key, time, *ties)]
    source = F.struct(time, *ties, *others)
    hour = F.struct(F.col(time).cast("date").alias("day"), F.hour(time).alias("hour"))
    complete = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.filter(complete).select(F.col(key).alias("_key"), hour.alias("_hour"), F.col(time).alias("_time"), F.struct("*").alias("_row"))
    known = sources.filter(complete).select(F.col(key).alias("_key"), hour.alias("_hour"), F.col(time).alias("_time"), source.alias("_source"))
    both = asked.unionByName(known, allowMissingColumns=True)
    by_hour = Window.partitionBy("_key").orderBy("_hour")
    earlier = F.last("_source", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    carried = both.groupBy("_key", "_hour").agg(F.max("_source").alias("_source")).select("_key", "_hour", earlier.alias("_source"))
    carried = carried.filter("_source is not null").withColumn("_time", F.col(f"_source.{time}"))
    # At equal times a row comes before the sources, which are not earlier.
    in_order = Window.partitionBy("_key", "_hour").orderBy("_time", F.col("_row").isNull(), "_source")
    latest = F.last("_source", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.unionByName(carried, allowMissingColumns=True).withColumn("source", latest).filter("_row is not null")
    unmatched = rows.filter(~complete).withColumn("source", F.lit(None).cast(matched.schema["source"].dataType))
    return matched.select("_row.*", "source").unionByName(unmatched)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Time between two timestamps in seconds, fractions included."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)").cast("double")
