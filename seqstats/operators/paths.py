"""Ordered item paths that many sequences follow."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_paths(seqs: DataFrame, percent: int = 1) -> DataFrame:
    """Paths of two or more items that at least ``percent`` of all sequences contain: (path, n, support).

    A sequence contains a path if it has the path's items in that order, with
    anything in between; it counts once.  Paths are grown item by item from the
    frequent ones, each from the rests of the sequences behind it.  NULL items
    are left out, and a NULL sequence is an empty one.
    """
    items = F.array_compact(F.coalesce("items", F.array().cast("array<string>")))
    lines = seqs.select(F.transform(items, lambda item: F.array(item)).alias("sequence"))
    total = lines.count()
    # Half a sequence below the whole number needed, so that no rounding decides.
    least = max(-(-total * percent // 100) - 0.5, 0.5) / max(total, 1)
    found = PrefixSpan(minSupport=least, maxPatternLength=(1 << 31) - 1).findFrequentSequentialPatterns(lines)
    paths = found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n"))
    return paths.filter(F.size("path") > 1).withColumn("support", F.col("n") / F.lit(max(total, 1)))
