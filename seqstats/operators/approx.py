"""Estimates that avoid an exact count of every distinct value.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, well inside a 5% error bound.

Heavy hitters use Spark's ``freqItems``: a Misra-Gries summary with at most
``1/support`` counters per task, merged into one summary of the same size.
Every value whose count exceeds ``N/(1/support + 1)`` survives as a
candidate.  The candidates (a set of at most ``1/support`` values, a bound
fixed by the algorithm, so it is safe to broadcast) are then counted exactly
in a second pass over the rows; all other values fall into one NULL group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.functions.tokens import words

RSD = 0.01
# Smallest support Spark's summary accepts.
MIN_SUPPORT = 1e-4
# Separator for multi-column keys; the tokens it joins never contain whitespace.
KEY_SEP = "\t"


def distinct_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Estimated number of distinct tokens over all lines: (distinct_words double)."""
    tokens = lines.select(F.explode(words(line)).alias("word"))
    return tokens.agg(F.approx_count_distinct("word", RSD).cast("double").alias("distinct_words"))


def distinct_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``, never below 1: (key, name double)."""
    return df.groupBy(key).agg(
        F.greatest(F.approx_count_distinct(value, RSD).cast("double"), F.lit(1.0)).alias(name)
    )


def frequent_items(rows: DataFrame, cols: Sequence[str], report: float, floor: float) -> DataFrame:
    """Values of ``cols`` whose count is at least ``floor`` of all rows: (cols..., n_est double).

    Every value with a count of at least ``report`` of all rows is returned;
    none below ``floor``.  ``n_est`` is the exact count of a returned value.
    """
    if not 0 < floor <= report:
        raise ValueError("need 0 < floor <= report")
    support = max(MIN_SUPPORT, floor)
    if 1.0 / support < 1.0 / report:
        raise ValueError(f"report threshold {report} is below the smallest supported {MIN_SUPPORT}")
    cols = list(cols)
    key = F.col(cols[0]) if len(cols) == 1 else F.concat_ws(KEY_SEP, *[F.col(c) for c in cols])
    keyed = rows.select(key.alias("_key"))
    summary = keyed.stat.freqItems(["_key"], support)
    candidates = summary.select(F.explode("_key_freqItems").alias("_key")).withColumn("_hit", F.lit(True))
    tagged = keyed.join(F.broadcast(candidates), "_key", "left").select(
        F.when(F.col("_hit"), F.col("_key")).alias("_key")
    )
    counted = tagged.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy(F.lit(1))
    with_total = counted.select("_key", "_n", F.sum("_n").over(everything).alias("_total"))
    kept = with_total.filter(F.col("_key").isNotNull() & (F.col("_n") >= F.lit(floor) * F.col("_total")))
    if len(cols) == 1:
        out = [F.col("_key").alias(cols[0])]
    else:
        parts = F.split(F.col("_key"), KEY_SEP, len(cols))
        out = [F.get(parts, i).alias(c) for i, c in enumerate(cols)]
    return kept.select(*out, F.col("_n").cast("double").alias("n_est"))
