"""Draw the documents that look most like a target text collection, by importance resampling.

Every run of 1 to ``longest`` words falls into one of ``buckets`` by its
checksum.  The gain of a bucket is the logarithm of how much more frequent it is
in the target than in the documents, and the weight of a document is the sum of
gains over its runs.  Adding a random (Gumbel) number that follows from the
document id alone and taking the highest sums draws documents without
replacement, with chances in proportion to the exponential of their weights.

The highest sums are found by a distributed quickselect: random pivot keys are
compared with all keys still in question, and the exact numbers of keys before,
at and after each pivot narrow these down until a pivot is the last key drawn.
Only the drawn rows are sorted and ranked, in ranges.

Rows: a NULL or wordless text has no runs and weight 0, and is never drawn while
``least_words`` is above 0.  Repeated rows are each drawn on their own; equal
sums go to the smaller id, a missing id coming last.  Without documents or
target texts the weights follow from the empty counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqstats.llm.batches import saved, ship, slices
from seqstats.llm.terms import run_hashes, terms

ship(__name__)

BUCKETS = 10_000
#: Random keys that each turn of the selection compares with all keys in question.
PIVOTS = 24


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of a one-column table fall into each bucket; every task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(run_hashes(terms(batch.column("text")), longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.toDF("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number, rounded down, that follow from the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def weigh(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """(id, row, n_words, n_features, weight) for a table (id, row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = terms(batch.column("text"))
            owner, found = run_hashes(tokens, longest)
            # Exact sums: the differences of a running total of whole numbers.
            order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))])
            total = np.concatenate([[0], np.cumsum(gain[found[order] % len(gain)])])
            columns = [np.diff(tokens.starts), np.diff(ends), np.diff(total[ends])]
            kept = [batch.column("id"), batch.column("row")]
            yield pa.record_batch([*kept, *map(pa.array, columns)], names=["id", "row", "n_words", "n_features", "weight"])

    added = StructType.fromDDL("n_words long, n_features long, weight long")
    return docs.mapInArrow(run, StructType([docs.schema["id"], docs.schema["row"], *added]))


def kth_key(keys: DataFrame, k: int) -> tuple:
    """The ``k``-th smallest (from 1) of the distinct structs in the column ``key``, by quickselect over all rows."""
    kind, turn = keys.schema["key"].dataType, 0
    while True:
        drawn = keys.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted(tuple(row.key) for row in drawn)
        literals = [F.struct(*[F.lit(part) for part in pivot]).cast(kind) for pivot in pivots]
        counts = keys.agg(
            *[F.count_if(F.col("key") < p).alias(f"before{i}") for i, p in enumerate(literals)],
            *[F.count_if(F.col("key") == p).alias(f"at{i}") for i, p in enumerate(literals)],
        ).first()
        low, high, passed = None, None, 0
        for i, literal in enumerate(literals):
            before, upto = counts[f"before{i}"], counts[f"before{i}"] + counts[f"at{i}"]
            if before < k <= upto:
                return pivots[i]
            if upto < k:
                low, passed = literal, upto
            elif high is None:
                high = literal
        keys = keys.filter((F.lit(True) if low is None else F.col("key") > low) & (F.lit(True) if high is None else F.col("key") < high))
        k, turn = k - passed, turn + 1


def ranked(rows: DataFrame, name: str) -> DataFrame:
    """Add each row's place in the order of ``key`` as ``rank`` (from 1); sorted ranges are numbered side by side."""
    order = saved(rows.orderBy("key").withColumn("_at", F.monotonically_increasing_id()), name)
    order = order.withColumn("_part", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1))
    sizes = order.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return order.join(F.broadcast(firsts), "_part").withColumn("rank", F.col("_before") + F.col("_at") + 1).drop("_part", "_at", "_before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS,
    least_words: int = 20, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Per document: (row, n_words, n_features, weight, score, rank).

    ``row`` holds all columns of ``docs`` but the text.  ``percent`` of the
    documents with ``least_words`` words or more are drawn; ``rank`` is their
    place from 1 by falling score, and NULL for all others.
    """
    gain = gains(bucket_counts(docs.select(text), longest, buckets), bucket_counts(target.select(target_text), longest, buckets))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    packed = docs.select(F.col(doc_id).alias("id"), others.alias("row"), F.col(text).alias("text"))
    scored = weigh(packed, gain, longest).withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
    # The row number tells repeated rows apart.
    key = F.struct((-F.col("score")).alias("score"), F.col("id").isNull().alias("missing"), "id", F.monotonically_increasing_id().alias("nth"))
    rated = saved(scored.withColumn("key", key).drop("id", "score"), "resample-scores")
    columns = ["row", "n_words", "n_features", "weight", (-F.col("key.score")).alias("score")]
    eligible = F.col("n_words") >= least_words
    k = rated.filter(eligible).count() * percent // 100
    if not k:
        return rated.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = kth_key(rated.filter(eligible).select("key"), k)
    drawn = eligible & (F.col("key") <= F.struct(*[F.lit(part) for part in last]).cast(rated.schema["key"].dataType))
    winners = ranked(rated.filter(drawn), "resample-drawn")
    return rated.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).union(winners.select(*columns, "rank"))
