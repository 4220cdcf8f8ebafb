"""Stored summaries of input files that may be delivered again in corrected versions.

A store keeps the summary of every file as it was delivered, in one folder per
run (``parts``), a ledger of the current version of each file and the run that
holds it (``files``), and, if wanted, totals over the current versions
(``data``).  A delivery with a higher version number than the recorded one
replaces it: its former summary is subtracted from the totals and the new one
added, without reading any other file.  Equal and lower versions are ignored.
So a rerun, a restart before the commit record (see ``upsert``) or corrections
in another order change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqstats.operators import averages, cooccurrence, text
from seqstats.sources.paths import scratch_root
from seqstats.streaming.upsert import commit, latest_commit, read_store

#: Lines of a host and file for which one byte value at least is stored, as a share of all: bounds the error of ranks.
POINTS = 200


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    """(file, version, part) of all current files."""
    v, run = latest_commit(spark, store)
    if v < 0:
        return spark.createDataFrame([], "file string, version long, part string")
    return spark.read.parquet(f"{store}/files/v={v}/run={run}")


def _summaries(spark: SparkSession, store: str, files: DataFrame) -> DataFrame | None:
    """Stored summaries of the given (file, part) rows, or None if there are none."""
    parts = [row.part for row in files.select("part").distinct().collect()]
    if not parts:
        return None
    stored = spark.read.parquet(*[f"{store}/parts/{part}" for part in parts])
    return stored.join(files.select("file", "part"), ["file", "part"], "left_semi").drop("part")


def deliver(
    spark: SparkSession, rows: DataFrame, store: str, summarize: Callable[[DataFrame], DataFrame],
    count: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Take in the files of ``rows`` (file, version, ...) whose versions are newer than the recorded ones.

    ``summarize`` turns rows into summaries with a ``file`` column.  With
    ``count``, the sums of a number ``n`` by key are kept current; sums of 0 are
    dropped.  ``count`` turns summaries without their file into one row per key
    without NULLs, to which each summary adds by itself.
    """
    scratch_root(spark)
    ledger = _ledger(spark, store)
    offered = rows.groupBy("file").agg(F.max("version").cast("long").alias("version"))
    known = ledger.select("file", F.col("version").alias("former"), "part")
    taken = offered.join(known, "file", "left").filter("former is null or version > former").checkpoint()
    if taken.isEmpty():
        return
    run, (version, _) = uuid.uuid4().hex, latest_commit(spark, store)
    fresh = summarize(rows.join(taken.select("file", "version"), ["file", "version"], "left_semi"))
    fresh.withColumn("part", F.lit(run)).write.parquet(f"{store}/parts/{run}")
    if count:
        added = spark.read.parquet(f"{store}/parts/{run}").drop("file", "part")
        former = _summaries(spark, store, taken.filter("part is not null"))
        if former is None:
            changes = count(added)
            keys = [c for c in changes.columns if c != "n"]
        else:
            # A corrected file mostly repeats its former version; what both hold cancels out before it is counted.
            former = former.drop("file")
            gone = count(former.exceptAll(added)).withColumn("n", -F.col("n"))
            keys = [c for c in gone.columns if c != "n"]
            changes = count(added.exceptAll(former)).unionByName(gone).groupBy(*keys).agg(F.sum("n").alias("n"))
        if version >= 0:
            # Changes are dealt by their keys already, so the join shuffles the stored totals only.
            stored = read_store(spark, store).withColumnRenamed("n", "stored")
            n = F.coalesce("stored", F.lit(0)) + F.coalesce("n", F.lit(0))
            changes = stored.join(changes, keys, "full").select(*keys, n.alias("n"))
        totals = changes.filter("n <> 0")
        totals.write.parquet(f"{store}/data/v={version + 1}/run={run}")
    current = ledger.join(taken.select("file"), "file", "left_anti").unionByName(taken.select("file", "version", F.lit(run).alias("part")))
    current.write.parquet(f"{store}/files/v={version + 1}/run={run}")
    commit(spark, store, version + 1, run)


def pair_counts_corrections(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Take in (new or corrected) files of sequence lines; return the pair counts over the current files: (item, neighbor, n).

    The summary of a file is its sequences, which take far less room than their
    pairs; those of a replaced version are counted once more to be subtracted.
    """

    def sequences(lines: DataFrame) -> DataFrame:
        return text.split_sequences(lines).select("file", "items")

    deliver(spark, rows, store, sequences, cooccurrence.pair_counts)
    stored = read_store(spark, store)
    return spark.createDataFrame([], "item string, neighbor string, n long") if stored is None else stored


def byte_points(lines: DataFrame) -> DataFrame:
    """One summary per file and host of an access log: (file, host, points).

    ``points`` holds at most ``POINTS`` byte values with the number of lines they
    stand for: their own and those of the smaller values since the last point, which
    are fewer than one in ``POINTS``.
    """
    counts = averages.access_log_table(lines, keep=("file",)).groupBy("file", "host", "bytes").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("file", "host")
    upto = counts.withColumn("upto", F.sum("n").over(group.orderBy("bytes"))).withColumn("all", F.sum("n").over(group))
    step = F.floor(F.col("upto") * POINTS / F.col("all"))
    kept = upto.filter(step > F.floor((F.col("upto") - F.col("n")) * POINTS / F.col("all")))
    since = F.col("upto") - F.coalesce(F.lag("upto").over(group.orderBy("bytes")), F.lit(0))
    points = kept.select("file", "host", F.struct("bytes", since.alias("lines")).alias("point"))
    return points.groupBy("file", "host").agg(F.collect_list("point").alias("points"))


def host_bytes_quantiles_upsert(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Take in access log files; return typical and large response sizes per host: (host, n, median_bytes, p95_bytes).

    ``n`` is exact.  The sizes occur in the log, and their ranks are off by less than
    one in ``POINTS`` lines of the host, in whatever order files arrive: the errors
    of the files' summaries add up to that share of all lines.
    """
    deliver(spark, rows if "version" in rows.columns else rows.withColumn("version", F.lit(1)), store, byte_points)
    stored = _summaries(spark, store, _ledger(spark, store))
    if stored is None:
        return spark.createDataFrame([], "host string, n long, median_bytes long, p95_bytes long")
    counts = stored.select("host", F.inline("points")).groupBy("host", "bytes").agg(F.sum("lines").alias("lines"))
    host = Window.partitionBy("host")
    ranks = counts.withColumn("upto", F.sum("lines").over(host.orderBy("bytes"))).withColumn("n", F.sum("lines").over(host))

    def quantile(percent: int):
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("n"), F.col("bytes"))).cast("long")

    return ranks.groupBy("host").agg(F.max("n").alias("n"), quantile(50).alias("median_bytes"), quantile(95).alias("p95_bytes"))
