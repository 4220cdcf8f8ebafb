"""Fold new input files into stored summary tables by upsert.

A store is a folder of versions.  Version ``v`` written by run ``r`` holds the
summary table (``data/v=<v>/run=<r>``), the ledger of every input file merged
so far (``files/v=<v>/run=<r>``) and, written last, a commit record
(``commits/v=<v>``) naming the run.  Nothing is ever overwritten or removed:
an interrupted run leaves an uncommitted folder that readers ignore.
Folding a batch of rows reads the latest committed version, drops rows of
files already in the ledger, summarizes the rest, merges the two summaries by
key and writes version ``v+1``.  A rerun, or a restart after a failure before
the commit marker, therefore merges no file twice.  Old versions are kept so
readers of a committed version are never disturbed; removing them is left to
the store's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.operators import averages, cooccurrence, text
from seqstats.sources.paths import exists, scratch_root

Summarize = Callable[[DataFrame], DataFrame]
Merge = Callable[[DataFrame], DataFrame]


def latest_commit(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """(version, run) of the latest commit of ``store``, (-1, None) when nothing is committed."""
    if not exists(spark, f"{store}/commits"):
        return -1, None
    row = spark.read.parquet(f"{store}/commits").orderBy(F.col("v").desc(), F.col("run")).first()
    return (-1, None) if row is None else (int(row["v"]), row["run"])


def commit(spark: SparkSession, store: str, version: int, run: str) -> None:
    """Record, as the last step of a run, that its folders hold this version."""
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(f"{store}/commits/v={version}")


def committed_runs(spark: SparkSession, store: str) -> dict[int, str]:
    """The run that wrote each committed version or batch."""
    return {row.v: row.run for row in spark.read.parquet(f"{store}/commits").collect()} if exists(spark, f"{store}/commits") else {}


def latest_version(spark: SparkSession, store: str) -> int:
    """Latest committed version of ``store``, -1 when nothing is committed."""
    return latest_commit(spark, store)[0]


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The summary table of the latest committed version, or None."""
    v, run = latest_commit(spark, store)
    return None if v < 0 else spark.read.parquet(f"{store}/data/v={v}/run={run}")


def merged_files(spark: SparkSession, store: str) -> DataFrame | None:
    """Ledger of the files merged into the latest committed version: (file)."""
    v, run = latest_commit(spark, store)
    return None if v < 0 else spark.read.parquet(f"{store}/files/v={v}/run={run}")


def fold_files(spark: SparkSession, rows: DataFrame, store: str, summarize: Summarize, merge: Merge) -> int:
    """Merge the rows of files not yet in the store; return the committed version.

    ``rows`` must carry a ``file`` column.  ``summarize`` turns rows into a
    keyed summary and ``merge`` combines a union of summaries by key.
    """
    scratch_root(spark)
    v, run = latest_commit(spark, store)
    incoming = rows.select("file").distinct()
    if v >= 0:
        incoming = incoming.join(spark.read.parquet(f"{store}/files/v={v}/run={run}"), "file", "left_anti")
    new_files = incoming.checkpoint()
    if new_files.isEmpty():
        return v
    batch = summarize(rows.join(new_files, "file", "left_semi"))
    if v >= 0:
        batch = spark.read.parquet(f"{store}/data/v={v}/run={run}").unionByName(batch)
        ledger = spark.read.parquet(f"{store}/files/v={v}/run={run}").unionByName(new_files)
    else:
        ledger = new_files
    nv, new_run = v + 1, uuid.uuid4().hex
    merge(batch).write.mode("errorifexists").parquet(f"{store}/data/v={nv}/run={new_run}")
    ledger.write.mode("errorifexists").parquet(f"{store}/files/v={nv}/run={new_run}")
    commit(spark, store, nv, new_run)
    return nv


def word_count_summary(lines: DataFrame) -> DataFrame:
    return text.word_count(lines)


def word_count_merge(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("word").agg(F.sum("n").alias("n"))


def host_partials_summary(lines: DataFrame) -> DataFrame:
    log = averages.access_log_table(lines)
    return log.groupBy("host").agg(F.sum(F.col("bytes").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))


def host_partials_merge(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def stripe_counts_summary(lines: DataFrame) -> DataFrame:
    return cooccurrence.merge_stripes(text.split_sequences(lines))


def stripe_counts_merge(summaries: DataFrame) -> DataFrame:
    """Element-wise sum of count stripes per item; items without neighbors keep an empty map."""
    # An empty map gives one row without neighbor, which keeps the item; so the summaries are worked out once only.
    entries = summaries.select("item", F.explode_outer("stripe").alias("neighbor", "n"))
    return cooccurrence.count_stripes(entries.groupBy("item", "neighbor").agg(F.sum("n").alias("n")))


def _folded(spark: SparkSession, rows: DataFrame, store: str, summarize: Summarize, merge: Merge) -> DataFrame:
    fold_files(spark, rows, store, summarize, merge)
    stored = read_store(spark, store)
    if stored is not None:
        return stored
    # Nothing merged yet: an empty table with the summary's schema (resolving it runs no job).
    return spark.createDataFrame([], merge(summarize(rows)).schema)


def word_count_upsert(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Fold text-line rows into a stored (word, n) table and return it."""
    return _folded(spark, rows, store, word_count_summary, word_count_merge)


def host_partials_upsert(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Fold access-log rows into a stored (host, total, n) table; return it with the mean."""
    stored = _folded(spark, rows, store, host_partials_summary, host_partials_merge)
    return stored.select("host", "total", "n", (F.col("total") / F.col("n")).alias("mean"))


def stripe_counts_upsert(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Fold sequence-line rows into a stored (item, stripe, total) table and return it."""
    return _folded(spark, rows, store, stripe_counts_summary, stripe_counts_merge)
