"""Streaming word counts, host means and co-occurrence counts.

A stream reads line rows (``file``, ``offset``, ``line``) from a folder of
Parquet files as they arrive.  Counts and totals add up, so every micro-batch is
summed by itself (``sums_to_store``) and the current result is the sum over all
batches (``read_sums``): no batch reads or rewrites what earlier ones counted, and
no state has to fit into memory.  A batch counts once its commit record is
written, and a batch repeated after a restart counts once; the checkpoint records
which source files each batch consumed.  Derived values such as means and shares
are computed when reading, since one new row can change the share of every
neighbor of an item.

Results that need a watermark keep Spark's state instead (``run_to_store``); every
batch then appends the keys it changed, and the latest value of a key holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seqstats.functions.tokens import words
from seqstats.operators import averages, cooccurrence, text
from seqstats.sources.paths import exists
from seqstats.streaming.upsert import commit, committed_runs

LINE_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
    ]
)


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Line rows of the Parquet files in ``source`` as an unbounded stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def sums_to_store(lines: DataFrame, summarize: Callable[[DataFrame], DataFrame], store: str, checkpoint: str) -> None:
    """Summarize each batch of the lines that have arrived, and keep the sums under ``store``."""
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_runs(spark, store):
            return
        run = uuid.uuid4().hex
        summarize(batch).write.parquet(f"{store}/sums/{run}")
        commit(spark, store, batch_id, run)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_sums(spark: SparkSession, store: str, keys: Sequence[str], values: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Values of every key, each merged over all batches by its function; no rows before the first batch."""
    runs = committed_runs(spark, store).values()
    if not runs:
        return spark.createDataFrame([], ", ".join([f"{k} string" for k in keys] + [f"{v} bigint" for v in values]))
    sums = spark.read.parquet(*[f"{store}/sums/{run}" for run in runs])
    return sums.groupBy(*keys).agg(*[merge(v).alias(v) for v, merge in values.items()])


def run_to_store(aggregated: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation, appending each batch's changed keys under ``store``.

    With ``available_now`` the query processes everything present and stops;
    otherwise the started query is returned for the caller to manage.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Appending keeps earlier files: a replayed batch adds identical rows,
        # which the latest-value read below does not count twice.
        batch.write.mode("append").parquet(f"{store}/batch={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def read_latest(spark: SparkSession, store: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest value of every key over all batches written by ``run_to_store``; no rows before the first batch."""
    if not exists(spark, store):
        return spark.createDataFrame([], ", ".join([f"{k} string" for k in keys] + [f"{v} bigint" for v in values]))
    log = spark.read.parquet(store)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Word counts: (word, n)."""
    return lines.select(F.explode(words("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def host_bytes_updates(lines: DataFrame) -> DataFrame:
    """Per-host line counts and byte totals: (host, n, total)."""
    log = averages.access_log_table(lines)
    return log.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bytes").cast("bigint")).alias("total")
    )


def pair_count_updates(lines: DataFrame) -> DataFrame:
    """Rest-of-line pair counts: (item, neighbor, n)."""
    return cooccurrence.pair_rows(text.split_sequences(lines)).groupBy("item", "neighbor").agg(
        F.count(F.lit(1)).alias("n")
    )


def word_count_stream(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process newly arrived files and return the current word counts: (word, n)."""
    sums_to_store(read_line_stream(spark, source, files_per_batch), word_count_updates, store, checkpoint)
    return read_sums(spark, store, ["word"], {"n": F.sum})


def host_avg_bytes_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process newly arrived files and return current host means: (host, n, avg_bytes)."""
    sums_to_store(read_line_stream(spark, source, files_per_batch), host_bytes_updates, store, checkpoint)
    latest = read_sums(spark, store, ["host"], {"n": F.sum, "total": F.sum})
    return latest.select("host", "n", (F.col("total") / F.col("n")).alias("avg_bytes"))


def pair_counts_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process newly arrived files and return the current pair counts: (item, neighbor, n)."""
    sums_to_store(read_line_stream(spark, source, files_per_batch), pair_count_updates, store, checkpoint)
    return read_sums(spark, store, ["item", "neighbor"], {"n": F.sum})


def pair_relative_freq_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process newly arrived files and return current shares: (item, neighbor, rel_freq)."""
    return cooccurrence.relative_pairs(pair_counts_stream(spark, source, store, checkpoint, files_per_batch))
