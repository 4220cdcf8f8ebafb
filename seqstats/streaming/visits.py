"""Visits and page transitions of web hosts, kept current while access log lines arrive late and out of order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqstats.functions.dates import log_time
from seqstats.operators.insights import VISIT_GAP, slot_sums, timed_requests, visits_from_slots
from seqstats.sources.paths import scratch_root
from seqstats.streaming.counts import read_latest, read_line_stream, read_sums, run_to_store, sums_to_store
from seqstats.streaming.upsert import commit, committed_runs


def host_visits_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1, lateness: str | None = None
) -> DataFrame:
    """Process newly arrived files and return the visits so far: (host, visit_start, visit_end, requests, total_bytes).

    The store keeps sums per host and half hour, from which visits follow; a late line
    changes its half hour and so may extend or join visits.  With ``lateness`` (such
    as ``"4 days"``) half hours older than that against the latest line are closed, and
    lines that arrive even later are left out; Spark then keeps the open ones as its state.
    """
    def sums(lines: DataFrame) -> DataFrame:
        requests = timed_requests(lines).withColumn("_at", F.timestamp_seconds("_time"))
        if lateness:
            requests = requests.withWatermark("_at", lateness)
        found = requests.groupBy("host", F.window("_at", f"{VISIT_GAP} seconds").alias("_window")).agg(*slot_sums())
        return found.withColumn("slot", F.unix_seconds("_window.start").cast("string")).drop("_window")

    lines = read_line_stream(spark, source, files_per_batch)
    keys, values = ["host", "slot"], {"first": F.min, "last": F.max, "n": F.sum, "bytes": F.sum}
    if lateness:
        run_to_store(sums(lines), store, checkpoint)
        slots = read_latest(spark, store, keys, list(values))
    else:
        sums_to_store(lines, sums, store, checkpoint)
        slots = read_sums(spark, store, keys, values)
    return visits_from_slots(slots.withColumn("slot", F.col("slot").cast("long")))


def page_requests(lines: DataFrame) -> DataFrame:
    """Requests with a readable time and a page: (host, time, file, offset, page), in seconds; pages without their query."""
    quoted = F.regexp_extract("line", '"([^"]*)"', 1)
    return lines.select(
        F.regexp_extract("line", r"^(\S*)", 1).alias("host"), F.unix_seconds(log_time("line")).alias("time"), "file", "offset",
        F.regexp_extract(quoted, r"^\s*\S+\s+([^\s?]*)", 1).alias("page"), F.regexp_extract(quoted, r"^\s*\S+\s+(\S)", 1).alias("_any"),
    ).filter("time is not null and _any <> ''").drop("_any")


def _with_slot(requests: DataFrame) -> DataFrame:
    return requests.withColumn("slot", F.floor(F.col("time") / VISIT_GAP)).withColumn("day", F.floor(F.col("time") / 86400))


def transitions(requests: DataFrame, wanted: DataFrame) -> DataFrame:
    """(host, slot, page, next_page, n) for steps of at most ``VISIT_GAP`` seconds that end in a wanted (host, slot).

    A step starts in the same slot or the one before, so each slot is put in order by
    itself, behind the last request of the slot before.
    """
    order = F.struct("time", "file", "offset", "page")
    last = requests.groupBy("host", "slot").agg(F.max(order).alias("r")).select("host", (F.col("slot") + 1).alias("slot"), "r")
    rows = requests.select("host", "slot", order.alias("r")).unionByName(last).join(wanted, ["host", "slot"], "left_semi")
    before = F.lag("r").over(Window.partitionBy("host", "slot").orderBy("r"))
    steps = rows.withColumn("before", before).filter((F.col("r.time") - F.col("before.time") <= VISIT_GAP) & (F.floor(F.col("r.time") / VISIT_GAP) == F.col("slot")))
    return steps.groupBy("host", "slot", F.col("before.page").alias("page"), F.col("r.page").alias("next_page")).agg(F.count(F.lit(1)).alias("n"))


def _read_requests(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    kind = "host string, time long, file string, offset long, page string, slot long, run string, day long"
    paths = [f"{store}/requests/run={run}" for run in runs]
    return spark.read.schema(kind).option("basePath", f"{store}/requests").parquet(*paths).drop("run")


def page_transitions_stream(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process newly arrived files and return which page follows which in a visit: (page, next_page, n, share).

    Every batch stores its requests by day and counts the steps of the half hours that
    they touch again, with the stored requests around them; the latest count of
    a half hour holds.  So a late line changes steps already counted, and a
    batch that is repeated after a stop counts once.
    """
    scratch_root(spark)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        done = committed_runs(spark, store)
        if batch_id in done:
            return
        run = uuid.uuid4().hex
        _with_slot(page_requests(batch)).write.partitionBy("day").parquet(f"{store}/requests/run={run}")
        new = _read_requests(spark, store, [run])
        touched = new.select("host", "slot").distinct()
        touched = touched.union(touched.select("host", F.col("slot") + 1)).distinct().checkpoint()
        days = [row.day for row in new.select(F.explode(F.array(F.col("day") - 1, "day", F.col("day") + 1)).alias("day")).distinct().collect()]
        around = touched.union(touched.select("host", F.col("slot") - 1)).distinct()
        known = _read_requests(spark, store, [*done.values(), run]).filter(F.col("day").isin(days)).join(around, ["host", "slot"], "left_semi")
        touched.withColumn("batch", F.lit(batch_id)).write.parquet(f"{store}/slots/{run}")
        transitions(known, touched).withColumn("batch", F.lit(batch_id)).write.parquet(f"{store}/steps/{run}")
        commit(spark, store, batch_id, run)

    lines = read_line_stream(spark, source, files_per_batch)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
    runs = list(committed_runs(spark, store).values())
    if not runs:
        return spark.createDataFrame([], "page string, next_page string, n long, share double")
    latest = spark.read.parquet(*[f"{store}/slots/{run}" for run in runs]).groupBy("host", "slot").agg(F.max("batch").alias("batch"))
    steps = spark.read.parquet(*[f"{store}/steps/{run}" for run in runs]).join(latest, ["host", "slot", "batch"], "left_semi")
    counts = steps.groupBy("page", "next_page").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("page").agg(F.sum("n").alias("total"))
    return counts.join(totals, "page").select("page", "next_page", "n", (F.col("n") / F.col("total")).alias("share"))
