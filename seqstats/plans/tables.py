"""Queries over stored line and event tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``access_log``, ``corpus``, ``sequences``, ``readings``, ``readings_valid``: one text line per row
with its ``file`` and ``offset``; ``events``, ``lineitem``, ``documents``) and
returns a DataFrame.  Functions that must write (exports, summaries,
quarantine) take an optional output folder and otherwise use a fresh folder
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.functions.tokens import words
from seqstats.operators import approx, asof, averages, cooccurrence, insights, ordered, paths, prediction, text
from seqstats.sources import sinks
from seqstats.sources.paths import new_scratch, scratch_root

USER_ORDER = ("ts", "event_id", "event_type")
ORDER_LINE_ORDER = ("l_linenumber", "l_partkey")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name).select("file", "offset", "line")


def _seqs(spark: SparkSession, folder: str) -> DataFrame:
    return text.split_sequences(_lines(spark, folder, "sequences"))


# Parsing and filtering -------------------------------------------------------


def access_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    return averages.access_log_table(_lines(spark, folder, "access_log"))


def access_log_invalid_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return averages.access_log_invalid_bytes(_lines(spark, folder, "access_log"))


def readings_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Checked readings as year and temperature; a malformed line fails the query."""
    return averages.readings_table(_lines(spark, folder, "readings_valid"))


def readings_validate(spark: SparkSession, folder: str) -> DataFrame:
    return averages.readings_validate(_lines(spark, folder, "readings"))


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.drop_blank_lines(_lines(spark, folder, "readings"))


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.explode_words(_lines(spark, folder, "corpus"))


def split_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return _seqs(spark, folder)


def clean_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return text.clean_sequences(_lines(spark, folder, "sequences"))


# Counts and means --------------------------------------------------------------


def item_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.item_occurrence_counts(_lines(spark, folder, "sequences"))


def word_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_counts_by_file(_lines(spark, folder, "corpus"))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.document_word_count(table(spark, folder, "documents"))


def temperature_avg_valid(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Mean temperature per year over valid readings; malformed lines go to a quarantine table."""
    lines = _lines(spark, folder, "readings")
    averages.readings_validate(lines).write.mode("errorifexists").parquet(
        quarantine or new_scratch(spark, "quarantine")
    )
    return averages.avg_temp_by_year_counted(averages.valid_readings(lines))


def host_bytes_partials(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-(file, host) (total, n) summaries, written as a table and read back."""
    out = output or new_scratch(spark, "host-partials")
    log = averages.access_log_table(_lines(spark, folder, "access_log"))
    averages.bytes_partials(log, "file").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("file", "host", "total", "n")


def host_avg_from_partials(spark: SparkSession, folder: str, partials: str | None = None) -> DataFrame:
    """Weighted means merged from stored per-file summaries."""
    stored = host_bytes_partials(spark, folder, partials)
    return averages.avg_from_partials(stored, "host")


def host_avg_bytes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and mean response bytes per host and UTC day of the request time."""
    log = averages.access_log_table(_lines(spark, folder, "access_log"), with_day=True)
    return averages.avg_bytes_by_host_day(log)


def host_status_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and mean response bytes per host and status code."""
    log = averages.access_log_status(_lines(spark, folder, "access_log"))
    return averages.avg_bytes_by_host_status(log)


# Co-occurrence over text lines -------------------------------------------------


def pairs_rest_of_line(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pairs_rest_of_line(_seqs(spark, folder))


def pairs_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pairs_until_repeat(_seqs(spark, folder))


def occurrence_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.occurrence_stripes(_seqs(spark, folder))


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pair_counts(_seqs(spark, folder))


def pair_counts_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pair_counts(_seqs(spark, folder), cooccurrence.UNTIL_REPEAT)


def item_marginals(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.item_marginals(_seqs(spark, folder))


def item_marginals_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.item_marginals(_seqs(spark, folder), cooccurrence.UNTIL_REPEAT)


def merge_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.merge_stripes(_seqs(spark, folder))


def pair_relative_freq(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pair_relative_freq(_seqs(spark, folder))


def stripe_relative_freq(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.stripe_relative_freq(_seqs(spark, folder))


def pair_relative_freq_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.pair_relative_freq(_seqs(spark, folder), cooccurrence.UNTIL_REPEAT)


def stripe_relative_freq_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.stripe_relative_freq(_seqs(spark, folder), cooccurrence.UNTIL_REPEAT)


def top_neighbors(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return cooccurrence.top_neighbors(cooccurrence.pair_counts(_seqs(spark, folder)), k)


# Co-occurrence over event tables -----------------------------------------------


def _user_events(spark: SparkSession, folder: str) -> DataFrame:
    ev = table(spark, folder, "events")
    return ev.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())


def user_action_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Of all actions a user takes after action w, the share that is u."""
    counts = ordered.ordered_pair_counts(_user_events(spark, folder), "user_id", USER_ORDER, "event_type")
    return cooccurrence.relative_pairs(counts)


def user_action_followers_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each action u among a user's actions before they next do w."""
    counts = ordered.ordered_pair_counts_until_repeat(
        _user_events(spark, folder), "user_id", USER_ORDER, "event_type"
    )
    return cooccurrence.relative_pairs(counts)


def user_action_hybrid_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Until-repeat action shares as single-precision maps, actions with a pair only."""
    counts = ordered.ordered_pair_counts_until_repeat(
        _user_events(spark, folder), "user_id", USER_ORDER, "event_type"
    )
    return cooccurrence.share_stripes(counts, None, precision="float")


def order_part_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Per part, the share of each part among the later lines of the same order, as a map."""
    li = table(spark, folder, "lineitem").filter(
        F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull()
    )
    counts = ordered.ordered_pair_counts(li, "l_orderkey", ORDER_LINE_ORDER, "l_partkey")
    parts = ordered.sequence_items(ordered.ordered_base(li, "l_orderkey", ORDER_LINE_ORDER, "l_partkey"))
    return cooccurrence.share_stripes(counts, parts)


def order_part_followers_until_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each part among the later lines of an order before the part repeats, as pairs."""
    li = table(spark, folder, "lineitem").filter(
        F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull()
    )
    counts = ordered.ordered_pair_counts_until_repeat(li, "l_orderkey", ORDER_LINE_ORDER, "l_partkey")
    return cooccurrence.relative_pairs(counts)


# Exports -----------------------------------------------------------------------


def key_value_text_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Word counts written as sorted ``word<TAB>n`` lines, read back numbered."""
    out = output or new_scratch(spark, "word-counts")
    sinks.write_key_value_text(text.word_count(_lines(spark, folder, "corpus")), out, "word", "n", "int")
    return sinks.read_numbered_lines(spark, out)


def pair_text_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rest-of-line shares written as sorted ``item,neighbor<TAB>rel_freq`` lines, read back numbered."""
    out = output or new_scratch(spark, "pair-shares")
    sinks.write_pair_text(cooccurrence.pair_relative_freq(_seqs(spark, folder)), out, "rel_freq", "double")
    return sinks.read_numbered_lines(spark, out)


def stripe_text_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rest-of-line stripes written as sorted ``item<TAB>[k v,...]`` lines, read back numbered."""
    out = output or new_scratch(spark, "stripe-shares")
    entries = cooccurrence.share_entries(cooccurrence.pair_counts(_seqs(spark, folder), with_items=True))
    # Sorting reads its input twice; the checkpoint keeps it from printing all stripes twice.
    sinks.write_printed_stripes(sinks.printed_stripes(entries, "double").select("item", "line").checkpoint(), out)
    return sinks.read_numbered_lines(spark, out)


# Estimates ---------------------------------------------------------------------


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_words(_lines(spark, folder, "corpus"))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    log = averages.access_log_table(_lines(spark, folder, "access_log"))
    return approx.distinct_per_key(log, "file", "host", "hosts")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder, "corpus")
    tokens = lines.select(F.explode(words("line")).alias("word"))
    return approx.frequent_items(tokens, ["word"], report=0.001, floor=0.0005)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    seqs = _seqs(spark, folder)
    return approx.frequent_items(cooccurrence.pair_rows(seqs), ["item", "neighbor"], report=0.0001, floor=0.00005)


# Reports -----------------------------------------------------------------------


def pair_top_share_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The pair with the largest share in each file of baskets, to compare batches."""
    return insights.top_share_by_file(_seqs(spark, folder))


def host_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every client host, separated by more than 30 minutes without a request."""
    return insights.host_visits(_lines(spark, folder, "access_log"))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each text file apart."""
    return insights.file_keywords(_lines(spark, folder, "corpus"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Words that follow each other more often than chance would have it, with the strength of the evidence."""
    return insights.word_collocations(_lines(spark, folder, "corpus"))


def station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The year in which each station's temperature level shifted most, as after a move or a new instrument."""
    return insights.station_breaks(_lines(spark, folder, "readings"))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature of each year relative to each station's own mean."""
    return insights.temperature_anomalies(_lines(spark, folder, "readings"))


def basket_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which items in a basket make another item likely."""
    scratch_root(spark)
    return insights.association_rules(text.clean_sequences(_lines(spark, folder, "sequences")))


def customer_part_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten parts for every customer that share orders with the parts they bought."""
    return insights.part_recommendations(table(spark, folder, "orders"), table(spark, folder, "lineitem"))


# Prediction and attribution -----------------------------------------------------


def item_walk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The items that sequences lead to: how often an endless random walk along the follower shares visits each."""
    scratch_root(spark)
    return prediction.walk_rank(_seqs(spark, folder))


def next_item_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """How often the hidden last item of a sequence is among the first one to ten predictions."""
    return prediction.holdout_hits(_seqs(spark, folder))


def context_next_item(spark: SparkSession, folder: str) -> DataFrame:
    """How each sequence is likely to go on, from the longest run of its last items seen ten times or more."""
    scratch_root(spark)
    return prediction.context_predictions(_seqs(spark, folder))


def frequent_item_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered paths of items that at least one in a hundred sequences follows, with anything in between."""
    return paths.frequent_paths(_seqs(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the last other action of its user before it and the seconds in between."""
    events = table(spark, folder, "events").select("event_id", "user_id", "ts", "event_type", "value")
    purchases = events.filter("event_type = 'purchase'").drop("event_type")
    others = events.filter("event_type <> 'purchase'").select("user_id", "ts", "event_id", "event_type")
    found = asof.latest_earlier(purchases, others, "user_id", "ts", ["event_id", "event_type"])
    return found.select(
        "event_id", "user_id", "value", F.col("source.event_id").alias("source_event_id"), F.col("source.event_type").alias("source_type"),
        asof.seconds_between(F.col("source.ts"), F.col("ts")).alias("wait_seconds"),
    )
