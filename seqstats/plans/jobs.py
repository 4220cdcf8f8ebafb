"""The eight batch jobs: a folder of text files in, sorted text lines out.

Each job reads every file under ``input_path`` (``scan_text_lines``), computes
its result with the operators, cuts the lineage with a reliable checkpoint so
the result is computed once, writes sorted text to ``output_path`` and
returns the typed result.  All jobs except the plain word count replace a
previous output; all refuse an output path that overlaps the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.operators import averages, cooccurrence, text
from seqstats.sources import sinks
from seqstats.sources.paths import scratch_root
from seqstats.sources.text import scan_text_lines


def _lines(spark: SparkSession, input_path: str, with_file: bool = False) -> DataFrame:
    scratch_root(spark)
    return scan_text_lines(spark, input_path, with_file=with_file)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Token counts, ``word<TAB>n``; fails without writing when the output exists."""
    sinks.check_target(spark, output_path, [input_path], replace=False)
    result = text.word_count(_lines(spark, input_path)).checkpoint()
    sinks.write_key_value_text(result, output_path, "word", "n", "int", replace=False, inputs=[input_path])
    return result


def word_count_split_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Whitespace-split item counts (empty item kept), ``word<TAB>n``."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    result = text.word_count_split(_lines(spark, input_path)).checkpoint()
    sinks.write_key_value_text(result, output_path, "word", "n", "int", replace=True, inputs=[input_path])
    return result


def host_avg_bytes_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Mean response bytes per host, ``host<TAB>avg_bytes``."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    log = averages.access_log_table(_lines(spark, input_path))
    result = averages.avg_bytes_by_host(log).checkpoint()
    sinks.write_key_value_text(result, output_path, "host", "avg_bytes", "double", replace=True, inputs=[input_path])
    return result


def host_avg_bytes_combined_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The same means, merged from per-(file, host) (total, n) summaries."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    log = averages.access_log_table(_lines(spark, input_path, with_file=True))
    merged = averages.avg_from_partials(averages.bytes_partials(log, "file"), "host")
    result = merged.select("host", F.col("mean").alias("avg_bytes")).checkpoint()
    sinks.write_key_value_text(result, output_path, "host", "avg_bytes", "double", replace=True, inputs=[input_path])
    return result


def pair_relative_freq_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rest-of-line shares as pairs, ``item,neighbor<TAB>rel_freq``."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    seqs = text.split_sequences(_lines(spark, input_path))
    result = cooccurrence.pair_relative_freq(seqs).checkpoint()
    sinks.write_pair_text(result, output_path, "rel_freq", "double", replace=True, inputs=[input_path])
    return result


def stripe_relative_freq_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rest-of-line shares as one map per item, ``item<TAB>[k v,...]``; every item present."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    seqs = text.split_sequences(_lines(spark, input_path))
    entries = cooccurrence.share_entries(cooccurrence.pair_counts(seqs, with_items=True))
    printed = sinks.printed_stripes(entries, "double").checkpoint()
    sinks.write_printed_stripes(printed, output_path, replace=True, inputs=[input_path])
    return printed.drop("line")


def hybrid_relative_freq_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Comma-stripped items, until-repeat windows, single-precision stripes."""
    sinks.check_target(spark, output_path, [input_path], replace=True)
    seqs = text.clean_sequences(_lines(spark, input_path))
    printed = sinks.printed_stripes(cooccurrence.hybrid_entries(seqs), "float").checkpoint()
    sinks.write_printed_stripes(printed, output_path, replace=True, inputs=[input_path])
    return printed.drop("line")


def temperature_avg_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Mean temperature per year, ``year<TAB>avg_temp``; fails on a malformed line.

    The result is computed (and a malformed line raises) before anything is
    written, so a failing run leaves the output path untouched.
    """
    sinks.check_target(spark, output_path, [input_path], replace=True)
    readings = averages.readings_table(_lines(spark, input_path))
    result = averages.avg_temp_by_year(readings).checkpoint()
    sinks.write_key_value_text(result, output_path, "year", "avg_temp", "float", replace=True, inputs=[input_path])
    return result


JOBS = {
    "word_count": word_count_job,
    "word_count_split": word_count_split_job,
    "host_avg_bytes": host_avg_bytes_job,
    "host_avg_bytes_combined": host_avg_bytes_combined_job,
    "pair_relative_freq": pair_relative_freq_job,
    "stripe_relative_freq": stripe_relative_freq_job,
    "hybrid_relative_freq": hybrid_relative_freq_job,
    "temperature_avg": temperature_avg_job,
}
