"""seqstats: batch text, log and item-sequence statistics on Spark DataFrames.

The library turns raw text lines into typed tables and computes word counts,
keyed means (bytes per web host, temperature per year, mergeable sum/count
summaries) and directed co-occurrence statistics (pair counts, marginals,
relative frequencies as pairs or per-item maps).  Everything is expressed with
built-in Spark SQL expressions so Catalyst plans, distributes and optimizes it.

Sub-packages:
    functions  column expressions: tokenizers, strict integer parsing, number text
    sources    text-folder scans, text sinks and output-path guards
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs (folder in, sorted text out) and table queries
    streaming  incremental counts: Structured Streaming and file-by-file upserts
"""

__version__ = "0.1.0"
