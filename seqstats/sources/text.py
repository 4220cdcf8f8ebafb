"""Read folders of text files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.sources.paths import qualify


def scan_text_lines(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """One row per line of every file under ``path``: (file, line).

    Nested folders are read, blank lines kept and nothing trimmed; lines end at
    LF, CR or CRLF.  Files whose names start with ``_`` or ``.`` are not input.
    ``file`` is the path relative to ``path``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    if not with_file:
        return df.select(F.col("value").alias("line"))
    root = qualify(spark, path).rstrip("/") + "/"
    # The path is percent-encoded; a literal "+" must not turn into a space.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.when(full.startswith(root), F.substring(full, len(root) + 1, 1 << 30)).otherwise(full)
    return df.select(rel.alias("file"), F.col("value").alias("line"))
