"""Line filters, tokenizers and word counts.

Input tables hold one text line per row in a ``line`` column, usually with the
``file`` and ``offset`` that name the line.  A repeated row is counted each
time, as a file handed in twice would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.functions.tokens import clean_items, fields, is_blank, words


def _keep(df: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in df.columns]


def drop_blank_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove lines that are empty after stripping characters up to U+0020."""
    return lines.filter(~is_blank(line))


def explode_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token with its 0-based position: (file, offset, pos, word)."""
    keep = _keep(lines, "file", "offset")
    return lines.select(*keep, F.posexplode(words(line)).alias("pos", "word"))


def split_sequences(lines: DataFrame, line: str = "line") -> DataFrame:
    """Ordered item array per line, split at whitespace runs: (file, offset, items)."""
    keep = _keep(lines, "file", "offset")
    return lines.select(*keep, fields(line).alias("items"))


def clean_sequences(lines: DataFrame, line: str = "line") -> DataFrame:
    """Item array per line after trimming and deleting commas: (file, offset, items)."""
    keep = _keep(lines, "file", "offset")
    return lines.select(*keep, clean_items(line).alias("items"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every token: (word, n).  Partial counts combine map-side."""
    return (
        lines.select(F.explode(words(line)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_split(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every whitespace-split item, the empty item included: (word, n)."""
    return (
        lines.select(F.explode(fields(line)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def item_occurrence_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each sequence item: (item, n)."""
    return word_count_split(lines, line).withColumnRenamed("word", "item")


def word_counts_by_file(lines: DataFrame, line: str = "line", file: str = "file") -> DataFrame:
    """Token counts per file: (file, word, n)."""
    return (
        lines.select(F.col(file).alias("file"), F.explode(words(line)).alias("word"))
        .groupBy("file", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def document_word_count(documents: DataFrame, text: str = "text") -> DataFrame:
    """Token counts over stored documents.

    Line breaks (LF, CR, CRLF) are token separators, so tokenizing the whole
    text equals tokenizing each of its lines.  NULL text adds nothing.
    """
    return word_count(documents.select(F.col(text).alias("line")))
