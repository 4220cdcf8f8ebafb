"""Sorted text exports and their read-back.

Every export writes one text line per row, globally sorted by the given keys
in UTF-8 byte order (Spark's binary string order, so ``B`` sorts before
``a``).  A global sort range-partitions the rows, and the part files of one
output folder concatenate in that order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqstats.functions.numbers import double_text, float_text
from seqstats.sources.paths import check_output_path, exists, rename


def value_text(c: Column, kind: str) -> Column:
    """Text of a value as the exports print it: integers plainly, doubles and floats shortest."""
    if kind == "double":
        return double_text(c)
    if kind == "float":
        return float_text(c)
    return c.cast("string")


def sort_by_key(df: DataFrame, *keys: str, single_file: bool = False) -> DataFrame:
    """Ascending global order by ``keys`` in byte order.

    The default range-partitions the rows so that part files concatenate in
    order.  ``single_file`` sorts everything in one task and is meant only for
    results known to be small.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


# Folder written inside every output; readers skip names starting with "_".
OUTPUT_MARK = "_seqstats_output"


def publish(lines: DataFrame, path: str, inputs: list[str], replace: bool) -> None:
    """Write a one-column text table and its mark beside ``path``, then rename the finished folder to ``path``.

    Readers see the previous output until the new one is complete, but for the moment
    between two renames: the previous output first becomes ``<path>.replaced-<id>``,
    where it stays until its owner removes it.  A run that stops in that moment leaves
    no output at ``path``; the next run first puts the previous one back.  Refuses a
    ``path`` that overlaps one of ``inputs`` and an existing ``path`` that is no
    earlier output of these writers or is not to be replaced.
    """
    spark = lines.sparkSession
    check_target(spark, path, inputs, replace)
    path, run = path.rstrip("/"), uuid.uuid4().hex
    fresh, moving = f"{path}.new-{run}", f"{path}.moving"
    lines.write.mode("errorifexists").text(fresh)
    spark.createDataFrame([("seqstats output",)], "value string").write.text(f"{fresh}/{OUTPUT_MARK}")
    if replace and exists(spark, path):
        rename(spark, path, moving)
    rename(spark, fresh, path)
    if exists(spark, moving):
        rename(spark, moving, f"{path}.replaced-{run}")


def check_target(spark: SparkSession, path: str, inputs: list[str], replace: bool) -> None:
    """Refuse an output path as ``publish`` does, after repairing what a stopped run left behind.

    Jobs call this before they compute anything.
    """
    check_output_path(spark, path, inputs)
    path = path.rstrip("/")
    moving = f"{path}.moving"
    if exists(spark, moving):
        # Stopped between the renames, or just after them.
        rename(spark, moving, f"{path}.replaced-{uuid.uuid4().hex}" if exists(spark, path) else path)
    if exists(spark, path):
        if not replace:
            raise FileExistsError(f"output path {path!r} already exists")
        if not exists(spark, f"{path}/{OUTPUT_MARK}"):
            raise ValueError(f"refusing to replace {path!r}: it holds no earlier output of these jobs")


def replace_output(lines: DataFrame, path: str, inputs: list[str]) -> None:
    """Write a one-column text table to ``path`` in place of a previous output."""
    publish(lines, path, inputs, replace=True)


def _write_lines(
    df: DataFrame, line: Column, keys: list[str], path: str, replace: bool, inputs: list[str] | None
) -> None:
    publish(sort_by_key(df, *keys).select(line.alias("value")), path, inputs or [], replace)


def write_key_value_text(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    kind: str = "int",
    replace: bool = False,
    inputs: list[str] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines ascending by key.

    Without ``replace`` the write fails when ``path`` exists; with it a rerun
    replaces the previous output, after checking that ``path`` contains no input.
    """
    line = F.concat(F.col(key), F.lit("\t"), value_text(F.col(value), kind))
    _write_lines(df, line, [key], path, replace, inputs)


def write_pair_text(
    df: DataFrame,
    path: str,
    value: str = "rel_freq",
    kind: str = "double",
    delim: str = ",",
    replace: bool = False,
    inputs: list[str] | None = None,
) -> None:
    """Write ``item<delim>neighbor<TAB>value`` lines ascending by item, then neighbor."""
    line = F.concat(F.col("item"), F.lit(delim), F.col("neighbor"), F.lit("\t"), value_text(F.col(value), kind))
    _write_lines(df, line, ["item", "neighbor"], path, replace, inputs)


def printed_stripes(entries: DataFrame, kind: str = "double") -> DataFrame:
    """Stripe entries (item, neighbor, rel_freq) as maps and as text: (item, stripe, line).

    ``line`` is ``item<TAB>[k v,k v]``, entries ascending by key; an item whose only
    row has no neighbor is printed with ``[]``.  Numbers are formatted row by row
    before the entries are collected, once, per item.
    """
    text = F.concat(F.col("neighbor"), F.lit(" "), value_text(F.col("rel_freq"), kind))
    # This is the shuffle that the grouping needs anyway; it keeps the formatting in
    # generated code rather than inside the collecting aggregate.
    rows = entries.select("item", "neighbor", "rel_freq", text.alias("text")).repartition("item")
    entry = F.when(F.col("neighbor").isNotNull(), F.struct("neighbor", "rel_freq", "text"))
    grouped = rows.groupBy("item").agg(F.sort_array(F.collect_list(entry)).alias("es"))
    body = F.array_join("es.text", ",")
    return grouped.select(
        "item", F.map_from_arrays("es.neighbor", "es.rel_freq").alias("stripe"),
        F.concat(F.col("item"), F.lit("\t["), body, F.lit("]")).alias("line"),
    )


def write_printed_stripes(printed: DataFrame, path: str, replace: bool = False, inputs: list[str] | None = None) -> None:
    """Write the lines of ``printed_stripes`` ascending by item."""
    _write_lines(printed, F.col("line"), ["item"], path, replace, inputs)


def write_stripe_text(
    df: DataFrame,
    path: str,
    kind: str = "double",
    replace: bool = False,
    inputs: list[str] | None = None,
) -> None:
    """Write finished stripes (item, stripe) as ``item<TAB>[neighbor value,...]`` lines ascending by item."""
    entries = df.select("item", F.explode_outer("stripe").alias("neighbor", "rel_freq"))
    write_printed_stripes(printed_stripes(entries, kind), path, replace, inputs)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back in file order: (line_no bigint 1-based, line).

    Each file split is read by one task in order, so a split's rows are
    numbered by their position inside the split; splits are ordered by file
    name and start offset and their row counts give each split's first line
    number.  Only the per-split table (one row per split) is ranked globally.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    ordered = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_rows").over(ordered), F.lit(0)).alias("_before")
    )
    return raw.join(splits, ["_file", "_start"]).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    )
