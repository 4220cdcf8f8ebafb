"""Directed co-occurrence statistics over item sequences.

A sequence is an ordered ``array<string>`` (one per text line).  For positions
``i < j`` of one sequence, ``(item i, item j)`` is a directed pair.  Two
windows are supported:

``rest_of_line``
    every later position, equal items included: ``n(n-1)/2`` pairs per line.
``until_repeat``
    positions up to (excluding) the next occurrence of ``item i``; no
    self-pairs, repeated neighbors count each time.

``N(w,u)`` is the number of pairs over all sequences, ``N(w,*)`` its row
total, and the relative frequency ``N(w,u) / N(w,*)``.  Results come as pair
tables or as one map per item (a stripe).

Scale notes: a sequence is cut into blocks of ``BLOCK`` items, every ordered
pair of blocks becomes one row, and these rows are spread over the tasks, which
expand them into pairs.  An ordinary line is one block; a giant one is shared by
many tasks.  Pairs are counted with a partial (map-side) aggregation, so the
shuffle carries at most one row per distinct pair and task, whatever the skew
of items.  Row totals are aggregated from the counted
pairs and joined back; Spark's adaptive execution broadcasts them only when
their measured size is below its threshold and uses a sort-merge join
otherwise.  A stripe holds one item's distinct neighbors, so it is bounded by
the vocabulary, never by the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqstats.operators.averages import exact_float_ratio

REST_OF_LINE = "rest_of_line"
UNTIL_REPEAT = "until_repeat"
WINDOWS = (REST_OF_LINE, UNTIL_REPEAT)

# Items per block.  One row of work expands into at most BLOCK * BLOCK pairs.
BLOCK = 1024


def _check_window(window: str) -> None:
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {WINDOWS}, got {window!r}")


def _keep(df: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in df.columns]


def _window_ends() -> Column:
    """For every item of ``_all`` the position of its next occurrence, or the line length.

    Sorting (item, position) puts the occurrences of an item side by side.
    """
    ordered = F.array_sort(F.transform("_all", lambda x, i: F.struct(x.alias("item"), i.alias("pos"))))

    def with_next(s: Column) -> Column:
        def end(x: Column, k: Column) -> Column:
            later = F.get(s, k + 1)
            return F.struct(x["pos"].alias("pos"), F.when(later["item"] == x["item"], later["pos"]).otherwise(F.size("_all")).alias("end"))

        return F.transform(F.array_sort(F.transform(s, end)), lambda x: x["end"])

    return _let(ordered, with_next)


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over all shuffle partitions; a fixed number, since few bytes here can mean much work."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _lines(seqs: DataFrame, items: str, keep: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """(keep..., _all): the items without NULLs; a NULL sequence has none."""
    k = _keep(seqs, *keep)
    return seqs.select(*k, F.array_compact(F.col(items)).alias("_all")), k


def _block_starts(first: Column | int = 0) -> Column:
    start = F.lit(first) if isinstance(first, int) else first
    return F.when(F.size("_all") > start, F.sequence(start, F.size("_all") - 1, F.lit(BLOCK)))


def _windows(seqs: DataFrame, window: str, items: str, keep: tuple[str, ...]) -> DataFrame:
    """(keep..., pos, item, _at, _part): per occurrence and block, the part of its window in that block.

    ``_at`` is the position of the first item of ``_part``; parts may be empty.
    """
    _check_window(window)
    lines, k = _lines(seqs, items, keep)
    lines = lines.withColumn("_ends", _window_ends() if window == UNTIL_REPEAT else F.lit(None).cast("array<int>"))
    firsts = lines.select(*k, "_all", "_ends", F.explode(_block_starts()).alias("_a"))
    firsts = firsts.select(
        *k, "_a", "_all", F.slice("_all", F.col("_a") + 1, F.lit(BLOCK)).alias("_first"),
        F.slice("_ends", F.col("_a") + 1, F.lit(BLOCK)).alias("_ends"),
    )
    later = F.transform(_block_starts(F.col("_a")), lambda b: F.struct(b.alias("start"), F.slice("_all", b + 1, F.lit(BLOCK)).alias("items")))
    blocks = _spread(firsts.select(*k, "_a", "_first", "_ends", F.explode(later).alias("_b")), "_a", "_b", "_first")
    occ = blocks.select(*k, "_a", "_ends", "_b", F.posexplode("_first").alias("_i", "item"))
    occ = occ.select(*k, (F.col("_a") + F.col("_i")).alias("pos"), "item", "_b", F.get("_ends", F.col("_i")).alias("_end"))
    skip = F.greatest(F.col("pos") + 1 - F.col("_b.start"), F.lit(0))
    stop = F.least(F.size("_b.items"), F.coalesce(F.col("_end") - F.col("_b.start"), F.lit(BLOCK)))
    return occ.select(
        *k, "pos", "item", (F.col("_b.start") + skip).alias("_at"),
        F.slice("_b.items", skip + 1, F.greatest(stop - skip, F.lit(0))).alias("_part"),
    )


def pairs(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items") -> DataFrame:
    """Expand sequences into directed pairs: (file, offset, pos, npos, item, neighbor).

    Nothing is capped or sampled; a line of ``n`` items gives ``n(n-1)/2`` rows
    under ``rest_of_line``.  NULL items are dropped first (positions count the
    remaining items) and a NULL sequence has no pairs.
    """
    parts = _windows(seqs, window, items, ("file", "offset"))
    k = _keep(parts, "file", "offset")
    rows = parts.select(*k, "pos", "item", "_at", F.posexplode("_part").alias("_k", "neighbor"))
    return rows.select(*k, "pos", (F.col("_at") + F.col("_k")).alias("npos"), "item", "neighbor")


def pairs_rest_of_line(seqs: DataFrame, items: str = "items") -> DataFrame:
    """All directed pairs of later items on the same line, self-pairs included."""
    return pairs(seqs, REST_OF_LINE, items)


def pairs_until_repeat(seqs: DataFrame, items: str = "items") -> DataFrame:
    """Directed pairs whose window ends before the next occurrence of the item."""
    return pairs(seqs, UNTIL_REPEAT, items)


def occurrence_stripes(seqs: DataFrame, items: str = "items") -> DataFrame:
    """Per occurrence, the histogram of later items on the line: (file, offset, pos, item, stripe).

    The last item of a line gets an empty map.  Each block of occurrences
    travels with the rest of its line, so a giant line is shared by many tasks.
    """
    lines, k = _lines(seqs, items, ("file", "offset"))
    blocks = lines.select(*k, "_all", F.explode(_block_starts()).alias("_a"))
    rest = _spread(blocks.select(*k, "_a", F.slice("_all", F.col("_a") + 1, F.size("_all")).alias("_rest")), "_a", "_rest")
    occ = rest.select(*k, "_a", "_rest", F.posexplode(F.slice("_rest", 1, BLOCK)).alias("_i", "item"))
    tail = F.slice("_rest", F.col("_i") + 2, F.size("_rest"))
    return occ.select(*k, (F.col("_a") + F.col("_i")).alias("pos"), "item", histogram(tail).alias("stripe"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda inside a lambda would recompute it)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def histogram(values: Column) -> Column:
    """Map of each distinct array element to its number of occurrences (bigint).

    Sorts the array and measures the runs of equal elements, so the cost is
    ``O(n log n)`` per array rather than one scan per distinct element.
    """

    def runs(ordered: Column) -> Column:
        n = F.size(ordered)

        def measure(starts: Column) -> Column:
            keys = F.transform(starts, lambda i: F.element_at(ordered, i))
            counts = F.transform(
                starts, lambda start, idx: (F.coalesce(F.get(starts, idx + 1), n + 1) - start).cast("bigint")
            )
            return F.map_from_arrays(keys, counts)

        boundaries = F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == 1) | (F.element_at(ordered, i) != F.element_at(ordered, F.greatest(i - 1, F.lit(1)))),
        )
        return _let(boundaries, measure)

    empty = F.create_map().cast("map<string,bigint>")
    return F.when(F.size(values) == 0, empty).otherwise(_let(F.array_sort(values), runs))


def pair_rows(
    seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items", with_items: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Directed pairs as bare (keep..., item, neighbor) rows.

    With ``with_items`` an occurrence whose window is empty also yields a row
    with a NULL neighbor, so every item of the sequences is represented.
    """
    explode = F.explode_outer if with_items else F.explode
    return _windows(seqs, window, items, keep).select(*keep, "item", explode("_part").alias("neighbor"))


def pair_counts(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items", with_items: bool = False) -> DataFrame:
    """Co-occurrence count matrix N(w,u): (item, neighbor, n).

    With ``with_items`` the result also holds (item, NULL) rows for items with
    an empty window somewhere; ``count_stripes`` and ``share_stripes`` ignore
    their counts and use them only to keep such items.
    """
    return pair_rows(seqs, window, items, with_items).groupBy("item", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def item_marginals(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items") -> DataFrame:
    """Row totals N(w,*): (item, total), items with at least one pair only.

    Computed from window lengths, without generating the pairs.
    """
    _check_window(window)
    lines, _ = _lines(seqs, items, ())
    ends = _window_ends() if window == UNTIL_REPEAT else F.array_repeat(F.size("_all"), F.size("_all"))
    occ = lines.select("_all", ends.alias("_ends")).select(F.posexplode(F.arrays_zip("_all", "_ends")).alias("pos", "_x"))
    widths = occ.select(F.col("_x._all").alias("item"), (F.col("_x._ends") - 1 - F.col("pos")).cast("bigint").alias("_w"))
    return widths.groupBy("item").agg(F.sum("_w").alias("total")).filter(F.col("total") > 0)


def marginals_from_counts(counts: DataFrame) -> DataFrame:
    """Row totals of a count matrix: (item, total)."""
    return counts.groupBy("item").agg(F.sum("n").alias("total"))


def relative_pairs(counts: DataFrame) -> DataFrame:
    """Relative frequencies from a count matrix: (item, neighbor, rel_freq double)."""
    totals = marginals_from_counts(counts)
    return counts.join(totals, "item").select(
        "item", "neighbor", (F.col("n") / F.col("total")).alias("rel_freq")
    )


def _with_all_items(counts: DataFrame, items: DataFrame | None) -> DataFrame:
    """Add a NULL-neighbor marker per item so items without pairs survive grouping; ``counts`` then has none of its own."""
    if items is None:
        return counts.select("item", "neighbor", "n")
    markers = items.distinct().select(
        F.col("item"), F.lit(None).cast("string").alias("neighbor"), F.lit(0).cast("bigint").alias("n")
    )
    return counts.select("item", "neighbor", "n").unionByName(markers)


def count_stripes(counts: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Collect a count matrix into one map per item: (item, stripe map<string,bigint>, total).

    With ``items`` (a one-column ``item`` table), every item appears, those
    without pairs with an empty map and total 0.
    """
    rows = _with_all_items(counts, items)
    real = F.col("neighbor").isNotNull()
    entry = F.when(real, F.struct(F.col("neighbor").alias("key"), F.col("n").alias("value")))
    return rows.groupBy("item").agg(
        F.map_from_entries(F.coalesce(F.sort_array(F.collect_list(entry)), F.array())).alias("stripe"),
        F.coalesce(F.sum(F.when(real, F.col("n"))), F.lit(0)).cast("bigint").alias("total"),
    )


def share_entries(counts: DataFrame, items: DataFrame | None = None, precision: str = "double") -> DataFrame:
    """One row per stripe entry: (item, neighbor, rel_freq double|float).

    Items without pairs, marked in ``counts`` or given by ``items``, have one row
    without neighbor or share.  ``precision="float"`` rounds each exact share once
    to single precision.
    """
    if precision not in ("double", "float"):
        raise ValueError("precision must be 'double' or 'float'")
    rows = _with_all_items(counts, items)
    real = F.col("neighbor").isNotNull()
    # Markers lose their count but stay: a filter would move down into the counting, which then runs once per side of the join.
    totals = marginals_from_counts(rows.withColumn("n", F.when(real, F.col("n"))))
    shares = rows.join(totals, "item", "left")
    share = F.col("n") / F.col("total") if precision == "double" else exact_float_ratio(F.col("n"), F.col("total"))
    alone = ~real & F.col("total").isNotNull()
    return shares.filter(~alone).select("item", "neighbor", F.when(real, share).alias("rel_freq"))


def collected(entries: DataFrame) -> DataFrame:
    """Stripe entries as one map per item: (item, stripe)."""
    entry = F.when(F.col("neighbor").isNotNull(), F.struct(F.col("neighbor").alias("key"), F.col("rel_freq").alias("value")))
    return entries.groupBy("item").agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("stripe"))


def share_stripes(counts: DataFrame, items: DataFrame | None = None, precision: str = "double") -> DataFrame:
    """One map of relative frequencies per item: (item, stripe map<string,double|float>)."""
    return collected(share_entries(counts, items, precision))


def merge_stripes(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items") -> DataFrame:
    """Element-wise sum of per-occurrence neighbor histograms: (item, stripe, total).

    Equal to collecting ``pair_counts`` per item; every item is present.
    """
    return count_stripes(pair_counts(seqs, window, items, with_items=True))


def pair_relative_freq(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items") -> DataFrame:
    """Directed co-occurrence shares as pairs: (item, neighbor, rel_freq double)."""
    return relative_pairs(pair_counts(seqs, window, items))


def stripe_relative_freq(seqs: DataFrame, window: str = REST_OF_LINE, items: str = "items") -> DataFrame:
    """Directed co-occurrence shares as one double map per item; every item present."""
    return share_stripes(pair_counts(seqs, window, items, with_items=True))


def hybrid_entries(seqs: DataFrame, items: str = "items") -> DataFrame:
    """Until-repeat shares in single precision as (item, neighbor, rel_freq), items with a pair only.

    Given a line table (a ``line`` column and no ``items``), the lines are
    first read as comma-stripped items (``clean_sequences``).  No pairs at all
    gives an empty table.
    """
    if items not in seqs.columns and "line" in seqs.columns:
        from seqstats.operators.text import clean_sequences

        seqs = clean_sequences(seqs)
    return share_entries(pair_counts(seqs, UNTIL_REPEAT, items), None, precision="float")


def hybrid_relative_freq(seqs: DataFrame, items: str = "items") -> DataFrame:
    """The shares of ``hybrid_entries`` as one single-precision map per item: (item, stripe)."""
    return collected(hybrid_entries(seqs, items))


def top_neighbors(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent neighbors per item: (item, rank, neighbor, n, rel_freq).

    Ties break by neighbor in byte order.  A ``row_number() <= k`` filter lets
    Spark keep only ``k`` rows per item and task before the shuffle.
    """
    w = Window.partitionBy("item").orderBy(F.col("n").desc(), F.col("neighbor").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = marginals_from_counts(counts)
    return top.join(totals, "item").select(
        "item", F.col("rank").cast("int").alias("rank"), "neighbor", "n", (F.col("n") / F.col("total")).alias("rel_freq")
    )
