"""Co-occurrence over sequences spread across rows of an event table.

Here a sequence is not one row but a group of rows (all events of a user, all
lines of an order) in the order of some columns.  Collecting a group into an
array would put an unbounded group into one task and expand it
quadratically, so neither count below builds a per-group array or pair list:

``ordered_pair_counts`` (rest of sequence)
    ``N(w,u) = sum over events j of type u of #(w events before j)``.  Rows are
    range-partitioned on (group, order), which also splits a hot group over
    many tasks, and sorted within each partition.  A vectorized pass per
    partition counts the pairs inside it; a group that continues in later
    partitions adds ``c_s(w) * c_t(u)`` for its item counts in partitions
    ``s < t``, computed from a small table of boundary-group counts (at most
    two groups per partition can continue elsewhere).

``ordered_pair_counts_until_repeat``
    The windows of consecutive occurrences of ``w`` tile the positions after
    its first occurrence, skipping the ``w`` positions themselves.  Hence
    ``N(w,u)`` (``u != w``) is the number of ``u`` events after the first ``w``
    of the same group: a group-equi join with a range condition against one
    row per (group, item).  Adaptive execution splits a skewed group on the
    event side of that join.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.sources.paths import scratch_root

# The per-partition pass runs in executor Python workers; shipping this module's
# code by value means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per chunk of the in-partition pass: pairs inside a chunk are enumerated
# (fewer than CHUNK per row); a longer group enters later chunks as count vectors.
CHUNK = 256
# Item combinations held at once, whatever the number of distinct items.
SLICE = 1 << 20
# Ways in which the pairs of one group and partition boundary are shared out.
SALTS = 32


def ordered_base(events: DataFrame, group: str, order: Sequence[str], item: str) -> DataFrame:
    """Project an event table to (_g group, _k order struct, _t item text); rows without an item are dropped."""
    return events.filter(F.col(item).isNotNull()).select(
        F.col(group).alias("_g"),
        F.struct(*[F.col(c) for c in order]).alias("_k"),
        F.col(item).cast("string").alias("_t"),
    )


def sequence_items(base: DataFrame) -> DataFrame:
    """Every item of the sequences: (item)."""
    return base.select(F.col("_t").alias("item")).distinct()


def _as_dict(vec: np.ndarray, vocab: list[str]) -> dict[str, int]:
    return {vocab[i]: int(vec[i]) for i in np.nonzero(vec)[0]}


PairSlices = Iterator[tuple[np.ndarray, np.ndarray]]


def _combinations(left: np.ndarray, right: np.ndarray, n_vocab: int) -> PairSlices:
    """Pair keys (w*V+u) and weights for every (w, u) with counts left[w] > 0 and right[u] > 0, in slices."""
    w_idx, u_idx = np.nonzero(left)[0], np.nonzero(right)[0]
    if not len(u_idx):
        return
    rows = max(SLICE // len(u_idx), 1)
    for start in range(0, len(w_idx), rows):
        w = w_idx[start : start + rows]
        yield (w[:, None] * n_vocab + u_idx[None, :]).ravel(), (left[w][:, None] * right[u_idx][None, :]).ravel()


def _batch_pairs(codes: np.ndarray, change: np.ndarray, n_vocab: int) -> PairSlices:
    """Pair keys and weights for all pairs i < j of equal group inside one batch, in slices."""
    n = len(codes)
    group_start = np.flatnonzero(change)
    gid = np.cumsum(change) - 1
    rank = np.arange(n) - group_start[gid]
    chunk_start = rank % CHUNK == 0
    cid = np.cumsum(chunk_start) - 1
    chunk_bounds = np.append(np.flatnonzero(chunk_start), n)
    later = chunk_bounds[cid + 1] - np.arange(n) - 1
    for lo in range(0, n, SLICE // CHUNK):
        part = later[lo : lo + SLICE // CHUNK]
        first = np.repeat(np.arange(lo, lo + len(part)), part)
        offset = np.arange(len(first)) - np.repeat(np.cumsum(part) - part, part)
        yield codes[first].astype(np.int64) * n_vocab + codes[first + 1 + offset], np.ones(len(first), dtype=np.int64)
    sizes = np.diff(np.append(group_start, n))
    for g in np.flatnonzero(sizes > CHUNK):
        lo, hi = group_start[g], group_start[g] + sizes[g]
        running = np.bincount(codes[lo : lo + CHUNK], minlength=n_vocab)
        for c in range(lo + CHUNK, hi, CHUNK):
            counts = np.bincount(codes[c : min(c + CHUNK, hi)], minlength=n_vocab)
            yield from _combinations(running, counts, n_vocab)
            running += counts


def _summed(slices: PairSlices) -> PairSlices:
    """Add up equal keys over as many slices as fit in SLICE combinations."""
    keys: list[np.ndarray] = []
    weights: list[np.ndarray] = []
    for k, w in slices:
        keys.append(k)
        weights.append(w)
        if sum(map(len, keys)) >= SLICE:
            found, pos = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(found), dtype=np.int64)
            np.add.at(total, pos, np.concatenate(weights))
            keys, weights = [found], [total]
            if len(found) > SLICE // 2:
                yield found, total
                keys, weights = [], []
    if keys:
        found, pos = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(found), dtype=np.int64)
        np.add.at(total, pos, np.concatenate(weights))
        yield found, total


def _partition_counter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count rest-of-sequence pairs inside one partition sorted by (group, order).

    Emits kind 0 rows (item, neighbor, n) for pairs inside the partition and
    kind 1 rows (g, seg, item, n) with the item counts of the first and the
    last group of the partition, the only groups that can continue elsewhere.
    """
    seg = None
    first_g = None
    first_counts: dict[str, int] = {}
    cur_g = None
    cur_counts: dict[str, int] = {}
    seen = False
    for pdf in batches:
        if pdf.empty:
            continue
        seg = int(pdf["_seg"].iloc[0])
        g = pdf["_g"].to_numpy()
        inv, uniq = pd.factorize(pdf["_t"].to_numpy(dtype=object))
        vocab = list(uniq)
        index = {v: i for i, v in enumerate(vocab)}
        for key in cur_counts:
            if key not in index:
                index[key] = len(vocab)
                vocab.append(key)
        n_vocab = len(vocab)
        if not seen:
            first_g, seen = g[0], True
        change = np.empty(len(g), dtype=bool)
        change[0] = True
        change[1:] = g[1:] != g[:-1]
        found = [_batch_pairs(inv, change, n_vocab)]
        head_end = np.flatnonzero(change)[1] if change.sum() > 1 else len(g)
        head = np.bincount(inv[:head_end], minlength=n_vocab)
        if g[0] == first_g:
            for key, cnt in _as_dict(head, vocab).items():
                first_counts[key] = first_counts.get(key, 0) + cnt
        carried = np.zeros(n_vocab, dtype=np.int64)
        if cur_g is not None and g[0] == cur_g:
            for key, cnt in cur_counts.items():
                carried[index[key]] = cnt
            found.append(_combinations(carried, head, n_vocab))
        tail_start = np.flatnonzero(change)[-1]
        tail = np.bincount(inv[tail_start:], minlength=n_vocab)
        if tail_start == 0 and cur_g is not None and g[0] == cur_g:
            tail = tail + carried
        cur_g = g[-1]
        cur_counts = _as_dict(tail, vocab)
        names = np.array(vocab, dtype=object)
        for keys, totals in _summed(chain.from_iterable(found)):
            yield pd.DataFrame(
                {
                    "kind": np.zeros(len(keys), dtype=np.int32),
                    "g": pd.Series([None] * len(keys), dtype=object),
                    "seg": np.full(len(keys), seg, dtype=np.int32),
                    "item": names[keys // n_vocab],
                    "neighbor": names[keys % n_vocab],
                    "n": totals,
                }
            )
    if not seen:
        return
    rows = [(first_g, k, v) for k, v in first_counts.items()]
    if cur_g != first_g:
        rows += [(cur_g, k, v) for k, v in cur_counts.items()]
    yield pd.DataFrame(
        {
            "kind": np.ones(len(rows), dtype=np.int32),
            "g": pd.Series([r[0] for r in rows], dtype=object),
            "seg": np.full(len(rows), seg, dtype=np.int32),
            "item": [r[1] for r in rows],
            "neighbor": pd.Series([None] * len(rows), dtype=object),
            "n": np.array([r[2] for r in rows], dtype=np.int64),
        }
    )


def ordered_pair_counts(
    events: DataFrame, group: str, order: Sequence[str], item: str, partitions: int | None = None
) -> DataFrame:
    """Rest-of-sequence count matrix N(w,u) of per-group ordered sequences: (item, neighbor, n).

    ``order`` must make the order total up to rows that are interchangeable
    (equal order values and equal item).
    """
    spark = events.sparkSession
    base = ordered_base(events, group, order, item)
    gtype = base.schema["_g"].dataType.simpleString()
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        base.repartitionByRange(n_parts, "_g", "_k")
        .sortWithinPartitions("_g", "_k")
        .select("_g", "_t", F.spark_partition_id().alias("_seg"))
    )
    out = ranged.mapInPandas(
        _partition_counter,
        schema=f"kind int, g {gtype}, seg int, item string, neighbor string, n bigint",
    )
    # Several joins below read this, so it is kept in the shared checkpoint folder.  Every partition
    # has added up its pairs; all are summed once, at the end.
    scratch_root(spark)
    out = out.checkpoint()
    inner = out.filter(F.col("kind") == 0).select("item", "neighbor", "n")
    bounds = out.filter(F.col("kind") == 1).select("g", "seg", "item", "n")
    spanning = bounds.groupBy("g").agg(F.countDistinct("seg").alias("_s")).filter(F.col("_s") > 1).select("g")
    b = bounds.join(spanning, "g")
    grid = b.select("g", "seg").distinct().join(b.select("g", F.col("item").alias("w")).distinct(), "g")
    counted = grid.join(
        b.select("g", "seg", F.col("item").alias("w"), F.col("n").alias("c")), ["g", "seg", "w"], "left"
    )
    before = Window.partitionBy("g", "w").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counted.select("g", "seg", "w", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("p"))
    # Few rows can make very many pairs here, so both sides are cut by the later item.
    salt = F.pmod(F.xxhash64("u"), F.lit(SALTS)).cast("int").alias("salt")
    later = b.select("g", "seg", F.col("item").alias("u"), F.col("n").alias("c")).select("*", salt)
    cross = (
        prefix.filter(F.col("p") > 0)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        .join(later, ["g", "seg", "salt"])
        .select(F.col("w").alias("item"), F.col("u").alias("neighbor"), (F.col("p") * F.col("c")).alias("n"))
    )
    return inner.unionByName(cross).groupBy("item", "neighbor").agg(F.sum("n").alias("n"))


def ordered_pair_counts_until_repeat(events: DataFrame, group: str, order: Sequence[str], item: str) -> DataFrame:
    """Until-repeat count matrix of per-group ordered sequences: (item, neighbor, n).

    ``N(w,u)`` counts, per group, the ``u`` events after the first ``w`` event.
    """
    base = ordered_base(events, group, order, item)
    firsts = base.groupBy("_g", "_t").agg(F.min("_k").alias("_f"))
    e, f = base.alias("e"), firsts.alias("f")
    joined = e.join(
        f,
        (F.col("e._g") == F.col("f._g")) & (F.col("e._k") > F.col("f._f")) & (F.col("e._t") != F.col("f._t")),
    )
    return joined.groupBy(F.col("f._t").alias("item"), F.col("e._t").alias("neighbor")).agg(
        F.count(F.lit(1)).alias("n")
    )
