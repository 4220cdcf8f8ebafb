import random
import shutil
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from seqstats.operators import ordered
from tests import brute


def brute_counts(events, window):
    by_group = {}
    for g, ts, eid, t in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3].encode())):
        by_group.setdefault(g, []).append(t)
    c = Counter()
    for items in by_group.values():
        c.update(brute.pair_counts([items], window))
    return dict(c)


def make_events(seed, groups, hot_share):
    rnd = random.Random(seed)
    types = ["view", "click", "buy", "", "View", "x y"]
    rows = []
    for i in range(600):
        g = 0 if rnd.random() < hot_share else rnd.randrange(1, groups)
        ts = rnd.randrange(0, 50)
        rows.append((g, ts, rnd.randrange(0, 5), rnd.choice(types)))
    rows += rows[:20]
    return rows


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 7), (3, 40)])
def test_rest_of_sequence_counts_with_a_hot_group(spark, seed, partitions):
    rows = make_events(seed, 12, 0.35)
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    got = ordered.ordered_pair_counts(df, "g", ["ts", "eid", "t"], "t", partitions=partitions)
    assert {(r.item, r.neighbor): r.n for r in got.collect()} == brute_counts(rows, "rest_of_line")


def test_rest_of_sequence_counts_long_group_many_blocks(spark):
    rnd = random.Random(9)
    rows = [(7, i, i, rnd.choice("abcdefghij")) for i in range(1500)] + [(8, 0, 0, "a"), (6, 3, 0, "b")]
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    got = ordered.ordered_pair_counts(df, "g", ["ts", "eid", "t"], "t", partitions=3)
    assert {(r.item, r.neighbor): r.n for r in got.collect()} == brute_counts(rows, "rest_of_line")


@pytest.mark.parametrize("seed", [4, 5])
def test_until_repeat_counts(spark, seed):
    rows = make_events(seed, 9, 0.4)
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    got = ordered.ordered_pair_counts_until_repeat(df, "g", ["ts", "eid", "t"], "t")
    assert {(r.item, r.neighbor): r.n for r in got.collect()} == brute_counts(rows, "until_repeat")


def test_counts_carry_groups_across_arrow_batches(spark):
    rows = make_events(11, 6, 0.5) + [(3, i, 0, "z" if i % 3 else "y") for i in range(300)]
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = ordered.ordered_pair_counts(df, "g", ["ts", "eid", "t"], "t", partitions=3)
        result = {(r.item, r.neighbor): r.n for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == brute_counts(rows, "rest_of_line")


def test_rows_without_item_are_ignored(spark):
    rows = [(1, 0, 0, "a"), (1, 1, 0, None), (1, 2, 0, "b"), (2, 0, 0, None)]
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    got = {(r.item, r.neighbor): r.n for r in ordered.ordered_pair_counts(df, "g", ["ts", "eid", "t"], "t").collect()}
    assert got == {("a", "b"): 1}


def test_items_compare_byte_for_byte(spark):
    rows = [(1, 0, 0, "a"), (1, 1, 0, "a\0"), (1, 2, 0, "a")]
    df = spark.createDataFrame(rows, "g long, ts long, eid long, t string")
    got = {(r.item, r.neighbor): r.n for r in ordered.ordered_pair_counts(df, "g", ["ts"], "t").collect()}
    assert got == {("a", "a\0"): 1, ("a", "a"): 1, ("a\0", "a"): 1}


def test_many_distinct_items_come_in_slices():
    n = 6000
    batch = pd.DataFrame({"_g": [1] * n, "_t": [f"i{k}" for k in range(n)], "_seg": [0] * n})
    sizes = [len(part) for part in ordered._partition_counter(iter([batch]))]
    assert sum(sizes) == n * (n - 1) // 2 + n
    assert max(sizes) <= 3 * ordered.SLICE


def test_reads_files_that_arrived_since(spark, scratch):
    kind = "g long, ts long, t string"
    spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], kind).write.parquet(f"{scratch}/events")

    def counts():
        return {(r.item, r.neighbor): r.n for r in ordered.ordered_pair_counts(spark.read.parquet(f"{scratch}/events"), "g", ["ts"], "t").collect()}

    assert counts() == {("a", "b"): 1}
    spark.createDataFrame([(2, 0, "a"), (2, 1, "b")], kind).write.parquet(f"{scratch}/more")
    for part in Path(scratch, "more").glob("*.parquet"):  # a file that arrives from elsewhere
        shutil.copy(part, Path(scratch, "events", f"new-{part.name}"))
    assert counts() == {("a", "b"): 2}
