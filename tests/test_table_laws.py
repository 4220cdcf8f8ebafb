"""Laws that tie the map-shaped and per-occurrence queries to the pair queries, on stored tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqstats.plans import tables as t
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def exploded(df):
    return {(r.item, k): v for r in df.collect() for k, v in r.stripe.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_stripes_explode_to_pairs(spark, folder):
    path = data_dir(folder)
    stripes = t.stripe_relative_freq_until_repeat(spark, path)
    pairs = {(r.item, r.neighbor): r.rel_freq for r in t.pair_relative_freq_until_repeat(spark, path).collect()}
    assert exploded(stripes) == pairs
    items = {r.item for r in stripes.collect()}
    every = {r.item for r in t.item_occurrence_counts(spark, path).collect()}
    assert items == every


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_and_occurrence_stripes_sum_to_pair_counts(spark, folder):
    path = data_dir(folder)
    counts = {(r.item, r.neighbor): r.n for r in t.pair_counts(spark, path).collect()}
    merged = t.merge_stripes(spark, path).collect()
    assert {(r.item, k): v for r in merged for k, v in r.stripe.items()} == counts
    assert all(r.total == sum(r.stripe.values()) for r in merged)
    occ = Counter()
    for r in t.occurrence_stripes(spark, path).collect():
        for k, v in r.stripe.items():
            occ[(r.item, k)] += v
    assert dict(occ) == counts


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_part_followers_brute_force(spark, folder):
    path = data_dir(folder)
    li = t.table(spark, path, "lineitem").filter(F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull())
    rows = li.select("l_orderkey", "l_linenumber", "l_partkey").collect()
    by_order = {}
    for r in sorted(rows, key=lambda r: (r.l_orderkey is None, r.l_orderkey or 0, r.l_linenumber, r.l_partkey)):
        by_order.setdefault(r.l_orderkey, []).append(str(r.l_partkey))
    counts, parts = Counter(), set()
    for items in by_order.values():
        parts.update(items)
        for i, w in enumerate(items):
            for u in items[i + 1 :]:
                counts[(w, u)] += 1
    totals = Counter()
    for (w, _), n in counts.items():
        totals[w] += n
    want = {k: n / totals[k[0]] for k, n in counts.items()}
    got = t.order_part_followers(spark, path)
    assert exploded(got) == pytest.approx(want)
    assert {r.item for r in got.collect()} == parts


@pytest.mark.parametrize("folder", FOLDERS)
def test_hybrid_action_stripes_round_shares_once(spark, folder):
    path = data_dir(folder)
    shares = {(r.item, r.neighbor): r.rel_freq for r in t.user_action_followers_until_repeat(spark, path).collect()}
    got = exploded(t.user_action_hybrid_stripes(spark, path))
    assert got.keys() == shares.keys()
    assert all(np.float32(got[k]) == np.float32(v) for k, v in shares.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_listings_sizes_and_sub_bag(spark, folder):
    path = data_dir(folder)
    lengths = [len(r.items) for r in t.split_sequences(spark, path).collect() if r.items is not None]
    rest = Counter(tuple(r) for r in t.pairs_rest_of_line(spark, path).collect())
    until = Counter(tuple(r) for r in t.pairs_until_repeat(spark, path).collect())
    assert sum(rest.values()) == sum(n * (n - 1) // 2 for n in lengths)
    assert not (until - rest)
    assert all(r[4] != r[5] for r in until)
