import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seqstats.operators import asof, paths
from tests.brute import pair_counts


@pytest.fixture()
def folder(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)


def seqs_df(spark, seqs):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(seqs)], "file string, offset long, items array<string>")


def made_up(seed, n, kinds, longest):
    rng = random.Random(seed)
    return [[f"i{int(rng.paretovariate(0.9)) % kinds}" for _ in range(rng.randrange(longest))] for _ in range(n)]


def test_frequent_paths_equal_a_count_of_all_subsequences(spark):
    seqs = [*made_up(4, 40, 5, 6), ["", "a", ""], None, []]
    found = Counter(p for s in seqs if s for p in {c for n in range(2, len(s) + 1) for c in combinations(s, n)})
    want = {p: n for p, n in found.items() if n * 100 >= 12 * len(seqs)}
    got = {tuple(r.path): (r.n, r.support) for r in paths.frequent_paths(seqs_df(spark, seqs), 12).collect()}
    assert got == {p: (n, n / len(seqs)) for p, n in want.items()} and any(len(p) > 2 for p in got)


def test_latest_earlier_equals_brute_force(spark):
    rng = random.Random(6)
    users = [1] * 20 + [2, 3, None]  # one very active user
    events = [(i, rng.choice(users), rng.choice([None, *range(0, 30_000, 600)]), rng.choice("abc")) for i in range(400)]
    df = spark.createDataFrame(events, "id int, user int, at int, kind string").selectExpr("id", "user", "timestamp_seconds(at) AS at", "kind")
    got = asof.latest_earlier(df.filter("kind = 'a'"), df.filter("kind <> 'a'").select("user", "at", "kind", "id"), "user", "at", ["kind"])
    got = {r.id: r.source and (r.source.kind, r.source.id) for r in got.collect()}
    want = {}
    for i, user, at, kind in events:
        if kind == "a":
            earlier = [(t, k, j) for j, u, t, k in events if k != "a" and None not in (user, at, t) and u == user and t < at]
            want[i] = max(earlier)[1:] if earlier else None
    assert got == want and sum(v is not None for v in want.values()) > 50
