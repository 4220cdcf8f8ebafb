import math
from fractions import Fraction

import numpy as np

from seqstats.llm import top_k


def brute(queries, rows, k):
    """Score every pair in exact integers."""
    def whole(v):
        if v is None or not v or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(Fraction(x) * 1024) for x in v]

    known = [(i, whole(v)) for i, v in rows if whole(v)]
    out = []
    for q, v in queries:
        a = whole(v)
        if a:
            near = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in known if i != q and len(a) == len(b))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(near[:k], 1)]
    return sorted(out)


def run(spark, queries, rows, k=10):
    kind = "id bigint, vector array<float>"
    return sorted(tuple(r) for r in top_k.search(spark.createDataFrame(queries, kind), spark.createDataFrame(rows, kind), k).collect())


def test_equals_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(top_k, "VECTORS_PER_SHARD", 60)
    monkeypatch.setattr(top_k, "STRIP", 16)
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-3, 4, 4) / 3]) for i in range(200)]  # many ties
    rows += [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0]), (303, [1.0, float("nan"), 0.0, 0.0]), (304, [float("inf")] * 4)]
    rows += [(305, [1.0, 2.0]), (310, [2.0, 1.0]), (320, [1.0]), (330, [2.0**30, 2.0**20, 1.0, 1.0]), (331, [2.0**10, 3.0, 1.0, 1.0])]
    queries = [r for r in rows if r[0] % 10 == 0]
    assert run(spark, queries, rows) == brute(queries, rows, 10)


def test_no_rows(spark):
    assert run(spark, [], []) == []
    assert run(spark, [(1, [1.0])], []) == []
    assert run(spark, [(1, [1.0])], [(1, [1.0])]) == []
