import math
import random
import re
from collections import Counter

from seqstats.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def brute(docs, items, k):
    """Score every document for every item."""
    known = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, length = len(known), sum(sum(c.values()) for _, c in known)
    df = Counter(w for _, tf in known for w in tf)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in df.items()}
    lengths = [50 + 50 * sum(tf.values()) * n_docs // length for _, tf in known]
    out = []
    for item, text in set(items):
        asked, scores = set(words(text)) & weight.keys(), []
        for (i, tf), m in zip(known, lengths, strict=True):
            score = sum(weight[w] * (1_000_000_000 * tf[w] // (1000 * tf[w] + 20 * m)) for w in asked if w in tf)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def run(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in lexical.search(docs, items, k).collect()), key=str)


def test_equals_brute_force_over_many_portions(spark, monkeypatch):
    monkeypatch.setattr(lexical, "DEPTH", 4)
    monkeypatch.setattr(lexical, "POSTINGS", 300)
    monkeypatch.setattr(lexical, "QUERIES", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(rng.randrange(1, 30)))) for i in range(400)]
    docs += [(400 + i, "w3 w9 w9") for i in range(30)]  # many ties
    docs += [(500, None), (501, " .,"), (3, docs[3][1]), (None, "W7 Ünder w8"), (502, "é w1 " * 3000)]
    items = [(1, "w1 w2 w50 w51"), (2, "W9, w3!"), (3, None), (4, "?"), (5, "nowhere"), (6, "ünder Ünder é"), (7, "w0 w1 w2 w3 w4 w5 w6 w7"), (1, "w1 w2 w50 w51"), (None, "w12")]
    try:
        assert run(spark, docs, items, 10) == brute(docs, items, 10)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_rows(spark):
    assert run(spark, [], [(1, "a")], 5) == []
    assert run(spark, [(1, "a")], [], 5) == []
    assert run(spark, [(1, None)], [(1, "a")], 5) == []
