import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from seqstats.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def runs(text, longest):
    words = WORD.findall(lower(text))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, percent, longest, buckets, least, seed=2024):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    def count(texts):
        return Counter(bucket(r) for t in texts for r in runs(t, longest)[1])

    s, t = count([text for _, text in docs]), count(target)
    every_s, every_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        words, found = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (every_s + buckets) / ((s[b] + 1) * (every_t + buckets)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    long = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long[: len(long) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(resample, "PIVOTS", 3)
    docs = [(i, " ".join(f"w{(i * 7 + j * j) % 23}" for j in range(i % 40))) for i in range(300)]
    docs += [(7, docs[7][1]), (8, "another text with the id eight"), (None, "a B-c Ünder ü É x\x85y " * 5), (None, "a B-c Ünder ü É x\x85y " * 5), (900, None), (901, ""), (902, "!?")]
    target = ["w1 w2 w3 w4", "W5 a b-C", None, "", "über w1"]
    want = brute(docs, target, 30, longest, 50, 4)
    df = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, weight double").repartition(5)
    got = resample.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest, buckets=50, least_words=4)
    rows = sorted(((r.row.doc_id, r.n_features, r.weight, r.score, r["rank"], r.n_words) for r in got.collect()), key=str)
    assert rows == want and {r.row.weight for r in got.select("row").collect()} == {1.5}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(docs, docs).collect() == []
    one = spark.createDataFrame([(1, "a b")], docs.schema)
    assert [tuple(r)[1:] for r in resample.resample(one, docs, percent=100, least_words=1).select("row", "n_features", "rank").collect()] == [(2, 1)]
