import random
from collections import Counter

from seqstats.operators import approx, cooccurrence, text
from tests.conftest import lines_df


def zipf_lines(seed, n_lines=400, vocab=3000):
    rnd = random.Random(seed)
    weights = [1 / (i + 1) for i in range(vocab)]
    words = [f"w{i}" for i in range(vocab)]
    return [" ".join(rnd.choices(words, weights, k=rnd.randint(0, 30))) for _ in range(n_lines)]


def test_distinct_words_within_bound(spark):
    lines = zipf_lines(1)
    exact = len({w for x in lines for w in x.split()})
    est = approx.distinct_words(lines_df(spark, lines)).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_per_key_never_below_one(spark):
    df = spark.createDataFrame([("f", ""), ("g", "h1"), ("g", "h2"), ("g", "h1")], "file string, host string")
    got = {r.file: r.hosts for r in approx.distinct_per_key(df, "file", "host", "hosts").collect()}
    assert got == {"f": 1.0, "g": 2.0}


def test_frequent_words_meet_thresholds(spark):
    lines = zipf_lines(2, 800)
    counts = Counter(w for x in lines for w in x.split())
    total = sum(counts.values())
    tokens = lines_df(spark, lines).selectExpr("explode(split(line, ' ')) AS word").filter("word != ''")
    got = {r.word: r.n_est for r in approx.frequent_items(tokens, ["word"], report=0.001, floor=0.0005).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert got.get(w) == c
        if c < 0.0005 * total:
            assert w not in got


def test_frequent_pairs_meet_thresholds(spark):
    lines = zipf_lines(3, 300, 200) + ["", " a", "x,y x,y"]
    seqs = text.split_sequences(lines_df(spark, lines))
    exact = {(r.item, r.neighbor): r.n for r in cooccurrence.pair_counts(seqs).collect()}
    total = sum(exact.values())
    got = {(r.item, r.neighbor): r.n_est for r in approx.frequent_items(cooccurrence.pair_rows(seqs), ["item", "neighbor"], 0.0001, 0.00005).collect()}
    for k, c in exact.items():
        if c >= 0.0001 * total:
            assert got.get(k) == c
        if c < 0.00005 * total:
            assert k not in got
