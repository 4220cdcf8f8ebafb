import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqstats.operators import cooccurrence as co
from seqstats.operators import text
from tests import brute
from tests.conftest import lines_df

SAMPLE = [
    "B11 C31 D76 A12 B11 C31 D76 C31 A10 B12 D76 C31",
    "D76 D76 B12 B11 C31 D76 B12  C31 B11 A12 C31 B12",
]
NAMES = ["A10", "A12", "B11", "B12", "C31", "D76"]
REST = [[0, 0, 0, 1, 1, 1], [1, 0, 1, 2, 4, 2], [2, 3, 2, 5, 11, 6], [0, 2, 3, 3, 6, 2], [3, 3, 3, 7, 9, 7], [2, 4, 6, 10, 14, 6]]
UNTIL = [[0, 0, 0, 1, 1, 1], [1, 0, 1, 2, 4, 2], [1, 2, 0, 3, 7, 4], [0, 1, 2, 0, 4, 2], [1, 2, 2, 3, 0, 4], [1, 2, 3, 4, 6, 0]]


def matrix(table):
    return {(NAMES[i], NAMES[j]): n for i, row in enumerate(table) for j, n in enumerate(row) if n}


def seqs_of(spark, lines):
    return text.split_sequences(lines_df(spark, lines))


@pytest.mark.parametrize("window,table,total", [("rest_of_line", REST, 132), ("until_repeat", UNTIL, 67)])
def test_sample_matrices(spark, window, table, total):
    seqs = seqs_of(spark, SAMPLE)
    got = {(r.item, r.neighbor): r.n for r in co.pair_counts(seqs, window).collect()}
    assert got == matrix(table)
    assert sum(got.values()) == total
    assert co.pairs(seqs, window).count() == total
    marg = {r.item: r.total for r in co.item_marginals(seqs, window).collect()}
    assert marg == {NAMES[i]: sum(row) for i, row in enumerate(table)}


def test_sample_first_shares(spark):
    seqs = seqs_of(spark, SAMPLE)
    first = co.pair_relative_freq(seqs).orderBy("item", "neighbor").first()
    assert (first.item, first.neighbor, first.rel_freq) == ("A10", "B12", 1 / 3)
    stripe = {r.item: r.stripe for r in co.stripe_relative_freq(seqs).collect()}["A10"]
    assert stripe == {"B12": 1 / 3, "C31": 1 / 3, "D76": 1 / 3}
    hybrid = {r.item: r.stripe for r in co.hybrid_relative_freq(seqs).collect()}["A10"]
    assert {k: np.float32(v) for k, v in hybrid.items()} == {k: np.float32(1 / 3) for k in ("B12", "C31", "D76")}


def test_special_items_are_ordinary(spark):
    got = {(r.item, r.neighbor): r.rel_freq for r in co.pair_relative_freq(seqs_of(spark, ["a !x b"])).collect()}
    assert got == {("a", "!x"): 0.5, ("a", "b"): 0.5, ("!x", "b"): 1.0}
    got = {(r.item, r.neighbor): r.rel_freq for r in co.pair_relative_freq(seqs_of(spark, ["a * b"])).collect()}
    assert got == {("a", "*"): 0.5, ("a", "b"): 0.5, ("*", "b"): 1.0}


def test_stripes_keep_items_never_followed(spark):
    seqs = seqs_of(spark, ["a b a c", "z"])
    got = {r.item: r.stripe for r in co.stripe_relative_freq(seqs).collect()}
    assert got == {"a": {"a": 0.25, "b": 0.25, "c": 0.5}, "b": {"a": 0.5, "c": 0.5}, "c": {}, "z": {}}
    merged = {r.item: (r.stripe, r.total) for r in co.merge_stripes(seqs).collect()}
    assert merged["c"] == ({}, 0) and merged["a"] == ({"a": 1, "b": 1, "c": 2}, 4)
    hybrid = {r.item: r.stripe for r in co.hybrid_relative_freq(seqs).collect()}
    assert hybrid == {"a": {"b": 0.5, "c": 0.5}, "b": {"a": 0.5, "c": 0.5}}


@pytest.mark.parametrize("lines", [["a a"], []])
def test_hybrid_without_pairs_is_empty(spark, lines):
    seqs = text.clean_sequences(lines_df(spark, lines)) if lines else text.clean_sequences(lines_df(spark, ["x"]).limit(0))
    assert co.hybrid_relative_freq(seqs).count() == 0


def test_occurrence_stripes_sum_to_tail_length(spark):
    rows = co.occurrence_stripes(seqs_of(spark, ["a b a c", "z"])).collect()
    got = {(r.offset, r.pos): (r.item, r.stripe) for r in rows}
    assert got[(0, 0)] == ("a", {"b": 1, "a": 1, "c": 1})
    assert got[(0, 3)] == ("c", {})
    assert got[(1, 0)] == ("z", {})


def test_top_neighbors_ties_by_byte_order(spark):
    rows = co.top_neighbors(co.pair_counts(seqs_of(spark, ["w b a B c", "w c"])), 3).collect()
    got = [(r.rank, r.neighbor, r.n) for r in sorted(rows, key=lambda r: r.rank) if r.item == "w"]
    assert got == [(1, "c", 2), (2, "B", 1), (3, "a", 1)]


token = st.sampled_from(["a", "b", "c", "", "*", "K1,", ",", "A"])
sep = st.sampled_from([" ", "  ", "\t", "\x0b", ", ", ",", " , "])


@st.composite
def line(draw):
    toks = draw(st.lists(token, max_size=9))
    out = draw(st.sampled_from(["", " ", "\t"]))
    for t in toks:
        out += t + draw(sep)
    return out + draw(st.sampled_from(["", " ", ","]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), max_size=6))
def test_counts_match_brute_force(spark, lines):
    df = lines_df(spark, lines)
    seqs = text.split_sequences(df)
    parsed = [brute.fields(x) for x in lines]
    for window in co.WINDOWS:
        want = brute.pair_counts(parsed, window)
        got = {(r.item, r.neighbor): r.n for r in co.pair_counts(seqs, window).collect()}
        assert got == want
        rows = sorted((r.offset, r.pos, r.npos, r.item, r.neighbor) for r in co.pairs(seqs, window).collect())
        assert rows == sorted((k, *p) for k, items in enumerate(parsed) for p in brute.pairs(items, window))
    cleaned = [brute.clean(x) for x in lines]
    assert [r.items for r in text.clean_sequences(df).orderBy("offset").collect()] == cleaned
    want = brute.shares(brute.pair_counts(cleaned, "until_repeat"))
    got = {(w, u): v for r in co.hybrid_relative_freq(text.clean_sequences(df)).collect() for u, v in r.stripe.items() for w in [r.item]}
    assert got.keys() == want.keys()
    assert all(np.float32(got[k]) == np.float32(want[k]) for k in want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), max_size=6))
def test_occurrence_stripes_match_brute_force(spark, lines):
    rows = co.occurrence_stripes(text.split_sequences(lines_df(spark, lines))).collect()
    got = {(r.offset, r.pos): (r.item, r.stripe) for r in rows}
    want = {}
    for k, x in enumerate(lines):
        items = brute.fields(x)
        for i, item in enumerate(items):
            want[(k, i)] = (item, dict(Counter(items[i + 1 :])))
    assert got == want


def test_lines_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(co, "BLOCK", 3)
    lines = ["", " ", "x y x", "a", "a b c", "a b c d", "a b a b a b a", " ".join(["a", "b", "a", "c", "", "b"] * 7)]
    seqs = text.split_sequences(lines_df(spark, lines))
    parsed = [brute.fields(x) for x in lines]
    for window in co.WINDOWS:
        got = {(r.item, r.neighbor): r.n for r in co.pair_counts(seqs, window).collect()}
        want = brute.pair_counts(parsed, window)
        assert got == want
        rows = sorted((r.offset, r.pos, r.npos, r.item, r.neighbor) for r in co.pairs(seqs, window).collect())
        assert rows == sorted((k, *p) for k, items in enumerate(parsed) for p in brute.pairs(items, window))
        totals = Counter()
        for (w, _), n in want.items():
            totals[w] += n
        assert {r.item: r.total for r in co.item_marginals(seqs, window).collect()} == dict(totals)
    assert {r.item for r in co.stripe_relative_freq(seqs).collect()} == {i for items in parsed for i in items}
    stripes = {(r.offset, r.pos): r.stripe for r in co.occurrence_stripes(seqs).collect()}
    assert stripes == {(k, i): dict(Counter(items[i + 1 :])) for k, items in enumerate(parsed) for i in range(len(items))}


def test_one_scan_and_current_files(spark, scratch):
    long_line = " ".join(f"i{k % 70}" for k in range(4500))
    lines_df(spark, ["a b", long_line]).write.parquet(f"{scratch}/lines")

    def counts():
        return co.pair_counts(text.split_sequences(spark.read.parquet(f"{scratch}/lines")))

    assert counts()._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    before = {(r.item, r.neighbor): r.n for r in counts().collect()}
    lines_df(spark, [long_line]).write.parquet(f"{scratch}/more")
    for part in Path(scratch, "more").glob("*.parquet"):  # a file that arrives from elsewhere
        shutil.copy(part, Path(scratch, "lines", f"new-{part.name}"))
    after = {(r.item, r.neighbor): r.n for r in counts().collect()}
    assert after == {p: n if p == ("a", "b") else 2 * n for p, n in before.items()}


def test_null_lines_and_items_contribute_nothing(spark):
    df = spark.createDataFrame([(["a", None, "b"],), (None,), ([None],), (["b", "a"],)], "items array<string>")
    got = {(r.item, r.neighbor): r.n for r in co.pair_counts(df).collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1}
    stripes = {r.item: r.stripe for r in co.stripe_relative_freq(df).collect()}
    assert stripes == {"a": {"b": 1.0}, "b": {"a": 1.0}}
    nulls = lines_df(spark, ["a b"]).unionAll(spark.createDataFrame([("f", 9, None)], "file string, offset bigint, line string"))
    assert {r.word: r.n for r in text.word_count(nulls).collect()} == {"a": 1, "b": 1}


def test_hybrid_accepts_lines(spark):
    lines = lines_df(spark, ["a, b a,c", "z"])
    got = {r.item: r.stripe for r in co.hybrid_relative_freq(lines).collect()}
    assert got == {"a": {"b": 0.5, "ac": 0.5}, "b": {"ac": 1.0}}
