import numpy as np
import pytest
from pyspark.sql import functions as F

from seqstats.functions import clean_items, double_text, fields, float_text, strict_int, words

TOKENS = [
    ("a  b ", ["a", "b"], ["a", "b"], ["a", "b"]),
    (" a b", ["a", "b"], ["", "a", "b"], ["a", "b"]),
    ("", [], [""], [""]),
    (" \t", [], [], [""]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"], ["a\xa0b"]),
    ("A,B C", ["A,B", "C"], ["A,B", "C"], ["AB", "C"]),
    ("A, B", ["A,", "B"], ["A,", "B"], ["A", "B"]),
    (", A", [",", "A"], [",", "A"], ["", "A"]),
    ("x\fy\rz\n", ["x", "y", "z"], ["x", "y", "z"], ["x", "y", "z"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t[0],) for t in TOKENS], "line string")
    got = df.select("line", words("line").alias("w"), fields("line").alias("f"), clean_items("line").alias("c")).collect()
    by_line = {r.line: (r.w, r.f, r.c) for r in got}
    for line, w, f, c in TOKENS:
        assert by_line[line] == (w, f, c), line


def test_strict_int(spark):
    cases = {"12": 12, "+5": 5, "-7": -7, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             "-": None, "1.5": None, "1e3": None, "2147483648": None, " 12": None, "12 ": None, "": None,
             "١٢": None, "512.0": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", strict_int("s").alias("v")).collect()}
    assert got == cases


def java_double(x):
    if 1e-3 <= abs(x) < 1e7:
        s = np.format_float_positional(x, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(x, unique=True, trim="0").split("e")
    return f"{m}0E{int(e)}" if m.endswith(".") else f"{m}E{int(e)}"


def java_float(x):
    f = np.float32(x)
    if 1e-3 <= abs(f) < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(f, unique=True, trim="0").split("e")
    return f"{m}0E{int(e)}" if m.endswith(".") else f"{m}E{int(e)}"


def test_number_text_examples(spark):
    df = spark.createDataFrame([(1.0,), (1 / 3,), (4.5e-4,), (1e7,), (0.001,), (2.82879384806159e17,), (-2.5,)], "x double")
    got = [r.t for r in df.select(double_text("x").alias("t")).collect()]
    assert got == ["1.0", "0.3333333333333333", "4.5E-4", "1.0E7", "0.001", "2.82879384806159E17", "-2.5"]
    fl = [r.t for r in df.select(float_text("x").alias("t")).collect()]
    assert fl[:4] == ["1.0", "0.33333334", "4.5E-4", "1.0E7"]


@pytest.mark.parametrize("seed", [1, 2])
def test_number_text_round_trips_shortest(spark, seed):
    rng = np.random.default_rng(seed)
    vals = list(rng.integers(1, 10**6, 3000) / rng.integers(1, 10**9, 3000))
    vals += list(rng.integers(0, 2**31, 3000) / rng.integers(1, 100, 3000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = df.select("x", double_text("x").alias("d"), F.col("x").cast("float").alias("f"), float_text("x").alias("ft")).collect()
    for r in rows:
        assert float(r.d) == r.x and r.d == java_double(r.x)
        assert np.float32(r.ft) == np.float32(r.f) and r.ft == java_float(r.f)
