from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqstats.operators import averages, text
from tests.conftest import lines_df

SENTENCES = ["Hadoop is an elephant", "Hadoop is as yellow as can be", "Oh what a yellow fellow is Hadoop"]
SENTENCE_COUNTS = {"Hadoop": 3, "Oh": 1, "a": 1, "an": 1, "as": 2, "be": 1, "can": 1, "elephant": 1,
                   "fellow": 1, "is": 3, "what": 1, "yellow": 2}

# Invented log lines in Common Log Format (documentation address ranges).
LOG = [
    '192.0.2.1 - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 100',
    '192.0.2.1 - - [01/Jan/2024:10:00:01 +0000] "GET /a HTTP/1.1" 304 -',
    '192.0.2.1 - - [01/Jan/2024:10:00:02 +0000] "POST /b HTTP/1.1" 401 50',
    'a.example.com - - [01/Jan/2024:10:00:03 +0000] "-" 408 -',
    'b.example.com - - [01/Jan/2024:10:00:04 +0000] "-" 400 7',
]

TEMPS = {"1992": [12, 29, 39, 20, 14, 30], "1993": [10, 29, 21], "1994": [32], "1996": [20], "1997": [13, 39],
         "1998": [15, 23], "1999": [14, 22, 22], "2000": [29, 25, 21, 30], "2008": [38, 25]}
TEMP_MEANS = {"1992": 24.0, "1993": 20.0, "1994": 32.0, "1996": 20.0, "1997": 26.0, "1998": 19.0,
              "1999": 19.333334, "2000": 26.25, "2008": 31.5}


def test_word_counts_agree_on_sentences(spark):
    df = lines_df(spark, SENTENCES)
    for fn in (text.word_count, text.word_count_split):
        assert {r.word: r.n for r in fn(df).collect()} == SENTENCE_COUNTS


def test_word_count_variants_differ_on_odd_lines(spark):
    df = lines_df(spark, [" a b", "", "  ", "x\x0by", "a\xa0b", "a  a "])
    plain = {r.word: r.n for r in text.word_count(df).collect()}
    split = {r.word: r.n for r in text.word_count_split(df).collect()}
    assert plain == {"a": 3, "b": 1, "x\x0by": 1, "a\xa0b": 1}
    assert split == {"": 2, "a": 3, "b": 1, "x": 1, "y": 1, "a\xa0b": 1}


def test_repeated_rows_count_each_time(spark):
    df = lines_df(spark, ["w w", "w"]).unionAll(lines_df(spark, ["w w"]))
    assert {r.word: r.n for r in text.word_count(df).collect()} == {"w": 5}


def test_explode_words_positions(spark):
    rows = text.explode_words(lines_df(spark, ["  x y\tz", ""])).collect()
    assert [(r.pos, r.word) for r in sorted(rows, key=lambda r: r.pos)] == [(0, "x"), (1, "y"), (2, "z")]


def test_word_counts_by_file_sum_to_total(spark):
    df = lines_df(spark, ["a b", "b"], "x").unionAll(lines_df(spark, ["b c"], "y"))
    got = {(r.file, r.word): r.n for r in text.word_counts_by_file(df).collect()}
    assert got == {("x", "a"): 1, ("x", "b"): 2, ("y", "b"): 1, ("y", "c"): 1}


def test_document_word_count_splits_lines(spark):
    docs = spark.createDataFrame([(1, "a b\nc\r\nd\re"), (2, None), (3, "a\x0bb")], "doc_id long, text string")
    assert {r.word: r.n for r in text.document_word_count(docs).collect()} == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "a\x0bb": 1}


def test_host_means_count_dash_as_zero(spark):
    log = averages.access_log_table(lines_df(spark, LOG))
    got = {r.host: r.avg_bytes for r in averages.avg_bytes_by_host(log).collect()}
    assert got == {"192.0.2.1": 50.0, "a.example.com": 0.0, "b.example.com": 7.0}


def test_access_log_edge_records(spark):
    df = lines_df(spark, ["h 200 10 ", " h 200 10", "", "42", "  ", "h x +512", "h x 512.0", "h x 99999999999", "h x\t\x0b-3\t"])
    got = sorted((r.offset, r.host, r.bytes) for r in averages.access_log_table(df).collect())
    assert got == [(0, "h", 10), (1, "", 10), (2, "", 0), (3, "42", 42), (5, "h", 512), (6, "h", 0), (7, "h", 0), (8, "h", -3)]
    bad = sorted((r.offset, r.host, r.field) for r in averages.access_log_invalid_bytes(df).collect())
    assert bad == [(2, "", ""), (6, "h", "512.0"), (7, "h", "99999999999")]


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_partials_merge_to_the_plain_mean(spark, shards):
    rows = [(f"f{i % shards}", i, f"h{i % 3} - - x {i * 7 % 11}") for i in range(40)]
    df = spark.createDataFrame(rows, "file string, offset bigint, line string")
    log = averages.access_log_table(df)
    plain = {r.host: r.avg_bytes for r in averages.avg_bytes_by_host(log).collect()}
    merged = {r.host: r.mean for r in averages.avg_from_partials(averages.bytes_partials(log, "file")).collect()}
    assert plain == merged


def test_temperature_means(spark):
    lines = [f"{y},{t}" for y, ts in TEMPS.items() for t in ts] + ["", "\t", "  "]
    got = {r.year: r.avg_temp for r in averages.avg_temp_by_year(averages.readings_table(lines_df(spark, lines))).collect()}
    assert got.keys() == TEMP_MEANS.keys()
    for y, v in TEMP_MEANS.items():
        assert got[y] == pytest.approx(v, rel=1e-7)


def test_reading_edge_records(spark):
    df = lines_df(spark, ["1992,12,x", " 1992,12", "+1,+5", "7,007"])
    got = sorted((r.year, r.temp) for r in averages.readings_table(df).collect())
    assert got == [(" 1992", 12), ("+1", 5), ("1992", 12), ("7", 7)]


@pytest.mark.parametrize("bad", ["1992, 12", "1992,", "1992", "year,temp", "1992,12.5", "1992,12 "])
def test_malformed_reading_fails_quoting_the_line(spark, bad):
    df = lines_df(spark, ["1990,1", bad])
    with pytest.raises(Exception) as err:
        averages.avg_temp_by_year(averages.readings_table(df)).collect()
    assert bad.strip() in str(err.value)


def test_validate_and_quarantine(spark):
    df = lines_df(spark, ["1990,1", "1990, 3", "", "year,temp", "1991,4,Q", "1990,2"])
    bad = sorted(r.line for r in averages.readings_validate(df).collect())
    assert bad == ["1990, 3", "year,temp"]
    means = {r.year: (r.avg_temp, r.n) for r in averages.avg_temp_by_year_counted(averages.valid_readings(df)).collect()}
    assert means == {"1990": (1.5, 2), "1991": (4.0, 1)}


def test_drop_blank_lines_keeps_nbsp(spark):
    df = lines_df(spark, ["", " \t", "\x00\x1f", "\xa0", " x "])
    assert [r.line for r in text.drop_blank_lines(df).orderBy("offset").collect()] == ["\xa0", " x "]


def test_mean_is_exact_for_large_sums(spark):
    big = [f"h - - x {2147483647}"] * 5 + ["h - - x 1"]
    got = averages.avg_bytes_by_host(averages.access_log_table(lines_df(spark, big))).first().avg_bytes
    assert got == (5 * 2147483647 + 1) / 6


def test_status_parsing(spark):
    df = lines_df(spark, LOG + ["42", "", "h x abc 9"])
    got = sorted(((r.host, r.status, r.bytes) for r in averages.access_log_status(df).collect()), key=str)
    assert ("192.0.2.1", 304, 0) in got and ("a.example.com", 408, 0) in got
    assert ("42", None, 42) in got and ("", None, 0) in got and ("h", None, 9) in got
    means = {(r.host, r.status): (r.n, r.avg_bytes) for r in averages.avg_bytes_by_host_status(averages.access_log_status(df)).collect()}
    assert means[("192.0.2.1", 200)] == (1, 100.0) and means[("192.0.2.1", 304)] == (1, 0.0)


def test_every_action_fails_on_a_malformed_reading(spark):
    readings = averages.readings_table(lines_df(spark, ["1990,1", '19"90,\tx']))
    for action in (readings.count, readings.select("year").collect):
        with pytest.raises(Exception, match='malformed reading line: 19"90,\tx'):
            action()


def test_ratios_are_the_nearest_float(spark):
    cases = [(1, 3), (1, 3 * 10**12), (1, 3 * 10**18), (2**63 - 1, 1), (2**63 - 1, 3), (0, 7), (-58, 3), (1, 1), (16777217 * 10**9 + 1, 10**9), (16777217, 1), (10**18, 7)]
    df = spark.createDataFrame(cases, "a bigint, b bigint")
    got = [r[0] for r in df.select(averages.exact_float_ratio(F.col("a"), F.col("b"))).collect()]

    def nearest(a, b):
        guess = np.float32(a / b)
        near = [np.nextafter(guess, np.float32(s)) for s in (-np.inf, np.inf)] + [guess]
        return min(near, key=lambda x: (abs(Fraction(float(x)) - Fraction(a, b)), int(x.view(np.int32)) & 1))

    assert got == [float(nearest(a, b)) for a, b in cases]
