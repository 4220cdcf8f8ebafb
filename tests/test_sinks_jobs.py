import os

import pytest

from seqstats.plans import jobs
from seqstats.sources import sinks
from seqstats.sources.paths import check_output_path
from seqstats.sources.text import scan_text_lines
from tests.test_cooccurrence import SAMPLE
from tests.test_text_averages import LOG, SENTENCES, TEMPS


def write_files(root, files):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return root


def read_output(path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    out = []
    for n in names:
        with open(os.path.join(path, n), encoding="utf-8", newline="") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_scan_reads_nested_files_and_keeps_blank_lines(spark, scratch):
    root = write_files(os.path.join(scratch, "in"), {"a/x.txt": ["one", "", " \t", "v\x0bt\xa0é"], "b.txt": ["two"], "_skip.txt": ["no"], ".hidden": ["no"],
                                                    "d 1/é+%.txt": ["three"]})
    with open(os.path.join(root, "crlf.txt"), "w", newline="") as fh:
        fh.write("p\r\nq\rr\n")
    got = sorted((r.file, r.line) for r in scan_text_lines(spark, root).collect())
    assert got == sorted([("a/x.txt", "one"), ("a/x.txt", ""), ("a/x.txt", " \t"), ("a/x.txt", "v\x0bt\xa0é"), ("b.txt", "two"),
                          ("d 1/é+%.txt", "three"), ("crlf.txt", "p"), ("crlf.txt", "q"), ("crlf.txt", "r")])


def test_word_count_job_writes_sorted_lines_and_refuses_existing_output(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {f"s{i}.txt": [s] for i, s in enumerate(SENTENCES)})
    out = os.path.join(scratch, "out")
    jobs.word_count_job(spark, src, out)
    assert read_output(out) == ["Hadoop\t3", "Oh\t1", "a\t1", "an\t1", "as\t2", "be\t1", "can\t1", "elephant\t1",
                                "fellow\t1", "is\t3", "what\t1", "yellow\t2"]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, src, out)


def test_replacing_jobs_rerun_and_refuse_input_paths(spark, scratch):
    outer = os.path.join(scratch, "data")
    src = write_files(os.path.join(outer, "in"), {"log": LOG})
    out = os.path.join(scratch, "out")
    jobs.host_avg_bytes_job(spark, src, out)
    jobs.host_avg_bytes_job(spark, src, out)
    assert read_output(out) == ["192.0.2.1\t50.0", "a.example.com\t0.0", "b.example.com\t7.0"]
    for bad in (src, outer):
        with pytest.raises(ValueError):
            jobs.host_avg_bytes_job(spark, src, bad)
    assert os.path.exists(os.path.join(src, "log"))
    with pytest.raises(ValueError):
        check_output_path(spark, outer + "/", [src])


def test_combined_job_equals_plain_job(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a": LOG[:2], "b": LOG[2:], "c": LOG})
    a = {r.host: r.avg_bytes for r in jobs.host_avg_bytes_job(spark, src, os.path.join(scratch, "o1")).collect()}
    b = {r.host: r.avg_bytes for r in jobs.host_avg_bytes_combined_job(spark, src, os.path.join(scratch, "o2")).collect()}
    assert a == b


def test_cooccurrence_jobs_text(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"input.txt": SAMPLE})
    jobs.pair_relative_freq_job(spark, src, os.path.join(scratch, "p"))
    assert read_output(os.path.join(scratch, "p"))[0] == "A10,B12\t0.3333333333333333"
    jobs.stripe_relative_freq_job(spark, src, os.path.join(scratch, "s"))
    assert read_output(os.path.join(scratch, "s"))[0] == "A10\t[B12 0.3333333333333333,C31 0.3333333333333333,D76 0.3333333333333333]"
    jobs.hybrid_relative_freq_job(spark, src, os.path.join(scratch, "h"))
    assert read_output(os.path.join(scratch, "h"))[0] == "A10\t[B12 0.33333334,C31 0.33333334,D76 0.33333334]"


def test_stripe_export_prints_empty_stripes(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"x": ["a b a c", "z"]})
    jobs.stripe_relative_freq_job(spark, src, os.path.join(scratch, "s"))
    assert read_output(os.path.join(scratch, "s")) == ["a\t[a 0.25,b 0.25,c 0.5]", "b\t[a 0.5,c 0.5]", "c\t[]", "z\t[]"]


def test_hybrid_job_without_pairs_writes_empty_output(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"x": ["a a", ""]})
    assert jobs.hybrid_relative_freq_job(spark, src, os.path.join(scratch, "h")).count() == 0
    assert read_output(os.path.join(scratch, "h")) == []


def test_temperature_job(spark, scratch):
    lines = [f"{y},{t}" for y, ts in TEMPS.items() for t in ts] + ["", "10,1"]
    src = write_files(os.path.join(scratch, "in"), {"st": lines})
    jobs.temperature_avg_job(spark, src, os.path.join(scratch, "t"))
    got = read_output(os.path.join(scratch, "t"))
    assert got[0] == "10\t1.0" and got[1] == "1992\t24.0" and "1999\t19.333334" in got


def test_temperature_job_fails_without_writing(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"st": ["1990,1", "year,temp"]})
    out = os.path.join(scratch, "t")
    with pytest.raises(Exception) as err:
        jobs.temperature_avg_job(spark, src, out)
    assert "year,temp" in str(err.value)
    assert not os.path.exists(out)


def test_numbered_read_back_keeps_order_across_files(spark, scratch):
    df = spark.createDataFrame([(f"w{i:05d}", i) for i in range(3000)], "word string, n long").repartition(7)
    out = os.path.join(scratch, "kv")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_key_value_text(df, out, "word", "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([n for n in os.listdir(out) if n.startswith("part-")]) > 1
    rows = sinks.read_numbered_lines(spark, out).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 3001))
    assert [r.line for r in rows] == [f"w{i:05d}\t{i}" for i in range(3000)]


def test_byte_order_and_text_years(spark, scratch):
    df = spark.createDataFrame([("a",), ("B",), ("10",), ("9",), ("é",), ("z",)], "k string").selectExpr("k", "1 as v")
    out = os.path.join(scratch, "o")
    sinks.write_key_value_text(df, out, "k", "v")
    assert [line.split("\t")[0] for line in read_output(out)] == ["10", "9", "B", "a", "z", "é"]


def test_sort_by_key_single_file_and_replace_output(spark, scratch):
    df = spark.createDataFrame([("b", 1), ("B", 2), ("a", 3)], "k string, v long").repartition(3)
    one = sinks.sort_by_key(df, "k", single_file=True)
    assert one.rdd.getNumPartitions() == 1 and [r.k for r in one.collect()] == ["B", "a", "b"]
    out = os.path.join(scratch, "o")
    lines = one.selectExpr("concat(k, '\\t', v) AS value")
    sinks.replace_output(lines, out, [os.path.join(scratch, "in")])
    sinks.replace_output(lines, out, [os.path.join(scratch, "in")])
    assert read_output(out) == ["B\t2", "a\t3", "b\t1"]
    with pytest.raises(ValueError):
        sinks.replace_output(lines, scratch, [os.path.join(scratch, "in")])


def test_replacing_job_refuses_a_folder_it_did_not_write(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"log": LOG})
    foreign = write_files(os.path.join(scratch, "foreign"), {"keep.txt": ["precious"]})
    with pytest.raises(ValueError, match="no earlier output"):
        jobs.host_avg_bytes_job(spark, src, foreign)
    assert open(os.path.join(foreign, "keep.txt")).read() == "precious\n"


def test_rerun_with_other_input_replaces_the_output(spark, scratch):
    first = write_files(os.path.join(scratch, "one"), {"x": ["a b", "a"]})
    second = write_files(os.path.join(scratch, "two"), {"x": ["c"]})
    out = os.path.join(scratch, "out")
    jobs.word_count_job(spark, first, out)
    with pytest.raises(FileExistsError):
        jobs.word_count_job(spark, second, out)
    assert read_output(out) == ["a\t2", "b\t1"]
    # Left behind by a run that was stopped before it renamed its folder.
    write_files(f"{out}.new-0", {"part-0": ["half"]})
    jobs.word_count_split_job(spark, second, out)
    assert read_output(out) == ["c\t1"]
    jobs.word_count_split_job(spark, first, out)
    assert read_output(out) == ["a\t2", "b\t1"]


def test_refuses_an_output_inside_the_input(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"x": ["a b"]})
    for job in (jobs.word_count_job, jobs.word_count_split_job):
        with pytest.raises(ValueError, match="inside"):
            job(spark, src, os.path.join(src, "out"))


def test_next_run_repairs_a_replacement_stopped_between_its_renames(spark, scratch, monkeypatch):
    first = write_files(os.path.join(scratch, "one"), {"x": ["a"]})
    second = write_files(os.path.join(scratch, "two"), {"x": ["b"]})
    out = os.path.join(scratch, "out")
    jobs.word_count_split_job(spark, first, out)
    real = sinks.rename

    def stop(spark, old, new):
        if new == out:
            raise KeyboardInterrupt
        real(spark, old, new)

    monkeypatch.setattr(sinks, "rename", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.word_count_split_job(spark, second, out)
    monkeypatch.undo()
    assert not os.path.exists(out)
    with pytest.raises(FileExistsError):  # this job replaces nothing, but finds the old output again
        jobs.word_count_job(spark, second, out)
    assert read_output(out) == ["a\t1"]
    jobs.word_count_split_job(spark, second, out)
    assert read_output(out) == ["b\t1"] and not os.path.exists(f"{out}.moving")


def test_foreign_folders_are_refused_before_any_work(spark, scratch, monkeypatch):
    src = write_files(os.path.join(scratch, "in"), {"x": ["a"]})
    foreign = write_files(os.path.join(scratch, "foreign"), {"keep.txt": ["precious"]})
    monkeypatch.setattr(jobs, "scan_text_lines", lambda *_, **__: pytest.fail("input was read"))
    for job in jobs.JOBS.values():
        with pytest.raises((ValueError, FileExistsError)):
            job(spark, src, foreign)
