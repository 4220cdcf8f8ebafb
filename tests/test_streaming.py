import os

import pytest
from pyspark.sql import functions as F

from seqstats.operators import averages, cooccurrence, text
from seqstats.streaming import counts, upsert
from tests.conftest import lines_df
from tests.test_text_averages import LOG


def test_word_count_stream_restarts_without_double_counting(spark, scratch):
    src, store, ckpt = (os.path.join(scratch, n) for n in ("src", "store", "ckpt"))
    first = lines_df(spark, ["a b", "b c c"], "x")
    second = lines_df(spark, ["a", "", "c d"], "y")
    first.repartition(2).write.parquet(src)
    got = {r.word: r.n for r in counts.word_count_stream(spark, src, store, ckpt).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}
    got = {r.word: r.n for r in counts.word_count_stream(spark, src, store, ckpt).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}
    second.write.mode("append").parquet(src)
    got = {r.word: r.n for r in counts.word_count_stream(spark, src, store, ckpt, 2).collect()}
    assert got == {"a": 2, "b": 2, "c": 3, "d": 1}


def test_host_and_pair_streams_equal_batch_results(spark, scratch):
    log = lines_df(spark, LOG + LOG[:2], "l")
    log.repartition(3).write.parquet(os.path.join(scratch, "log"))
    got = {r.host: (r.n, r.avg_bytes) for r in counts.host_avg_bytes_stream(
        spark, os.path.join(scratch, "log"), os.path.join(scratch, "s1"), os.path.join(scratch, "c1")).collect()}
    want = {r.host: r.avg_bytes for r in averages.avg_bytes_by_host(averages.access_log_table(log)).collect()}
    assert {h: v[1] for h, v in got.items()} == want and got["192.0.2.1"][0] == 5
    seqs = lines_df(spark, ["a b a", "b c", "", "c"], "s")
    seqs.repartition(2).write.parquet(os.path.join(scratch, "seq"))
    got = {(r.item, r.neighbor): r.rel_freq for r in counts.pair_relative_freq_stream(
        spark, os.path.join(scratch, "seq"), os.path.join(scratch, "s2"), os.path.join(scratch, "c2")).collect()}
    want = {(r.item, r.neighbor): r.rel_freq for r in cooccurrence.pair_relative_freq(text.split_sequences(seqs)).collect()}
    assert got == want


def test_upserts_merge_each_file_once(spark, scratch):
    rows = lines_df(spark, ["a b", "b"], "f1").unionAll(lines_df(spark, ["b c", ""], "f2")).unionAll(lines_df(spark, ["c"], "f3"))
    store = os.path.join(scratch, "wc")
    upsert.word_count_upsert(spark, rows.filter(F.col("file") == "f1"), store)
    upsert.word_count_upsert(spark, rows.filter(F.col("file") != "f3"), store)
    got = {r.word: r.n for r in upsert.word_count_upsert(spark, rows, store).collect()}
    assert got == {"a": 1, "b": 3, "c": 2}
    again = {r.word: r.n for r in upsert.word_count_upsert(spark, rows, store).collect()}
    assert again == got and upsert.latest_version(spark, store) == 2


def test_stripe_and_host_upserts_equal_full_results(spark, scratch):
    seqs = lines_df(spark, ["a b a", "z"], "s1").unionAll(lines_df(spark, ["b a c"], "s2"))
    store = os.path.join(scratch, "st")
    for f in ("s2", "s1"):
        upsert.stripe_counts_upsert(spark, seqs.filter(F.col("file") == f), store)
    got = {r.item: (r.stripe, r.total) for r in upsert.read_store(spark, store).collect()}
    want = {r.item: (r.stripe, r.total) for r in cooccurrence.merge_stripes(text.split_sequences(seqs)).collect()}
    assert got == want and got["z"] == ({}, 0)
    log = lines_df(spark, LOG[:3], "a").unionAll(lines_df(spark, LOG[3:], "b"))
    hstore = os.path.join(scratch, "h")
    upsert.host_partials_upsert(spark, log.filter(F.col("file") == "b"), hstore)
    got = {r.host: r.mean for r in upsert.host_partials_upsert(spark, log, hstore).collect()}
    assert got == {"192.0.2.1": 50.0, "a.example.com": 0.0, "b.example.com": 7.0}


def test_streams_without_files_give_empty_tables(spark, scratch):
    os.makedirs(os.path.join(scratch, "src"))
    for name, columns in (("word_count_stream", ["word", "n"]), ("pair_relative_freq_stream", ["item", "neighbor", "rel_freq"])):
        got = getattr(counts, name)(spark, os.path.join(scratch, "src"), os.path.join(scratch, name), os.path.join(scratch, f"{name}-c"))
        assert got.columns == columns and got.count() == 0


def test_upsert_stopped_before_its_commit_is_repeated(spark, scratch, monkeypatch):
    rows = lines_df(spark, ["a b"], "f1").unionAll(lines_df(spark, ["b"], "f2"))
    store = os.path.join(scratch, "wc")
    upsert.word_count_upsert(spark, rows.filter("file = 'f1'"), store)
    real = type(spark).createDataFrame

    def stop(self, data, schema=None, **kwargs):
        if schema == "run string":  # the commit record
            raise KeyboardInterrupt
        return real(self, data, schema, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert.word_count_upsert(spark, rows, store)
    monkeypatch.undo()
    assert {r.word: r.n for r in upsert.read_store(spark, store).collect()} == {"a": 1, "b": 1}
    assert {r.word: r.n for r in upsert.word_count_upsert(spark, rows, store).collect()} == {"a": 1, "b": 2}


def test_pair_counts_keep_no_state_and_count_a_repeated_batch_once(spark, scratch):
    src, store, ckpt = (os.path.join(scratch, n) for n in ("src", "store", "ckpt"))
    lines_df(spark, ["a b a"], "x").coalesce(1).write.parquet(src)
    counts.pair_counts_stream(spark, src, store, ckpt)
    lines_df(spark, ["a b", "c"], "y").coalesce(1).write.mode("append").parquet(src)
    counts.pair_counts_stream(spark, src, store, ckpt)
    assert not os.path.exists(os.path.join(ckpt, "state"))
    # As if the last run had stopped before the checkpoint recorded its batch.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    got = {(r.item, r.neighbor): r.n for r in counts.pair_counts_stream(spark, src, store, ckpt).collect()}
    assert got == {("a", "b"): 2, ("a", "a"): 1, ("b", "a"): 1}
