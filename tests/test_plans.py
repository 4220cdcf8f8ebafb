"""Physical-plan properties: pruned scans, no row-at-a-time Python, no cartesian products."""

import re

import pytest

from seqstats.operators import averages, cooccurrence, text
from seqstats.plans import tables as t
from seqstats.sources import sinks
from seqstats.streaming import upsert
from tests.conftest import data_dir, lines_df

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["pair_counts", "pair_relative_freq_until_repeat", "stripe_relative_freq_until_repeat", "top_neighbors",
     "word_counts_by_file", "host_avg_from_partials", "user_action_followers_until_repeat", "approx_frequent_words"],
)
def test_no_row_python_or_cartesian(spark, name):
    df = getattr(t, name)(spark, data_dir("sf0.001"))
    text_plan = plan_text(df)
    assert not any(f in text_plan for f in FORBIDDEN)


def test_scans_read_only_needed_columns(spark):
    assert "ReadSchema: struct<line:string>" in plan_text(t.pair_counts(spark, data_dir("sf0.001")))
    ev = plan_text(t.user_action_followers_until_repeat(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp_ntz,user_id:bigint,event_type:string>" in ev


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_text(t.top_neighbors(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("parts", ["1", "7"])
def test_results_do_not_depend_on_partition_count(spark, parts):
    lines = ["a b a c", "z", " b , a", "", "c c c a"] * 3
    seqs = text.split_sequences(lines_df(spark, lines))
    base = {(r.item, r.neighbor): r.rel_freq for r in cooccurrence.pair_relative_freq(seqs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        again = {(r.item, r.neighbor): r.rel_freq for r in cooccurrence.pair_relative_freq(seqs.repartition(int(parts))).collect()}
        log = averages.access_log_table(lines_df(spark, ["h - 1", "h - 2", "g - x"]).repartition(int(parts)))
        means = {r.host: r.avg_bytes for r in averages.avg_bytes_by_host(log).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base
    assert means == {"h": 1.5, "g": 0.0}


def test_items_join_stripes_without_a_shuffle_of_all_pairs(spark, scratch):
    spark.createDataFrame([("a", "b", 1), ("a", "c", 3)], "item string, neighbor string, n long").write.parquet(f"{scratch}/counts")
    items = spark.createDataFrame([("a",), ("c",), ("c",)], "item string")
    stripes = cooccurrence.share_stripes(spark.read.parquet(f"{scratch}/counts"), items)
    assert not re.search(r"hashpartitioning\(item#\d+, neighbor#", plan_text(stripes))
    assert {r.item: r.stripe for r in stripes.collect()} == {"a": {"b": 0.25, "c": 0.75}, "c": {}}


def test_merging_stripes_reads_the_summaries_once(spark, scratch):
    rows = [("a", {"b": 1}, 1), ("a", {"b": 2, "c": 1}, 3), ("c", {}, 0)]
    spark.createDataFrame(rows, "item string, stripe map<string,long>, total long").write.parquet(f"{scratch}/summaries")
    merged = upsert.stripe_counts_merge(spark.read.parquet(f"{scratch}/summaries"))
    assert plan_text(merged).count("FileScan parquet") == 1
    assert {r.item: (r.stripe, r.total) for r in merged.collect()} == {"a": ({"b": 3, "c": 1}, 4), "c": ({}, 0)}


def final_plan(df):
    """The plan as it ran, after an action on ``df``."""
    return plan_text(df).split("Initial Plan")[0]


def test_shares_count_the_pairs_once(spark):
    rows = [(["a", "b", "a", None],), (["z"],), (["z", "a"],), (["q"],), (["b"],), ([],), (None,)]
    seqs = spark.createDataFrame(rows, "items array<string>")
    entries = cooccurrence.share_entries(cooccurrence.pair_counts(seqs, with_items=True))
    got = sorted(((r.item, r.neighbor or "", r.rel_freq) for r in entries.collect()))
    assert got == [("a", "a", 0.5), ("a", "b", 0.5), ("b", "a", 1.0), ("q", "", None), ("z", "a", 1.0)]
    assert final_plan(entries).count("Generate posexplode(") == 1


def test_stripe_export_prints_before_it_sorts(spark, monkeypatch):
    written, write = [], sinks.write_printed_stripes
    monkeypatch.setattr(sinks, "write_printed_stripes", lambda printed, path: (written.append(plan_text(printed)), write(printed, path)))
    assert t.stripe_text_export(spark, data_dir("sf0.001")).count() > 0
    assert "Aggregate" not in written[0]
