from collections import Counter, defaultdict

from seqstats.llm import sharding


def rows_of(spark, scratch, rows, shards, name="out", seed=0):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    return [(r.row.doc_id, r.row.text, r.row.shard, r.shard, r.slot) for r in sharding.write_shards(docs, f"{scratch}/{name}", shards, seed=seed).collect()]


def test_keeps_rows_and_fills_slots(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 200)
    rows = [(i, "x" * (i % 50), "own column") for i in range(500)] + [(7, "again", None), (7, "again", None), (None, None, None), (1000, "long " * 5000, "")]
    got = rows_of(spark, scratch, rows, 5)
    assert Counter(r[:3] for r in got) == Counter(rows)
    slots = defaultdict(list)
    for *_, shard, slot in got:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    first = [r[0] for r in sorted(got, key=lambda r: r[4]) if r[3] == 0]
    assert first != sorted(first, key=lambda x: (x is None, x))
    assert sorted(got, key=repr) == sorted(rows_of(spark, scratch, rows, 5, "again"), key=repr)


def test_one_more_shard_only_receives(spark):
    ids = spark.range(5000).select("id", sharding.shard_of("id", 24).alias("a"), sharding.shard_of("id", 25).alias("b")).collect()
    assert all(r.a == r.b or r.b == 24 for r in ids)
    assert min(Counter(r.b for r in ids).values()) > 120


def test_no_rows(spark, scratch):
    assert rows_of(spark, scratch, [], 3) == []
