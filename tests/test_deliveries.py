import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from seqstats.streaming import deliveries, visits
from tests.brute import fields, pair_counts
from tests.conftest import lines_df


def log_lines(seed, n, hosts):
    """Made-up requests within two days, in no order."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        at = rng.randrange(0, 172_800, 450)
        day, rest = divmod(at, 86_400)
        time = f"[{day + 1:02}/Mar/2026:{rest // 3600:02}:{rest // 60 % 60:02}:{rest % 60:02} +0000]"
        out.append((rng.choice(hosts), day * 86_400 + rest, rng.choice("abc"), time))
    return [(h, t, p, f'{h} - - {time} "GET /{p}?q={t} HTTP/1.1" 200 {t % 97}') for h, t, p, time in out]


def arriving(spark, rows, source):
    df = spark.createDataFrame([(f"f{i % 3}", i, r[3]) for i, r in enumerate(rows)], "file string, offset long, line string")
    for part in range(3):
        df.filter(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        yield df.filter(F.col("offset") % 3 <= part)


def test_page_transitions_follow_late_lines(spark, scratch):
    rows = log_lines(1, 240, ["h1", "h1", "h1", "h2", ""])
    rows += [("h9", 0, "", line) for line in ('h9 - - [x] "GET /a HTTP/1.1" 200 1', 'h9 - - [01/Mar/2026:00:00:00 +0000] "-" 408 -', "", " ")]
    paths = [os.path.join(scratch, n) for n in ("source", "store", "checkpoint")]
    for seen in arriving(spark, rows, paths[0]):
        got = visits.page_transitions_stream(spark, *paths)
        offsets = {r.offset for r in seen.select("offset").collect()}
        by_host = {}
        for i, (host, t, page, _) in enumerate(rows):
            if page and i in offsets:
                by_host.setdefault(host, []).append((t, f"f{i % 3}", i, f"/{page}"))
        want = Counter(
            (a[3], b[3]) for steps in by_host.values() for s in [sorted(steps)] for a, b in zip(s, s[1:], strict=False) if b[0] - a[0] <= 1800
        )
        total = Counter()
        for (page, _), n in want.items():
            total[page] += n
        assert {(r.page, r.next_page): (r.n, r.share) for r in got.collect()} == {k: (n, n / total[k[0]]) for k, n in want.items()}
    again = visits.page_transitions_stream(spark, *paths)
    assert {(r.page, r.next_page): r.n for r in again.collect()} == want


def test_closed_half_hours_ignore_later_lines(spark, scratch):
    paths = [os.path.join(scratch, n) for n in ("source", "store", "checkpoint")]
    line = 'h - - [{:02}/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1'
    for day in (1, 9, 10, 2, 9):
        lines_df(spark, [line.format(day)]).coalesce(1).write.mode("append").parquet(paths[0])
        got = visits.host_visits_stream(spark, *paths, lateness="3 days")
    assert sorted((r.visit_start.day, r.requests) for r in got.collect()) == [(1, 1), (9, 2), (10, 1)]


def delivered(spark, version, files):
    rows = [(f, i, line, version) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, offset long, line string, version int")


def test_corrected_files_replace_their_counts(spark, scratch):
    store = os.path.join(scratch, "store")
    first = {"f1": ["a b", "a b", "c d a"], "f2": ["b a", ""], "f3": ["x y"]}
    corrected = {"f1": ["a b", "c d"], "f3": ["lone"]}

    def check(version, files, current):
        got = deliveries.pair_counts_corrections(spark, delivered(spark, version, files), store).collect()
        assert {(r.item, r.neighbor): r.n for r in got} == pair_counts([fields(line) for lines in current.values() for line in lines])

    check(1, {"f2": first["f2"]}, {"f2": first["f2"]})
    check(1, first, first)
    check(2, {"f3": corrected["f3"]}, first | {"f3": corrected["f3"]})
    check(2, corrected, first | corrected)
    check(2, corrected, first | corrected)
    check(1, first, first | corrected)


def test_corrections_count_only_lines_that_differ(spark, scratch, monkeypatch):
    store, counted, count = os.path.join(scratch, "store"), [], deliveries.cooccurrence.pair_counts
    monkeypatch.setattr(deliveries.cooccurrence, "pair_counts", lambda seqs: (counted.append(seqs.count()), count(seqs))[1])
    first = {"f": ["a b", "a b", None, "", "c d", "e"], "g": ["x y", "a b"], "h": ["a b"]}
    corrected = {"f": ["a b", None, "", "c d", "e", "x y"], "g": ["a b", "d c"]}
    deliveries.pair_counts_corrections(spark, delivered(spark, 1, first), store)
    got = deliveries.pair_counts_corrections(spark, delivered(spark, 2, corrected), store).collect()
    assert sorted(((r.item, r.neighbor, r.n) for r in got)) == [("a", "b", 3), ("c", "d", 1), ("d", "c", 1), ("x", "y", 1)]
    assert counted[0] == 9 and sorted(counted[1:]) == [1, 1]


def test_stored_files_take_no_more_rows_than_lines(spark, scratch):
    line = " ".join(f"i{k}" for k in range(60))
    store = os.path.join(scratch, "store")
    got = deliveries.pair_counts_corrections(spark, delivered(spark, 1, {"f1": [line, line], "f2": ["a b"]}), store)
    assert got.count() == 60 * 59 // 2 + 1
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/parts").count() == 3


def test_corrections_stopped_before_their_commit_are_repeated(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    deliveries.pair_counts_corrections(spark, delivered(spark, 1, {"f": ["a b"], "g": ["a b"]}), store)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(deliveries, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        deliveries.pair_counts_corrections(spark, delivered(spark, 2, {"f": ["b c"]}), store)
    monkeypatch.undo()
    got = deliveries.pair_counts_corrections(spark, delivered(spark, 2, {"f": ["b c"]}), store).collect()
    assert {(r.item, r.neighbor): r.n for r in got} == {("a", "b"): 1, ("b", "c"): 1}


@pytest.mark.parametrize("order", [1, -1])
def test_quantiles_are_close_in_any_order(spark, scratch, order):
    rng = random.Random(7)
    files = {f"f{i}": [f"{rng.choice(['hot', 'hot', 'h2'])} x {int(rng.paretovariate(0.7)) * (i + 1)}" for _ in range(700)] for i in range(3)}
    files["f0"] += ["one 5", "", "hot -", " "]
    store = os.path.join(scratch, "store")
    for name in sorted(files)[::order]:
        got = deliveries.host_bytes_quantiles_upsert(spark, delivered(spark, 1, {name: files[name]}).drop("version"), store)
    got = {r.host: r for r in deliveries.host_bytes_quantiles_upsert(spark, delivered(spark, 1, files), store).collect()}
    sizes = {}
    for line in (x for lines in files.values() for x in lines if x != " "):
        parts = fields(line)
        sizes.setdefault(parts[0], []).append(int(parts[-1]) if parts[-1].isdigit() and int(parts[-1]) < 2**31 else 0)
    assert got.keys() == sizes.keys() and len(sizes["hot"]) > 1000
    for host, values in sizes.items():
        n = len(values)
        assert got[host].n == n
        for q, value in ((0.5, got[host].median_bytes), (0.95, got[host].p95_bytes)):
            assert value in values and sum(v <= value for v in values) >= (q - 0.01) * n and sum(v < value for v in values) <= (q + 0.01) * n
