import random
import re

import pyarrow as pa

from seqstats.llm import jaccard_join
from seqstats.plans.tables import table
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def gram_set(text):
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i : i + 5]) for i in range(len(ws) - 4)} or ({tuple(ws)} if ws else set())


def brute(rows):
    """Compare all pairs of documents and follow the links."""
    sets = [(i, gram_set(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and min(len(a), len(b)) * 5 >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets)


def run(spark, rows):
    return sorted(tuple(r) for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())


def test_made_up_copies_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"v{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE\vtwo "), (905, "one two three"), (906, "é a b c d"), (907, "É a b c d")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 500]))
        for copy in range(rng.choice([1, 4, 9])):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((group * 20 + copy, " ".join(text)))
    assert run(spark, rows) == brute(rows)


def test_no_rows(spark):
    assert run(spark, []) == []


def test_table_equals_brute_force(spark):
    rows = [tuple(r) for r in table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]
    got = run(spark, rows)
    assert got == brute(rows)
    assert len({c for *_, c in got}) < len(got)


def test_long_batches_are_handled_in_small_parts():
    text = " ".join(f"w{i}" for i in range(20_000))
    batch = pa.record_batch({"id": pa.array(range(40)), "text": pa.array([text] * 40)})
    parts = list(jaccard_join._fragments(iter([batch])))
    assert sum(part.num_rows for part in parts) == 40 * jaccard_join.FRAGMENTS
    assert max(part.num_rows for part in parts) * len(text) <= jaccard_join.FRAGMENTS << 20
