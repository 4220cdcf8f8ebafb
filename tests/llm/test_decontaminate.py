import re
from collections import defaultdict

from seqstats.llm import decontaminate
from seqstats.plans.tables import table
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(decontaminate.UPPER, decontaminate.LOWER)


def brute(docs, items):
    """Slide every window of every item over every document."""
    windows = defaultdict(set)
    for item, text in items:
        ws = tuple(WORD.findall((text or "").translate(LOWER)))
        size = min(len(ws), 13)
        for i in range(len(ws) - size + 1 if ws else 0):
            windows[ws[i : i + size]].add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        ws = tuple(WORD.findall((text or "").translate(LOWER)))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(ws) - size + 1):
                if ws[i : i + size] in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(x) for x in windows[ws[i : i + size]] if x is not None}
        out.append((doc, len(ws), len(hit), sorted(found)))
    return sorted(out, key=repr)


def run(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontaminate.contamination(d, b).collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows], key=repr)


def test_odd_rows_equal_brute_force(spark):
    line = " ".join(f"w{i}" for i in range(40))
    docs = [
        (1, line), (1, line), (2, None), (3, ""), (4, "-- !!"), (5, "x " * 30), (5, "other text"),
        (6, line.upper().replace(" ", ", ")), (7, "a b " + " ".join(f"w{i}" for i in range(5, 18)) + " c"),
        (8, " ".join(f"w{i}" for i in range(5, 17))), (9, "the É end"), (10, "the é end"), (11, (line + " gap ") * 3), (None, line),
        (12, " ".join(f"w{i}" for i in range(13))), (13, " ".join(f"w{i}" for i in range(27, 40))),
    ]
    items = [(1, line), (2, "the É end"), (3, None), (4, ""), (5, "x " * 20), (6, "w39"), (7, line), (None, "gap"), (8, "other, text!")]
    assert run(spark, docs, items) == brute(docs, items)
    assert run(spark, docs, []) == brute(docs, [])
    assert run(spark, [], items) == []


def test_tables_equal_brute_force(spark):
    d = data_dir("odd")
    docs = [tuple(r) for r in table(spark, d, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in table(spark, d, "benchmark").select("item_id", "text").collect()]
    got = run(spark, docs, items)
    assert got == brute(docs, items)
    assert sum(n > 0 for _, _, n, _ in got) > 10
