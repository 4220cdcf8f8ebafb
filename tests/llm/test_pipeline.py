from collections import Counter

import pytest

import corpus_pipeline
from seqstats.llm import decontaminate
from seqstats.plans.tables import table
from tests.conftest import data_dir


def test_stages_filter_whole_rows(spark):
    d = data_dir("odd")
    docs = table(spark, d, "documents").selectExpr("*", "'kept' AS score", "1 AS `key`")
    texts = {r.doc_id: r.text for r in docs.collect()}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        left = corpus_pipeline.saved(stage(spark, left, d), "stage")
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before, name
    rows = left.collect()
    assert all(r.score == "kept" and texts[r.doc_id] == r.text for r in rows)
    assert len({r.text for r in rows}) == len(rows) < 0.95 * len(texts)
    found = decontaminate.contamination(left, table(spark, d, "benchmark"))
    assert found.filter(decontaminate.is_contaminated(found["n_hit"], found["n_words"])).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, left, d)
    assert last.count() == len(rows)


@pytest.mark.parametrize("unknown", ["en", "de", "es"])
def test_drops_documents_in_a_language_without_labels(spark, unknown):
    d = data_dir("sf0.01")
    docs = table(spark, d, "documents").selectExpr("doc_id", "text", f"nullif(lang, '{unknown}') AS lang")
    kept = corpus_pipeline.known_language(spark, docs, d)
    known, other = (kept.filter(c).count() / docs.filter(c).count() for c in ("lang IS NOT NULL", "lang IS NULL"))
    assert known >= 0.98 and other <= 0.05


def test_keeps_one_row_of_repeated_documents(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    # Made-up rows: one delivered twice, copies without an id, and an id with two texts.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (5, a), (5, "another text that is in no group"), (6, None)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (None, b), (2, c), rows[6], (6, None)])


def test_no_documents(spark):
    docs = table(spark, data_dir("odd"), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("odd")).count() == 0
