"""The queries over stored tables, compared with brute-force versions of all their columns."""

import hashlib

import pytest

from seqstats.llm import queries
from seqstats.plans.tables import table
from tests.conftest import data_dir
from tests.llm import test_lexical, test_resample


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def texts(spark, folder, name, key):
    return [(r[0], r[1]) for r in table(spark, folder, name).select(key, "text").collect()]


def test_benchmark_sources(spark, folder):
    docs, items = texts(spark, folder, "documents", "doc_id"), texts(spark, folder, "benchmark", "item_id")
    got = queries.benchmark_sources(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got), key=str) == test_lexical.brute(docs, items, 50)


def test_benchmark_like_documents(spark, folder):
    docs = texts(spark, folder, "documents", "doc_id")
    want = test_resample.brute(docs, [t for _, t in texts(spark, folder, "benchmark", "item_id")], 10, 1, 10_000, 20)
    got = queries.benchmark_like_documents(spark, folder).select("doc_id", "n_features", "weight", "score", "rank", "n_words").collect()
    assert sorted(map(tuple, got), key=str) == want
