"""Held-out accuracy and odd rows of the trained models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqstats.llm import language_id, language_model, quality
from seqstats.llm.batches import saved
from seqstats.llm.queries import document_languages, document_quality
from seqstats.plans.tables import table
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    d = data_dir("sf0.01")
    found = document_languages(spark, d).join(table(spark, d, "documents").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r.held_out and r.lang_pred != "und"]
    assert len(found) == 1000 and len(held) > 200
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(spark):
    texts = [("en", "the cat and the dog sat on the mat "), ("de", "der hund und die katze sitzen auf der matte ")] * 3
    learned = spark.createDataFrame([(i, t * 20, lang) for i, (lang, t) in enumerate(texts)] + [(9, None, "en"), (10, "x", None)], "id long, text string, lang string")
    model = language_id.train(learned)
    rows = [(1, None, "old"), (2, "", "old"), (3, "12 !? 34", "old"), (4, "THE DOG", "old"), (5, "die katze " * 9000, "old"), (5, "die katze", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert sorted(got) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    nothing = language_id.train(learned.filter("id = 10"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_quality_of_held_out_documents(spark):
    d = data_dir("sf0.1")
    labels = table(spark, d, "labels").select("doc_id", "quality")
    held = document_quality(spark, d).filter("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in held if r.quality == 1]
    bad = [r.predicted for r in held if r.quality == 0]
    assert np.mean(good) >= 0.98 and np.mean(bad) <= 0.1


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50000), (3, "word")], "id long, text string")
    weights = quality.train(docs, spark.createDataFrame([(1, None), (7, 1)], "id long, label int"))
    assert {r.score for r in quality.rate(docs, weights).collect()} == {0.5}
    weights = quality.train(docs, spark.createDataFrame([(1, 0), (3, 1)], "id long, label int"))
    got = [(r.id, r.score) for r in quality.rate(docs.withColumn("score", F.lit("old")), weights).collect()]
    assert len(got) == 4 and all(0 < s < 1 for _, s in got)
    assert quality.rate(docs.limit(0), weights).count() == 0


def model_scores(spark, learned, docs):
    counts = saved(language_model.token_counts(learned), "counts")
    model = language_model.train(learned, counts)
    return language_model.score(docs, counts, model, language_model.followers(learned, model)).collect()


def test_language_model_beats_token_counts_on_other_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD", 3000)  # most tokens take the joined way
    docs = table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    held = docs.filter("doc_id % 5 = 0")
    got = model_scores(spark, docs.filter("doc_id % 5 <> 0"), held)
    assert sum(r.score for r in got) > sum(r.base_score for r in got) * 0.99
    counts: dict[str, int] = {}
    for r in docs.filter("doc_id % 5 <> 0").collect():
        for t in [*r.text.encode().lower().split(), None]:
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values()) + len(counts) + 1
    want = {r.doc_id: [counts.get(t, 0) for t in [*r.text.encode().lower().split(), None]] for r in held.collect()}
    for r in got:
        n = want[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(n), sum(c > 0 for c in n))
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / total) for c in n))


def test_language_model_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 20000), (3, "a")], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_tokens, r.n_known) for r in model_scores(spark, docs, docs))
    assert got == [(1, 1, 1), (2, 1, 1), (3, 2, 2), (3, 40001, 40001)]
    got = model_scores(spark, docs.limit(0), docs)
    assert {r.n_known for r in got} == {0} and all(np.isfinite(r.score) for r in got)
    assert model_scores(spark, docs, docs.limit(0)) == []


@pytest.mark.parametrize("head", [1 << 18, 100])
def test_language_model_tells_words_of_one_class_apart_by_the_words_before(spark, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD", head)
    # Made-up words: all end alike, so they share a class, and each follows one other word only.
    pairs = [(f"k{i}xx", f"v{i}xx") for i in range(200)]
    learned = spark.createDataFrame([(" ".join(p),) for p in pairs] * 3, "text string")
    docs = spark.createDataFrame([(i, f"{pairs[i][0]} {pairs[(i + wrong) % 200][1]}", wrong) for i in range(100, 200) for wrong in (0, 1)], "id int, text string, wrong int")
    got = {(r.id, r.wrong): r.score for r in model_scores(spark, learned, docs)}
    assert all(got[i, 0] > got[i, 1] + 1 for i in range(100, 200))


def test_language_model_counts_marked_texts_like_others(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SPLIT", 500)  # frequent tokens are counted in several groups
    docs = table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text", (F.col("doc_id") % 5 > 0).alias("learn"), F.lit("old").alias("score"))
    learned = docs.filter("learn")
    counts = saved(language_model.token_counts(learned), "counts")
    model = language_model.train(learned, counts)
    apart = language_model.score(docs, counts, model, language_model.followers(learned, model)).collect()
    marked = {r.doc_id: r.score for r in language_model.score(docs, counts, model, counted="learn").collect()}
    assert len(apart) == len(marked) and all(marked[r.doc_id] == pytest.approx(r.score) for r in apart)


def test_choices_of_groups_and_classes_add_up_to_one():
    rng = np.random.default_rng(3)
    bias, weights = (rng.normal(size=(n, language_model.WIDE)) for n in (language_model.CHOICES, 40 * language_model.CHOICES))
    every = np.arange(language_model.CLASSES)
    rows, choice, chosen = language_model._choices(np.tile(rng.integers(0, 40, language_model.FEATURES), (len(every), 1)), every)
    chances = np.exp(language_model._scores(bias, weights, rows, choice))
    own = (chances / chances.sum(1, keepdims=True))[np.arange(len(chances)), chosen].reshape(2, -1)
    assert (own[0] * own[1]).sum() == pytest.approx(1)


def test_shares_inside_a_class_add_up_to_one():
    rng = np.random.default_rng(5)
    # One class of 30 tokens; codes 1 to 30, each with three tokens before it.
    met = np.stack([rng.integers(1, 31, 500), np.full(500, 70), *rng.integers(0, 4, (3, 500))]).astype(np.uint32)
    nothing = language_model.Followers(np.empty(0, np.uint64), np.empty(0, np.int64))
    counts = [language_model._by_history(language_model._added(nothing, [k])) for k in language_model._keys(met)]
    for before in ([1, 2, 3], [0, 0, 0], [1, 9, 9], [9, 9, 9]):
        asked = np.array([[t, 70, *before] for t in range(1, 31)], np.uint32).T
        seen, share = language_model._mix(counts, asked)
        assert (seen + share / 30).sum() == pytest.approx(1)


def test_frequent_tokens_are_found_without_sorting_all_of_them(spark, monkeypatch, capsys):
    monkeypatch.setattr(language_model, "HEAD", 30)
    monkeypatch.setattr(language_model, "CONTEXT", 5)
    counts = spark.createDataFrame([(f"t{i}", 100 // (i + 1)) for i in range(100)], "token string, n long")
    frequent = language_model._frequent(counts)
    # 100 // 25 = 4 is the count of the tokens up to t24; with those counted 3 times there would be 33.
    assert {r.token for r in frequent.collect()} == {f"t{i}" for i in range(25)}
    frequent.explain()
    assert "TakeOrdered" not in capsys.readouterr().out
    alike = counts.withColumn("n", F.lit(7).cast("long"))
    assert language_model._frequent(alike).count() == 5


def test_languages_are_learned_from_all_labelled_texts(spark):
    # Made-up words; the later texts, more than half of them, know fewer of the common ones.
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdefghijklmnop"))
    rows = [(i, " ".join(["common words here"] * int(rng.integers(1, 9)) + ["".join(rng.choice(letters, 30 + i // 100))]), "en") for i in range(9000)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language_id.train(labelled)
    shares = [r.known_share for r in language_id.identify(labelled, model).collect()]
    least = language_id.least_shares(labelled, model).first().least
    assert least == pytest.approx(language_id.USUAL * np.sort(shares)[4499], abs=1e-12)


def test_quality_reads_little_text_at_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "scores", lambda weights, texts: np.full(len(texts), float(texts.nbytes)))
    docs = spark.createDataFrame([("word " * 20_000,)] * 60, "text string").coalesce(1)
    assert quality.rate(docs, np.zeros(1)).agg({"score": "max"}).first()[0] < 3 << 20
