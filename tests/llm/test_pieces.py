import os
import random
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor

from seqstats.llm import pieces
from seqstats.llm.queries import tokenizer_file
from seqstats.plans.tables import table
from tests.conftest import data_dir


def test_ids_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    texts = ["".join(rng.choices("abthein ▁\n\t é日①.,", k=rng.randrange(40))) for _ in range(500)]
    texts += [None, "", " ", " " * 70 + "x", "\x00", "word " * 20000]
    texts += [r.text for r in table(spark, data_dir("odd"), "documents").select("text").limit(200).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'old' AS pieces")
    for row in pieces.encode(docs, model).collect():
        text = texts[row.doc_id] or ""
        assert row.pieces == library.encode(text)
        assert row.round_trip == ("▁" not in text)


def test_unigram_pass_finds_the_best_sum():
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abc▁", k=rng.randrange(1, 4))) for _ in range(30)} | set("abc▁"))
    scores = {p: (i, -rng.random() * 9) for i, p in enumerate(names)}
    vocabulary = pieces.Vocabulary(scores, list(range(100, 356)), "unigram")

    def best(word):
        splits = [(0, *cut, len(word)) for n in range(len(word)) for cut in combinations(range(1, len(word)), n)]
        sums = [[word[a:b] for a, b in zip(s, s[1:], strict=False)] for s in splits]
        return max(sum(scores[p][1] for p in parts) for parts in sums if all(p in scores for p in parts))

    words = {"▁" + "".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(60)}
    vocabulary.learn(words)
    value = {i: s for i, s in scores.values()}
    for word in words:
        got = sum(value[i] for i in np.frombuffer(vocabulary.known[word], np.int32).tolist())
        assert abs(got - best(word)) < 1e-9


def test_a_task_leaves_no_remembered_words():
    vocabulary = pieces.load(tokenizer_file("piece_bpe_32k.model"))
    first = vocabulary.encode(["some words, some more"])
    assert vocabulary.known
    vocabulary.forget()
    assert not vocabulary.known and not vocabulary.beside
    assert vocabulary.encode(["some words, some more"]) == first
