import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from seqstats.llm import token_files
from seqstats.llm.queries import tokenizer_file
from seqstats.plans.tables import table
from tests.conftest import data_dir


def test_files_hold_the_ids_of_the_library(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "LENGTH", 64)
    monkeypatch.setattr(token_files, "SEQUENCES", 4)
    monkeypatch.setattr(token_files, "FILE_BYTES", 200_000)
    rng = random.Random(8)
    texts = [None, "", " ", "  two  blanks  ", "<|endoftext|> x", "a  <|endoftext|><|endoftext|>  b <|endoftext|>", "<|endoftext|", "word " * 3000, "   x \x1c y \x85z"]
    texts += ["".join(rng.choices("ab  \n\té日'ls9! ", k=rng.randrange(60))) for _ in range(300)]
    texts += [r.text for r in table(spark, data_dir("odd"), "documents").select("text").limit(150).collect()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    files = token_files.write(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch}/ids", tokenizer, 0)
    got = {r.doc_id: r for r in token_files.index(files).collect()}
    library = Tokenizer.from_str(tokenizer)
    start = 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids)), repr(text)
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert files.count() > 1


def test_no_rows(spark, scratch):
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    files = token_files.write(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/ids", tokenizer, 0)
    assert token_files.index(files).collect() == []


def test_words_are_encoded_once_whatever_follows_them():
    encoder = token_files.Encoder(tokenizer_file("byte_bpe_50k.json").decode())
    texts = ["word, word. élan's", "word; word\nслово, don't2 abcд ab中"]
    library = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library
    assert {w for w in encoder.known if "word" in w} == {"word", " word"}
