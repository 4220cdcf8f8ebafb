"""Language identification with language-bitmask n-gram filters.

Training counts character n-grams per language in labelled documents and keeps
each language's frequent ones that are not much commoner elsewhere.  They go
into one Bloom filter whose rows are bit masks, one bit per language
(bit-sliced: one lookup answers for all languages at once).  To label a text,
every n-gram looks up its mask; the hits of each language are counted,
corrected for the filter's known rate of false positives, and the language
with the most wins.

The model learns from all labelled documents, and all texts are labelled, over
their whole length.

Rows: a text that is NULL or has no letter is ``und`` with score 0.  Labels
that are NULL are not learned from.  Without any labelled text everything is
``und``.  Ties go to the language whose name sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.batches import add_columns, encoded, mixed, per_text, ship, slices

ship(__name__)

GRAM = 4
#: Most n-grams kept per language, and how common one must be beside the language that has it most.
KEPT, SHARE = 30_000, 0.2
#: Rows of the filter and probes per n-gram.
ROWS, PROBES = 1 << 20, 3
#: N-grams taken as known in every text, so that a few strange letters don't count as a foreign language.
DOUBT = 10
#: A text is in a language if it knows at least so much of the text as usual, against the median of its labelled documents.
USUAL = 0.75
#: Text bytes handled at once inside a task: their n-grams take many times as much memory.
TEXT_BYTES = 2 << 20
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: list[str]
    masks: np.ndarray  # (ROWS, languages / 64) bit masks
    false_rate: np.ndarray  # per language: chance that an n-gram it lacks is reported


@cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram hashes, number of n-grams per word, number of letters per word).

    Words are lower-cased and every run of other characters becomes one gap, as do
    the ends of a word; n-grams may start or end with a gap but have none inside.
    """
    lowered = [w.lower() for w in words]
    # One gap before the first word and one after each.
    points = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    spans = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    owner = np.concatenate([[0], np.repeat(np.arange(len(lowered)), spans)])
    letter = _letter_table()[points]
    letters = np.bincount(owner[letter], minlength=len(lowered))
    keep = letter | np.concatenate([[True], letter[:-1]])
    points, owner = np.where(letter, points, 0).astype(np.uint64)[keep], owner[keep]
    size = max(len(points) - GRAM + 1, 0)
    h, inner = points[:size].copy(), np.ones(size, bool)
    for k in range(1, GRAM):
        h = h * np.uint64(0x100000001B3) + points[k : k + size]
        if k < GRAM - 1:
            inner &= points[k : k + size] != 0
    owner = owner[1 : 1 + size][inner]
    return mixed(h[inner]), np.bincount(owner, minlength=len(lowered)), letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=TEXT_BYTES):
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        tokens = encoded(pc.ascii_split_whitespace(batch.column("text")))
        grams, lengths, _ = letter_grams(tokens.words)
        distinct, place = np.unique(grams, return_inverse=True)
        of = np.repeat(codes, np.diff(tokens.starts))
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            uses = np.bincount(tokens.codes[of == code], minlength=len(tokens.words))
            n = np.bincount(place, np.repeat(uses, lengths), minlength=len(distinct)).astype(np.int64)
            found, n = distinct[n > 0], n[n > 0]
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["lang", "gram", "n"])


def _labelled(texts: DataFrame) -> DataFrame:
    return texts.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")


def train(labelled: DataFrame) -> Model:
    """Learn from a table (id, text, lang)."""
    counts = _labelled(labelled).mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sums = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.filter("n > 1").join(sums, "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    good = rates.withColumn("most", most).filter(F.col("rate") >= SHARE * F.col("most"))
    kept = good.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).filter(F.col("nth") <= KEPT)
    rows = kept.select("lang", "gram").toPandas()
    languages = sorted(rows["lang"].unique())
    masks = np.zeros((ROWS, max(-(-len(languages) // 64), 1)), np.uint64)
    for code, lang in enumerate(languages):
        grams = rows["gram"][rows["lang"] == lang].to_numpy(np.int64).view(np.uint64)
        for probe in _probes(grams):
            masks[probe, code // 64] |= np.uint64(1 << code % 64)
    filled = np.array([np.mean(_bit(masks, code)) for code in range(len(languages))])
    return Model(languages, masks, filled**PROBES)


def _probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield ((grams >> np.uint64(20 * k)) & np.uint64(ROWS - 1)).astype(np.int64)


def _bit(masks: np.ndarray, code: int) -> np.ndarray:
    return (masks[:, code // 64] >> np.uint64(code % 64)) & np.uint64(1)


def label(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(language, score, share of n-grams that the language knows) of each text."""
    tokens = encoded(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    grams, sizes, letters = letter_grams(tokens.words)
    masks = None
    for probe in _probes(grams):
        masks = model.masks[probe] if masks is None else masks & model.masks[probe]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = [np.bincount(owner, _bit(masks, code), minlength=len(sizes)) for code in range(len(model.languages))]
    lengths, letters, *counts = (per_text(tokens, x) for x in (sizes, letters, *counts))
    hits = np.stack(counts, 1)
    expected = lengths[:, None] * model.false_rate
    hits = np.maximum((hits - expected) / (1 - model.false_rate), 0) + 1e-9
    best = hits.argmax(1)
    most = hits[np.arange(len(best)), best]
    known = np.minimum((most + DOUBT) / (lengths + DOUBT), 1)
    score = most / hits.sum(1)
    none = letters == 0
    score[none], known[none] = 0, 0
    return [UNDETERMINED if x else model.languages[b] for b, x in zip(best, none, strict=True)], score, known


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with columns lang_pred, score (0 to 1) and known_share added, or replaced if present."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, score, known = label(shared.value, texts)
        return [pa.array(found, pa.string()), pa.array(score), pa.array(known)]

    return add_columns(docs, text, "lang_pred string, score double, known_share double", compute, TEXT_BYTES)


def least_shares(labelled: DataFrame, model: Model) -> DataFrame:
    """(lang_pred, least): the known share below which a text is in none of the languages, from a table (id, text, lang)."""
    found = identify(_labelled(labelled), model).filter(F.col("lang_pred") != UNDETERMINED)
    return found.groupBy(F.col("lang").alias("lang_pred")).agg((USUAL * F.percentile_approx("known_share", 0.5)).alias("least"))
