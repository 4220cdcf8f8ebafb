"""Text quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader updates.

A text is the bag of its word unigrams and bigrams, hashed into ``WEIGHTS``
cells.  Each word also enters as its *shape* (case, digits, punctuation), and a
word that repeats its predecessor as a repeat mark, so that junk is recognized
in words never seen in training.  A score is one sparse dot product.

The model learns from at most about ``SAMPLE`` labelled documents, chosen by a
hash of their id, in ``SHARDS`` parts: each part runs the updates over its own
rows for ``EPOCHS`` turns and the resulting weights are averaged.  All texts
are scored, over their whole length.

Rows: a NULL text is scored as an empty one, by the intercept alone.  Labels
that are NULL are not learned from; without labels every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.batches import add_columns, encoded, mixed, ship, slices, string_hashes

ship(__name__)

#: Text bytes handled at once: their n-grams take some fifty times as much.
TEXT_BYTES = 2 << 20
#: Cell 0 is the intercept.
WEIGHTS = 1 << 18
#: About the most labelled documents that the model learns from.
SAMPLE = 20_000
SHARDS, EPOCHS = 4, 8
#: Learning rate, its damping, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-4
GOOD = 0.7

_EDGE = re.compile(r"^(\W*)(.*?)(\W*)$", re.DOTALL)


def _shape(word: str) -> tuple[str, str]:
    """(bare lower-case word, its shape) of a blank-separated string."""
    before, core, after = _EDGE.match(word).groups()
    kind = "9" if core.isdigit() else "A" if core.isupper() and len(core) > 1 else "Aa" if core[:1].isupper() else "a" if core else ""
    return core.lower(), f"{before[:3]}<{kind}>{after[:3]}"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(cells, starts): the hashed n-grams of text i are ``cells[starts[i]:starts[i + 1]]``."""
    tokens = encoded(pc.ascii_split_whitespace(texts))
    pairs = [_shape(w) for w in tokens.words]
    words = string_hashes([w for w, _ in pairs])[tokens.codes] if pairs else np.empty(0, np.uint64)
    shapes = string_hashes([s for _, s in pairs])[tokens.codes] if pairs else np.empty(0, np.uint64)
    first = np.zeros(len(words), bool)
    first[tokens.starts[:-1][np.diff(tokens.starts) > 0]] = True
    before = np.where(first, np.uint64(0), np.roll(words, 1))
    shape_before = np.where(first, np.uint64(0), np.roll(shapes, 1))
    repeat = (before == words).astype(np.uint64)
    by = np.uint64(0x9E3779B97F4A7C15)
    kinds = [words, before * by + words, shapes + np.uint64(7), shape_before * by + shapes, repeat + np.uint64(1)]
    cells = np.stack([mixed(k) % np.uint64(WEIGHTS - 1) + np.uint64(1) for k in kinds], 1).astype(np.int32)
    return cells.reshape(-1), tokens.starts * len(kinds)


def _values(starts: np.ndarray) -> np.ndarray:
    """Weight of one n-gram: texts of any length have the same total, so length alone decides nothing."""
    return 10.0 / np.maximum(np.diff(starts), 1)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in slices(batches, most=TEXT_BYTES):
        cells, starts = features(batch.column("text"))
        for i, (good, value) in enumerate(zip(batch.column("label").to_pylist(), _values(starts), strict=True)):
            used, n = np.unique(cells[starts[i] : starts[i + 1]], return_counts=True)
            rows.append((np.append(0, used), np.append(1.0, n * value), good))
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x, good = rows[i]
            w = _weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    if rows:
        w = _weights(z, n)
        at = np.flatnonzero(w)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(w[at])], names=["cell", "weight"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from texts (id, text) and labels (id, label), label being 0 or 1."""
    labels = labels.filter(F.col("label").isNotNull() & F.col("id").isNotNull()).select("id", F.col("label").cast("int"))
    rate = F.lit(SAMPLE << 20) / F.lit(max(labels.count(), 1))
    sample = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < rate)
    # At most about SAMPLE rows of an id and a number: small enough to send everywhere.
    texts = docs.select("id", "text").join(F.broadcast(sample), "id")
    spread = texts.repartition(SHARDS, F.xxhash64("id")).sortWithinPartitions("id").select("text", "label")
    parts = spread.mapInArrow(_learn, "cell int, weight double").groupBy("cell").agg(F.sum("weight")).toPandas().to_numpy()
    weights = np.zeros(WEIGHTS)
    weights[parts[:, 0].astype(int)] = parts[:, 1] / SHARDS
    return weights


def scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Chance (0 to 1) that each text is good."""
    cells, starts = features(texts)
    sums = np.diff(np.concatenate([[0], np.cumsum(weights[cells])])[starts])
    return 1 / (1 + np.exp(-np.clip(weights[0] + sums * _values(starts), -30, 30)))


def rate(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with a column score added, or replaced if present."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return add_columns(docs, text, "score double", lambda texts: [pa.array(scores(shared.value, texts))], TEXT_BYTES)
