"""Rank documents for each of a set of text queries by their shared words, weighing rare words more.

The score is BM25 in whole numbers (saturation 2, half of the length
correction): for every distinct word of a query, its weight times
``(10^9 tf) div (1000 tf + 20 m)``, where ``m`` is 50 plus 50 times the length of
the document over the mean length.

Each task lists, per word, the documents of its share by falling contribution and
reads all lists of a query side by side, ever further (no random access).  What
was read is a document's lower score; adding the next contribution of every list
in which it has not come up gives its upper score.  A document stays in question
until its upper score falls below the k-th best lower score; reading ends when
membership, ties and scores of the best are exact.  The best of earlier documents
of the task are the bar for later ones.  The tasks' best lists are then merged in
two steps.

Rows: NULL and wordless texts are never ranked and count neither as documents nor
in the mean length.  Repeated documents are ranked side by side, a missing id
after all others.  Queries that repeat in id and text count once; those without
words, or with words that no document has, get no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from seqstats.llm.batches import saved, ship, slices
from seqstats.llm.terms import owners, terms

ship(__name__)

#: Queries answered in one pass over the documents; more take further passes.
QUERIES = 2_000
#: Documents and query words in them that a task lists and searches at once.
POSTINGS = 2_000_000
#: Entries of every list read in the first turn; each turn reads twice as many.
DEPTH = 256
NO_ID = np.iinfo(np.int64).max


class Best(NamedTuple):
    """Scores and ids of the best documents so far, best first; ``missing`` marks documents without an id."""

    scores: np.ndarray
    missing: np.ndarray
    ids: np.ndarray

    def with_more(self, other: Best, k: int) -> Best:
        scores, missing, ids = (np.concatenate(pair) for pair in zip(self, other, strict=True))
        order = np.lexsort((ids, missing, -scores))[:k]
        return Best(scores[order], missing[order], ids[order])


NOTHING = Best(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))


def word_weight(documents: int, holders: int) -> int:
    """Thousandths of the logarithm of how rare a word is among the documents, rounded down."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def occurrences(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(id, n, words, times) for a table (id, text): number of words, and which of the vocabulary occur how often."""
    number = {word: i for i, word in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = terms(batch.column("text"))
            known = np.fromiter((number.get(word, -1) for word in tokens.words), np.int64, len(tokens.words))[tokens.codes]
            cells = (owners(tokens) * len(vocabulary) + known)[known >= 0]
            cells, times = np.unique(cells, return_counts=True)
            ends = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            words = pa.ListArray.from_arrays(ends, (cells % max(len(vocabulary), 1)).astype(np.int32))
            columns = [batch.column("id"), pa.array(np.diff(tokens.starts)), words, pa.ListArray.from_arrays(ends, times)]
            yield pa.record_batch(columns, names=["id", "n", "words", "times"])

    return docs.mapInArrow(run, "id long, n long, words array<int>, times array<long>")


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, exact scores) of all that may be among the ``k`` best and reach ``bar``; at least 1 is needed.

    ``lists`` hold document numbers and their contributions, which fall.
    """
    place = np.arange(n_docs)  # of each document among those in question, or -1
    left = np.arange(n_docs)
    lower, seen = np.zeros(n_docs, np.int64), np.zeros((len(lists), n_docs), bool)
    start, size = 0, DEPTH
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for i, (docs, gains) in enumerate(lists):
            at = place[docs[start : start + size]]
            known = at >= 0
            lower[at[known]] += gains[start : start + size][known]
            seen[i, at[known]] = True
            if start + size < len(docs):
                ahead[i] = gains[start + size]
        open_lists = np.flatnonzero(ahead)
        upper = lower + ahead.sum() - sum(ahead[i] * seen[i] for i in open_lists)
        if len(left) > k:
            bar = max(bar, int(np.partition(lower, len(lower) - k)[len(lower) - k]))
        keep = upper >= max(bar, 1)
        if not keep.all():
            left, lower, seen = left[keep], lower[keep], seen[:, keep]
            place = np.full(n_docs, -1)
            place[left] = np.arange(len(left))
        if not len(left) or np.array_equal(lower, upper[keep]):
            return left, lower
        start, size = start + size, 2 * size


def _search(found: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """(query, id, score, task): the ``k`` best documents that each task saw for each query."""

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows + len(batch.column("words").flatten())
            if size >= POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [NOTHING] * len(queries)
        for table in portions(batches):
            table = table.combine_chunks()
            ids, lengths = table.column("id"), table.column("n").to_numpy()
            missing, ids = ids.is_null().to_numpy(), ids.fill_null(NO_ID).to_numpy()
            rows = pa.array(table.column("words").combine_chunks())
            doc = np.repeat(np.arange(len(ids)), np.diff(rows.offsets.to_numpy()))
            word, times = rows.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy()
            m = 50 + 50 * lengths * documents // words
            gain = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * m[doc]))
            order = np.lexsort((-gain, word))
            doc, gain, ends = doc[order], gain[order], np.searchsorted(word[order], np.arange(len(weights) + 1))
            for i, codes in enumerate(queries):
                lists = [(doc[ends[c] : ends[c + 1]], gain[ends[c] : ends[c + 1]]) for c in codes if ends[c] < ends[c + 1]]
                bar = int(best[i].scores[-1]) if len(best[i].scores) == k else 0
                if lists:
                    at, scores = resolve(lists, len(ids), k, bar)
                    best[i] = best[i].with_more(Best(scores, missing[at], ids[at]), k)
        for i, top in enumerate(best):
            if len(top.scores):
                columns = [np.full(len(top.scores), i), pa.array(top.ids, mask=top.missing), top.scores]
                yield pa.record_batch([pa.array(c) for c in columns], names=["query", "id", "score"])

    return found.select("id", "n", "words", "times").mapInArrow(run, "query long, id long, score long").withColumn("task", F.spark_partition_id())


def _first(rows: DataFrame, keys: list[Column | str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def _answers(docs: DataFrame, block: tuple[Row, ...], k: int) -> DataFrame:
    """(item, rank, id, score) for a block of queries (item, text), in one pass over the texts."""
    tokens = terms(pa.array([row.text for row in block], pa.string()))
    found = saved(occurrences(docs, tokens.words), "query-words")
    total = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holders = dict(found.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([word_weight(total.documents, holders.get(i, 0)) for i in range(len(tokens.words))], np.int64)
    queries = [np.unique(tokens.codes[a:b]) for a, b in zip(tokens.starts, tokens.starts[1:])]
    lists = _search(found, queries, weights, total.documents, max(total.words, 1), k)
    # Merging in two steps keeps every group small, however many tasks there are.
    best = _first(_first(lists, ["query", F.col("task") % 256], k).drop("rank"), ["query"], k)
    named = docs.sparkSession.createDataFrame([(i, None if row.item is None else str(row.item)) for i, row in enumerate(block)], "query long, item string")
    return best.join(F.broadcast(named), "query").select("item", "rank", "id", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents with a score above 0 for every item: (item, rank, id, score).

    ``item`` is the item's id; equal scores rank by document id.  Items are taken
    from the table in blocks, and every block is compared with all documents.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    found = [_answers(texts, block, k) for block in batched(asked.toLocalIterator(), QUERIES)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item string, rank int, id long, score long").withColumn("item", F.col("item").cast(asked.schema["item"].dataType))
    return reduce(DataFrame.union, found).withColumn("item", F.col("item").cast(asked.schema["item"].dataType))
