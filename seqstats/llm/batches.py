"""Vectorized handling of Arrow text batches inside tasks, and tables saved between steps."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from seqstats.sources.paths import new_scratch

#: Text bytes handled at once inside a task; a longer text is handled alone.
BATCH_BYTES = 8 << 20


def ship(module: str) -> None:
    """Send the functions of a module to executors by value, so that these need not have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship(__name__)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder in the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = new_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int, most: int = 1_000_000) -> DataFrame:
    """Send a table of narrow rows to every executor if its row count allows, else leave the join to a shuffle."""
    return broadcast(df) if rows <= most else df


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", keep_null: bool = False, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text or one row; NULL texts become empty unless kept."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        filled = pc.fill_null(batch.column(at), "")
        if not keep_null:
            batch = batch.set_column(at, text, filled)
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], most: int = BATCH_BYTES, done: Callable[[], None] = lambda: None) -> DataFrame:
    """``docs`` with columns of the schema text ``added``, computed from arrays of texts of ``most`` bytes or one text (NULL: empty).

    Columns of ``docs`` with the same names are replaced.  ``done`` is called at the end of each task.
    """
    schema = StructType.fromDDL(added)
    kept = docs.drop(*schema.names)
    names = [*kept.columns, *schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, keep_null=True, most=most):
            yield pa.record_batch([*batch.columns, *compute(pc.fill_null(batch.column(text), ""))], names=names)
        done()
        # Arrow keeps what it no longer uses; the worker lives on for other tasks.
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *schema.fields]))


class Tokens(NamedTuple):
    """Tokens of several texts: those of text i are ``words[codes[starts[i]:starts[i + 1]]]``."""

    words: list[str]
    codes: np.ndarray
    starts: np.ndarray


def encoded(lists: pa.ListArray) -> Tokens:
    """Distinct strings and codes of a list array of strings without NULLs; empty strings are left out."""
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    words = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
    if "" in words:
        keep = codes != words.index("")
        owner = np.repeat(np.arange(len(lengths)), lengths)
        codes, lengths = codes[keep], np.bincount(owner[keep], minlength=len(lengths))
    return Tokens(words, codes, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))


def blank_separated(texts: pa.Array) -> Tokens:
    """Words between the ASCII blanks (0x20, 0x09 to 0x0D), with A-Z in lower case."""
    return encoded(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def per_text(tokens: Tokens, values: np.ndarray) -> np.ndarray:
    """Sum a value per distinct word over the words of each text."""
    sums = np.concatenate([[0], np.cumsum(values[tokens.codes])]) if len(tokens.codes) else np.zeros(1)
    return np.diff(sums[tokens.starts])


def string_hashes(strings: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
