"""Token-id files: Arrow streams of equal-length sequences that can be opened at any place without copying.

Documents are encoded in ascending id order, each followed by an end id, and
their ids packed without gaps into sequences of ``LENGTH``.  A file holds one
contiguous range of documents as record batches of ``SEQUENCES`` rows:

* ``ids``: fixed-size list of token ids,
* ``mask``: fixed-size list of booleans, false only for padding after the last document,
* ``ends``: fixed-size list of booleans, true where a document ends.

As all sequences have the same length, row i of a memory-mapped file lies at a
computable place.  A second small stream lists the document ids in order.

A task that is repeated writes new files; only those named in the returned
table count.  Paths are opened by Arrow (``file:``, ``hdfs:``, ``s3:`` and
others).

Rows: a NULL or empty text has the end id only.  Repeated ids are all written.
Special-token strings inside a text get the ids of these tokens, as the tokenizer does by itself.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seqstats.llm.batches import saved, ship, slices
from seqstats.sources.paths import qualify

ship(__name__)

LENGTH, SEQUENCES = 2048, 256
#: Text bytes of one file.
FILE_BYTES = 64 << 20
#: Encoded words that a worker remembers between batches (about 150 bytes each).
REMEMBERED = 500_000
#: Words given to the tokenizer at once; its results take about a kilobyte each.
WORDS = 10_000
_WORD_START = re.compile(r" (?=\S)")
_ODD_BLANK = re.compile(r" (?:\s|$)")
#: A row of Latin, Greek or Cyrillic letters that ends before another ASCII character or the end of the text.
_LETTERS = r" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+(?![^\x00-@\[-`{-\x7F])"
_ROW = re.compile(_LETTERS)
#: Such a row, or all up to the next blank that a visible character follows.
_UNITS = re.compile(_LETTERS + r"|(?s:.)(?:[^ ]| (?!\S))*")
#: Characters by which byte-level vocabularies spell the 256 bytes: Latin-1 if visible there, else those from 256 on.
_SPELLED = np.arange(256, dtype="<u2")
_SPELLED[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)


def _words(text: str) -> list[str]:
    first, *rest = _WORD_START.split(text) if _ODD_BLANK.search(text) else text.split(" ")
    return [first, *[" " + w for w in rest]]


class Encoder:
    """A byte-level tokenizer that remembers the ids of words.

    These tokenizers always cut a text before a blank that a visible character
    follows, so the words between such cuts are encoded one by one.  The plain
    byte-level kind also cuts after a row of letters and leaves the row whole,
    so that it goes straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = sorted((re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        cuts = self.tokenizer.pre_tokenizer
        plain = isinstance(cuts, ByteLevel) and cuts.use_regex and not cuts.add_prefix_space and self.tokenizer.normalizer is None
        self.model = self.tokenizer.model if plain else None
        self.cut = _UNITS.findall if plain else _words
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        rows = list(filter(_ROW.fullmatch, words)) if self.model else []
        # All rows are spelled together, with line ends between them.
        spelled = _SPELLED[np.frombuffer("\n".join(rows).encode(), np.uint8)].tobytes().decode("utf-16-le")
        for word, letters in zip(rows, spelled.split(chr(_SPELLED[10])), strict=False):
            self.known[word] = array(self.kind.char, [t.id for t in self.model.tokenize(letters)]).tobytes()
        rest = list(words.difference(rows))
        for start in range(0, len(rest), WORDS):
            part = rest[start : start + WORDS]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[word] = array(self.kind.char, found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        rows = []
        for text in texts:
            if self.special and self.special.search(text):
                # Every second part is a special token, which has an id of its own.
                rows.append([w for i, part in enumerate(self.special.split(text)) for w in ([part] if i % 2 else self.cut(part))])
            else:
                rows.append(self.cut(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*rows).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), self.kind) for row in rows]


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values, kind), LENGTH)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files of ``docs`` to the new folder ``path``; returns (part, file, n_tokens), one row per file in order."""
    spark = docs.sparkSession
    folder = qualify(spark, path)
    shared = spark.sparkContext.broadcast(tokenizer)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).repartitionByRange(-(-total // FILE_BYTES) or 1, "id").sortWithinPartitions("id")
    id_type = pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        kind = pa.from_numpy_dtype(encoder.kind)
        schema = pa.schema([("ids", pa.list_(kind, LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH)), ("ends", pa.list_(pa.bool_(), LENGTH))])
        names = pa.schema([("doc_id", id_type)])
        written, ids, ends = 0, np.empty(0, encoder.kind), np.empty(0, bool)
        with (
            store.open_output_stream(f"{root}/{name}.arrow") as out, pa.ipc.new_stream(out, schema) as tokens,
            store.open_output_stream(f"{root}/{name}.docs") as beside, pa.ipc.new_stream(beside, names) as listed,
        ):
            def put(size: int) -> None:
                nonlocal ids, ends
                for start in range(0, size, LENGTH * SEQUENCES):
                    part, last = ids[start : min(start + LENGTH * SEQUENCES, size)], ends[start : min(start + LENGTH * SEQUENCES, size)]
                    pad = -len(part) % LENGTH
                    mask = np.arange(len(part) + pad) < len(part)
                    tokens.write_batch(pa.record_batch([_lists(np.pad(part, (0, pad)), kind), _lists(mask, pa.bool_()), _lists(np.pad(last, (0, pad)), pa.bool_())], schema=schema))
                ids, ends = ids[size:], ends[size:]

            for batch in slices(batches):
                listed.write_batch(pa.record_batch([batch.column("id").cast(id_type)], schema=names))
                rows = [np.append(r, encoder.kind.type(end_id)) for r in encoder.encode(batch.column("text").to_pylist())]
                lasts = np.cumsum([len(r) for r in rows]) - 1
                marks = np.zeros(lasts[-1] + 1, bool)
                marks[lasts] = True
                ids, ends = np.concatenate([ids, *rows]), np.concatenate([ends, marks])
                written += len(marks)
                put(len(ids) // (LENGTH * SEQUENCES) * (LENGTH * SEQUENCES))
            put(len(ids))
        yield pa.record_batch([pa.array([task.partitionId()], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([written], pa.int64())], names=["part", "file", "n_tokens"])

    return saved(ordered.mapInArrow(run, "part int, file string, n_tokens bigint"), "token-files")


def open_file(file: str, ending: str = "arrow") -> pa.RecordBatchStreamReader:
    """Batches of a token file; a local file is memory-mapped, so its batches are read in place."""
    store, path = fs.FileSystem.from_uri(f"{file}.{ending}")
    return pa.ipc.open_stream(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_stream(path))


def read_documents(file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, token ids with the end id) in order."""
    ids = (i for batch in open_file(file, "docs") for i in batch.column(0).to_pylist())
    open_part: list[np.ndarray] = []
    for batch in open_file(file):
        values, mask, ends = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
        values = values[mask]
        start = 0
        for end in np.flatnonzero(ends) + 1:
            yield next(ids), np.concatenate([*open_part, values[start:end]])
            open_part, start = [], end
        open_part.append(values[start:])


def index(files: DataFrame) -> DataFrame:
    """Read written files back: (doc_id, start, n_tokens, ids_crc32) of every document.

    ``start`` counts the ids of all documents before it, over all files; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                rows = [(i, len(t), zlib.crc32(t.astype("<u4").tobytes())) for i, t in read_documents(file)]
                ids, sizes, sums = (list(c) for c in zip(*rows, strict=True)) if rows else ([], [], [])
                starts = before + np.cumsum([0, *sizes])[:-1]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (ids, starts, sizes, sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One narrow row per file, so this running sum stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    schema = StructType([StructField(n, LongType()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])
    return placed.repartition(max(files.count(), 1), "part").mapInArrow(run, schema)
