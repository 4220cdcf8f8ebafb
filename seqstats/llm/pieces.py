"""Encode texts with a SentencePiece vocabulary, and decode them, by one forward pass over shared prefixes.

Blanks become the marker ``▁`` and one marker is put before the text, so a text
is a row of marked words and no piece reaches from one word into the next.
The distinct words of a batch are sorted, which lays them out as a trie, and
walked depth-first: the forward state of a prefix is worked out once and kept
for all words that share it.

The state of a prefix is the last piece of its best segmentation.

* ``unigram`` vocabularies: Viterbi; the best sum of piece scores wins.
* ``bpe`` vocabularies: the segmentation that merging by score gives.  There
  the last piece of a prefix is the only one that merging would leave beside
  the piece before it, which makes it a forward pass of the same form.

Characters outside the vocabulary become byte pieces.  The encoding equals the
library's own for vocabularies without text normalization, the only ones
accepted.  A marker character in a text is read as a blank.

Rows: a NULL or empty text has no pieces and decodes to an empty text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqstats.llm.batches import add_columns, ship

ship(__name__)

MARK = "▁"
#: Text bytes encoded at once: their words, as Python strings, take some twenty times as much.
TEXT_BYTES = 1 << 20
#: Encoded words that a task remembers between batches (about 100 bytes each).
REMEMBERED = 500_000


class Vocabulary:
    """Pieces with their ids and scores, the ids of the 256 byte pieces, and the kind of model."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], kind: str = "bpe"):
        self.pieces, self.byte_ids, self.kind = pieces, byte_ids, kind
        self.longest = max(map(len, pieces), default=1)
        # Line ends and the like are in no piece, so a word also ends there.
        alone = "".join(c for c in map(chr, range(32)) if c not in pieces)
        self.units = re.compile(f"{MARK}*[^{MARK}{re.escape(alone)}]+|{MARK}+|[{re.escape(alone)}]+")
        self.known: dict[str, bytes] = {}
        self.beside: dict[tuple[str, str], bool] = {}
        size = 1 + max([i for i, _ in pieces.values()] + byte_ids)
        self.spelled = [b""] * size
        for piece, (i, _) in pieces.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(byte_ids):
            self.spelled[i] = bytes([value])

    def forget(self) -> None:
        """Drop all remembered words, so that a worker's later tasks have their memory."""
        self.known.clear()
        self.beside.clear()

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by repeatedly merging the neighbours with the best score, leftmost first."""
        parts = list(text)
        while True:
            options = [(-self.pieces[a + b][1], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.pieces]
            if not options:
                return parts
            k = min(options)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.beside:
            if len(self.beside) >= REMEMBERED:
                self.beside.clear()
            self.beside[pair] = self.merged(left + right) == [left, right]
        return self.beside[pair]

    def _step(self, word: str, end: int, states: list[tuple[str | None, float]]) -> tuple[str | None, float]:
        """State (last piece, score) of ``word[:end]``; the last piece is None for a character without a piece."""
        if word[end - 1] not in self.pieces:
            return None, states[end - 1][1]
        best: tuple[str | None, float] = (None, -np.inf)
        for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
            piece = word[start:end]
            if piece not in self.pieces:
                continue
            before, score = states[start]
            if self.kind == "unigram":
                score += self.pieces[piece][1]
                if score > best[1]:
                    best = piece, score
            elif before is None or self._stay_apart(before, piece):
                return piece, 0.0
        return best

    def learn(self, words: set[str]) -> None:
        """Encode new marked words, sharing the states of common prefixes."""
        states: list[tuple[str | None, float]] = [(None, 0.0)]
        last = ""
        for word in sorted(words):
            del states[len(commonprefix((last, word))) + 1 :]
            for end in range(len(states), len(word) + 1):
                states.append(self._step(word, end, states))
            ids: list[int] = []
            end = len(word)
            while end:
                piece = states[end][0]
                ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode())] if piece is None else [self.pieces[piece][0]]
                end -= 1 if piece is None else len(piece)
            self.known[word] = array("i", ids[::-1]).tobytes()
            last = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as packed 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        rows = []
        for text in texts:
            marked = MARK + text.replace(" ", MARK) if text else ""
            rows.append(self.units.findall(marked))
        new = set().union(*rows).difference(self.known)
        if new:
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def load(model: bytes) -> Vocabulary:
    """Vocabulary of a serialized SentencePiece model; kept by each worker for its later tasks."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only vocabularies that leave texts unnormalized and put one blank before them are supported")
    library = SentencePieceProcessor(model_proto=model)
    kinds = {1: "unigram", 2: "bpe"}
    pieces, byte_ids = {}, [0] * 256
    for i in range(library.get_piece_size()):
        if library.is_byte(i):
            byte_ids[int(library.id_to_piece(i)[3:5], 16)] = i
        elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
            pieces[library.id_to_piece(i)] = i, library.get_score(i)
    return Vocabulary(pieces, byte_ids, kinds[proto.trainer_spec.model_type])


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with columns pieces (ids) and round_trip (whether decoding them gives the text back) added."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        vocabulary = load(shared.value)
        given = texts.to_pylist()
        packed = vocabulary.encode(given)
        ids = np.frombuffer(b"".join(packed), np.int32)
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        same = [vocabulary.decode(ids[a:b]) == t for a, b, t in zip(ends[:-1], ends[1:], given, strict=True)]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(same)]

    return add_columns(docs, text, "pieces array<int>, round_trip boolean", compute, TEXT_BYTES, lambda: load(shared.value).forget())
