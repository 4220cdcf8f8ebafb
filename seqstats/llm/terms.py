"""Words of texts as codes: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqstats.llm.batches import Tokens, encoded, ship

ship(__name__)

# Per byte of a UTF-8 text: A-Z in lower case, everything that separates words as a blank, the rest unchanged.
_PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(texts: pa.Array) -> Tokens:
    """Words of each text of an array without NULLs."""
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    plain = bytes(data[int(ends[0]) : int(ends[-1])]).translate(_PLAIN) if data else b""
    again = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain))
    return encoded(pc.ascii_split_whitespace(again))


def owners(tokens: Tokens) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(tokens.starts) - 1), np.diff(tokens.starts))


def run_hashes(tokens: Tokens, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, CRC-32 of its UTF-8 bytes) of every run of 1 to ``longest`` words joined by one blank."""
    raw = [word.encode() for word in tokens.words]
    sums = np.fromiter((zlib.crc32(word) for word in raw), np.int64, len(raw))
    owner, codes, at = owners(tokens), tokens.codes.astype(np.int64), np.arange(len(tokens.codes))
    run, found = codes, [(owner, sums[codes])]
    for more in range(1, longest):
        inside = at + more < len(codes)
        inside[inside] = owner[at[inside] + more] == owner[at[inside]]
        at, run = at[inside], run[inside]
        # A run's checksum goes on from that of the run without its last word.
        pairs, run = np.unique(run * len(raw) + codes[at + more], return_inverse=True)
        sums = np.fromiter((zlib.crc32(b" " + raw[p % len(raw)], int(sums[p // len(raw)])) for p in pairs.tolist()), np.int64, len(pairs))
        found.append((owner[at], sums[run]))
    return np.concatenate([o for o, _ in found]), np.concatenate([s for _, s in found])
