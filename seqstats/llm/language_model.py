"""Hashed maximum-entropy language model: n-gram and skip features, class-factored softmax.

The chance of a token is that of its class given the tokens before it, times
its own within the class.  The most frequent tokens are classes of their own;
the others share classes by how they end.  A class is found by two choices, one
of ``WIDE`` groups and one of the ``WIDE`` classes in it; each is a softmax over
hashed features (each of the last four tokens by its distance, and the last two
together).  Inside a shared class a token's share follows how often it came
after the same tokens in the training texts: its add-one count is mixed with
its counts after the last token, after the last and the third last, and after
the last two.  These counts are kept for all training texts, so what is known
of word order grows with them.

Training reads all training texts: token counts are summed over the corpus,
and every ``PART_BYTES`` of text run their own gradient updates, whose weights
are averaged by how often each feature was met.

Scoring handles batches of texts as sparse lookups and matrix sums.  Counts of
the ``HEAD`` most frequent tokens are sent to every task; rarer tokens are
joined with the full count table, so that no vocabulary has to fit in memory.
Counts after other tokens are divided into buckets by the last token and the
class; each bucket counts its part of the training texts and then answers for
its part of the scored ones.  After a very frequent token the one before it
decides too, so that no bucket grows with the corpus; such a token is then
counted separately for several groups of tokens before it.

A token is a run of characters other than ASCII blanks, with A-Z in lower case;
every text ends with an end token.  Rows: a NULL or empty text is the end token
alone.  Repeated rows are scored alike.  Without training texts every class is
equally likely and no token is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.batches import Tokens, blank_separated, mixed, per_text, saved, ship, slices, string_hashes

ship(__name__)

END = "\n"
#: The most tokens whose counts every task holds (about 100 bytes each).
HEAD = 1 << 18
#: Groups of classes, and classes in each; a choice among the groups and one inside each are the model's ``CHOICES``.
WIDE = 12
CHOICES = 1 + WIDE
#: Tokens with a class of their own (the end among them), and classes of all others.
SINGLE, SHARED = WIDE * WIDE // 2, WIDE * WIDE // 2
CLASSES = SINGLE + SHARED
#: Tokens told apart as context; the others are known by their ending.
CONTEXT, ENDINGS = 2048, 512
CELLS, FEATURES = 1 << 14, 5
#: Text bytes that one run of gradient updates reads, its tokens per update, and its step size.
PART_BYTES, STEP_TOKENS, RATE = 32 << 20, 4096, 0.1
#: Text bytes handled at once; a token takes a few hundred bytes while its features are made.
SLICE_BYTES = 1 << 20
#: Pieces that weights are averaged in, and the runs whose weights one task averages.
CHUNKS, FAN = 16, 32
#: Distances of the earlier tokens that a token is counted after, from the loosest history to the closest.
HISTORIES, FARTHEST = ((1,), (1, 3), (1, 2)), 3
#: Weight of a looser history for each different token seen after the closer one.
LOOSER = 2.0
#: Training text bytes per bucket of these counts, the least number of buckets, and the text bytes read at once where no scores are kept.
BUCKET_BYTES, BUCKETS, CUT_BYTES = 4 << 20, 64, 4 << 20
#: Occurrences of a token in the training texts for each group of the tokens before it.
SPLIT = 1 << 20
#: Low bits of a count's key, which tell the token; the others tell its history and class.
TOKEN_BITS = np.uint64((1 << 28) - 1)
#: Keys, or shares of tokens, that are gathered before they are added up.
PENDING = 1 << 21
#: Tokens whose shares are looked up at once.
ASKED = 1 << 18
ANSWER = {"_nth": pa.int64(), "logs": pa.float64(), "token": pa.string(), "seen": pa.float64(), "share": pa.float64()}
#: Tokens of one bucket with those before them: whether they are counted, and the texts that ask for their chances, if any.
BLOCK = {"bucket": pa.int32(), "counted": pa.bool_(), "size": pa.int32(), "windows": pa.binary(), "texts": pa.binary(), "first": pa.int64(), "rare": pa.list_(pa.string())}
BLOCK_TYPE = "bucket int, counted boolean, size int, windows binary, texts binary, first bigint, rare array<string>"


class Model(NamedTuple):
    known: dict[str, int]  # the most frequent tokens by rank
    counts: np.ndarray  # their counts
    bias: np.ndarray  # (CHOICES, WIDE) log share of each group, and of each class in its group
    within: np.ndarray  # log10 of the total weight inside each class
    weights: np.ndarray  # (CELLS * CHOICES, WIDE)
    tokens: int
    distinct: int
    buckets: int


class Followers(NamedTuple):
    """Counts of tokens after one kind of history, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray


class Histories(NamedTuple):
    """``Followers`` with the histories among them, and for each the number of tokens and of different ones after it."""

    keys: np.ndarray
    counts: np.ndarray
    histories: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


def _endings(words: list[str]) -> np.ndarray:
    """Hashes of the tokens' last letters and of the sign at their end."""
    tokens = pa.array(words, pa.string())
    core = pc.utf8_rtrim(tokens, ".,;:!?\"')]}*$%&#|")
    sign = pc.if_else(pc.equal(core, tokens), "", pc.utf8_slice_codeunits(tokens, -1))
    ends = pc.binary_join_element_wise(pc.utf8_slice_codeunits(core, -2), sign, "\n").dictionary_encode()
    return string_hashes(ends.dictionary.to_pylist())[ends.indices.to_numpy()]


def _symbols(known: dict[str, int], words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rank or -1, context symbol, class) of tokens."""
    rank = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
    ending = _endings(words)
    symbol = np.where((rank >= 0) & (rank < CONTEXT), rank, CONTEXT + (ending % np.uint64(ENDINGS)).astype(np.int64))
    group = np.where((rank >= 0) & (rank < SINGLE), rank, SINGLE + (ending // np.uint64(ENDINGS) % np.uint64(SHARED)).astype(np.int64))
    return rank, symbol, group


def _with_ends(tokens: Tokens) -> Tokens:
    """Put the end token after each text."""
    codes = np.insert(tokens.codes, tokens.starts[1:], len(tokens.words)) if len(tokens.starts) > 1 else tokens.codes
    return Tokens([*tokens.words, END], codes, tokens.starts + np.arange(len(tokens.starts)))


def _cells(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(tokens, FEATURES) hashed features of the tokens before each one, stored feature by feature."""
    place = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    before = []
    for distance in range(1, FEATURES):
        earlier = np.zeros(len(symbols), np.uint64)
        earlier[distance:] = symbols[:-distance] + 1 if len(symbols) > distance else 0
        before.append(np.where(place >= distance, earlier, np.uint64(0)))
    keys = [b * np.uint64(8) + np.uint64(k) for k, b in enumerate(before)]
    keys.append((before[0] << np.uint64(20) | before[1]) * np.uint64(8) + np.uint64(7))
    return (mixed(np.stack(keys)) % np.uint64(CELLS)).astype(np.int64).T


def _choices(cells: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two choices that lead to each token's class, first those of groups: (rows of the weights, choice, what was chosen)."""
    choice = np.concatenate([np.zeros_like(groups), 1 + groups // WIDE])
    return np.concatenate([cells, cells]) * CHOICES + choice[:, None], choice, np.concatenate([groups // WIDE, groups % WIDE])


def _scores(bias: np.ndarray, weights: np.ndarray, rows: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Scores of all that can be chosen, the highest being 0; stored by what can be chosen, as sums over long rows are faster."""
    scores = bias.take(choice, 0)
    for own in rows.T:
        scores += weights.take(own, 0)
    scores = np.ascontiguousarray(scores.T)
    scores -= scores.max(0)
    return scores.T


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        tokens = _with_ends(blank_separated(batch.column("text")))
        counts = np.bincount(tokens.codes, minlength=len(tokens.words))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(tokens.words, pa.string()).take(pa.array(used)), pa.array(counts[used], pa.int64())], names=["token", "n"])


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all texts, end tokens included."""
    return texts.select("text").mapInArrow(_count, "token string, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _updates(bias: np.ndarray, known: dict[str, int], texts: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass of gradient updates, and how often each row of them was met."""
    weights, steps = np.zeros((CELLS * CHOICES, WIDE), np.float32), np.full(CELLS * CHOICES, 1e-3, np.float32)
    met, slot = np.zeros(CELLS * CHOICES, np.int64), np.zeros(CELLS * CHOICES, np.int64)
    for batch in slices(texts, most=CUT_BYTES):
        tokens = _with_ends(blank_separated(batch.column("text")))
        _, symbol, group = _symbols(known, tokens.words)
        cells, groups = _cells(symbol[tokens.codes], tokens.starts), group[tokens.codes]
        for start in range(0, len(groups), STEP_TOKENS):
            rows, choice, chosen = _choices(cells[start : start + STEP_TOKENS], groups[start : start + STEP_TOKENS])
            flat = rows.T.reshape(-1)
            times = np.bincount(flat, minlength=len(slot))
            used = np.flatnonzero(times > 0)
            slot[used] = np.arange(len(used))
            # The rows that this step needs, copied once; they fit the processor's cache.
            own, place = weights.take(used, 0), slot.take(flat)
            slope = _scores(bias, own, place.reshape(FEATURES, -1).T, choice).T
            np.exp(slope, out=slope)
            slope /= slope.sum(0)
            slope[chosen, np.arange(len(chosen))] -= 1
            sums = np.stack([np.bincount(place, np.tile(one, FEATURES), len(used)) for one in slope.astype(np.float64)], 1).astype(np.float32)
            met += times
            steps[used] += np.einsum("ij,ij->i", sums, sums) / WIDE
            weights[used] = own - RATE * sums / np.sqrt(steps[used])[:, None]
    return weights, met


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent tokens, ``HEAD`` at most; of equally frequent ones all or none.

    Only how many tokens have each count is gathered for that: sorting the tokens
    themselves would send the first ``HEAD`` of every task to the driver.
    """
    sizes = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fit = sizes[sizes["count"].cumsum() <= HEAD]
    if fit["count"].sum() < CONTEXT:
        return counts.orderBy(F.desc("n"), "token").limit(CONTEXT)
    return counts.filter(F.col("n") >= int(fit["n"].iloc[-1]))


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """Learn from texts (text) and their saved token counts."""
    spark = texts.sparkSession
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    head = _frequent(counts).toPandas().sort_values(["n", "token"], ascending=[False, True])
    known = {t: i for i, t in enumerate(head["token"])}
    if END in known and known[END] >= SINGLE:  # the end always has its own class
        other = next(t for t, i in known.items() if i == SINGLE - 1)
        known[other], known[END] = known[END], SINGLE - 1
    by_rank = np.zeros(max(len(known), 1), np.int64)
    for token, n in zip(head["token"], head["n"], strict=True):
        by_rank[known[token]] = n
    shared = spark.sparkContext.broadcast(known)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kinds = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            group = _symbols(shared.value, batch.column("token").to_numpy(zero_copy_only=False).tolist())[2]
            total += np.bincount(group, batch.column("n").to_numpy(), CLASSES).astype(np.int64)
            kinds += np.bincount(group, minlength=CLASSES)
        yield pa.record_batch([pa.array(range(CLASSES), pa.int32()), pa.array(total), pa.array(kinds)], names=["class", "n", "kinds"])

    sizes = counts.mapInArrow(weigh, "class int, n bigint, kinds bigint").groupBy("class").agg(F.sum("n"), F.sum("kinds")).toPandas().to_numpy()
    totals, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    totals[sizes[:, 0].astype(int)], kinds[sizes[:, 0].astype(int)] = sizes[:, 1], sizes[:, 2]
    by_group = (totals + 1).reshape(WIDE, WIDE)
    groups = by_group.sum(1)
    bias = np.log(np.vstack([groups / groups.sum(), by_group / groups[:, None]])).astype(np.float32)
    # Each shared class keeps one place for tokens never seen.
    within = np.where(np.arange(CLASSES) < SINGLE, 0, np.log10(totals + kinds + 1))

    def packed(part: int, chunk: int, weights: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "chunk": chunk, "weights": weights.tobytes(), "met": met.tobytes()}], schema)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, met = _updates(bias, shared.value, batches)
        if met.any():
            for chunk, (w, m) in enumerate(zip(np.split(weights, CHUNKS), np.split(met, CHUNKS), strict=True)):
                yield packed(TaskContext.get().partitionId(), chunk, w, m)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, chunk, w, m in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                m = np.frombuffer(m, np.int64)
                w = np.frombuffer(w, np.float32).reshape(len(m), WIDE) * m[:, None]
                at = part, chunk
                sums[at] = (sums[at][0] + w, sums[at][1] + m) if at in sums else (w, m)
        for at, (w, m) in sums.items():
            yield packed(*at, (w / np.maximum(m, 1)[:, None]).astype(np.float32), m)

    schema = pa.schema({"part": pa.int32(), "chunk": pa.int32(), "weights": pa.binary(), "met": pa.binary()})
    kind = "part int, chunk int, weights binary, met binary"
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = -(-size // PART_BYTES) or 1
    means = texts.select("text").coalesce(runs).mapInArrow(learn, kind)
    while runs > 1:
        runs = -(-runs // FAN)
        means = means.withColumn("part", F.expr(f"part div {FAN}").cast("int")).repartition("part", "chunk").mapInArrow(average, kind)
    weights = np.zeros((CHUNKS, CELLS * CHOICES // CHUNKS, WIDE), np.float32)
    for _, chunk, mean, _ in means.collect():
        weights[chunk] = np.frombuffer(bytes(mean), np.float32).reshape(weights[chunk].shape)
    return Model(known, by_rank, bias, within, weights.reshape(-1, WIDE), tokens or 0, distinct, max(-(-size // BUCKET_BYTES), BUCKETS))


def _windows(tokens: Tokens, rank: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens in shared classes, and for each (in columns) its code, class and the codes of the tokens before it."""
    code, rare = rank + 1, np.flatnonzero(rank < 0)
    code[rare] = (string_hashes([tokens.words[i] for i in rare]) >> np.uint64(33)).astype(np.int64) | 1 << 31
    codes, groups = code.astype(np.uint32)[tokens.codes], group.astype(np.uint32)[tokens.codes]
    at = np.flatnonzero(groups >= SINGLE)
    place = at - np.repeat(tokens.starts[:-1], np.diff(tokens.starts))[at]
    before = [np.where(place >= d, codes[np.maximum(at - d, 0)], np.uint32(0)) for d in range(1, FARTHEST + 1)]
    return at, np.stack([codes[at], groups[at], *before])


def _by_bucket(windows: np.ndarray, model: Model, counted: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
    """(bucket, whether counted, columns that belong to it)."""
    if windows.shape[1]:
        _, group, last, second, *_ = windows.astype(np.uint64)
        frequent = (last > 0) & (last <= len(model.counts))
        parts = np.where(frequent, model.counts[np.where(frequent, last, 1).astype(np.int64) - 1] // SPLIT + 1, 1).astype(np.uint64)
        context = mixed(last << np.uint64(8) | group) + mixed(second) % parts
        bucket = (mixed(context) % np.uint64(model.buckets)).astype(np.int64) * 2 + counted
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for b, own in zip(bucket[order][first].tolist(), np.split(order, first[1:]), strict=True):
            yield b // 2, b % 2 == 1, own


def _pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes first, then all second ones and so on, as the higher ones are mostly alike."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, shape: tuple[int, ...]) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, int(np.prod(shape)) * 4, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).reshape(shape)


def _keys(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the tokens after each kind of history."""
    token, group, *before = windows.astype(np.uint64)
    token = mixed(token) & TOKEN_BITS
    for distances in HISTORIES:
        history = group
        for d in distances:
            history = mixed(history * np.uint64(0x9E3779B97F4A7C15) + before[d - 1])
        yield history & ~TOKEN_BITS | token


def _added(counts: Followers, more: list[np.ndarray]) -> Followers:
    keys = np.concatenate([counts.keys, *more])
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    n = np.concatenate([counts.counts, np.ones(len(keys) - len(counts.keys), np.int64)])
    return Followers(keys[order][first], np.add.reduceat(n[order], first))


def _by_history(followers: Followers) -> Histories:
    history = followers.keys & ~TOKEN_BITS
    first = np.flatnonzero(np.diff(history, prepend=~history[:1]))
    totals = np.add.reduceat(followers.counts, first) if len(first) else first
    return Histories(*followers, history[first], totals, np.diff(np.append(first, len(history))))


def _mix(followers: list[Histories], windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seen, share): a token's share of its class is seen + share * its share by the add-one count."""
    seen, share = np.zeros(windows.shape[1]), np.ones(windows.shape[1])
    for (keys, counts, histories, totals, kinds), asked in zip(followers, _keys(windows), strict=True):
        if not len(keys):
            continue
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        n = np.where(keys[at] == asked, counts[at], 0)
        asked = asked & ~TOKEN_BITS
        which = np.minimum(np.searchsorted(histories, asked), len(histories) - 1)
        met = histories[which] == asked
        total = np.where(met, totals[which], 0)
        looser = np.where(met, LOOSER * kinds[which], 1.0)
        seen, share = (n + looser * seen) / (total + looser), looser * share / (total + looser)
    return seen, share


def followers(texts: DataFrame, model: Model) -> DataFrame:
    """Every token of a shared class in the texts (text) with the tokens before it, to be counted when other texts are scored."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=CUT_BYTES):
            tokens = _with_ends(blank_separated(batch.column("text")))
            rank, _, group = _symbols(shared.value.known, tokens.words)
            windows = _windows(tokens, rank, group)[1]
            every = np.ones(windows.shape[1], bool)
            yield _blocks([(b, c, len(own), _pack(windows[:, own]), None, None, None) for b, c, own in _by_bucket(windows, shared.value, every)])

    return texts.select("text").mapInArrow(run, BLOCK_TYPE)


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(BLOCK, r, strict=True)) for r in rows], pa.schema(BLOCK))


def _score(model: Model, texts: pa.Array) -> tuple[list[np.ndarray], Tokens, np.ndarray, np.ndarray]:
    """Per text: tokens, frequent ones, sum of their log10(count + 1), and sum of log10 class shares; the tokens, their ranks and classes."""
    tokens = _with_ends(blank_separated(texts))
    rank, symbol, group = _symbols(model.known, tokens.words)
    count = np.where(rank >= 0, model.counts[rank], 0)
    cells, groups = _cells(symbol[tokens.codes], tokens.starts), group[tokens.codes]
    shares = np.empty(len(groups))
    for start in range(0, len(groups), STEP_TOKENS):
        part = slice(start, start + STEP_TOKENS)
        rows, choice, chosen = _choices(cells[part], groups[part])
        scores = _scores(model.bias, model.weights, rows, choice).T
        own = scores[chosen, np.arange(len(chosen))]
        shares[part] = (own - np.log(np.exp(scores, out=scores).sum(0))).reshape(2, -1).sum(0)
    sums = np.diff(np.concatenate([[0], np.cumsum(shares / np.log(10))])[tokens.starts])
    return [np.diff(tokens.starts), per_text(tokens, count > 0), per_text(tokens, np.log10(count + 1)), sums], tokens, rank, group


def _text_sums(texts: list[np.ndarray], logs: list[np.ndarray]) -> dict:
    own, place = np.unique(np.concatenate(texts), return_inverse=True)
    return {"_nth": own, "logs": np.bincount(place, np.concatenate(logs), len(own)).astype(np.float64)}


def _count_followers(blocks: list[tuple]) -> list[Followers]:
    """Counts of the tokens in a bucket's counted blocks after each kind of history."""
    counts = [Followers(np.empty(0, np.uint64), np.empty(0, np.int64))] * len(HISTORIES)
    pending: list[list[np.ndarray]] = []
    for counted, size, packed, *_ in blocks:
        if counted:
            pending.append(list(_keys(_unpack(packed, (2 + FARTHEST, size)))))
        if sum(len(p[0]) for p in pending) > max(PENDING, len(counts[-1].keys)):
            counts, pending = [_added(c, list(more)) for c, more in zip(counts, zip(*pending, strict=True), strict=True)], []
    return [_added(c, list(more)) for c, more in zip(counts, zip(*pending, strict=True), strict=True)] if pending else counts


def _together(blocks: list[tuple]) -> Iterator[list[tuple]]:
    """Blocks (size first) in lists of at least ``ASKED`` tokens, but for the last."""
    start = size = 0
    for i, block in enumerate(blocks, 1):
        size += block[0]
        if size >= ASKED or i == len(blocks):
            yield blocks[start:i]
            start, size = i, 0


def _answers(model: Model, blocks: Iterator[tuple]) -> Iterator[dict]:
    """Log10 shares inside classes, summed per text; rarer tokens come one by one, as their counts are looked up later.

    ``blocks`` come bucket by bucket; each bucket is counted before it answers.
    """
    texts_met: list[np.ndarray] = []
    logs_met: list[np.ndarray] = []
    for _, rows in groupby(blocks, itemgetter(0)):
        bucket = [r[1:] for r in rows]
        counts = [_by_history(c) for c in _count_followers(bucket)]
        for asked in _together([b[1:] for b in bucket if b[3] is not None]):
            windows = np.concatenate([_unpack(packed, (2 + FARTHEST, size)) for size, packed, *_ in asked], axis=1)
            text = np.concatenate([_unpack(texts, (size,)) + np.int64(first) for size, _, texts, first, _ in asked])
            rare = [token for *_, tokens in asked for token in tokens]
            seen, share = _mix(counts, windows)
            share /= 10 ** model.within[windows[1]]
            unknown = windows[0] >> np.uint32(31) == 1
            head = ~unknown
            texts_met.append(text[head])
            logs_met.append(np.log10(seen[head] + share[head] * (model.counts[windows[0][head].astype(np.int64) - 1] + 1)))
            if rare:
                yield {"_nth": text[unknown], "token": rare, "seen": seen[unknown], "share": share[unknown]}
            if sum(map(len, logs_met)) > PENDING:
                yield _text_sums(texts_met, logs_met)
                texts_met, logs_met = [], []
    if texts_met:
        yield _text_sums(texts_met, logs_met)


def score(docs: DataFrame, counts: DataFrame, model: Model, learned: DataFrame | None = None, text: str = "text", counted: str | None = None) -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, base_score and score (log10 chances of the text).

    ``counts`` are the token counts of the training texts.  Those that are
    among ``docs`` are marked by the boolean column ``counted``; ``learned``
    holds the ``followers`` of others.  Columns of ``docs`` named like the
    results are replaced.  Read ``docs`` from a stored table: a task that runs
    again must meet the texts in the same order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(text, "n_tokens", "n_known", "base_score", "score")
    mark = F.coalesce(F.col(f"`{counted}`"), F.lit(False)) if counted else F.lit(False)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_row"), F.col(f"`{text}`").alias("_text"), mark.alias("_counted"))
    row_type = packed.schema["_row"].dataType.simpleString()
    own = {"_nth": pa.int64(), "n_tokens": pa.int64(), "head_known": pa.int64(), "head_logs": pa.float64(), "class_logs": pa.float64()}
    own_type = f"_row {row_type}, _nth bigint, n_tokens bigint, head_known bigint, head_logs double, class_logs double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, model = TaskContext.get().partitionId() << 33, shared.value
        for batch in slices(batches, "_text", most=SLICE_BYTES):
            found, tokens, rank, group = _score(model, batch.column("_text"))
            at, windows = _windows(tokens, rank, group)
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint32), np.diff(tokens.starts))[at]
            blocks = []
            for bucket, learn, part in _by_bucket(windows, model, batch.column("_counted").to_numpy(zero_copy_only=False)[owner]):
                rare = part[windows[0][part] >> np.uint32(31) == 1]
                blocks.append((bucket, learn, len(part), _pack(windows[:, part]), _pack(owner[part]), nth, [tokens.words[c] for c in tokens.codes[at[rare]]]))
            # Texts and blocks are rows of one table, each with the columns of the other empty.
            row, ids = batch.column("_row"), np.arange(nth, nth + batch.num_rows)
            texts = {"_row": row} | {n: pa.array(c, t) for (n, t), c in zip(own.items(), [ids, *found], strict=True)} | {"bucket": pa.array(ids % model.buckets, pa.int32())}
            asked = _blocks(blocks)
            types = {"_row": row.type} | own | BLOCK
            yield _filled(types, texts)
            yield _filled(types, dict(zip(asked.schema.names, asked.columns, strict=True)))
            nth += batch.num_rows

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[pa.RecordBatch] = []

        def blocks() -> Iterator[tuple]:
            for batch in batches:
                is_text = pc.is_null(batch.column("size"))
                texts.append(batch.filter(is_text).select(["_row", *own]))
                yield from zip(*(c.to_pylist() for c in batch.filter(pc.invert(is_text)).select(list(BLOCK)).columns), strict=True)

        types: dict[str, pa.DataType] = {}
        found = _answers(shared.value, blocks())
        while True:
            part = next(found, None)
            for batch in texts:
                types = types or {"_row": batch.column("_row").type} | own | ANSWER
                yield _filled(types, dict(zip(batch.schema.names, batch.columns, strict=True)))
            texts.clear()
            if part is None:
                break
            yield _filled(types, {n: pa.array(c, ANSWER[n]) for n, c in part.items()})

    both = packed.mapInArrow(run, f"{own_type}, {BLOCK_TYPE}")
    if learned is not None:
        both = both.unionByName(learned, allowMissingColumns=True)
    found = both.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, f"{own_type}, logs double, token string, seen double, share double")
    found = saved(found, "class-shares")
    scored = found.filter("n_tokens IS NOT NULL").select("_row", *own)
    inside = found.filter("n_tokens IS NULL AND token IS NULL").select("_nth", "logs", F.lit(0).alias("known"), F.lit(0.0).alias("rare_logs"))
    n = F.coalesce("n", F.lit(0))
    rare = found.filter("token IS NOT NULL").join(counts, "token", "left").select(
        "_nth", F.log10(F.col("seen") + F.col("share") * (n + 1)).alias("logs"), (n > 0).cast("int").alias("known"), F.log10(n + 1).alias("rare_logs")
    )
    added = inside.union(rare).groupBy("_nth").agg(*[F.sum(c).alias(c) for c in ("logs", "known", "rare_logs")])
    logs = F.col("head_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(added, "_nth", "left").select(
        "_row.*", "n_tokens", (F.col("head_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (F.col("class_logs") + F.coalesce("logs", F.lit(0.0))).alias("score"),
    )


def _filled(types: dict[str, pa.DataType], columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch with all columns of ``types``, NULL where not given."""
    rows = len(next(iter(columns.values())))
    return pa.record_batch([columns[n] if n in columns else pa.nulls(rows, t) for n, t in types.items()], names=list(types))
