"""Group documents whose word 5-gram sets overlap by at least four fifths (n-gram Jaccard join).

The distinct n-grams of all documents have one global order, rare ones first.
Sets that are similar enough share a gram within a short *prefix* of that
order, so only documents sharing a prefix gram are compared.  A comparison is
cut vertically: the sets are divided into ``FRAGMENTS`` ranges of gram
hashes, each range counts its own part of the overlap, and the parts are
summed per pair.  The final test is exact integer arithmetic.

The order needs only be the same for every document, not exact: gram
frequencies come from one counting table of fixed size filled by all texts.

Large groups of copies are never expanded into all pairs.  Documents with equal
sets are represented by one of them.  ``STAR_TURNS`` times each document is
then compared with one hub of its candidates and the groups found are merged;
after that only pairs that are still in different groups are compared, all of
them, so that no group is missed.

Rows: a text that is NULL or has no words has an empty set and is a group of
its own; one with fewer than ``GRAM`` words has its whole word sequence as its
only gram.  Rows with equal ids count as one document; rows without an id are
returned with component NULL and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.batches import blank_separated, mixed, saved, ship, slices, small, string_hashes
from seqstats.llm.components import connected
from seqstats.sources.paths import scratch_root

ship(__name__)

GRAM = 5
#: Similarity of at least SHARED / WHOLE links two documents.
SHARED, WHOLE = 4, 5
FRAGMENTS = 8
STAR_TURNS = 2
#: A hub is tried if it shares at least one in WEAK of a document's grams within the prefixes.
WEAK = 50
#: Grams before each one that tell whether two documents have already met shortly before.
EARLIER = 8
#: Text bytes handled at once inside a task: their words and grams take many times as much memory.
TEXT_BYTES = 1 << 20
#: Counters of gram frequency: 4 MB, whatever the size of the corpus.
COUNTERS, PARTS = 1 << 20, 64


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its sorted distinct 64-bit gram hashes."""
    tokens = blank_separated(texts)
    h = string_hashes(tokens.words)[tokens.codes] if len(tokens.codes) else np.empty(0, np.uint64)
    by = np.uint64(0x9E3779B97F4A7C15)
    whole = h[: max(len(h) - GRAM + 1, 0)].copy()
    for k in range(1, GRAM):
        whole = whole * by + h[k : k + len(whole)]
    whole = mixed(whole)
    for start, end in zip(tokens.starts[:-1], tokens.starts[1:], strict=True):
        if end - start >= GRAM:
            yield np.unique(whole[start : end - GRAM + 1])
        elif end > start:
            value = np.full(1, end - start, np.uint64)
            for k in range(start, end):
                value = value * by + h[k : k + 1]
            yield mixed(value + np.uint64(1))
        else:
            yield np.empty(0, np.uint64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches, most=TEXT_BYTES):
        grams = [g & np.uint64(COUNTERS - 1) for g in gram_sets(batch.column("text"))]
        counts += np.bincount(np.concatenate(grams).astype(np.int64), minlength=COUNTERS)
    packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in counts.reshape(PARTS, -1)]
    yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = COUNTERS // PARTS
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = np.frombuffer(pa.decompress(packed, size * 8, "zstd"), np.int64)
            sums[part] = sums.get(part, 0) + counts
    packed = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in sums.values()]
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])


def gram_frequencies(texts: DataFrame) -> np.ndarray:
    """Gram counts of all texts by the low bits of the gram hash."""
    kind = "part int, counts binary"
    sums = texts.select("text").mapInArrow(_count_grams, kind).repartition(PARTS, "part").mapInArrow(_add_counts, kind)
    counts = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for part, packed in sums.collect():
        counts[part] = np.frombuffer(pa.decompress(bytes(packed), counts[part].nbytes, "zstd"), np.int64)
    return np.minimum(counts.reshape(-1), (1 << 31) - 1).astype(np.int32)


def _prefixes(texts: DataFrame) -> DataFrame:
    """(id, n_shingles, set_a, set_b, prefix): set size, two sums that identify the set, and its prefix in the global order."""
    frequencies = texts.sparkSession.sparkContext.broadcast(gram_frequencies(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in slices(batches, most=TEXT_BYTES):
            sizes, a, b, heads = [], [], [], []
            for grams in gram_sets(batch.column("text")):
                n = len(grams)
                order = np.argsort(counts[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                sizes.append(n)
                a.append(grams.sum(dtype=np.uint64))
                b.append(mixed(grams).sum(dtype=np.uint64))
                heads.append(grams[order[: n - -(-n * SHARED // WHOLE) + 1 if n else 0]].view(np.int64))
            ends = np.cumsum([0, *map(len, heads)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(heads)))
            sums = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), *sums, lists], names=["id", "n_shingles", "set_a", "set_b", "prefix"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(prefixes, f"id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, prefix array<bigint>")


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=TEXT_BYTES):
        cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        parts = [p.view(np.int64) for g in gram_sets(batch.column("text")) for p in np.split(g, np.searchsorted(g, cuts))]
        ends = np.cumsum([0, *map(len, parts)])
        ids = batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), FRAGMENTS)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
        yield pa.record_batch([ids, pa.array(np.tile(np.arange(FRAGMENTS), batch.num_rows), pa.int32()), lists], names=["id", "fragment", "grams"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b, n_a, n_b) that are similar enough: overlaps are counted per fragment and summed per pair."""
    n = pairs.count()
    hubs = pairs.select(F.col("a").alias("id")).distinct()
    shape = texts.schema["id"].dataType.simpleString()
    one = texts.join(small(hubs, n), "id").mapInArrow(_fragments, f"id {shape}, fragment int, grams array<bigint>")
    one = one.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    # A document can have many partners: its pairs are joined after its grams are made.
    two = texts.join(small(pairs.select(F.col("b").alias("id")).distinct(), n), "id").mapInArrow(_fragments, f"id {shape}, fragment int, grams array<bigint>")
    two = two.join(small(pairs.withColumnRenamed("b", "id"), n), "id").select("a", F.col("id").alias("b"), "n_a", "n_b", "fragment", "grams")
    parts = two.join(one, ["a", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams", "grams_a")).alias("part"))
    sums = parts.groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both"))
    return sums.filter(WHOLE * F.col("both") >= SHARED * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _prefix(n):
    """Length of the prefix of a set of ``n`` grams: of any ``SHARED / WHOLE`` of them, one lies in it."""
    return n - F.ceil(n * SHARED / WHOLE) + 1


def _possible(n_a, at_a, n_b, at_b):
    """Whether two sets can be similar enough if the gram at these positions is the first they share."""
    most = F.least(n_a - at_a, n_b - at_b)
    return (SHARED + WHOLE) * most >= SHARED * (n_a + n_b)


def _hub_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """For each document the hub it shares most grams with.

    The hub of a gram is first its most central document, the one with the
    fewest grams of its own: edited copies differ less from their original than
    from each other.  Later turns try others, by hash.  Weak candidates are left
    to the last turn, which misses none.
    """
    order = F.xxhash64("id", F.lit(turn)).cast("double") if turn else F.col("central")
    hubs = placed.groupBy("gram").agg(F.max(F.struct(order.alias("order"), "id", "group", "n")).alias("hub"))
    near = placed.join(hubs, "gram").filter(F.col("group") != F.col("hub.group"))
    votes = near.groupBy(F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")).count()
    best = Window.partitionBy("b").orderBy(F.desc("count"), "a")
    strong = votes.filter((WEAK * F.col("count") >= F.col("n_b")) & _possible(F.col("n_a"), F.lit(0), F.col("n_b"), F.lit(0)))
    return strong.withColumn("nth", F.row_number().over(best)).filter("nth = 1").drop("nth", "count")


def _remaining_pairs(placed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """All pairs in different groups that can still be similar enough.

    A pair is met at the first gram it shares, where the positions bound its
    overlap, and hardly ever again: grams shortly after another shared one
    are passed over, and so are grams that only one group has.  Then all shared
    grams of the two ``prefixes`` (id, prefix) are counted.  Of two prefixes, the
    one that ends first in the global order lies wholly within the range of the
    other, so its grams that are not shared here are not shared at all.
    """
    split = placed.groupBy("gram").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most").select("gram")
    earlier = F.slice("prefix", F.greatest(F.col("at") - EARLIER, F.lit(0)) + 1, F.least("at", F.lit(EARLIER)))
    placed = placed.join(split, "gram").join(prefixes, "id").select("id", "n", "group", "at", "gram", earlier.alias("earlier"))
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group"))
    possible = _possible(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
    met = x.join(y, apart & possible & ~F.arrays_overlap("x.earlier", "y.earlier"))
    pairs = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct().checkpoint()
    one, two = (prefixes.select(F.col("id").alias(i), F.col("prefix").alias(f"prefix_{i}")) for i in ("a", "b"))
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    beyond = F.greatest(*[F.col(n) - _prefix(F.col(n)) for n in ("n_a", "n_b")])
    return pairs.join(one, "a").join(two, "b").filter((SHARED + WHOLE) * (shared + beyond) >= SHARED * (F.col("n_a") + F.col("n_b"))).select(*pairs.columns)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: (id, n_shingles, component), component being the smallest id of its group."""
    scratch_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = saved(_prefixes(texts), "gram-prefixes")
    filled = sets.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    same = ["n_shingles", "set_a", "set_b"]
    members = filled.join(filled.groupBy(*same).agg(F.min("id").alias("rep")), same).select("id", "rep").distinct()
    heads = filled.join(members.filter("id = rep").select("id"), "id", "left_semi")
    grams = heads.select("id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("docs")).filter("docs > 1").select("gram")
    grams = saved(grams.join(shared, "gram"), "shared-grams")
    central = (F.count("*") / _prefix(F.first("n"))).alias("central")
    groups = grams.groupBy("id").agg(central).withColumn("group", F.col("id")).checkpoint()
    links = None
    for turn in range(STAR_TURNS + 1):
        placed = grams.join(groups, "id")
        pairs = (_hub_pairs(placed, turn) if turn < STAR_TURNS else _remaining_pairs(placed, heads.select("id", "prefix"))).checkpoint()
        if pairs.isEmpty():
            continue
        found = _links(pairs, texts).checkpoint()
        links = found if links is None else links.union(found)
        merged = connected(links)
        groups = groups.drop("group").join(merged, F.col("id") == F.col("node"), "left").select("id", "central", F.coalesce("component", "id").alias("group")).checkpoint()

    ends = members.join(groups.select(F.col("id").alias("rep"), "group"), "rep", "left").select("id", F.coalesce("group", "rep").alias("component"))
    return sets.join(ends, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
